"""Language-model scoring with Katz backoff over counts of the whole corpus.

Every word and every pair of neighbouring words is counted exactly. The most
common words, up to a fixed number, are broadcast. Their pairs are dealt out to
parts as packed arrays, with the texts they stand in, so that a part counts its
pairs and scores them in place. Rarer words and their pairs are rows, counted
and looked up by joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.llm.batches import hash_words, small_batches, texts
from panelmart.session import cut_lineage

#: Counts above this are trusted as they are; smaller ones are discounted.
TRUSTED = 5
#: The end of a document, a token like any other. No word holds a line break.
END = b"\n</s>"
#: The code of what stands before the first word.
START = -1
#: How many words' weights are sent to the driver at once.
WORDS_SENT = 1 << 19


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing discount factors for counts 1 to ``TRUSTED``.

    ``counts_of_counts[r - 1]`` is the number of n-grams seen r times, up to
    ``TRUSTED + 1``. Where these are too irregular for factors between 0 and 1,
    as in very small corpora, half a count is taken off instead.
    """
    n = np.asarray(counts_of_counts, float)
    r = np.arange(1, TRUSTED + 1)
    with np.errstate(all="ignore"):
        cut = (TRUSTED + 1) * n[TRUSTED] / n[0]
        found = ((r + 1) * n[1:] / (r * n[:-1]) - cut) / (1 - cut)
    return found if np.all((found > 0) & (found < 1)) else 1 - 0.5 / r


def _discounted(n: Column, factors: np.ndarray) -> Column:
    table = F.array(*map(F.lit, [*factors.tolist(), 1.0]))
    return n * F.element_at(table, F.least(n, F.lit(TRUSTED + 1)).cast("int"))


def _tally() -> list[Column]:
    """How many rows have each count up to ``TRUSTED + 1``."""
    return [F.count_if(F.col("n") == r) for r in range(1, TRUSTED + 2)]


def _discounts_of(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * np.r_[1.0, factors, 1.0][np.minimum(n, TRUSTED + 1)]


def _positions(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The position of each hash in a sorted ``table``, or -1."""
    if not len(table):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[at] == hashes, at, -1)


def _pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _collect(df: DataFrame) -> list[np.ndarray]:
    """The columns of a frame of numbers, sent to the driver as packed arrays."""
    kinds = [np.float64 if kind == "double" else np.int64 for _, kind in df.dtypes]

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array([c.to_numpy().tobytes()], pa.binary()) for c in batch.columns]
            yield pa.record_batch(columns, batch.schema.names)

    rows = df.mapInArrow(packed, ", ".join(f"{c} binary" for c in df.columns)).collect()
    return [np.frombuffer(b"".join(r[i] for r in rows), kind) for i, kind in enumerate(kinds)]


def _pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, the first byte of every value before all second ones, which takes less room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


@dataclass
class Model:
    """What every task needs to score a text."""

    tokens: int
    types: int
    #: Hashes of the common words in order, and their counts.
    words: np.ndarray
    counts: np.ndarray
    #: Discount factors of single words, and the share left for unknown ones.
    factors: np.ndarray
    unknown: float
    #: Discount factors of pairs.
    pair_factors: np.ndarray | None = None

    def shares(self) -> np.ndarray:
        """The probability of each common word by its own count."""
        return _discounts_of(self.counts, self.factors) / max(self.tokens, 1)

    def alone(self, at: np.ndarray) -> np.ndarray:
        """log10 of the probability of words by their positions, without a history; -1 is an unknown one."""
        share = np.full(len(at), self.unknown)
        share[at >= 0] = _discounts_of(self.counts[at[at >= 0]], self.factors) / max(self.tokens, 1)
        return np.log10(share)

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each token's text, its position among the common words or -1, its code and the code before it.

        The code of a common word is its position, which takes less room than the hash that stands for others.
        """
        found = [hash_words([*text.lower().split(), END]) for text in texts(batch, "text")]
        sizes, hashes = np.array([len(x) for x in found]), np.concatenate(found)
        at = _positions(self.words, hashes)
        code = np.where(at >= 0, at, hashes.view(np.int64))
        before = np.r_[START, code[:-1]]
        before[np.cumsum(sizes) - sizes] = START
        return np.repeat(np.arange(len(sizes)), sizes), at, code, before


def count_words(docs: DataFrame, max_words: int) -> tuple[DataFrame, Model]:
    """Count every token: the partitioned table (word, n) of rare words, and a model that has no pairs yet."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes = np.concatenate([hash_words([*text.lower().split(), END]) for text in texts(batch, "text")])
            found, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word bigint, n bigint")
    table = cut_lineage(rows.groupBy("word").agg(F.sum("n").alias("n")))
    tokens, types, *few = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), *_tally()).first()
    # the words above the smallest count that leaves max_words of them; at most that many make up one in max_words tokens
    fitting = [r for r in range(TRUSTED + 2) if types - sum(few[:r]) <= max_words]
    common = F.col("n") > fitting[0] if fitting else F.col("n") * max_words >= tokens
    words, counts = _collect(table.filter(common))
    order = np.argsort(words.view(np.uint64))
    factors = discounts(np.array(few))
    left = float(((1 - factors) * np.arange(1, TRUSTED + 1) * np.array(few[:-1])).sum()) / max(tokens, 1)
    # without a rare word nothing is set aside for unknown ones; half a token stands in
    unknown = left if left > 0 else 0.5 / (tokens + 1)
    return table.filter(~common), Model(tokens, types, words.view(np.uint64)[order], counts[order], factors, unknown)


def deal_pairs(docs: DataFrame, model: Model, parts: int) -> DataFrame:
    """Read every text once: its pairs of common words go to one of ``parts``, all else stays with its batch.

    ``docs`` has key, id, text and learned. Returns ``part`` and ``pieces``, the packed arrays that came
    to it. Parts below zero hold what ``_kept_rows`` reads.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        n_words = len(m.words)
        small = (b.slice(lo, 4096) for b in small_batches(batches, "text", 2 << 20) for lo in range(0, b.num_rows, 4096))
        for batch in small:
            size, keys = batch.num_rows, batch.column("key").to_numpy()
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            doc, at, code, before = m.read(batch)
            after_common = (before >= START) & (before < n_words)
            rare = (at < 0) | ~after_common
            base = np.where(at >= 0, np.log10(m.counts[at] + 1.0), 0.0) if n_words else np.zeros(len(at))
            ids = batch.column("id")
            own = [keys, ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)]
            own += [np.bincount(doc, minlength=size), np.bincount(doc[at >= 0], minlength=size)]
            own += [np.bincount(doc, base, size), np.bincount(doc[~after_common], m.alone(at[~after_common]), size)]
            own += [keys[doc[rare]], learned[doc[rare]].astype(np.int64), before[rare], code[rare]]
            rows = [(-1 - int(keys[0]), int(keys[0]), [_pack(x) for x in own])]

            # a text's pairs in order, each once with its number; a rare word is the same to all histories
            word = np.where(at >= 0, at, n_words)[after_common]
            found = ((before[after_common] + 1) * (n_words + 1) + word) * 4096 + doc[after_common]
            found.sort()
            first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            times = np.diff(np.r_[first, len(found)]).astype(np.uint32)
            pair, doc = found[first] >> 12, found[first] & 4095
            history = pair // (n_words + 1) - 1
            # a history that makes up much of the corpus is spread over the parts
            spread = (history == START) | (m.counts[history] * parts * 8 > m.tokens) if n_words else history == START
            mixed = _pair_hashes(history, np.where(spread, pair, 0))
            part = (mixed % np.uint64(parts)).astype(np.min_scalar_type(parts))
            order = np.argsort(part, kind="stable")
            part, pair, doc, times = part[order], pair[order], doc[order], times[order]
            text = ((keys[doc] - keys[0]) * 2 + learned[doc]).astype(np.uint32)
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            for lo, hi in zip(edges, edges[1:]):
                packed = [_pack(np.diff(pair[lo:hi], prepend=0)), _pack(text[lo:hi]), _pack(times[lo:hi])]
                rows.append((int(part[lo]), int(keys[0]), packed))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.binary())]
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["part", "first", "packed"])

    rows = docs.mapInArrow(run, "part bigint, first bigint, packed array<binary>")
    whole = rows.groupBy("part").agg(F.collect_list(F.struct("first", "packed")).alias("pieces"))
    # several parts may lie in one file, but need not be read by one task
    dealt = cut_lineage(whole, row_group_bytes=4 << 20)
    shared.destroy()
    return dealt


def _kept_rows(dealt: DataFrame, texts_only: bool) -> DataFrame:
    """The texts with the sums that their batch knew, or each pair with a rare word in it."""
    names = ["key", "id", "known_id", "tokens", "known", "base", "score"] if texts_only else ["key", "learned", "before", "word"]
    real = {"base", "score"}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in batch.column("pieces"):
                for piece in pieces.as_py():
                    packed = piece["packed"][:7] if texts_only else piece["packed"][7:]
                    columns = [_unpack(x, np.float64 if c in real else np.int64) for c, x in zip(names, packed)]
                    if not texts_only:
                        columns.append(_pair_hashes(columns[2], columns[3]).view(np.int64))
                    yield pa.record_batch([*map(pa.array, columns)], names if texts_only else [*names, "pair"])

    schema = ", ".join(f"{c} {'double' if c in real else 'bigint'}" for c in [*names, *([] if texts_only else ["pair"])])
    return dealt.filter("part < 0").select("pieces").mapInArrow(run, schema)


def _each_part(dealt: DataFrame, n_words: int, count: Callable[..., Iterable[dict[str, np.ndarray]]], schema: str) -> DataFrame:
    """What ``count`` gives for every part: it gets the learned pairs in order, how often each was, and the pieces.

    Of the pieces, a part holds one unpacked at a time.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in batch.column("pieces"):
                # the packed arrays stay where they lie in the batch
                pieces = [{"first": p["first"].as_py(), "packed": [x.as_buffer() for x in p["packed"]]} for p in pieces]
                found = []
                for _, pair, _, learned in map(_open, pieces):
                    known = (learned > 0) & (pair % (n_words + 1) < n_words)
                    pair, learned = pair[known], learned[known]
                    first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][: len(pair)])
                    found.append((pair[first], np.add.reduceat(learned, first) if len(pair) else learned))
                pairs, n = map(np.concatenate, zip(*found))
                del found
                order = np.argsort(pairs)
                pairs, n = pairs[order], n[order]
                first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)])
                pairs, n = pairs[first], np.add.reduceat(n, first) if len(n) else n
                for columns in count(pairs, n.astype(np.int64), pieces):
                    yield pa.record_batch([*map(pa.array, columns.values())], [*columns])

    return dealt.filter("part >= 0").select("pieces").mapInArrow(run, schema)


def _open(piece: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A piece's texts, and its pairs in order with the text, the times in it and those that were learned."""
    pair, text, times = map(_unpack, piece["packed"], (np.int64, np.uint32, np.uint32))
    return text >> 1, np.cumsum(pair), times, times * (text & 1)


def _sum_parts(scores: DataFrame) -> DataFrame:
    """Each text's ``key`` and ``score``, summed over what the parts found for its batch.

    A part gives one packed row for a batch of texts, as a row for every text
    and part would soon be a row for every pair.
    """

    def summed(rows: pa.Table) -> pa.Table:
        text = np.concatenate([_unpack(x.as_py(), np.uint16) for x in rows["texts"]])
        score = np.concatenate([_unpack(x.as_py(), np.float64) for x in rows["scores"]])
        found = np.flatnonzero(np.bincount(text))
        return pa.table({"key": rows["first"][0].as_py() + found, "score": np.bincount(text, score)[found]})

    return scores.groupBy("first").applyInArrow(summed, "key bigint, score double")


def count_rare_pairs(rows: DataFrame, rare: DataFrame, model: Model) -> DataFrame:
    """Count the learned pairs with a rare word: ``pair``, ``before``, ``word``, ``n`` and the word's own ``share``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = np.r_[shared.value.shares(), 0.0]
        for batch in batches:
            word = batch.column("word").to_numpy()
            common = (word >= 0) & (word < len(shares) - 1)
            share = pa.array(shares[np.where(common, word, -1)], mask=~common)
            yield pa.record_batch([*batch.columns, share], [*batch.schema.names, "share"])

    counted = rows.filter("learned = 1").groupBy("pair", "before", "word").agg(F.count("*").alias("n"))
    pairs = cut_lineage(counted.mapInArrow(placed, "pair bigint, before bigint, word bigint, n bigint, share double"))
    shared.destroy()
    others = pairs.filter("share IS NULL").drop("share").join(rare.select("word", "share"), "word")
    return pairs.filter("share IS NOT NULL").unionByName(others)


def back_off(dealt: DataFrame, pairs: DataFrame, model: Model) -> tuple[DataFrame, DataFrame]:
    """The log10 ``backoff`` weight and ``scale`` after each word, and the ``gain`` of each rare pair over backing off.

    A pair that was seen has its discounted count. What the discounts leave of a
    history goes to the words not seen after it, by their own shares, so that
    the probabilities after each history add up to one.
    """
    context, n_words = dealt.sparkSession.sparkContext, len(model.words)

    def few(pairs: np.ndarray, n: np.ndarray, pieces: list[dict]) -> Iterator[dict[str, np.ndarray]]:
        yield {f"n{r}": np.array([(n == r).sum()]) for r in range(1, TRUSTED + 2)}

    tallied = _each_part(dealt, n_words, few, ", ".join(f"n{r} bigint" for r in range(1, TRUSTED + 2)))
    common = tallied.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in tallied.columns]).first()
    model.pair_factors = discounts(np.array(common) + np.array(pairs.agg(*_tally()).first()))
    factors, shares = model.pair_factors, context.broadcast(model.shares())

    def summed(pairs: np.ndarray, n: np.ndarray, pieces: list[dict]) -> Iterator[dict[str, np.ndarray]]:
        before, word = pairs // (n_words + 1) - 1, pairs % (n_words + 1)
        first = np.flatnonzero(np.r_[True, before[1:] != before[:-1]][: len(before)])
        sums = {"total": n, "kept": _discounts_of(n, factors), "seen": shares.value[word]}
        yield {"before": before[first]} | {c: np.add.reduceat(x, first) if len(x) else x for c, x in sums.items()}

    kept = _discounted(F.col("n"), model.pair_factors)
    rows = pairs.select("before", F.col("n").alias("total"), kept.alias("kept"), F.col("share").alias("seen"))
    rows = rows.unionByName(_each_part(dealt, n_words, summed, "before bigint, total bigint, kept double, seen double"))
    sums = rows.groupBy("before").agg(*[F.sum(c).alias(c) for c in ("total", "kept", "seen")])
    # where every pair is trusted, half a count is kept for new ones
    spare = F.when(F.col("kept") > F.col("total") * (1 - 1e-12), 0.5 / (F.col("total") + 1)).otherwise(0.0)
    left = 1 - (1 - spare) * F.col("kept") / F.col("total")
    after = cut_lineage(
        sums.select(
            "before",
            F.log10(left / F.greatest(1 - F.col("seen"), F.lit(model.unknown))).alias("backoff"),
            F.log10((1 - spare) / F.col("total")).alias("scale"),
        )
    )
    shares.destroy()
    gain = F.log10(kept) + F.col("scale") - F.col("backoff") - F.log10("share")
    return after, pairs.join(after, "before").select("pair", gain.alias("gain"))


def score_texts(
    docs: DataFrame,
    learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_words: int = 4_000_000,
    max_pairs: int = 4_000_000,
) -> DataFrame:
    """Score every whole text by a bigram model of the documents where ``learn`` is true.

    Letters A-Z are lower-cased, words are split at ASCII white space, and the
    end of a text is a token. A token's probability is its discounted count
    after the word before it if that pair was seen, else the backoff weight of
    the word before times the token's own share, or times what is left for
    unknown words. ``max_words`` bounds the words that are broadcast, and
    ``max_pairs`` is how many pairs a part has at most on average; they do not
    change the scores.

    Returns one row per row of ``docs``: the id; ``n_tokens``; ``n_known``, those
    seen in learning; ``train_tokens``; ``base_score``, the add-one unigram log10
    probability; and ``score``, the model's. Null texts are empty: one token.
    """
    text = F.col(text_col).cast("binary").alias("text")
    learned = F.coalesce(learn, F.lit(False))
    rare, model = count_words(docs.filter(learned).select(text), max_words)
    rare = rare.withColumn("share", _discounted(F.col("n"), model.factors) / max(model.tokens, 1))
    # a word takes two bytes at least with the space after it
    n_bytes = docs.select(text).agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    keyed = docs.select(
        F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("bigint").alias("id"), text, learned.alias("learned")
    )
    dealt = deal_pairs(keyed, model, 1 + n_bytes // (2 * max_pairs))
    rows = _kept_rows(dealt, texts_only=False)
    after, gains = back_off(dealt, count_rare_pairs(rows, rare, model), model)

    n_words, factors = len(model.words), model.pair_factors
    histories = np.zeros((2, n_words + 1))
    # some words at a time, as the driver holds several copies of what is sent to it
    for lo in range(START, n_words, WORDS_SENT):
        some = after.filter(F.col("before").between(lo, min(lo + WORDS_SENT, n_words) - 1))
        at, *weights = _collect(some.select("before", "backoff", "scale"))
        histories[:, at] = weights
    shared = docs.sparkSession.sparkContext.broadcast((*histories, np.log10(np.r_[model.shares(), model.unknown])))

    def scored(pairs: np.ndarray, n: np.ndarray, pieces: list[dict]) -> Iterator[dict[str, np.ndarray]]:
        backoff, scale, alone = shared.value
        kept = np.log10(_discounts_of(n, factors))
        for piece in pieces:
            text, pair, times, _ = _open(piece)
            before, word, at = pair // (n_words + 1) - 1, pair % (n_words + 1), _positions(pairs, pair)
            log = backoff[before] + alone[word]
            seen = at >= 0
            log[seen] = kept[at[seen]] + scale[before[seen]]
            found = np.flatnonzero(np.bincount(text))
            packed = _pack(found.astype(np.uint16)), _pack(np.bincount(text, log * times)[found])
            yield {"first": [piece["first"]], "texts": packed[:1], "scores": packed[1:]}

    # a text counts its rare words as unknown ones at first, so what is not found adds nothing
    weight = F.log10("share") + F.coalesce("backoff", F.lit(0.0)) - float(np.log10(model.unknown))
    words = rare.join(after.withColumnRenamed("before", "word"), "word", "left").select(
        F.col("word").alias("code"), F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), weight.alias("score")
    )
    others = gains.select(F.col("pair").alias("code"), F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.col("gain").alias("score"))
    code = F.when(F.col("word").between(0, n_words - 1), F.array("pair")).otherwise(F.array("pair", "word"))
    more = rows.select("key", F.explode(code).alias("code")).join(words.unionByName(others), "code").drop("code")
    own = _kept_rows(dealt, texts_only=True)
    own = own.withColumn("id", F.when(F.col("known_id") == 1, F.col("id"))).drop("known_id")
    common = _sum_parts(_each_part(dealt, n_words, scored, "first bigint, texts binary, scores binary"))
    found = own.unionByName(more, True).unionByName(common, True)
    least = float(np.log10(model.tokens + model.types + 1))
    return found.groupBy("key").agg(
        F.max("id").alias(id_col), F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.sum("base") - F.sum("tokens") * least).alias("base_score"), F.sum("score").alias("score"),
    ).drop("key")
