"""Phrases whose words occur together more often than apart, counted with FM-indexes.

Texts are cut into shards of bounded size. Each task indexes its shards one
after the other and lists their phrases with counts; Spark adds these up. A
phrase can only be frequent if its first and last words without one are, so
longer phrases are listed only where a filter of fixed size lets both pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.batches import hash_words
from panelmart.session import cut_lineage

#: Ends a piece of text in a shard. No UTF-8 text holds this byte.
BREAK = b"\xff"
_TO_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


class Nodes:
    """Phrases of one length, each with its range in both orders of an index.

    ``words`` has a row of word numbers for each phrase. Its occurrences are
    ``count`` places in a row from ``ahead`` on in the forward order, and from
    ``back`` on in the backward order.
    """

    def __init__(self, words: np.ndarray, ahead: np.ndarray, back: np.ndarray, count: np.ndarray) -> None:
        self.words, self.ahead, self.back, self.count = words, ahead, back, count

    def select(self, which: np.ndarray) -> Nodes:
        return Nodes(self.words[which], self.ahead[which], self.back[which], self.count[which])


class PhraseIndex:
    """A bidirectional FM-index over numbered words, for phrases of up to ``depth`` words.

    Places are sorted by the ``depth`` words that start there (forward) and by
    the ``depth`` words that end there, read backwards (backward). Beside each
    place stands the word before or after those: the Burrows-Wheeler transform
    of either direction. Word 0 separates pieces and is in no phrase.
    """

    def __init__(self, words: np.ndarray, depth: int) -> None:
        self.before, self.ahead_steps = self._order(words, depth)
        self.after, self.back_steps = self._order(words[::-1], depth)
        counts = np.bincount(words)
        starts = np.cumsum(counts) - counts
        found = np.flatnonzero(counts[1:]) + 1
        self.single = Nodes(found[:, None], starts[found], starts[found], counts[found])

    @staticmethod
    def _order(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The transform of ``words``, and for each of its places the one where that word itself starts."""
        rank, size = words, len(words)
        for step in range(1, depth):
            following = np.r_[words[step:], np.zeros(min(step, size), words.dtype)]
            keys = rank.astype(np.int64) * (int(words.max(initial=0)) + 1) + following
            rank = np.unique(keys, return_inverse=True)[1]
        transform = np.roll(words, 1)[np.argsort(rank, kind="stable")]
        steps = np.empty(size, np.int64)
        steps[np.argsort(transform, kind="stable")] = np.arange(size)
        return transform, steps

    @staticmethod
    def _extend(
        transform: np.ndarray, steps: np.ndarray, near: np.ndarray, far: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Every word next to each phrase: phrase, word, its ranges in the near and far order, and count."""
        phrase = np.repeat(np.arange(len(count)), count)
        first = np.cumsum(count) - count
        places = np.arange(len(phrase)) - first[phrase] + near[phrase]
        order = np.argsort(phrase * (int(transform.max(initial=0)) + 1) + transform[places], kind="stable")
        words, places = transform[places[order]], places[order]
        new = np.flatnonzero(np.r_[True, (np.diff(phrase) != 0) | (np.diff(words) != 0)][: len(words)])
        counts, parent, word = np.diff(np.r_[new, len(words)]), phrase[new], words[new]
        # in the far order, a phrase's range is sorted by the words on this side
        found = parent, word, steps[places[new]], far[parent] + new - first[parent], counts
        return tuple(part[word > 0] for part in found)

    def extend_left(self, nodes: Nodes) -> Nodes:
        """Every phrase made by a word before one of ``nodes``."""
        parent, word, ahead, back, count = self._extend(
            self.before, self.ahead_steps, nodes.ahead, nodes.back, nodes.count
        )
        return Nodes(np.c_[word, nodes.words[parent]], ahead, back, count)

    def extend_right(self, nodes: Nodes) -> Nodes:
        """Every phrase made by a word after one of ``nodes``."""
        parent, word, back, ahead, count = self._extend(
            self.after, self.back_steps, nodes.back, nodes.ahead, nodes.count
        )
        return Nodes(np.c_[nodes.words[parent], word], ahead, back, count)


def _shards(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[list[tuple[str, bytes]]]:
    """Texts with their language, in lists of about ``size`` bytes; longer texts are cut between pieces."""
    held, room = [], size
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            lang, text, start = lang.as_py(), (text.as_py() or b"").lower().translate(_TO_BREAKS), 0
            while start < len(text):
                end = len(text)
                if end - start > room:
                    end = text.find(BREAK, start + room) + 1 or len(text)
                held.append((lang, text[start:end]))
                room -= end - start
                start = end
                if room <= 0:
                    yield held
                    held, room = [], size
    if held:
        yield held


def _mix(hashes: np.ndarray, more: np.ndarray | np.uint64) -> np.ndarray:
    """Different results for different ``hashes`` under the same ``more``, and the reverse."""
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) ^ more


def _read(shard: list[tuple[str, bytes]]) -> tuple[np.ndarray, np.ndarray, list[tuple[str, bytes] | None]]:
    """The word numbers of a shard, the 64-bit code of each number, and its language and word."""
    tokens, sizes = [], []
    for _, text in shard:
        found = text.replace(BREAK, b" " + BREAK + b" ").split()
        tokens += [BREAK, *found]
        sizes.append(len(found) + 1)
    langs = np.repeat(np.arange(len(shard)), sizes)
    seeds = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang, _ in shard], np.uint64)
    hashes = hash_words(tokens)
    breaks = hashes == hashes[0]
    codes = _mix(hashes, seeds[langs])
    codes[breaks] = 0
    found, first, numbers = np.unique(codes, return_index=True, return_inverse=True)
    return numbers, found, [(shard[langs[i]][0], tokens[i]) for i in first]


def _positions(codes: np.ndarray, bits: int) -> np.ndarray:
    """The place of each phrase, given by its words' codes, in a filter of 2**``bits`` bits."""
    mixed = reduce(lambda whole, word: _mix(whole, word) ^ (_mix(whole, word) >> np.uint64(29)), codes.T)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)


def _frequent_filter(phrases: DataFrame, length: int, bits: int) -> np.ndarray:
    """A filter, of one size however many ``phrases`` there are, that each of them passes."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.column_stack([c.to_numpy().view(np.uint64) for c in batch.columns])
            at = np.unique(_positions(codes, bits)).astype(np.int64)
            yield pa.record_batch([pa.array(at >> 6), pa.array(1 << (at & 63))], ["place", "bit"])

    found = phrases.select(*_words(length)).mapInArrow(places, "place long, bit long")
    found = found.groupBy("place").agg(F.bit_or("bit").alias("bit"))

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([c.to_numpy().tobytes()]) for c in batch.columns], batch.schema.names)

    table = np.zeros(1 << (bits - 6), np.int64)
    for place, bit in found.mapInArrow(packed, "place binary, bit binary").toLocalIterator():
        table[np.frombuffer(place, np.int64)] = np.frombuffer(bit, np.int64)
    return table


def _words(length: int, start: int = 0) -> list[str]:
    return [f"w{i}" for i in range(start, start + length)]


def count_short(texts: DataFrame, min_count: int, shard_bytes: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Total words by language, frequent words with their text, and frequent pairs of words."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_bytes):
            numbers, codes, names = _read(shard)
            index = PhraseIndex(numbers, 2)
            codes = codes.view(np.int64)
            single, pairs = index.single, index.extend_left(index.single)
            langs = [names[i][0] for i in single.words[:, 0]]
            values = [names[i][1] for i in single.words[:, 0]]
            none = pa.nulls(len(langs), pa.int64())
            columns = [pa.array(langs), pa.array(values, pa.binary()), pa.array(codes[single.words[:, 0]]), none]
            yield pa.record_batch([*columns, pa.array(single.count)], ["lang", "word", "w0", "w1", "n"])
            total, inverse = np.unique(langs, return_inverse=True)
            sums = np.bincount(inverse, single.count, len(total)).astype(np.int64)
            none = pa.nulls(len(total), pa.int64())
            columns = [pa.array(total.tolist(), pa.string()), pa.nulls(len(total), pa.binary()), none, none]
            yield pa.record_batch([*columns, pa.array(sums)], ["lang", "word", "w0", "w1", "n"])
            size = len(pairs.count)
            columns = [pa.nulls(size, pa.string()), pa.nulls(size, pa.binary())]
            columns += [*map(pa.array, codes[pairs.words].T), pa.array(pairs.count)]
            yield pa.record_batch(columns, ["lang", "word", "w0", "w1", "n"])

    rows = texts.mapInArrow(listed, "lang string, word binary, w0 long, w1 long, n long")
    rows = rows.groupBy("lang", "word", "w0", "w1").agg(F.sum("n").alias("n"))
    found = cut_lineage(rows.filter(F.col("w0").isNull() | (F.col("n") >= min_count)))
    totals = found.filter("w0 IS NULL").select("lang", "n")
    words = found.filter("word IS NOT NULL").select("lang", F.col("word").cast("string").alias("word"), "w0", "n")
    return totals, words, found.filter("w1 IS NOT NULL").select("w0", "w1", "n")


def count_longer(
    texts: DataFrame, shorter: DataFrame, length: int, min_count: int, shard_bytes: int, filter_bits: int
) -> DataFrame:
    """Frequent phrases of ``length`` words, given all that have a word less."""
    shared = texts.sparkSession.sparkContext.broadcast(_frequent_filter(shorter, length - 1, filter_bits))

    def passes(codes: np.ndarray) -> np.ndarray:
        at = _positions(codes, filter_bits).astype(np.int64)
        return (shared.value[at >> 6] >> (at & 63) & 1).astype(bool)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_bytes):
            numbers, codes, _ = _read(shard)
            index = PhraseIndex(numbers, length)
            nodes = index.single
            for _ in range(length - 2):
                nodes = index.extend_left(nodes)
            # the word after a frequent phrase ends another one, which has to be frequent too
            nodes = index.extend_right(nodes.select(passes(codes[nodes.words])))
            nodes = nodes.select(passes(codes[nodes.words[:, 1:]]))
            columns = [*map(pa.array, codes.view(np.int64)[nodes.words].T), pa.array(nodes.count)]
            yield pa.record_batch(columns, [*_words(length), "n"])

    rows = texts.mapInArrow(listed, ", ".join(f"{w} long" for w in _words(length)) + ", n long")
    return cut_lineage(rows.groupBy(*_words(length)).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _scored(counts: dict[int, DataFrame], length: int) -> DataFrame:
    """Phrases of one length with the counts and the score of the cut that scores lowest."""
    rows = counts[length].withColumnRenamed("n", "a")
    for cut in range(1, length):
        first = counts[cut].select(*_words(cut), F.col("n").alias(f"l{cut}"))
        rest = counts[length - cut]
        rest = rest.select(*[F.col(f"w{i}").alias(f"w{i + cut}") for i in range(length - cut)], F.col("n").alias(f"r{cut}"))
        rows = rows.join(first, _words(cut)).join(rest, _words(length - cut, cut))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    cuts = []
    for cut in range(1, length):
        rows = rows.withColumn("over", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"))
        rows = rows.withColumn("under", exact(f"l{cut}") * exact(f"r{cut}"))
        rows = rows.withColumn(f"score{cut}", F.expr("over div under"))
        cuts.append(F.struct(F.col(f"score{cut}").alias("score"), F.lit(cut), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
    lowest = F.array_min(F.array(*cuts))
    return rows.select(*_words(length), "a", lowest.alias("cut")).select(*_words(length), "a", "cut.l", "cut.r", "cut.score")


def _outside_longer(phrases: DataFrame, length: int, longer: DataFrame, inside_percent: int) -> DataFrame:
    """Phrases without those that mostly occur inside one longer phrase."""
    ends = longer.select(*[F.col(f"w{i + 1}").alias(f"w{i}") for i in range(length)], "n")
    around = longer.select(*_words(length), "n").unionByName(ends)
    around = around.groupBy(*_words(length)).agg(F.max("n").alias("around"))
    mostly = F.coalesce(F.col("around") * 100 >= F.col("a") * inside_percent, F.lit(False))
    return phrases.join(around, _words(length), "left").filter(~mostly).drop("around")


def mine_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    inside_percent: int = 50,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
    shard_bytes: int = 2 << 20,
    filter_bits: int = 27,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Letters A-Z are lower-cased; texts are cut into pieces at ``.,;:!?`` and line
    ends, and pieces into words at spaces and tabs. A phrase has 2 to
    ``max_words`` words and occurs ``min_count`` times or more within pieces.
    With a its count, and l and r those of its parts before and after a cut, a
    cut scores floor(1000000 a a / (l r)); the lowest one counts, the first of
    equals. Phrases are left out if one longer phrase around them has at least
    ``inside_percent`` of their occurrences.

    Null texts are empty; a null language is ``und``. ``shard_bytes`` bounds what
    a task indexes at once, unless one piece of text is longer. ``filter_bits``
    sets the size of a filter that saves work and never changes the result.
    Words are told apart by 64-bit hashes.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score,
    ranked by score, then a, both descending, then phrase.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    totals, words, pairs = count_short(texts, min_count, shard_bytes)
    counts = {1: words.select("w0", "n"), 2: pairs}
    for length in range(3, max_words + 1):
        counts[length] = count_longer(texts, counts[length - 1], length, min_count, shard_bytes, filter_bits)

    found = []
    for length in range(2, max_words + 1):
        phrases = _scored(counts, length)
        if length < max_words:
            phrases = _outside_longer(phrases, length, counts[length + 1], inside_percent)
        for i in range(length):
            named = words.select(F.col("w0").alias(f"w{i}"), F.col("word").alias(f"word{i}"), *["lang"][i:])
            phrases = phrases.join(named, f"w{i}")
        phrase = F.concat_ws(" ", *[f"word{i}" for i in range(length)])
        found.append(phrases.select("lang", phrase.alias("phrase"), "a", "l", "r", "score"))
    rows = reduce(DataFrame.unionByName, found)
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # the best of each bucket first, so that no task gets all phrases of a language
    bucket = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    rows = rows.withColumn("rank", F.row_number().over(bucket)).filter(F.col("rank") <= top)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    ranked = rows.filter(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("bigint"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
