"""Benchmark decontamination: a search for shared word runs and like passages, then checks word by word."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.batches import free_name, map_batches, texts
from panelmart.session import cut_lineage

#: Words in the blocks that a document is cut into, and passages by the number of
#: blocks in each and from one to the next.
BLOCK = 16
PASSAGES = ((2, 1), (4, 2))
#: Longer benchmark items are placed in the latent space piece by piece, each of at most as many words as a passage.
PIECE = BLOCK * PASSAGES[-1][0]
#: Blocks of a document that are placed in the latent space at once.
SLICE = 1024
#: Pieces of benchmark items searched for in one pass over the documents. There are topics for at
#: least half of them, since a space of far fewer topics holds too little of items that have little in common.
PIECES_PER_PASS = 512
#: Items that share this many words in a row with a document are compared with it whatever their topics.
RUN = 5
#: A run that more items have than this leads only to those that have no rarer one.
COMMON_RUN = 16
#: Rows of a term matrix that travel together while partial sums are added up.
TERM_BLOCK = 2048
#: Maps ASCII capitals to small letters and all ASCII characters but letters and digits to spaces.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def passage_words(text: bytes) -> list[bytes]:
    """Lower-cased words without punctuation."""
    return text.translate(_PLAIN).split()


@dataclass
class LatentSpace:
    """Benchmark items in a space of latent topics, with what is needed to place other passages there."""

    vocabulary: dict[bytes, int]
    #: Inverse document frequency of each term; the last one is for words that no item uses.
    weights: np.ndarray
    #: Terms by topics, scaled by the weights; the last row is zero.
    terms: np.ndarray
    #: Pieces of items by topics, of length one each, and the item of each piece.
    pieces: np.ndarray
    owners: np.ndarray
    ids: list[int]
    words: list[list[bytes]]
    answers: list[list[bytes]]
    #: By length: the hashes of the items' word runs in order, their items, where they start in them, and
    #: which first bits of a hash occur at all.
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def cut_item(words: list[bytes]) -> list[list[bytes]]:
    """An item in pieces of about equal length, none longer than a passage."""
    n = math.ceil(len(words) / PIECE)
    edges = [len(words) * k // n for k in range(n + 1)]
    return [words[lo:hi] for lo, hi in zip(edges, edges[1:])]


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring words, given by their positions in the vocabulary."""
    found = np.zeros(max(0, len(ids) - length + 1), np.uint64)
    for k in range(length):
        found = (found ^ ids[k : k + len(found)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found


def item_runs(items: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The word runs that lead to each item; one shorter than ``RUN`` words is a run as a whole."""
    by_length: dict[int, list[int]] = {}
    for i, ids in enumerate(items):
        by_length.setdefault(min(RUN, len(ids)), []).append(i)
    runs = {}
    for length, members in by_length.items():
        hashes = [run_hashes(items[i], length) for i in members]
        owner = np.repeat(members, [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        hashes = np.concatenate(hashes)
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        shared, least = counts[which], np.full(len(items), len(hashes))
        np.minimum.at(least, owner, shared)
        kept = np.flatnonzero((shared <= COMMON_RUN) | (shared == least[owner]))
        kept = kept[np.argsort(hashes[kept], kind="stable")]
        marks = np.zeros(1 << 18, bool)
        marks[hashes[kept] >> np.uint64(46)] = True
        runs[length] = hashes[kept], owner[kept], place[kept], marks
    return runs


def term_weights(docs: DataFrame, text_col: str, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Inverse document frequency over all documents of each term, and of an average one at the end."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        get, counts = shared.value.get, np.zeros(len(shared.value) + 1, np.int64)
        for text in texts(batch, "text"):
            found = np.fromiter({i for i in map(get, passage_words(text)) if i is not None}, np.int64)
            counts[found] += 1
        counts[-1] = batch.num_rows
        return pa.record_batch([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["term", "n"])

    rows = map_batches(docs.select(F.col(text_col).cast("binary").alias("text")), run, "term bigint, n bigint")
    counts = np.zeros(len(vocabulary) + 1)
    for term, n in rows.groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    weights = np.log((counts[-1] + 1) / (counts + 1)) + 0.1
    weights[-1] = weights[:-1].mean() if len(vocabulary) else 1.0
    return weights


def _matrix_sum(passages: DataFrame, basis: np.ndarray, n_terms: int) -> np.ndarray:
    """A'AB for the weighted passages A and a matrix B over terms, added up on the executors."""
    shared = passages.sparkSession.sparkContext.broadcast(basis)

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms, shared.value.shape[1]))
        for batch in batches:
            for terms, values in zip(batch.column("terms").to_pylist(), batch.column("values").to_pylist()):
                np.add.at(total, terms, np.outer(values, np.array(values) @ shared.value[terms]))
        blocks = range(0, n_terms, TERM_BLOCK)
        data = [total[at : at + TERM_BLOCK].tobytes() for at in blocks]
        yield pa.record_batch([pa.array(list(blocks), pa.int64()), pa.array(data, pa.binary())], ["block", "data"])

    def added(table: pa.Table) -> pa.Table:
        data = sum(np.frombuffer(x.as_py()) for x in table.column("data"))
        return pa.table({"block": table.column("block")[:1], "data": pa.array([data.tobytes()], pa.binary())})

    schema = "block bigint, data binary"
    rows = passages.mapInArrow(partial, schema).groupBy("block").applyInArrow(added, schema).collect()
    return np.concatenate([np.frombuffer(r["data"]).reshape(-1, basis.shape[1]) for r in sorted(rows)])


def latent_terms(passages: DataFrame, n_terms: int, topics: int, seed: int = 7) -> np.ndarray:
    """Terms by topics: the leading right singular vectors of the passages, by randomised SVD.

    ``passages`` has ``terms`` (positions) and ``values``. A random basis is
    drawn through the matrix twice, and the small problem that is left is
    solved on the driver.
    """
    width = min(n_terms, topics + 10)
    basis = np.random.default_rng(seed).standard_normal((n_terms, width))
    for _ in range(2):
        basis, _ = np.linalg.qr(_matrix_sum(passages, basis, n_terms))
    strength, turn = np.linalg.eigh(basis.T @ _matrix_sum(passages, basis, n_terms))
    best = np.argsort(-strength)[:topics]
    return basis @ turn[:, best[strength[best] > 1e-9]]


def latent_space(docs: DataFrame, items: DataFrame, text_col: str, topics: int) -> LatentSpace | None:
    """Place benchmark ``items`` (id, text; about ``PIECES_PER_PASS`` pieces) in their latent space."""
    rows = sorted((r["id"], r["text"]) for r in items.collect())
    words = [passage_words(text.encode()) for _, text in rows]
    rows, words = [r for r, w in zip(rows, words) if w], [w for w in words if w]
    if not rows:
        return None
    vocabulary = {w: i for i, w in enumerate(sorted({w for item in words for w in item}))}
    weights = term_weights(docs, text_col, vocabulary)
    vectors, owners = [], []
    for i, item in enumerate(words):
        for piece in cut_item(item):
            terms, counts = np.unique([vocabulary[w] for w in piece], return_counts=True)
            vectors.append((terms, counts * weights[terms]))
            owners.append(i)
    passages = docs.sparkSession.createDataFrame(
        [(t.tolist(), (v / np.linalg.norm(v)).tolist()) for t, v in vectors], "terms array<int>, values array<double>"
    )
    basis = latent_terms(passages, len(vocabulary), max(topics, min(len(vectors), PIECES_PER_PASS) // 2))
    placed = np.array([v @ basis[t] for t, v in vectors])
    placed /= np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)
    answers = [passage_words(_last_sentence(text).encode()) for _, text in rows]
    terms = np.vstack([basis * weights[:-1, None], np.zeros(basis.shape[1])])
    runs = item_runs([np.array([vocabulary[w] for w in item]) for item in words])
    return LatentSpace(
        vocabulary, weights, terms.astype(np.float32), placed.astype(np.float32), np.array(owners),
        [i for i, _ in rows], words, answers, runs,
    )


def _last_sentence(text: str) -> str:
    """The answer of an item: its last sentence, or all of it if there is only one."""
    parts = [p for p in text.replace("\n", " ").replace("? ", ". ").split(". ") if len(p.split()) >= 3]
    return parts[-1] if parts else text


def common_words(item: list[bytes], region: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit for each word of ``item``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in region:
        if word in places:
            hit = row & places[word]
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _cosine(space: LatentSpace, ids: np.ndarray, item: int) -> float:
    """How close some words of a document are to the nearest piece of an item."""
    length = np.sqrt((space.weights[ids] ** 2).sum())
    return float((space.pieces[space.owners == item] @ space.terms[ids].sum(axis=0)).max() / length)


def search_document(
    words: list[bytes], space: LatentSpace, min_cosine: float, min_common: float, min_with_answer: float
) -> list[dict]:
    """The benchmark items that a document holds, each with its best passage."""
    n = len(words)
    if not n:
        return []
    unknown = len(space.vocabulary)
    get = space.vocabulary.get
    ids = np.fromiter(map(get, words, repeat(unknown)), np.int64, n)
    found: dict[int, dict] = {}
    tried = set()

    def compare(i: int, start: int, end: int, cosine: Callable[[], float]) -> None:
        """Look for an item word by word in a region of the document."""
        item, start, end = space.words[i], max(0, start), min(n, end)
        if (i, start, end) in tried:
            return
        tried.add((i, start, end))
        # a subsequence can't be longer than the item's words that are there at all
        if sum(map(set(words[start:end]).__contains__, item)) < min(min_common, min_with_answer) * len(item):
            return
        share = common_words(item, words[start:end]) / len(item)
        answer = space.answers[i]
        answered = common_words(answer, words[start:end]) >= 0.8 * len(answer)
        if share >= min_common or answered and share >= min_with_answer:
            hit = {
                "item_id": space.ids[i], "cosine": cosine(), "common_share": share,
                "answer_found": bool(answered), "first_word": start,
            }
            if i not in found or (share, hit["cosine"]) > (found[i]["common_share"], found[i]["cosine"]):
                found[i] = hit

    blocks, spare = -(-n // BLOCK), PASSAGES[-1][0] - 1
    for low in range(0, blocks, SLICE):
        # what each block adds to the vector and to the squared length of a passage; blocks past the end add nothing
        some = ids[low * BLOCK : (low + SLICE + spare) * BLOCK]
        starts = np.arange(0, len(some), BLOCK)
        topics = np.pad(np.add.reduceat(space.terms[some], starts, axis=0), ((0, spare), (0, 0)))
        energy = np.pad(np.add.reduceat(space.weights[some] ** 2, starts), (0, spare))
        for size, step in PASSAGES:
            first = np.arange(0, min(SLICE, blocks - low), step)
            vectors = sum(topics[first + k] for k in range(size))
            length = np.sqrt(sum(energy[first + k] for k in range(size)))
            cosines = vectors @ space.pieces.T / length[:, None]
            for p, piece in np.argwhere(cosines >= min_cosine):
                i, begin = int(space.owners[piece]), int(low + first[p]) * BLOCK
                around = len(space.words[i])
                start, end = begin - around, begin + size * BLOCK + around
                if around > PIECE:  # the pieces of a long item lead to few regions, not to one each
                    start, end = start // around * around, -(-end // around) * around
                compare(i, start, end, lambda: float(cosines[p, piece]))

    for length, (hashes, owners, places, marks) in space.runs.items():
        here = run_hashes(ids, length)
        likely = np.flatnonzero(marks[here >> np.uint64(46)])
        low, high = (np.searchsorted(hashes, here[likely], side) for side in ("left", "right"))
        for at, first, last in zip(likely[low < high], low[low < high], high[low < high]):
            for k in range(first, last):
                i = int(owners[k])
                if i in found:
                    continue
                # where the item would start, in steps of half its length
                half = len(space.words[i]) // 2 + 1
                begin = int(at - places[k]) // half * half
                own = slice(max(0, int(at - places[k])), int(at - places[k]) + min(PIECE, len(space.words[i])))
                compare(i, begin - half, begin + 4 * half, lambda: _cosine(space, ids[own], i))
    return [found[i] for i in sorted(found)]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    topics: int = 128,
    min_cosine: float = 0.35,
    min_common: float = 0.75,
    min_with_answer: float = 0.6,
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) that documents hold, word for word or reworded.

    Items that share a run of ``RUN`` words with a document are candidates, so
    no full copy is missed. For rewordings, every passage of every document is
    placed in a latent space of the items' TF-IDF vectors, with ``topics`` or
    more dimensions; items with a piece within ``min_cosine`` are candidates as
    well. A candidate is a leak if the longest common subsequence has ``min_common`` of the item's
    words, or ``min_with_answer`` of them and most of its last sentence, the
    answer. Larger benchmarks are searched in
    blocks of about ``PIECES_PER_PASS`` pieces of items.

    Returns one row per document and leaked item: the id column, ``item_id``,
    ``cosine``, ``common_share``, ``answer_found`` and ``first_word``. Null or
    empty texts and items match nothing; of repeated item ids each text is
    searched for. Rows without an id are reported with a null id.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("id"), F.col("text").alias("text")).dropna()
    items = cut_lineage(items.distinct())
    pieces = items.agg(F.sum(F.ceil(F.size(F.split("text", r"\s+")) / PIECE))).first()[0] or 0
    blocks = max(1, math.ceil(pieces / (0.9 * PIECES_PER_PASS)))
    keyed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = "id bigint, item_id bigint, cosine double, common_share double, answer_found boolean, first_word bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        space = latent_space(docs, chosen, text_col, topics)
        if space is None:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(space)

        def run(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            rows = [
                {"id": key.as_py(), **hit}
                for key, text in zip(batch.column("id"), texts(batch, "text"))
                for hit in search_document(passage_words(text), shared.value, min_cosine, min_common, min_with_answer)
            ]
            kinds = {"cosine": pa.float64(), "common_share": pa.float64(), "answer_found": pa.bool_()}
            names = [part.split()[0] for part in schema.split(", ")]
            return pa.RecordBatch.from_pylist(rows, pa.schema([(c, kinds.get(c, pa.int64())) for c in names]))

        found = found.union(map_batches(keyed, run, schema))
    return found.withColumnRenamed("id", id_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns. Rows without an id are kept."""
    leak_col = free_name(docs, "leaked_id")
    leaks = find_leaks(docs, benchmark, id_col, **options).select(F.col(id_col).alias(leak_col)).distinct()
    return docs.join(leaks, docs[id_col].cast("bigint") == leaks[leak_col], "left_anti")
