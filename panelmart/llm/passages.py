"""Removal of passages that occur earlier in the corpus, word for word.

Every window of words is compared with all others through its hash. Windows
that can't repeat are ruled out first by an anchor: the smallest hash among a
window's short shingles. Equal windows have equal anchors, neighbouring windows
mostly share theirs, so few anchors are compared and only windows with a
repeated anchor are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from panelmart.llm.batches import free_name, hash_words, small_batches, texts
from panelmart.operators.star import dense_keys
from panelmart.session import cut_lineage

#: Words in the shingles that anchors are chosen from.
SHINGLE = 5
#: For each key of a batch: its 64-bit hash, the row it belongs to and its place there.
Keys = tuple[np.ndarray, np.ndarray, np.ndarray]
_FACTOR = 0x9E3779B97F4A7C15


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word hashes, by doubling runs."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    run, size, found, done = words, 1, None, 0
    while True:
        if length & size:
            factor = np.uint64(pow(_FACTOR, size, 1 << 64))
            found = run if found is None else found[: len(words) - done - size + 1] * factor + run[done:]
            done += size
        if done == length:
            return (found ^ (found >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        run = run[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + run[size:]
        size *= 2


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest shingle hash in each window of words."""
    low = rolling_hashes(words, SHINGLE)
    left = window - SHINGLE + 1
    size = 1
    while size < left:
        step = min(size, left - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    return low


def _shared_keys(rows: DataFrame, extract: Callable[[pa.RecordBatch], Keys], later: bool) -> DataFrame:
    """Find keys that occur in more than one place.

    ``rows`` has ``id`` and the columns ``extract`` reads. Returns ``id`` and
    ``places``, packed 32-bit places of its repeated keys: all of them or, if
    ``later``, only those that a smaller (id, place) also has. Within a batch, a
    key is compared at once and only its first place travels on, so a key that
    every document has is one entry for each batch.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            key, row, place = extract(batch)
            if not len(key):
                continue
            ids = batch.column("id").to_numpy()[row]
            order = np.lexsort((place, ids, key))
            key, ids, place = key[order], ids[order], place[order]
            first, again = _repeats(key)
            known = again & ~_at_first(first, ids, place) if later else again
            bucket = ((key >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((key, bucket))
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(edges)):
                part = order[edges[b] : edges[b + 1]]
                sent, told = part[first[part]], part[known[part]]
                told = (ids[told], place[told])
                rows.append([int(b), *map(_dump, (key[sent], ids[sent], place[sent], again[sent], *told))])
            columns = [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*rows))]
            yield pa.record_batch(columns, ["bucket", "keys", "ids", "places", "again", "known_ids", "known_places"])

    def answered(table: pa.Table) -> pa.Table:
        key, ids = _joined(table, "keys", np.uint64), _joined(table, "ids", np.int64)
        place = _joined(table, "places", np.uint32)
        order = np.lexsort((place, ids, key))
        key, ids, place, twice = key[order], ids[order], place[order], _joined(table, "again", bool)[order]
        first, again = _repeats(key)
        hit = again & ~_at_first(first, ids, place) if later else again & ~twice
        ids = np.r_[ids[hit], _joined(table, "known_ids", np.int64)]
        place = np.r_[place[hit], _joined(table, "known_places", np.uint32)]
        # answers travel packed by the part of the documents they are for, not as a row for each document
        part = (ids.view(np.uint64) * np.uint64(_FACTOR) >> np.uint64(33)) % np.uint64(buckets)
        order = np.lexsort((ids, part))
        ids, place, edges = ids[order], place[order], np.searchsorted(part[order], np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(edges)):
            found, n = np.unique(ids[edges[b] : edges[b + 1]], return_counts=True)
            rows.append([int(b), *map(_dump, (found, n.astype(np.uint32), place[edges[b] : edges[b + 1]]))])
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "ids", "counts", "places"])

    def gathered(table: pa.Table) -> pa.Table:
        ids = np.repeat(_joined(table, "ids", np.int64), _joined(table, "counts", np.uint32))
        place = _joined(table, "places", np.uint32)
        order = np.argsort(ids, kind="stable")
        ids, place = ids[order], place[order]
        edges = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        packed = [place[a:b].tobytes() for a, b in zip(edges, np.r_[edges[1:], len(ids)])]
        return pa.table({"id": pa.array(ids[edges], pa.int64()), "places": pa.array(packed, pa.binary())})

    blobs = "keys binary, ids binary, places binary, again binary, known_ids binary, known_places binary"
    sent = rows.mapInArrow(compared, f"bucket int, {blobs}")
    found = sent.groupBy("bucket").applyInArrow(answered, "part int, ids binary, counts binary, places binary")
    return found.groupBy("part").applyInArrow(gathered, "id bigint, places binary")


def _dump(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones; shuffles compress them better so."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The numbers that ``_dump`` packed, of all rows of a column."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(x.as_py(), np.uint8).reshape(size, -1).T for x in table.column(name)]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def _repeats(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of some sorted keys is the first of its kind, and whether its kind has others."""
    first = np.r_[True, key[1:] != key[:-1]]
    return first, ~first | ~np.r_[first[1:], True]


def _at_first(first: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each place is the very place of its key's first occurrence, which rows that repeat an id share."""
    head = np.flatnonzero(first)[np.cumsum(first) - 1]
    return (ids == ids[head]) & (place == place[head])


def _unpack(places: pa.Scalar) -> np.ndarray:
    return np.frombuffer(places.as_py() or b"", np.uint32)


def _gather(batch: pa.RecordBatch, keys_of: Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]) -> Keys:
    """The keys of each text of a batch, one after the other."""
    found = [keys_of(hash_words(text.split()), i) for i, text in enumerate(texts(batch, "text"))]
    row = np.repeat(np.arange(len(found)), [len(key) for key, _ in found])
    return np.concatenate([k for k, _ in found]), row, np.concatenate([p for _, p in found]).astype(np.uint32)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows that also start earlier: ``id`` and ``places``, packed word positions. ``docs`` has id and text."""

    def anchors(batch: pa.RecordBatch) -> Keys:
        def keys_of(words: np.ndarray, _: int) -> tuple[np.ndarray, np.ndarray]:
            key = np.unique(window_anchors(words, window))
            shingle, n = np.unique(rolling_hashes(words, SHINGLE), return_counts=True)
            # an anchor that one text holds twice counts as repeated by itself
            twice = np.flatnonzero(n[np.searchsorted(shingle, key)] > 1)
            return np.r_[key, key[twice]], np.r_[np.arange(len(key)), twice]

        return _gather(batch, keys_of)

    def windows(batch: pa.RecordBatch) -> Keys:
        shared = batch.column("places")

        def keys_of(words: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
            low = window_anchors(words, window)
            start = np.flatnonzero(np.isin(low, np.unique(low)[_unpack(shared[i])]))
            return rolling_hashes(words, window)[start], start

        return _gather(batch, keys_of)

    return _shared_keys(docs.join(_shared_keys(docs, anchors, later=False), "id"), windows, later=True)


def _with_keys(docs: DataFrame, id_col: str, text_col: str, key: str) -> DataFrame:
    """Add ``key``: the id, or for other texts under an id that is taken a number above all ids."""
    ids = docs.withColumn(key, F.col(id_col).cast("bigint"))
    prints = ids.select(key, F.xxhash64(text_col).alias("print")).filter(F.col(key).isNotNull())
    taken = prints.groupBy(key).agg(F.min("print").alias("first"), F.max("print").alias("last"))
    taken = cut_lineage(taken.filter("first != last").select(key, "first"))
    if taken.isEmpty():
        return ids
    others = prints.join(taken, key).filter("print != first").select(key, "print").distinct()
    top = prints.agg(F.max(key)).first()[0]
    numbers = dense_keys(cut_lineage(others), [key, "print"], "number")
    own, mark = free_name(ids, "own_key"), free_name(ids, "text_print")
    numbers = numbers.select(key, F.col("print").alias(mark), F.try_add(F.lit(top), "number").alias(own))
    joined = ids.withColumn(mark, F.xxhash64(text_col)).join(numbers, [key, mark], "left")
    return joined.select(*docs.columns, F.coalesce(own, key).alias(key))


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    words_col: str = "n_words",
    removed_col: str = "n_removed",
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one. Windows are judged on the input, not on what is left. Words are runs of
    characters other than ASCII white space, compared as they are.

    Returns the columns of ``docs``, with the kept words joined by single spaces
    as text, and two more: the number of words and of removed words. A null text
    stays null, with no words. Rows without an id are kept whole and compared
    with nothing. Rows that repeat an id and its text share its places: a copy
    of the same row removes nothing from it. Of different texts under one id,
    the one with the smallest 64-bit hash has the id's place, and the others
    come after all documents, by id and hash. ``window`` is ``SHINGLE`` at least.
    """
    if window < SHINGLE:
        raise ValueError(f"a window has at least {SHINGLE} words")
    row_col, key_col = free_name(docs, "passage_row"), free_name(docs, "passage_id")
    hits_col = free_name(docs, "passage_places")
    rows = _with_keys(docs, id_col, text_col, row_col)
    keyed = rows.select(F.col(row_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    hits = repeated_windows(keyed.filter("id IS NOT NULL"), window).toDF(key_col, hits_col)
    schema = StructType(list(docs.schema)).add(words_col, LongType()).add(removed_col, LongType())
    text_at, width = docs.columns.index(text_col), len(docs.columns)

    def shortened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, removed = [], [], []
            for text, places in zip(batch.column(text_at), batch.column(batch.num_columns - 1)):
                words = (text.as_py() or "").encode().split()
                starts = _unpack(places).astype(np.int64)
                totals.append(len(words))
                steps = np.bincount(starts, minlength=len(words) + window + 1)
                covered = np.cumsum(steps - np.r_[np.zeros(window, int), steps[:-window]])[: len(words)] > 0
                removed.append(int(covered.sum()))
                if removed[-1]:
                    words = [words[i] for i in np.flatnonzero(~covered)]
                kept.append(None if text.as_py() is None else b" ".join(words).decode())
            columns = batch.columns[:width]
            columns[text_at] = pa.array(kept, pa.string())
            yield pa.record_batch([*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], schema.names)

    joined = rows.join(hits, rows[row_col] == hits[key_col], "left").drop(row_col, key_col)
    return joined.mapInArrow(shortened, schema)
