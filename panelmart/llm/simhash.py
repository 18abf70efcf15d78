"""Near-duplicate detection by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.batches import free_name, map_batches, texts, whole_groups
from panelmart.llm.components import connected_components
from panelmart.session import cut_lineage

#: Node pairs expanded at once; bounds a task's memory, not the result.
FRONTIER = 1_000_000


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z are lower-cased and words are split at ASCII white space. A bit
    is 1 if it is set in over half of the shingles' XXH64 hashes. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) > shingle else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, parts, repeat(42))), np.uint8).reshape(-1, 8)
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 16384):
        count += np.unpackbits(hashes[at : at + 16384], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * count > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed bigint) of every document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([simhash(t, shingle) for t in texts(batch, "text")], np.uint64)
        return pa.record_batch([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    keyed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_batches(keyed, run, "id bigint, fingerprint bigint")


def block_keys(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Keys of which two fingerprints within ``max_bits`` share at least one.

    Cut into ``max_bits + 1`` blocks, two such fingerprints agree in a whole
    block; the remaining bits are cut the same way once more, so that a key
    fixes more bits and its group stays small. One row of keys per fingerprint.
    """
    bits = np.arange(64)
    masks = []
    for first in np.array_split(bits, max_bits + 1):
        for second in np.array_split(np.setdiff1d(bits, first), max_bits + 1):
            masks.append(sum(1 << int(b) for b in (*first, *second)))
    with np.errstate(over="ignore"):
        keys = [(prints & np.uint64(m)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i) for i, m in enumerate(masks)]
    return np.stack([k ^ (k >> np.uint64(29)) for k in keys], axis=1)


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``a`` with ``b``: the smallest position that each can reach."""
    while True:
        la, lb = label[a], label[b]
        if np.array_equal(la, lb):
            return label
        low = np.minimum(la, lb)
        np.minimum.at(label, la, low)
        np.minimum.at(label, lb, low)
        while not np.array_equal(label, up := label[label]):
            label = up


def trie_components(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, a position that stands for its component within its group.

    ``prints`` are distinct within a group and sorted by (group, print), so
    every node of a group's binary trie is a range of positions. Pairs of nodes
    descend together bit by bit, adding up differing bits; a pair is dropped
    once it exceeds the budget, or once everything below it is linked already.
    The budget rises from one bit to ``max_bits``, so dense groups are linked
    by few close pairs instead of all their pairs.
    """
    n = len(prints)
    label = np.arange(n)
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else np.zeros(0, int)
    ends = np.r_[edges[1:], n]
    root = np.stack([edges, ends, edges, ends, np.zeros(len(edges), int)])[:, ends - edges > 1]
    for budget in range(1, max_bits + 1):
        stack = [(63, root)]
        while stack:
            bit, pairs = stack.pop()
            steps = np.r_[0, np.cumsum(label[1:] != label[:-1])] if n else label
            while pairs.shape[1] and bit >= 0:
                if pairs.shape[1] > FRONTIER:
                    stack.append((bit, pairs[:, FRONTIER // 2 :]))
                    pairs = pairs[:, : FRONTIER // 2]
                pairs = _descend(pairs, prints, bit, budget, label, steps)
                bit -= 1
            if pairs.shape[1]:
                label = _merged(label, pairs[0], pairs[2])
    return label


def _descend(
    pairs: np.ndarray, prints: np.ndarray, bit: int, budget: int, label: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """The pairs of child nodes below ``pairs`` that may still hold a new link."""
    zeros = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1) == 0)]
    lo, hi, lo2, hi2, errors = pairs
    mid, mid2 = lo + zeros[hi] - zeros[lo], lo2 + zeros[hi2] - zeros[lo2]
    twin = lo == lo2
    out = np.concatenate(
        [
            np.stack([lo, mid, lo2, mid2, errors]),
            np.stack([mid, hi, mid2, hi2, errors]),
            np.stack([lo, mid, mid2, hi2, errors + 1]),
            np.stack([mid, hi, lo2, mid2, errors + 1])[:, ~twin],
        ],
        axis=1,
    )
    out = out[:, (out[0] < out[1]) & (out[2] < out[3]) & (out[4] <= budget)]
    lo, hi, lo2, hi2, _ = out
    same = (steps[lo] == steps[hi - 1]) & (steps[lo2] == steps[hi2 - 1]) & (label[lo] == label[lo2])
    return out[:, ~same]


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``max_bits`` or fewer differing bits.

    Returns one row per document: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over links, the
    document itself included. Null and empty texts have fingerprint zero and
    are linked like any other. A row without an id has a null component and
    links nothing. Repeated ids are one document: they share a component.

    Equal fingerprints are reduced to one row before the join, so groups of
    copies of any size cost one row. Only links between a group's members and
    its representative leave a task, never all pairs.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    heads = prints.filter("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("head"))
    heads = cut_lineage(heads)

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column("fingerprint").to_numpy().view(np.uint64)
        keys = block_keys(values, max_bits)
        times = keys.shape[1]
        return pa.record_batch(
            [
                pa.array(keys.reshape(-1).view(np.int64)),
                pa.array(np.repeat(values.view(np.int64), times)),
                pa.array(np.repeat(batch.column("head").to_numpy(), times)),
            ],
            ["key", "fingerprint", "head"],
        )

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, value, head = (table.column(c).to_numpy() for c in ("key", "fingerprint", "head"))
            order = np.lexsort((value.view(np.uint64), key))
            key, value, head = key[order], value[order].view(np.uint64), head[order]
            label = trie_components(key, value, max_bits)
            linked = label != np.arange(len(label))
            yield pa.record_batch([pa.array(head[linked]), pa.array(head[label[linked]])], ["a", "b"])

    keyed = map_batches(heads, spread, "key bigint, fingerprint bigint, head bigint")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(joined, "a bigint, b bigint")
    # a fingerprint shared by two ids links them, even where one id has several fingerprints
    own = prints.join(heads, "fingerprint").filter("id != head")
    links = links.union(own.select(F.col("id").alias("a"), F.col("head").alias("b")))
    found = connected_components(links)
    return prints.join(found, prints["id"] == found["node"], "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Rows without an id are kept, and so are all rows that repeat a kept id.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    gone_col = free_name(docs, "copied_id")
    gone = found.filter(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias(gone_col)).distinct()
    return docs.join(gone, docs[id_col].cast("bigint") == gone[gone_col], "left_anti")
