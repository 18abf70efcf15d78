"""What the secret and personal-data scans share: spans, token features and training rows."""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_right
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.batches import map_batches
from panelmart.llm.crf import Run
from panelmart.operators.analytics import top_per_key

#: (start, end, kind) in code points, end exclusive.
Span = tuple[int, int, str]
_LAST_WORD = re.compile(r"([^\W\d_]+)[\W\d_]*\Z")
_FIRST_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT = 32


def listed(spans: list[Span], kinds: list[str]) -> str:
    """``kind:start:end`` of each span, by start and then by the order of ``kinds``, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def overlap_test(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether a range (start, end) overlaps any of ``spans``, by binary search."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end, _ in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def overlaps(start: int, end: int) -> bool:
        at = bisect_right(ends, start)
        return at < len(ends) and starts[at] < end

    return overlaps


def shape(token: str) -> str:
    """Letters as ``A`` or ``a``, digits as ``0``, other characters as they are; repeats once, at most 12 kept."""
    classes = ("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in token)
    out: list[str] = []
    for c in classes:
        if not out or out[-1] != c:
            out.append(c)
    return "".join(out[:12])


def context_features(text: str, start: int, end: int) -> list[str]:
    """The words and characters next to a token."""
    before, after = text[max(0, start - _CONTEXT) : start], text[end : end + _CONTEXT]
    last, first = _LAST_WORD.search(before), _FIRST_WORD.search(after)
    return [
        f"before={before.rstrip()[-1:]}",
        f"after={after.lstrip()[:1] if not after[:1].isalpha() else ''}",
        f"last={last[1].lower() if last else ''}",
        f"next={first[0].lower() if first else ''}",
    ]


def few_tokens(runs: list[Run], most: int) -> list[Run]:
    """Up to ``most`` tokens of a document, in order; runs with an entity go before others."""
    kept: dict[int, Run] = {}
    for i in sorted(range(len(runs)), key=lambda i: not any(runs[i].labels)):
        if most > 0:
            kept[i] = Run(runs[i].features[:most], runs[i].labels[:most])
            most -= len(runs[i].labels)
    return [kept[i] for i in sorted(kept)]


def training_runs(
    docs: DataFrame,
    extract: Callable[[str], list[Run]],
    id_col: str,
    text_col: str,
    sample_docs: int,
    doc_tokens: int = 500,
) -> list[list[Run]]:
    """Runs with known labels of a bounded sample of documents, a list for each document.

    All documents are searched. Of those with an entity and of those with only
    other tokens, at most ``sample_docs`` each are chosen, in the order of a hash
    of their ids, and the features of up to ``doc_tokens`` tokens of each reach
    the driver. Rows without an id teach nothing; of rows that share one, one does.
    """

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = [extract(text) for text in batch.column("text").to_pylist()]
        rows = [(key, any(any(r.labels) for r in found)) for key, found in zip(batch.column("id").to_pylist(), runs) if found]
        keys, labels = zip(*rows) if rows else ((), ())
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(labels, pa.bool_())], ["id", "found"])

    def teach(batch: pa.RecordBatch) -> pa.RecordBatch:
        taught = [few_tokens(extract(text), doc_tokens) for text in batch.column("text").to_pylist()]
        rows = [json.dumps([[r.features, r.labels] for r in runs]) for runs in taught]
        return pa.record_batch([batch.column("found"), batch.column("nth"), pa.array(rows, pa.string())], ["found", "nth", "runs"])

    keyed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).dropna()
    searched = map_batches(keyed, search, "id bigint, found boolean").groupBy("id").agg(F.max("found").alias("found"))
    chosen = top_per_key(searched, ("found",), [F.xxhash64("id"), F.col("id")], sample_docs, "nth", bucket_by="id")
    # bounded: twice sample_docs ids
    rows = map_batches(keyed.join(F.broadcast(chosen), "id"), teach, "found boolean, nth int, runs string")
    taken = rows.groupBy("found", "nth").agg(F.min("runs").alias("runs")).collect()
    taken.sort(key=lambda r: (r["found"], r["nth"]))
    return [[Run(features, labels) for features, labels in json.loads(r["runs"])] for r in taken]
