"""Removal of passages that repeat earlier lines, by overlapping windows of lines."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from panelmart.llm.batches import free_name, map_batches
from panelmart.session import cut_lineage


def _windows(text: str | None, lines_per_window: int) -> tuple[list[str], list[list[int]], list[bytes]]:
    """Lines, the line numbers of each window, and a 128-bit hash of each window's lines."""
    lines = (text or "").split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip()]
    spans = [filled[i : i + lines_per_window] for i in range(len(filled) - lines_per_window + 1)]
    hashes = [xxhash.xxh3_128_digest("\n".join([lines[i] for i in span]).encode()) for span in spans]
    return lines, spans, hashes


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lines_per_window: int = 3,
    removed_col: str | None = None,
) -> DataFrame:
    """Remove lines covered by a window of lines that also occurs earlier.

    A window is ``lines_per_window`` consecutive non-blank lines. Of all equal
    windows in the table, the one with the smallest (id, line) stays and every
    later one is removed; a line goes if any removed window covers it. Windows
    are judged on the input, not on what is left.

    Returns the columns of ``docs`` with the shortened text, plus the number of
    removed lines as ``removed_col`` if that is named. A null text stays null;
    a text with fewer lines than a window, or a row without an id, is returned
    unchanged. Rows that repeat an id are judged by their own lines; exact
    copies of one row share its positions, so both keep what one would.
    """
    n = lines_per_window

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints, ids, starts = [], [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            _, spans, hashes = _windows(text, n)
            prints += hashes
            ids += [key] * len(hashes)
            starts += [span[0] for span in spans]
        return pa.record_batch(
            [pa.array(prints, pa.binary()), pa.array(ids, pa.int64()), pa.array(starts, pa.int32())],
            ["print", "id", "line"],
        )

    keyed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    windows = map_batches(keyed.filter("id IS NOT NULL"), hashed, "print binary, id bigint, line int")
    # pre-aggregated before its shuffle, so a line shared by every document is one row per task
    firsts = windows.groupBy("print").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n"))
    firsts = cut_lineage(firsts.filter("n > 1").select("print", "first"))
    later = windows.join(firsts, "print").filter("struct(id, line) != first")
    hits_col, key_col = free_name(docs, "repeated_windows"), free_name(docs, "repeated_id")
    hits = later.groupBy(F.col("id").alias(key_col)).agg(F.collect_list(F.struct("line", "print")).alias(hits_col))

    schema = StructType(list(docs.schema))
    if removed_col:
        schema = schema.add(removed_col, LongType())
    text_at, width = docs.columns.index(text_col), len(docs.columns)

    def shortened(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, counts = [], []
        for text, hit in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            gone: set[int] = set()
            if hit:
                lines, spans, hashes = _windows(text, n)
                found = {(h["line"], h["print"]) for h in hit}
                for span, value in zip(spans, hashes):
                    if (span[0], value) in found:
                        gone.update(span)
                text = "\n".join([line for i, line in enumerate(lines) if i not in gone])
            kept.append(text)
            counts.append(len(gone))
        columns = batch.columns[:width]
        columns[text_at] = pa.array(kept, pa.string())
        return pa.record_batch(columns + [pa.array(counts, pa.int64())] * bool(removed_col), schema.names)

    joined = docs.join(hits, docs[id_col].cast("bigint") == hits[key_col], "left").drop(key_col)
    return map_batches(joined, shortened, schema)
