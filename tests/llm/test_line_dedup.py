"""Removal of repeated line windows."""

from __future__ import annotations

import random

import pytest

from panelmart.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import documents, odd_texts


def removed(df) -> dict:
    return {r["doc_id"]: (r["text"], r["gone"]) for r in remove_repeated_lines(df, removed_col="gone").collect()}


def test_later_windows_go_and_overlaps_merge(spark):
    found = removed(documents(spark, {1: "a\nb\nc\nd", 2: "x\na\nb\n\nc\nd\ny", 3: "a\nb\nz"}))
    assert found == {1: ("a\nb\nc\nd", 0), 2: ("x\n\ny", 4), 3: ("a\nb\nz", 0)}


def test_repeats_within_one_document(spark):
    assert removed(documents(spark, {1: "a\nb\nc\na\nb\nc"})) == {1: ("a\nb\nc", 3)}


def test_odd_rows_are_unchanged(spark):
    texts = odd_texts()
    assert removed(documents(spark, texts)) == {i: (t, 0) for i, t in texts.items()}


def test_copies_of_one_row_keep_their_lines(spark):
    df = documents(spark, [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc")])
    rows = sorted((r["doc_id"], r["text"]) for r in remove_repeated_lines(df).collect())
    assert rows == [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "")]


def test_empty_table_keeps_its_columns(spark):
    df = documents(spark, {1: "a"}).filter("false")
    assert remove_repeated_lines(df).columns == df.columns
    assert remove_repeated_lines(df).count() == 0


@pytest.mark.parametrize("size", [2, 3])
def test_equals_a_search_of_all_windows(spark, size):
    rng = random.Random(size)
    lines = ["alpha", "beta", "gamma", "", "  ", "delta ", "delta", "é"]
    texts = {i: "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14))) for i in range(70)}
    texts |= {i: t for i, t in odd_texts().items() if i is not None}
    seen, expected = set(), {}
    for i in sorted(texts):
        found = (texts[i] or "").split("\n")
        filled = [k for k, line in enumerate(found) if line.strip()]
        gone = set()
        for at in range(len(filled) - size + 1):
            span = filled[at : at + size]
            window = tuple(found[k] for k in span)
            if window in seen:
                gone.update(span)
            seen.add(window)
        kept = "\n".join(line for k, line in enumerate(found) if k not in gone)
        expected[i] = (None if texts[i] is None else kept, len(gone))
    rows = remove_repeated_lines(documents(spark, texts), lines_per_window=size, removed_col="gone").collect()
    assert {r["doc_id"]: (r["text"], r["gone"]) for r in rows} == expected
    assert sum(n for _, n in expected.values()) > 50
