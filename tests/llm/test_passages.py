"""Removal of repeated passages against a search of all windows."""

from __future__ import annotations

import random

import pytest
import xxhash

from panelmart.llm.passages import remove_repeated_passages
from tests.llm.corpora import documents, odd_texts, words


def expected(texts: dict, window: int) -> dict:
    """Kept words of each text, by comparing whole windows."""
    first: dict[tuple, tuple] = {}
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    for i in sorted(split):
        for s in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][s : s + window]), (i, s))
    out = {}
    for i, found in split.items():
        gone = set()
        for s in range(len(found) - window + 1):
            if first[tuple(found[s : s + window])] != (i, s):
                gone.update(range(s, s + window))
        out[i] = (b" ".join(w for k, w in enumerate(found) if k not in gone).decode(), len(gone))
    return out


@pytest.mark.parametrize("window", [8, 20])
def test_equals_all_windows(spark, window):
    rng = random.Random(window)
    pool = [words(s, rng.randint(5, 60)) for s in range(12)]
    texts = {}
    for i in range(60):
        parts = [rng.choice(pool)[rng.randint(0, 4) :] if rng.random() < 0.5 else words(1000 * i + k, 15) for k in range(6)]
        texts[i] = "\n".join(" ".join(p) for p in parts)
    texts |= {i: t for i, t in odd_texts().items() if i is not None}
    df = documents(spark, texts)
    found = remove_repeated_passages(df, window=window)
    assert found.columns == [*df.columns, "n_words", "n_removed"]
    assert {r["doc_id"]: (r["text"] or "", r["n_removed"]) for r in found.collect()} == expected(texts, window)


def test_repeated_and_missing_ids(spark):
    text = " ".join(words(1, 30))
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None)]
    found = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 30), (3, 0)]
    assert [r["text"] for r in found if r["doc_id"] == 3] == [None]


def test_other_texts_under_one_id_come_last(spark):
    pool = [words(s, 30 + 5 * s) for s in range(6)]
    rng = random.Random(4)
    rows = [(i % 7, " ".join(w for p in rng.sample(pool, rng.randint(1, 4)) for w in p)) for i in range(25)]
    first, keys = {}, {}
    for i, text in sorted(set(rows), key=lambda r: (r[0], xxhash_signed(r[1]))):
        keys[i, text] = i if first.setdefault(i, text) == text else 7 + len(keys)
    whole = expected({key: text for (_, text), key in keys.items()}, 20)
    found = remove_repeated_passages(documents(spark, rows + rows[:3]))
    assert sorted((r["doc_id"], r["text"], r["n_removed"]) for r in found.collect()) == sorted(
        (i, *whole[keys[i, text]]) for i, text in rows + rows[:3]
    )


def xxhash_signed(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode(), 42)
    return value - (value >> 63 << 64)


def test_short_windows_are_refused(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, {1: "a"}), window=4)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, {1: "a"}).filter("false")).count() == 0
