"""Text measures against Python, and cutoffs with their exact bounds."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from panelmart.llm.quality import _allowed_errors, keep_good_documents, quality_verdicts
from pyspark.sql import functions as F
from tests.llm.corpora import documents, odd_texts, words


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    texts = odd_texts() | {
        1: "ça va\nça va\n\n # 100% <b> x\x0by",
        2: " ".join(words(1, 40) + words(2, 5) + words(1, 40)),
        3: "a b c d e f g h a b c d e f g h a b",
        4: "x " * 9,
        5: "one two three four five six seven eight",
    }
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id bigint, quality int")
    rows = quality_verdicts(documents(spark, texts, lang=None), labels).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[c] for c in names) for r in rows} == {i: measured(t) for i, t in texts.items()}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert r["kept"] == (not r["base_failed"])  # no labels, no further rule


@pytest.mark.parametrize(("n", "rate", "level"), [(0, 0.05, 0.01), (50, 0.05, 0.01), (500, 0.0125, 0.003), (3000, 0.05, 0.05)])
def test_allowed_errors_are_exact(spark, n, rate, level):
    total, expected = 0.0, -1
    for k in range(n + 1):
        total += math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
        if total > level:
            break
        expected = k
    found = spark.range(1).select(_allowed_errors(F.lit(n).cast("bigint"), rate, F.lit(level)).alias("k")).first()["k"]
    assert found == expected


def test_learned_cutoffs_reject_what_labels_call_bad(spark):
    texts = {i: " ".join(words(i, 60)) for i in range(900)}
    texts |= {i: " ".join(w + "#$%" for w in words(i, 60)) for i in range(900, 1000)}
    df = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(0, 1000)], "doc_id bigint, quality int")
    verdicts = {r["doc_id"]: r for r in quality_verdicts(df, labels).collect()}
    assert all(verdicts[i]["kept"] for i in range(900))
    assert all(verdicts[i]["failed_rules"] == ["symbol_share"] for i in range(900, 1000))
    kept = keep_good_documents(df, labels)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(900))
    few = labels.filter("doc_id % 20 = 0")
    assert quality_verdicts(df, few).filter("kept").count() == 1000  # too few labels to prove anything
    assert quality_verdicts(df.filter("false"), labels).count() == 0
