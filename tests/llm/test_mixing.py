"""Budgets that flow down a tree of sources, and the documents taken for them."""

from __future__ import annotations

from corpus_pipeline import mixing_stage
from panelmart.llm.mixing import leaf_budgets, mix_sources
from pyspark.sql import functions as F
from tests.llm.corpora import documents, odd_texts, words


def budgets(spark, leaves: dict, total: float, epochs: float = 1, weights: dict | None = None) -> dict:
    rows = spark.createDataFrame([(list(p), n) for p, n in leaves.items()], "path array<string>, tokens bigint")
    found = leaf_budgets(rows, len(next(iter(leaves))), F.lit(total), epochs, weights or {})
    return {tuple(r["path"]): r["budget"] for r in found.collect()}


def test_siblings_make_up_for_a_shortage_first(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 500, ("b", "x"): 500}
    assert budgets(spark, leaves, 200) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}


def test_ancestors_make_up_for_what_siblings_lack(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 500}
    assert budgets(spark, leaves, 200) == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 170}


def test_weights_and_epochs(spark):
    leaves = {("a",): 100, ("b",): 100, ("c",): 100}
    assert budgets(spark, leaves, 200, weights={("a",): 3, ("c",): 0}, epochs=2) == {("a",): 150, ("b",): 50, ("c",): 0}
    assert budgets(spark, leaves, 9999) == {("a",): 100, ("b",): 100, ("c",): 100}


def test_tokens_taken_equal_the_budget(spark):
    texts = {i: " ".join(words(i, 10 + i % 7)) for i in range(200)}
    few = documents(spark, {i: t for i, t in texts.items() if i < 20}, "de")
    df = few.union(documents(spark, {i: t for i, t in texts.items() if i >= 20}, "en"))
    total = sum(len(t.split()) for t in texts.values())
    low = sum(len(texts[i].split()) for i in range(20))
    used = mix_sources(df, ["lang"], max_epochs=3).collect()
    taken = {"de": 0, "en": 0}
    for r in used:
        assert 0 <= r["last_tokens"] <= r["n_tokens"] == len(texts[r["doc_id"]].split())
        taken[r["path"][0]] += r["epochs"] * r["n_tokens"] + r["last_tokens"]
    assert taken == {"de": 3 * low, "en": total - 3 * low}
    again = mix_sources(df.repartition(7), ["lang"], max_epochs=3).collect()
    assert sorted(again) == sorted(used)


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    texts = [" ".join(words(i, 5 + i % 40)) for i in range(400)]
    used = mix_sources(documents(spark, [(None, t) for t in texts]), ["lang"], budget_share=0.5).collect()
    mean = sum(r["n_tokens"] for r in used) / len(used)
    # with one draw for all, the shortest would be taken first
    assert 20 < mean < 30 and 150 < len(used) < 250


def test_mixing_stage_returns_each_used_row_once(spark):
    rows = [(None, "no id"), (None, "none here either"), (7, "same id"), (7, "same id"), (7, "with another text"), (8, "own id")]
    df = documents(spark, rows)
    used = mixing_stage(spark, df, "")
    assert used.columns == [*df.columns, "n_tokens", "epochs", "last_tokens"]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in used.collect()) == sorted((i or 0, t) for i, t in rows)


def test_odd_rows(spark):
    df = documents(spark, odd_texts(), lang=None)
    assert sorted(r["doc_id"] or 0 for r in mix_sources(df, ["lang", "source"]).collect()) == [0, 904, 905]
    assert mix_sources(df.filter("false"), ["lang"]).count() == 0
