"""Benchmark decontamination: copies, rewordings and clean texts."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from panelmart.llm import leaks
from panelmart.llm.leaks import common_words, drop_leaks, find_leaks
from tests.llm.corpora import documents, odd_texts, words


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=9), st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=9))
def test_common_words_equal_the_textbook_table(item, region):
    best = [[0] * (len(region) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item):
        for j, b in enumerate(region):
            best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
    assert common_words(item, region) == best[-1][-1]


def test_leaks_are_found_and_clean_texts_left(spark):
    items = {i: words(i, 18 + i) for i in range(30)}
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(99, None), (98, "")], "item_id int, text string")
    texts, truth = {}, set()
    for i in range(90):
        body = words(1000 + i, 150)
        if i < 60:
            item = list(items[i % 30])
            if i >= 30:  # reworded: every sixth word replaced
                item[::6] = [f"new{k}" for k in range(len(item[::6]))]
            at = random.Random(i).randrange(150)
            body[at:at] = item
            truth.add((i, i % 30))
        texts[i] = " ".join(body)
    df = documents(spark, texts | odd_texts())
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(df, bench).collect()}
    assert found == truth
    kept = drop_leaks(df, bench)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(60, 90), *odd_texts()}


def test_copies_of_many_dissimilar_items_are_found(spark):
    items = {i: words(i, 30, 10**6) for i in range(2000)}
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string")
    texts = {}
    for i in range(400):
        item = list(items[i * 5])
        if i % 2:  # reworded: every fifth word replaced, so that no run of five words is left
            item[::5] = [f"new{k}" for k in range(6)]
        texts[i] = " ".join([*words(9000 + i, 50), *item, *words(-i - 1, 50)])
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(documents(spark, texts), bench).collect()}
    copies = {(i, i * 5) for i in texts if i % 2 == 0}
    reworded = {(i, i * 5) for i in texts if i % 2}
    assert copies <= found <= copies | reworded
    assert len(found & reworded) >= 0.9 * len(reworded)


def test_long_items_are_found(spark):
    items = {i: words(i, 1500, 10**6) for i in range(6)}
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string")
    texts = {}
    for i, item in items.items():
        if i % 2:  # reworded: every fifth word replaced, so that no run of five words is left
            item = [f"new{k}" if k % 5 == 0 else w for k, w in enumerate(item)]
        texts[i] = " ".join([*words(100 + i, 300), *item, *words(200 + i, 300)])
    found = find_leaks(documents(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in items}


def test_slices_of_a_long_text_hide_nothing(spark, monkeypatch):
    items = {i: words(i, 30, 10**6) for i in range(8)}
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "id int, text string")
    body, edge = words(77, 60_000), leaks.SLICE * leaks.BLOCK
    for i, at in enumerate([0, 5000, edge - 15, edge + 40, 2 * edge - 30, 2 * edge + 8, 3 * edge, 59_970]):
        # reworded: every fifth word replaced, so that no run of five words is left
        body[at : at + 30] = [f"new{k}" if k % 5 == 0 else w for k, w in enumerate(items[i])]
    space = leaks.latent_space(documents(spark, {i: " ".join(words(i, 50)) for i in range(60)}), bench, "text", 128)
    text = " ".join(body).encode()
    found = leaks.search_document(leaks.passage_words(text), space, 0.35, 0.75, 0.6)
    assert [r["item_id"] for r in found] == list(items)
    monkeypatch.setattr(leaks, "SLICE", 10**6)
    whole = leaks.search_document(leaks.passage_words(text), space, 0.35, 0.75, 0.6)
    assert [(r["item_id"], r["common_share"]) for r in whole] == [(r["item_id"], r["common_share"]) for r in found]


def test_empty_tables(spark):
    bench = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    df = documents(spark, {1: "a b c"})
    assert find_leaks(df, bench.filter("false")).count() == 0
    assert find_leaks(df.filter("false"), bench).count() == 0
