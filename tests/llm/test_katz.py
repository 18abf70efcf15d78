"""Katz scores: counts against Python, probabilities that add up to one, and held-out gain."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from panelmart.llm import katz
from panelmart.llm.katz import _pack, _unpack, discounts, score_texts
from pyspark.sql import functions as F
from tests.llm.corpora import documents, odd_texts


def chain(seed: int, n: int = 60) -> str:
    """Text in which each word mostly depends on the one before."""
    rng, out = random.Random(seed), [0]
    while len(out) < n:
        out.append((3 * out[-1] + rng.choice([1, 1, 1, 2, 5])) % 50)
    return " ".join(f"w{x}" for x in out)


def test_base_scores_and_held_out_gain(spark):
    texts = {i: chain(i) for i in range(150)} | odd_texts()
    texts[905] = "W1 w1\tunheard"
    learn = F.col("doc_id") < 120
    found = {r["doc_id"]: r for r in score_texts(documents(spark, texts), learn).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if i is not None and i < 120 for w in words)
    total, types = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        row = found[i]
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert row["train_tokens"] == total
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words))
    held_out = [found[i] for i in range(120, 150)]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)


class Model:
    """The same model in plain Python; ``None`` ends a text, ``"?"`` stands for every unknown word."""

    def __init__(self, texts: list[list[str | None]]):
        self.one = Counter(w for t in texts for w in t)
        self.two = Counter(pair for t in texts for pair in zip(["start", *t], t))
        self.after = Counter(h for t in texts for h in ["start", *t[:-1]])
        self.one_cut, self.two_cut = self.cuts(self.one), self.cuts(self.two)
        self.unknown = 1 - sum(self.cut(n, self.one_cut) for n in self.one.values()) / self.one.total()

    @staticmethod
    def cuts(counts: Counter) -> list[float]:
        sizes = Counter(counts.values())
        return list(discounts(np.array([sizes[r] for r in range(1, 7)])))

    @staticmethod
    def cut(n: int, cuts: list[float]) -> float:
        return n * cuts[n - 1] if n <= 5 else n

    def lower(self, word: str | None) -> float:
        return self.cut(self.one[word], self.one_cut) / self.one.total() if word in self.one else self.unknown

    def share(self, history: str, word: str | None) -> float:
        total = self.after[history]
        seen = {w: self.cut(n, self.two_cut) / total for (h, w), n in self.two.items() if h == history}
        # a history whose every pair is trusted keeps half a count for new ones
        kept = 1 - 0.5 / (total + 1) if sum(seen.values()) > 1 - 1e-12 else 1
        if word in seen:
            return kept * seen[word]
        return (1 - kept * sum(seen.values())) / (1 - sum(map(self.lower, seen))) * self.lower(word)


def test_scores_equal_a_plain_model_that_adds_up_to_one(spark):
    texts = {i: chain(i, 40) + f" rare{i} {'often ' * (i % 5)}" for i in range(60)}
    split = {i: [*t.split(), None] for i, t in texts.items()}
    model = Model([split[i] for i in range(40)])
    for history in ("start", "w7", "rare3"):
        assert sum(model.share(history, w) for w in [*model.one, "?"]) == pytest.approx(1)
    found = score_texts(documents(spark, texts), F.col("doc_id") < 40).collect()
    for row in found:
        words = split[row["doc_id"]]
        known = ["start", *(w if w in model.one else None for w in words)]
        if None in known[:-1]:
            continue  # unknown words have no history of their own
        assert row["score"] == pytest.approx(sum(math.log10(model.share(h, w)) for h, w in zip(known, words)))
    assert sum(r["n_known"] == r["n_tokens"] for r in found) >= 40


def test_broadcast_bound_does_not_change_scores(spark):
    df = documents(spark, {i: chain(i) + f" rare{i} rare{i // 2}" for i in range(40)} | odd_texts())
    wide = score_texts(df, F.col("doc_id") < 30)
    narrow = score_texts(df, F.col("doc_id") < 30, max_words=30, max_pairs=100)
    expected = {r["doc_id"]: tuple(r)[1:] for r in wide.collect()}
    for row in narrow.collect():
        assert tuple(row)[1:] == pytest.approx(expected[row["doc_id"]])


def test_weights_are_sent_in_bounded_portions(spark, monkeypatch):
    df = documents(spark, {i: chain(i) for i in range(20)})
    expected = {r["doc_id"]: r["score"] for r in score_texts(df, F.col("doc_id") < 15).collect()}
    sizes, collect = [], katz._collect

    def watched(frame):
        found = collect(frame)
        sizes.extend(len(found[0]) for _ in found[2:])  # words and their counts are no weights
        return found

    monkeypatch.setattr(katz, "_collect", watched)
    monkeypatch.setattr(katz, "WORDS_SENT", 7, raising=False)
    found = score_texts(df, F.col("doc_id") < 15).collect()
    assert {r["doc_id"]: r["score"] for r in found} == pytest.approx(expected)
    assert 0 < max(sizes) <= 7


def test_parts_pass_on_a_row_for_a_batch_of_texts_and_not_for_each_text(spark, monkeypatch):
    df = documents(spark, {i: chain(i) for i in range(100)}).coalesce(1)
    expected = {r["doc_id"]: r["score"] for r in score_texts(df, F.col("doc_id") < 80).collect()}
    frames, each_part = [], katz._each_part
    monkeypatch.setattr(katz, "_each_part", lambda *args: frames.append(each_part(*args)) or frames[-1])
    found = score_texts(df, F.col("doc_id") < 80, max_pairs=1000).collect()
    assert {r["doc_id"]: r["score"] for r in found} == pytest.approx(expected)
    assert 1 < frames[-1].count() < 20


def test_order_of_rare_words_counts(spark):
    filler = {i: " ".join(["common"] * 3000) for i in range(3)}
    pairs = {i: f"left{i % 9} right{i % 9}" for i in range(10, 55)}
    held_out = {100: "left1 right1 left2 right2", 101: "left1 right2 left2 right1"}
    found = score_texts(documents(spark, filler | pairs | held_out), F.col("doc_id") < 100).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert score[100] > score[101] + 1


def test_empty_table(spark):
    df = documents(spark, {1: "a b"})
    assert score_texts(df.filter("false"), F.lit(True)).count() == 0
    assert math.isfinite(score_texts(df, F.lit(False)).first()["score"])


def test_packed_numbers_are_read_back_and_take_little_room():
    for kind in (np.int64, np.uint32, np.float64):
        values = np.random.default_rng(1).integers(0, 1 << 16, 10_000).astype(kind)
        assert np.array_equal(_unpack(_pack(values), kind), values)
        assert np.array_equal(_unpack(_pack(values[:0]), kind), values[:0])
    assert len(_pack(np.arange(10_000) % 200)) < 20_000
