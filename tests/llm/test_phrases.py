"""Phrases against a plain count of all word runs, and the index against the text it was made from."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelmart.llm.phrases import PhraseIndex, mine_phrases
from tests.llm.corpora import documents, odd_texts


def plain_phrases(docs, max_words, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for longer, a in wanted.items():
            for n in range(2, len(longer)):
                for i in range(len(longer) - n + 1):
                    around[longer[i : i + n]] = max(around[longer[i : i + n]], a)
        best = []
        for p, a in wanted.items():
            if 100 * around[p] >= 50 * a:
                continue
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def texts_of(seed, n):
    rng = random.Random(seed)
    common = ["New York City", "new york", "à la carte", "x y z q", "of the", "🙂 ok"]
    def piece():
        return " ".join(rng.choice(common) if rng.random() < 0.4 else rng.choice("abcdeé") for _ in range(rng.randrange(9)))
    return ["".join(piece() + rng.choice([" ", ". ", ",", "\n", "\t", " \r", "\x0b"]) for _ in range(12)) for _ in range(n)]


@pytest.mark.parametrize("options", [{}, {"max_words": 4, "min_count": 4, "top": 9}, {"max_words": 2, "min_count": 3}])
def test_equals_a_plain_count(spark, options):
    texts = texts_of(5, 150) + list(odd_texts().values())
    langs = ["en", "fr", None]
    docs = documents(spark, list(enumerate(texts)), None).drop("lang").join(
        spark.createDataFrame([(i, langs[i % 3]) for i in range(len(texts))], "doc_id bigint, lang string"), "doc_id"
    )
    expected = plain_phrases(
        [(langs[i % 3], t) for i, t in enumerate(texts)],
        options.get("max_words", 3), options.get("min_count", 10), options.get("top", 2000),
    )
    found = mine_phrases(docs, shard_bytes=3000, filter_bits=8, **options)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_a_table_without_texts_has_no_phrases(spark):
    assert mine_phrases(documents(spark, {})).count() == 0


@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(2, 4))
def test_extensions_list_every_phrase(words, depth):
    words = np.array([0, *words, 0])
    index = PhraseIndex(words, depth)
    for order in range(2 ** (depth - 1)):
        nodes = index.single
        for step in range(depth - 1):
            nodes = index.extend_left(nodes) if order >> step & 1 else index.extend_right(nodes)
        runs = Counter(tuple(words[i : i + depth].tolist()) for i in range(len(words) - depth + 1))
        expected = {run: n for run, n in runs.items() if 0 not in run}
        assert dict(zip(map(tuple, nodes.words.tolist()), nodes.count.tolist())) == expected
