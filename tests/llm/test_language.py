"""Language identification on made-up languages with alphabets of their own syllables."""

from __future__ import annotations

import random

from panelmart.llm.language import identify_languages, learn_dictionaries
from tests.llm.corpora import documents, odd_texts

SYLLABLES = {"aa": ["the", "ing", "er", "and", "on"], "bb": ["sch", "keit", "ung", "der", "ä"], "cc": ["ción", "que", "ll", "os", "ñ"]}


def text(lang: str, seed: int, n: int = 80) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy(spark):
    train = None
    for lang in SYLLABLES:
        part = documents(spark, {i: text(lang, i) for i in range(30)}, lang)
        train = part if train is None else train.union(part)
    held_out = {i * 100 + k: text(lang, 1000 + k) for i, lang in enumerate(SYLLABLES) for k in range(30)}
    found = identify_languages(documents(spark, held_out, None), learn_dictionaries(train)).collect()
    right = sum(r["lang_pred"] == list(SYLLABLES)[r["doc_id"] // 100] for r in found)
    assert right >= 0.97 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_repeated_ids_and_long_texts_teach_once(spark):
    rows = [(1, text("aa", 1))] * 300 + [(2, text("aa", 2) * 50), (None, text("bb", 3)), (3, text("aa", 3))]
    learned = learn_dictionaries(documents(spark, rows, "aa"), sample_docs=2, dictionary_bytes=2000)
    assert list(learned) == ["aa"] and len(learned["aa"]) == 2000
    alone = learn_dictionaries(documents(spark, [(1, text("aa", 1))] * 300, "aa"))
    assert len(alone["aa"]) == len(text("aa", 1).encode())


def test_odd_texts(spark):
    dictionaries = {"aa": text("aa", 1).encode(), "bb": text("bb", 1).encode()}
    texts = odd_texts() | {1: "12 + 3 = 15 _ ½", 2: "ß"}
    found = {r["doc_id"]: r for r in identify_languages(documents(spark, texts), dictionaries).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {901, 902, 903, 1}
    assert all(found[i]["rejected"] and found[i]["score"] == 0 for i in (901, 902, 903, 1))
    unknown = identify_languages(documents(spark, {1: "word"}), learn_dictionaries(documents(spark, {1: "word"}, None)))
    assert [r["lang_pred"] for r in unknown.collect()] == ["und"]
