"""Small corpora for the tests. All texts, names, numbers and credentials are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The columns of a document, and others whose names the operators may use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, path int, places string, line int"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple], lang: str | None = "en") -> DataFrame:
    """Documents with the given texts; a list of pairs may repeat ids."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(i, t, lang, "web", len(t or ""), "x", 1, "y", 2) for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    """Random words, the same for the same seed."""
    rng = random.Random(seed)
    return ["w" + format(rng.randrange(vocabulary), "x") for _ in range(n)]


def odd_texts() -> dict[int | None, str | None]:
    """Texts that are null, empty, blank, of one word, very long, and without an id."""
    return {901: None, 902: "", 903: " \n\t ", 904: "word", 905: "long " * 30000, None: "no id at all"}
