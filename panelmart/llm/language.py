"""Language identification by compression with one dictionary per language."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.operators.analytics import top_per_key

UNKNOWN = "und"
#: Bytes compressed at once. Short blocks lean on the dictionary rather than on the text itself.
BLOCK = 4096
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> bytes:
    """Lower-cased letters of a text in UTF-8, everything between them as one space; empty without a letter."""
    kept = _NOT_LETTERS.sub(" ", (text or "").lower())
    return kept.encode("utf-8", "replace") if any(map(str.isalpha, kept)) else b""


def learn_dictionaries(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 300,
    dictionary_bytes: int = 1 << 17,
) -> dict[str, bytes]:
    """Raw-content dictionaries: language to up to ``dictionary_bytes`` of its labelled texts.

    At most ``sample_docs`` documents of each language are read, those with the
    smallest hash of their id, and ``dictionary_bytes`` characters of each. Rows
    without a language, an id or a letter teach nothing; of rows that share id
    and language one does.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).dropna().distinct()
    chosen = top_per_key(rows, ("lang",), [F.xxhash64("id"), F.col("id")], sample_docs, "nth", bucket_by="id")
    start = F.substring(F.col(text_col), 1, dictionary_bytes).alias("text")
    texts = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), start)
    # bounded: sample_docs short texts for each language
    sample = texts.join(F.broadcast(chosen), ["id", "lang"]).groupBy("lang", "nth").agg(F.min("text").alias("text")).collect()
    found: dict[str, bytes] = {}
    for row in sorted(sample, key=lambda r: (r["lang"], r["nth"])):
        found[row["lang"]] = found.get(row["lang"], b"") + letters_only(row["text"])[:dictionary_bytes]
    return {lang: data[:dictionary_bytes] for lang, data in found.items() if len(data) >= 8}


def classify(text: bytes, coders: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language whose dictionary encodes ``text`` in the fewest bytes, and its lead over the next.

    The lead is the share of bytes saved against the runner-up, from 0 to 1.
    Ties go to the language first in code-point order.
    """
    blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]
    sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders.items())
    if not blocks or not sizes:
        return UNKNOWN, 0.0
    return sizes[0][1], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    id_col: str = "doc_id",
    text_col: str = "text",
    min_margin: float = 0.01,
) -> DataFrame:
    """Predict the language of every whole text.

    Returns the id column, ``lang_pred``, ``score`` (the lead, 0 to 1) and
    ``rejected``, true where the lead is under ``min_margin`` and the prediction
    should not be relied on. A null text, a text without a letter or an empty
    set of dictionaries gives ``und`` with score 0, rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = {}
        for lang, data in shared.value.items():
            content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=3)
            coders[lang] = zstandard.ZstdCompressor(
                dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        for batch in batches:
            found = [classify(letters_only(t.as_py()), coders) for t in batch.column("text")]
            yield pa.record_batch(
                [
                    batch.column("id"),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                    pa.array([lang == UNKNOWN or score < min_margin for lang, score in found], pa.bool_()),
                ],
                ["id", "lang_pred", "score", "rejected"],
            )

    keyed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = keyed.mapInArrow(run, "id bigint, lang_pred string, score double, rejected boolean")
    return found.withColumnRenamed("id", id_col)
