"""Registered queries over the document tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.centroids import cluster_vectors
from panelmart.llm.chat import format_conversations, read_turns, trained_text, whole_text
from panelmart.llm.katz import score_texts
from panelmart.llm.language import identify_languages, learn_dictionaries
from panelmart.llm.leaks import find_leaks
from panelmart.llm.line_dedup import remove_repeated_lines
from panelmart.llm.mixing import mix_sources
from panelmart.llm.passages import remove_repeated_passages
from panelmart.llm.personal_data import learn_personal_data, scan_personal_data
from panelmart.llm.phrases import mine_phrases
from panelmart.llm.quality import quality_verdicts
from panelmart.llm.secrets import learn_secrets, scan_secrets
from panelmart.llm.simhash import near_duplicates

#: Share of tokens wanted of each kind of text and, within it, of each language; others weigh 1.
MIX_WEIGHTS = {
    ("prose",): 9.0,
    ("table",): 1.0,
    ("prose", "en"): 3.0,
    ("table", "en"): 3.0,
}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mix_levels() -> list[str | Column]:
    """The tree of sources: kind of text (tables part their columns by bars), language and source."""
    return [F.when(F.col("text").contains(" | "), "table").otherwise("prose"), "lang", "source"]


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict and counts of every document, with cutoffs learned from the labelled ones."""
    return quality_verdicts(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by patterns and by the model trained on their matches."""
    docs = _documents(spark, folder)
    return scan_secrets(docs, learn_secrets(docs))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 20-word passages that start earlier in the corpus."""
    kept = remove_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 bits apart."""
    return near_duplicates(_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a bigram model of those not held out."""
    scores = score_texts(_documents(spark, folder), _fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that tokens follow the target weights of text kind, language and source."""
    return mix_sources(_documents(spark, folder), mix_levels(), MIX_WEIGHTS)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; dictionaries come from the documents not held out."""
    docs = _documents(spark, folder)
    held_out = (_fold(4) == 2).alias("held_out")
    found = identify_languages(docs, learn_dictionaries(docs.filter(_fold(4) != 2)))
    return found.select("doc_id", held_out, "lang_pred", "score", "rejected")


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by patterns and by the model trained on their matches."""
    docs = _documents(spark, folder)
    return scan_personal_data(docs, learn_personal_data(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded, one row for each item."""
    return find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines of three-line windows that occur earlier in the corpus."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return remove_repeated_lines(docs, removed_col="n_removed_lines")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Lengths and digests of all conversations, read back from their formatted texts and loss masks."""
    made = format_conversations(conversations).select(
        "conv_id", whole_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained")
    )
    turns = made.withColumn("turns", read_turns(F.col("formatted")))
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding: 16 centroids moved three times."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that belong together most."""
    return mine_phrases(_documents(spark, folder))
