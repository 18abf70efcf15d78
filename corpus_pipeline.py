"""Turns the raw documents into a training mix: filter, deduplicate, decontaminate and weigh.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from
``folder`` and returns the documents to train on, with how often to use each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.jobs import MIX_WEIGHTS, mix_levels
from panelmart.llm.leaks import drop_leaks
from panelmart.llm.line_dedup import remove_repeated_lines
from panelmart.llm.mixing import mix_sources
from panelmart.llm.quality import keep_good_documents
from panelmart.llm.simhash import drop_near_duplicates
from panelmart.session import cut_lineage


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def line_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat earlier ones in windows of three. A text that loses all lines stays, empty."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents by target weights: whole uses in ``epochs``, and the tokens of a last, cut use.

    Each row used comes out once, also those without an id and those that repeat one.
    """
    used = mix_sources(docs, mix_levels(), MIX_WEIGHTS, keep_rows=True)
    return used.select("row.*", "n_tokens", "epochs", "last_tokens")


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("SimHash near-dedup", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("source mixing", mixing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
