"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Null and empty texts pass every
filter and are packed as a single end token, duplicate rows are removed by the near-duplicate stage, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rentloom.llm.corpus import read_table
from rentloom.llm.decontamination import drop_contaminated
from rentloom.llm.lines import drop_repeated_lines
from rentloom.llm.near_duplicates import drop_near_duplicates
from rentloom.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    train_toxicity_model,
)
from rentloom.llm.toxicity import drop_toxic
from rentloom.session import scratch_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those predicted toxic. Keep all if there are no labels."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines (keeping the first), update ``n_chars``, and drop documents that lose all words."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Keep all if the benchmark is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences that preserve the source mixture. Return one row per segment."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
