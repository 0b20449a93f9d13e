"""Turns raw documents into deduplicated, clean and tokenised training data.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents for the
next one. ``run`` writes every stage as Parquet in the shared work folder and
reads it back, so a lost executor costs part of one stage only.

All columns of the documents are kept, whatever their names. A null or empty
text has too few words for the quality rules, so such documents go in the
first stage; the later ones would keep them. Of rows repeated with the same id
and text, the near-duplicate stage keeps one. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.llm import decontamination, line_dedup, near_duplicates, quality_rules, tokens
from zonelog.llm.tables import free_name, stored
from zonelog.sources.tables import load_table


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier line; ``n_chars`` follows the text."""
    removed = free_name(docs, "removed_lines")
    kept = line_dedup.drop_repeated_lines(docs, removed=removed)
    if "n_chars" in docs.columns:
        size = F.when(F.col(removed).isNull(), F.col("n_chars")).otherwise(F.length("text"))
        kept = kept.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return kept.drop(removed)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: 80% of five-word shingles shared."""
    return near_duplicates.keep_first_of_group(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return decontamination.drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, joined by spaces, in ``token_ids``."""
    return tokens.with_tokens(docs)


STAGES = [
    ("quality_rules", quality_stage),
    ("line_dedup", line_stage),
    ("near_duplicates", near_duplicate_stage),
    ("decontamination", benchmark_stage),
    ("tokens", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` under ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
