"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from airledger.llm import queries
from airledger.llm.simhash import drop_near_duplicates
from airledger.llm.suffix_dedup import remove_repeated_passages
from airledger.llm.tables import DOCUMENTS, WORD_PATTERN
from airledger.llm.tasks import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all rows.

    Null and empty texts share one learned score, so they are kept or dropped together, as are identical texts.
    """
    docs = DOCUMENTS.conform(docs)
    return docs.filter(
        queries.fit_quality_classifier(docs, sf_dir).score()
        >= queries.MIN_QUALITY_SCORE
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates. Null and blank texts form one group."""
    return drop_near_duplicates(DOCUMENTS.conform(docs), queries.SIMHASH_CONFIG)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages. Recompute ``n_chars`` for changed documents, or drop them if no words remain."""
    deduplicated_df = remove_repeated_passages(
        DOCUMENTS.conform(docs), queries.PASSAGE_DEDUP_CONFIG
    )
    is_unchanged = col("removed_words") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return DOCUMENTS.conform(
        deduplicated_df.filter(
            is_unchanged | col("text").rlike(WORD_PATTERN)
        ).withColumn("n_chars", n_chars)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Upsampled copies of a document are identical rows."""
    return queries.plan_training_mix(DOCUMENTS.conform(docs)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating duplicates separately, and pack its chunks into training sequences."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory.

    Stages drop extra columns and return empty output for empty input. See each stage's operator for
    how it handles nulls and duplicate rows.
    """
    docs = DOCUMENTS.read_from(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
