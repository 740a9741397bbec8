"""Run the corpus operators with production settings on a directory of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    size,
)

from airledger.llm.chat import format_conversations, compute_transcript_digests
from airledger.llm.embedding_dedup import SubspaceJoin, find_embedding_components
from airledger.llm.filter_audit import DUPLICATE_FILTER, Filters, audit_filters
from airledger.llm.licenses import scan_licenses
from airledger.llm.mixing import Mix, plan_mix
from airledger.llm.packing import pack_documents
from airledger.llm.permutation_index import PermutationIndex
from airledger.llm.prefix_trie import build_prefix_trie
from airledger.llm.quality_classifier import QualityClassifier
from airledger.llm.quality_rules import apply_quality_rules
from airledger.llm.simhash import SimHash, find_near_duplicate_groups
from airledger.llm.suffix_dedup import Minimisers, remove_repeated_passages
from airledger.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, WORD_PATTERN
from airledger.llm.tokens import Vocabulary

MIN_QUALITY_SCORE = 0.3
SIMHASH_CONFIG = SimHash(shingle_words=3, max_distance=2)
PASSAGE_DEDUP_CONFIG = Minimisers(min_words=50)
EMBEDDING_DEDUP_CONFIG = SubspaceJoin(threshold=0.93)
VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=2, wordwise=True)
SEQUENCE_TOKENS = 4096


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the location and wording of each notice."""
    return scan_licenses(DOCUMENTS.read_from(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and report what was removed."""
    return remove_repeated_passages(
        DOCUMENTS.read_from(spark, data_dir).select("doc_id", "text"),
        PASSAGE_DEDUP_CONFIG,
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the fixed rules and the isolation forest."""
    results = apply_quality_rules(
        DOCUMENTS.read_from(spark, data_dir), LABELS.read_from(spark, data_dir)
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly", "threshold"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = DOCUMENTS.read_from(spark, data_dir)
    score = fit_quality_classifier(docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    return pack_for_training(DOCUMENTS.read_from(spark, data_dir)).drop("ids")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the representative to keep from each group."""
    return find_embedding_components(
        EMBEDDINGS.read_from(spark, data_dir), EMBEDDING_DEDUP_CONFIG
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    decisions = plan_training_mix(DOCUMENTS.read_from(spark, data_dir)).decisions()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return decisions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        DOCUMENTS.read_from(spark, data_dir), SIMHASH_CONFIG
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and return the 10 approximate nearest neighbours of those whose id is a multiple of 100."""
    vectors = EMBEDDINGS.read_from(spark, data_dir)
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source and step for every ordering of the five cleaning filters."""
    return audit_filters(
        DOCUMENTS.read_from(spark, data_dir),
        cleaning_filters(),
        LABELS.read_from(spark, data_dir),
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the nodes of the conversation prefix trie, keyed by minimum conversation id and depth."""
    count_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = build_prefix_trie(turns, conversations).with_end_digests()
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format chat events as transcripts and compute their digests."""
    return compute_transcript_digests(format_conversations(events))


def cleaning_filters() -> Filters:
    """Return filters for short (A), repetitive (B), uppercase-heavy (C), markup (D) and duplicate (E) text."""
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    return {
        "A": size(words) < 50,
        "B": 100 * size(array_distinct(words)).cast("bigint")
        < 65 * size(words).cast("bigint"),
        "C": 100 * regexp_count("text", lit("[A-Z]")).cast("bigint")
        > 5 * length("text").cast("bigint"),
        "D": col("text").rlike("[#$%&*|]"),
        "E": DUPLICATE_FILTER,
    }


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train the classifier on the labels in ``data_dir``, excluding the 20% holdout set."""
    return QualityClassifier.fit(
        docs, LABELS.read_from(docs.sparkSession, data_dir).filter(~_is_held_out())
    )


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix 1.5x the corpus size, cycling source weights through 5, 2, 1 and capping upsampling at 2x."""
    return plan_mix(docs, weights=(5, 2, 1), total_ratio=1.5, max_rate=2)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each chunk with its token ids and their CRC-32."""
    chunks = pack_documents(docs, VOCABULARY, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
