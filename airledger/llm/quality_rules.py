"""Rule-based quality filtering: two fixed rules, then an isolation forest over the rule statistics.

The forest detects anomalies without supervision. Labels are used to select features and
calibrate the anomaly threshold.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    floor,
    greatest,
    lit,
    sqrt,
    xxhash64,
)

from airledger.llm.isolation_forest import IsolationForest
from airledger.llm.tables import aggregate_quality_labels, text_bytes
from airledger.llm.tasks import as_matrix, map_values, sample_by_hash, materialize

# Byte values counted by each statistic. Every UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_BYTE_CLASSES = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _COUNTED_BYTES.values()
    ],
    np.int64,
)

STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")

# Forest features are ratios, so that length alone does not make a document an outlier.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
)

_REPEAT_WINDOW = 3
_OUTLIER_FRACTION = 0.005

# Candidate thresholds are spaced 1 / _SCORE_BINS apart.
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed rules, the isolation forest and threshold calibration.

    The forest is trained on at most ``max_sample`` documents, sampled by hash with labelled ones first.
    Similar low-quality documents form clusters that are masked at large subsample sizes, so the first
    value in ``rows_per_tree`` that best separates the sample's labels is used. ``max_good_loss`` is the
    maximum fraction of documents labelled good that the threshold may reject.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 150
    rows_per_tree: tuple[int, ...] = (128, 64, 32, 16)
    max_sample: int = 20_000
    max_good_loss: float = 0.02
    seed: int = 42


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the :data:`STATISTICS`, ``base_failed``, ``anomaly``, ``threshold`` and ``kept`` per row.

    A document is kept if it passes the fixed rules and its anomaly score is below the threshold. The
    threshold minimises errors over all labelled documents that pass the fixed rules; unless these
    include both classes, the forest rejects nothing.

    Null text is treated as empty: its counts are 0 and it fails the length rule. Each row is evaluated on
    its own text, regardless of id. Conflicting labels count fractionally towards each class. Texts are
    never truncated. Extra columns are ignored, and empty input produces no rows.
    """
    stats = map_values(
        text_bytes(), measure, ", ".join(f"{name} bigint" for name in STATISTICS)
    )
    stats_df = materialize(
        docs.select("doc_id", stats.alias("counts")).select("doc_id", "counts.*"),
        "rule-statistics",
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    stats_df = stats_df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )

    candidates = stats_df.filter("NOT base_failed").join(
        materialize(aggregate_quality_labels(labels), "labels"), "doc_id", "left"
    )
    anomaly = _anomaly_score(_fit_forest(candidates, rules))
    threshold = calibrate_threshold(
        candidates.filter("quality IS NOT NULL").withColumn("anomaly", anomaly),
        rules.max_good_loss,
    )
    scored_df = stats_df.withColumns({"anomaly": anomaly, "threshold": lit(threshold)})
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") < threshold)
    )


def measure(text: bytes) -> tuple[int, ...]:
    """Compute the :data:`STATISTICS` for one text.

    Blank lines are ignored. ``n_repeat_words`` counts the words covered by any word trigram
    that occurs more than once.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        *class_counts.tolist(),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def calibrate_threshold(labelled_df: DataFrame, max_good_loss: float) -> float:
    """Return the ``anomaly`` rejection threshold that minimises errors against the ``quality`` labels.

    Only a histogram is collected to the driver. Ties are broken by taking the middle threshold.
    """
    bins = labelled_df.groupBy(floor(col("anomaly") * _SCORE_BINS))
    good_hist, bad_hist = np.zeros((2, _SCORE_BINS + 2))
    for bin_id, n_good, n_rows in bins.agg(F.sum("quality"), F.count("*")).collect():
        good_hist[bin_id], bad_hist[bin_id] = n_good, n_rows - n_good
    return _find_best_threshold(good_hist, bad_hist, max_good_loss)[0]


def _find_best_threshold(
    good_hist: np.ndarray, bad_hist: np.ndarray, max_good_loss: float
) -> tuple[float, float]:
    """Return the best threshold for the score histograms and its error reduction over keeping every document."""
    if not good_hist.any() or not bad_hist.any():
        return (_SCORE_BINS + 1) / _SCORE_BINS, 0.0
    good_rejected, bad_rejected = (
        np.cumsum(hist[::-1])[::-1] for hist in (good_hist, bad_hist)
    )
    gain = np.where(
        good_rejected <= max_good_loss * good_hist.sum(),
        bad_rejected - good_rejected,
        -math.inf,
    )
    best_bins = np.flatnonzero(gain == gain.max())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_BINS, gain.max()


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) <= _REPEAT_WINDOW:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int32, len(words))
    ngrams = np.array(
        [
            word_ids[offset : len(word_ids) - _REPEAT_WINDOW + 1 + offset]
            for offset in range(_REPEAT_WINDOW)
        ]
    )
    order = np.lexsort(ngrams)
    duplicates = np.flatnonzero(~np.diff(ngrams[:, order]).any(axis=0))
    is_repeated = np.zeros(len(words), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[order[duplicates] + offset] = is_repeated[
            order[duplicates + 1] + offset
        ] = True
    return int(is_repeated.sum())


def _ratio_features() -> Column:
    """Return the ratio features, square-root transformed so extreme outliers do not dominate the random splits."""
    return array(*(sqrt(col(num) / greatest(denom, lit(1))) for num, denom in _RATIOS))


def _fit_forest(candidates: DataFrame, rules: QualityRules) -> IsolationForest:
    row_hash, sample = xxhash64(lit(rules.seed), "doc_id", *STATISTICS), []
    for df in (
        candidates.filter("quality IS NOT NULL"),
        candidates.filter("quality IS NULL"),
    ):
        if remaining := rules.max_sample - len(sample):
            sample += (
                sample_by_hash(df, row_hash, remaining)
                .select("quality", _ratio_features().alias("ratios"))
                .collect()
            )
    features = np.array([row.ratios for row in sample], float).reshape(-1, len(_RATIOS))
    quality = np.array([row.quality for row in sample if row.quality is not None])
    labelled_features = features[: len(quality)]
    # Zero out benign features to exclude them: trees never split on a constant column.
    features[:, _find_benign_features(labelled_features, quality)] = 0

    def compute_error_reduction(forest: IsolationForest) -> float:
        bins = (forest.anomaly(labelled_features) * _SCORE_BINS).astype(int)
        good_hist, bad_hist = (
            np.bincount(bins, weights, _SCORE_BINS + 2)
            for weights in (quality, 1 - quality)
        )
        return _find_best_threshold(good_hist, bad_hist, rules.max_good_loss)[1]

    forests = (
        IsolationForest.grow(features, rules.trees, size, rules.seed)
        for size in rules.rows_per_tree
    )
    return max(forests, key=compute_error_reduction)


def _find_benign_features(features: np.ndarray, quality: np.ndarray) -> np.ndarray:
    """Return a mask of the features whose outliers are mostly labelled good."""
    if len(np.unique(quality)) < 2:
        return np.zeros(len(_RATIOS), bool)
    deviation_order = np.argsort(
        -np.abs(features - np.median(features, axis=0)), axis=0, kind="stable"
    )
    return (
        quality[deviation_order[: math.ceil(len(features) * _OUTLIER_FRACTION)]].mean(
            axis=0
        )
        > 0.5
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score_batch(ratios: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(as_matrix(ratios)))

    return score_batch(_ratio_features())
