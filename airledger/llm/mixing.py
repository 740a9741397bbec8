"""Source mixing to target weights by upsampling and downsampling documents.

A source's sampling *rate* is its target size divided by its actual size. Each of its documents is emitted
``floor(rate)`` times, plus once more if its normalized hash is below the fractional part of the rate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airledger.llm.tables import WORD_PATTERN, document_key
from airledger.llm.tasks import materialize
from airledger.operators.keys import Key, join_on_key
from airledger.operators.ordering import number_rows

_SOURCE_KEY = Key((), nullable=("source",))
_DRAW_BITS = 53


@dataclass(frozen=True)
class Mix:
    """A sampling plan for ``docs``.

    ``rates`` has one row per source: ``source, source_size, weight, target, rate, seed``.
    """

    docs: DataFrame
    sizes: DataFrame
    rates: DataFrame

    def decisions(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, source rates, and number of ``copies`` to emit."""
        return self._with_copies(self.sizes).drop("key")

    def documents(self) -> DataFrame:
        """Return the sampled rows with all input columns, each repeated ``copies`` times."""
        keyed_df = self.docs.select(
            document_key().alias("key"), "source", struct("*").alias("row")
        )
        sampled_df = self._with_copies(keyed_df).filter("copies > 0")
        return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select(
            "row.*"
        )

    def _with_copies(self, keyed_df: DataFrame) -> DataFrame:
        return join_on_key(keyed_df, self.rates, _SOURCE_KEY).withColumn(
            "copies", _num_copies(col("seed"))
        )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_ratio: float = 1.0,
    max_rate: float = 4.0,
    size_col: Column | None = None,
    seeds: Sequence[int] = range(16),
) -> Mix:
    """Allocate a budget of ``total_ratio`` times the size of ``docs`` across sources by weight.

    ``weights`` is either a mapping from source to weight, where omitted sources get 0, or a sequence that is
    cycled over the sources in code point order. Each target is capped at ``max_rate`` times the source's size,
    and the excess is redistributed to the other sources up to their caps. ``size_col`` is a document's token
    count and defaults to its word count. Each source is sampled with the seed in ``seeds`` that brings it
    closest to its target, which matters only for small sources.

    The result depends on ids and texts, not on partitioning. Null is treated as a separate source and sorts
    last. Null texts and sizes count as 0, and sources of size 0 are not sampled. Duplicate rows all count
    toward the size and get the same sampling decision. Texts are counted and emitted in full regardless of
    length. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not seeds or min(*weight_values, total_ratio, max_rate) < 0:
        raise ValueError(
            "a mix needs weights and seeds, and no weight, ratio or rate may be negative"
        )
    size_col = regexp_count("text", lit(WORD_PATTERN)) if size_col is None else size_col
    size_col = coalesce(size_col.cast("bigint"), lit(0)).alias("size")
    sizes_df = materialize(
        docs.select("doc_id", document_key().alias("key"), "source", size_col),
        "document-sizes",
    )

    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(_with_weights(totals_df, weights), "source-sizes")
    rates_df = sources_df.withColumn(
        "target", _compute_target_size(sources_df, total_ratio, max_rate)
    )
    rates_df = rates_df.withColumn(
        "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
    )
    return Mix(
        docs,
        sizes_df,
        materialize(_with_best_seed(sizes_df, rates_df, seeds), "source-rates"),
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return join_on_key(sources_df, weights_df, _SOURCE_KEY, "left").fillna(
            {"weight": 0.0}
        )
    numbered_df, _ = number_rows(sources_df, asc_nulls_last("source"))
    weight_index = ((col("row_no") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    ).drop("row_no")


def _compute_target_size(
    sources_df: DataFrame, total_ratio: float, max_rate: float
) -> Column:
    """Compute target sizes by water-filling: raise the size per unit weight until no more sources reach their cap.

    Each iteration collects only four aggregates to the driver.
    """
    size_cap = col("source_size") * float(max_rate)
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * size_per_weight >= size_cap)
        total_size, num_capped, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, size_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(size_cap, col("weight") * size_per_weight)
        size_per_weight = max(
            size_per_weight,
            (total_size * total_ratio - (capped_size or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _with_best_seed(
    sizes_df: DataFrame, rates_df: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def score_seed(seed: Column) -> Column:
        abs_error = F.abs(F.sum(col("size") * _num_copies(seed)) - col("target"))
        return struct(abs_error.alias("miss"), seed.alias("seed"))

    best = array_min(array(*(score_seed(lit(seed).cast("bigint")) for seed in seeds)))
    return (
        join_on_key(sizes_df, rates_df, _SOURCE_KEY)
        .groupBy(*rates_df.columns)
        .agg(best["seed"].alias("seed"))
    )


def _num_copies(seed: Column) -> Column:
    normalized_hash = shiftrightunsigned(xxhash64(seed, "key"), 64 - _DRAW_BITS) / (
        1 << _DRAW_BITS
    )
    return floor("rate") + (normalized_hash < col("rate") % 1).cast("bigint")
