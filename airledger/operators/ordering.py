"""Global ordering operations that avoid moving all rows to a single partition."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from airledger.session import checkpoint_df

# monotonically_increasing_id() stores the row position in this many low bits, below the partition ID.
_POSITION_BITS = 33

# Above this limit, the cost of computing quantiles outweighs the benefit of smaller blocks.
_MAX_BLOCKS = 4096


def number_rows(df: DataFrame, *sort_cols: Column | str) -> tuple[DataFrame, int]:
    """Add a consecutive, 1-based ``row_no`` ordered by ``sort_cols``. Also return the row count.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected, to convert local row numbers to global ones. The checkpoint fixes the partition
    bounds, which Spark would otherwise resample for each action.
    """
    sorted_df = checkpoint_df(
        df.orderBy(*sort_cols).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place") % (1 << _POSITION_BITS)

    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    numbered = sorted_df.select(
        (_partition_offsets(partition_sizes)[partition_id] + position + 1).alias(
            "row_no"
        ),
        *df.columns,
    )
    return numbered, sum(partition_sizes.values())


def compute_group_offsets(df: DataFrame, key_col: str) -> tuple[DataFrame, int]:
    """Return each key's row ``count`` and ``rows_before`` offset in key order, plus the total row count.

    Only one row per key is sorted, whereas :func:`number_rows` sorts and checkpoints every row.
    """
    group_counts = checkpoint_df(
        df.groupBy(key_col)
        .count()
        .orderBy(key_col)
        .withColumn("_range", spark_partition_id())
    )
    partition_sizes = dict(group_counts.groupBy("_range").sum("count").collect())
    local_offset = F.sum("count").over(
        Window.partitionBy("_range").orderBy(key_col)
    ) - col("count")
    rows_before = _partition_offsets(partition_sizes)[col("_range")] + local_offset
    return group_counts.select(key_col, "count", rows_before.alias("rows_before")), sum(
        partition_sizes.values()
    )


def with_range_blocks(
    df: DataFrame, sort_col: str, num_blocks: int | None = None
) -> DataFrame:
    """Add ``block`` by bucketing the numeric ``sort_col`` into ranges with similar row counts.

    Partitioning a window by key and block spreads even a heavily skewed key across many tasks.
    ``num_blocks`` defaults to about one block per shuffle partition.
    """
    num_blocks = num_blocks or min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_BLOCKS
    )
    bounds = compute_quantile_bounds(df, sort_col, num_blocks)
    if not bounds:
        return df.withColumn("block", lit(0.0))
    splits = [-math.inf, *bounds, math.inf]
    return Bucketizer(splits=splits, inputCol=sort_col, outputCol="block").transform(df)


def compute_quantile_bounds(
    df: DataFrame, sort_col: str, num_buckets: int
) -> list[float]:
    """Return ascending bounds that split ``sort_col`` into at most ``num_buckets`` similarly sized buckets."""
    if num_buckets < 2:
        return []
    quantiles = [index / num_buckets for index in range(1, num_buckets)]
    return sorted(set(df.approxQuantile(sort_col, quantiles, 0.1 / num_buckets)))


def _partition_offsets(partition_sizes: dict[int, int]) -> Column:
    """Return an array of each partition's starting row offset, given the sizes of non-empty partitions."""
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    return expr(
        "array({})".format(
            ", ".join(f"{n}L" for n in accumulate(ordered_sizes, initial=0))
        )
    )
