"""Skew-tolerant window functions. Unlike a plain window, they never send an entire large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from airledger.llm.tasks import materialize
from airledger.operators.ordering import number_rows

# Groups with more rows than this are treated as skewed and numbered across multiple tasks.
SKEW_THRESHOLD_ROWS = 100_000

_NUM_BUCKETS = 4096


def with_group_minimum(
    df: DataFrame, members: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ``value_col`` among the ``members`` that share a row's ``group_col``.

    Each row's group and value must appear together in ``members``; rows with a null group get null.
    Groups are salted by a hash of the value, so the window only processes the per-bucket minima.
    """
    bucket = pmod(F.hash(value_col), lit(_NUM_BUCKETS)).alias("_lane")
    bucket_minima = members.groupBy(group_col, bucket).agg(
        F.min(value_col).alias(output_col)
    )
    group_minima = bucket_minima.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(group_col))
    )
    return (
        df.select("*", bucket)
        .join(group_minima, [group_col, "_lane"], "left")
        .select(*df.columns, output_col)
    )


def with_row_number(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    output_col: str,
    busy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, ordered by ``order_cols`` with nulls first.

    ``group_col`` must not be null. Groups larger than ``busy_rows`` are sorted across tasks, even if all rows tie.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_cols))
        .cast("bigint")
    )
    skewed_groups = materialize(
        df.groupBy(group_col).count().filter(col("count") > busy_rows), "busy-groups"
    )
    if skewed_groups.isEmpty():
        return df.withColumn(output_col, row_number)
    unskewed_rows, skewed_rows = (
        df.join(skewed_groups, group_col, how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    # Break ties by file name and row index; otherwise the sort would send all equal rows to one task.
    tiebreaker = struct("_metadata.file_name", "_metadata.row_index")
    numbered, _ = number_rows(
        materialize(skewed_rows, "busy-rows").withColumn("_tie", tiebreaker),
        group_col,
        *order_cols,
        "_tie",
    )
    numbered = with_group_minimum(numbered, numbered, group_col, "row_no", "_first")
    group_row_number = (col("row_no") - col("_first") + 1).alias(output_col)
    return unskewed_rows.withColumn(output_col, row_number).union(
        numbered.select(*df.columns, group_row_number)
    )
