"""Lookups, filters and validation for the location table.

These joins have no broadcast hints: the table grows with the monitoring network, so Spark chooses
the join strategy by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from airledger.operators.keys import keep_first_per_key


def select_location_names(locations: DataFrame) -> DataFrame:
    """Select the ``location_id`` and ``name`` of every location."""
    return locations.select(col("id").alias("location_id"), "name")


def with_location_name(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each row's location ``name``. Rows with unknown locations are dropped."""
    return df.join(select_location_names(locations), "location_id")


def filter_known_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows whose location exists in ``locations``."""
    return df.join(select_location_names(locations), "location_id", "left_semi")


def with_location_reject_reason(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``reject_reason``: 'missing_location', 'unknown_location' or null."""
    known_ids = locations.select(
        col("id").alias("location_id"), lit(True).alias("_known")
    )
    reason = when(col("location_id").isNull(), "missing_location").when(
        col("_known").isNull(), "unknown_location"
    )
    return df.join(known_ids, "location_id", "left").select(
        *df.columns, reason.alias("reject_reason")
    )


def filter_by_name(locations: DataFrame, name: str | None) -> DataFrame:
    """Return the locations matching ``name`` exactly, or all locations if it is ``None``."""
    return locations if name is None else locations.filter(col("name") == name)


def validate_incoming_locations(incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split incoming locations into the first valid row per id and rejects with a null id or name."""
    reason = when(col("id").isNull(), "missing_id").when(
        col("name").isNull(), "missing_name"
    )
    rejected = incoming.withColumn("reject_reason", reason).filter(reason.isNotNull())
    return (
        keep_first_per_key(incoming.filter(reason.isNull()), ["id"], "line_no"),
        rejected,
    )


def with_location_row_count(
    df: DataFrame, rows_to_count: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the location's row count in ``rows_to_count``, or 0 if it has none."""
    counts = rows_to_count.groupBy("location_id").agg(count("*").alias(output_col))
    return df.join(counts, "location_id", "left").fillna({output_col: 0})


def with_total_row(per_location: DataFrame, *count_cols: str) -> DataFrame:
    """Add a grand total row for ``count_cols``, flagged by ``is_total``, even if the input is empty.

    Each row is exploded into a detail copy and a total copy, so the input is evaluated only once.
    """
    group_cols = [
        when(~col("is_total"), col(name)).alias(name)
        for name in per_location.drop(*count_cols).columns
    ]
    exploded = per_location.withColumn("is_total", explode(lit([False, True])))
    zero_total = per_location.sparkSession.range(0, 1, numPartitions=1).select(
        lit(True).alias("is_total"), *(lit(0).alias(name) for name in count_cols)
    )
    grouped = exploded.unionByName(zero_total, allowMissingColumns=True).groupBy(
        "is_total", *group_cols
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in count_cols))
