"""Join, deduplicate and merge rows by key."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct


@dataclass(frozen=True)
class Key:
    """The columns that identify a row. ``nullable`` columns are compared with null-safe equality."""

    required: tuple[str, ...]
    nullable: tuple[str, ...] = ()

    def __iter__(self) -> Iterator[str]:
        return iter(self.required + self.nullable)


LOCATION_KEY = Key(("location_id",))
READING_KEY = Key(("location_id", "timestamp_utc"), nullable=("pollutant",))
DAY_KEY = Key(("location_id", "date"))
FORECAST_KEY = Key(("location_id", "target_date"), nullable=("model_name",))


def join_on_key(
    left: DataFrame, right: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [col(name) == col(right_aliases[name]) for name in key.required]
    conditions += [
        col(name).eqNullSafe(col(right_aliases[name])) for name in key.nullable
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return join_on_key(left, right.select(*key), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return join_on_key(left, right.select(*key), key, "left_anti")


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, key: Key, narrow: bool = True
) -> DataFrame:
    """Like :func:`anti_join`, optimized for a batch with unique keys against a much larger table.

    An anti-join can only broadcast its right side, so the table is first filtered to the batch's
    keys (pass ``narrow=False`` if it already is). A small batch is then broadcast, and the table is
    never shuffled. For a large batch, the table's keys are deduplicated before their only shuffle,
    so repeated keys cannot cause skew.
    """
    # Struct equality treats null fields as equal. An equi-join on a struct can reuse the
    # partitioning from distinct(), which a null-safe comparison cannot.
    struct_cols = [struct(*key.nullable).alias("_nullable")] if key.nullable else []
    existing_keys = existing.select(*key.required, *struct_cols).distinct()
    if narrow:
        existing_keys = existing_keys.join(
            batch.select(*key.required, *struct_cols),
            existing_keys.columns,
            "left_semi",
        )
    return (
        batch.select("*", *struct_cols)
        .join(existing_keys, existing_keys.columns, "left_anti")
        .select(*batch.columns)
    )


def with_diff_flag(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Return ``left`` rows matched by key in ``right``, with ``differs`` true if any column differs."""
    row_struct = struct(*left.columns)
    joined = join_on_key(left, right.select(*key, row_struct.alias("_other")), key)
    return joined.select(*left.columns, (row_struct != col("_other")).alias("differs"))


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with ``surplus`` as the left count minus the right."""
    signed = left.withColumn("surplus", lit(1)).unionByName(
        right.withColumn("surplus", lit(-1))
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def keep_first_per_key(
    df: DataFrame, key: Key | Sequence[str], *sort_cols: Column | str
) -> DataFrame:
    """Return the first row for each key, ordered by ``sort_cols``."""
    return _deduplicate_by_key(df, list(key), min_by, sort_cols)


def keep_last_per_key(
    df: DataFrame, key: Key | Sequence[str], *sort_cols: Column | str
) -> DataFrame:
    """Return the last row for each key, ordered by ``sort_cols``. Nulls sort first."""
    return _deduplicate_by_key(df, list(key), max_by, sort_cols)


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Drop duplicates from at-least-once delivery. Rows with the same ``ingest_seq`` are identical."""
    return df.distinct()


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: list[str],
    agg_func: Callable[[Column, Column], Column],
    sort_cols: Sequence[Column | str],
) -> DataFrame:
    """Deduplicate by aggregation, so each task shuffles one row per key even when keys are skewed."""
    value_struct = struct(*(name for name in df.columns if name not in key_cols))
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(value_struct, struct(*sort_cols)).alias("_picked")
    )
    return deduplicated.select(*key_cols, "_picked.*").select(*df.columns)
