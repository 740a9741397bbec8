"""Skew handling for similarity joins: distribute the comparisons in an oversized cell across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from airledger.llm.tasks import materialize


def with_tile_pairs(
    df: DataFrame, cell_columns: Sequence[str], tile_size: int
) -> DataFrame:
    """Hash-partition each cell by ``node`` into tiles of about ``tile_size`` rows, and generate all tile pairs.

    Each row is assigned a ``tile`` and replicated for each pair ``low_tile <= high_tile`` that includes
    it. Any two rows of a cell therefore share a group of at most two tiles. Nearly all cells fit in
    a single tile and are not replicated.
    """
    tile_counts_df = df.groupBy(*cell_columns).agg(
        ceil(count("*") / tile_size).cast("int").alias("tiles")
    )
    skewed_cells_df = materialize(tile_counts_df.filter("tiles > 1"), "crowded-cells")
    num_tiles = coalesce("tiles", lit(1))
    paired_df = df.join(skewed_cells_df, list(cell_columns), "left").select(
        *df.columns,
        pmod(F.hash("node"), num_tiles).alias("tile"),
        explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
    )
    pair_columns = {
        "low_tile": least("tile", "partner"),
        "high_tile": greatest("tile", "partner"),
    }
    return paired_df.withColumns(pair_columns).drop("partner")
