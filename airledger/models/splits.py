"""Train/test splits that preserve time series order."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date

from airledger.operators.keys import Key, join_on_key
from airledger.operators.ordering import compute_group_offsets
from airledger.session import materialize_to_parquet

TRAIN_FRACTION = Fraction(4, 5)

# Below this count there is too little data for a holdout, so all examples are used for both training and testing.
MIN_EXAMPLES_TO_HOLD_OUT = 20


@dataclass(frozen=True)
class TrainTestSplit:
    """Materialized examples with ``in_train`` and ``in_test`` flags, plus the training set size."""

    examples: DataFrame
    n_train: int

    @property
    def train(self) -> DataFrame:
        """The training examples."""
        return self.examples.filter("in_train")

    @property
    def test(self) -> DataFrame:
        """The held-out examples."""
        return self.examples.filter("in_test")


def split_by_position(
    examples: DataFrame, ratio: Fraction = TRAIN_FRACTION, numbered: bool = False
) -> TrainTestSplit:
    """Split in location and date order, training on the first ``ratio`` and holding out the last locations.

    The split boundary is derived from per-location counts to avoid a global sort. If ``numbered``
    is set, a join adds a global ``row_no`` in the same order.
    """
    row_number = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
    ranked = materialize_to_parquet(
        examples.withColumn("_place", row_number), "examples"
    )
    offsets, total = compute_group_offsets(ranked, "location_id")
    skip_holdout = total < MIN_EXAMPLES_TO_HOLD_OUT
    n_train = total if skip_holdout else int(total * ratio)
    in_train = lit(False)
    if n_train:
        (last,) = offsets.filter(
            (n_train - col("rows_before")).between(1, col("count"))
        ).collect()
        end = struct(
            lit(last.location_id).alias("location_id"),
            lit(n_train - last.rows_before).alias("_place"),
        )
        in_train = struct("location_id", "_place") <= end
    flagged = ranked.withColumns(
        {"in_train": in_train, "in_test": ~in_train | lit(skip_holdout)}
    )
    if numbered:
        with_offsets = join_on_key(flagged, offsets, Key((), nullable=("location_id",)))
        flagged = with_offsets.select(
            (col("rows_before") + col("_place")).alias("row_no"), *flagged.columns
        )
    return TrainTestSplit(flagged.drop("_place"), n_train)


def split_by_date(
    examples: DataFrame, ratio: Fraction = TRAIN_FRACTION
) -> TrainTestSplit:
    """Train on the earliest ``ratio`` of distinct dates, holding out the latest dates across all locations."""
    examples = materialize_to_parquet(examples, "examples")
    epoch_day = unix_date("date")
    date_counts = sorted(examples.groupBy(epoch_day).count().collect())
    train_date_counts = dict(date_counts[: int(len(date_counts) * ratio)])
    in_train = epoch_day <= max(train_date_counts) if train_date_counts else lit(False)
    n_train = sum(train_date_counts.values())
    return TrainTestSplit(
        examples.withColumns({"in_train": in_train, "in_test": ~in_train}), n_train
    )
