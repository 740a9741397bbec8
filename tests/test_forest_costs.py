"""Shuffle, disk and task costs of train/test splitting, forest training and scoring."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from airledger.jobs import train
from airledger.models import binned_forest, evaluation, splits
from airledger.models.regression import ForestSettings, fit_forest
from airledger.operators.features import build_training_examples
from airledger.session import get_shared_dir
from airledger.sources.tables import DAILY
from tests.probes import work_of
from tests.rows import values

BINNED_SETTINGS = ForestSettings(trees=3, max_depth=2, max_mllib_examples=0)
LOCATIONS, DAYS = 1000, 48
NUM_EXAMPLES = LOCATIONS * (DAYS - 7)


@pytest.fixture
def daily(spark):
    date_expr = f"date_add(DATE '2026-05-01', int(id div {LOCATIONS})) AS date"
    columns = (
        f"id % {LOCATIONS} AS location_id",
        date_expr,
        "pmod(hash(id), 200) AS max_aqi",
        "false AS is_interpolated",
    )
    return spark.range(LOCATIONS * DAYS).selectExpr(*columns)


@pytest.fixture
def bytes_kept(spark):
    """Return a function that measures the bytes in files added to the shared directory during the test."""
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.rglob("*"))
    return lambda: sum(
        path.stat().st_size
        for path in set(shared_dir.rglob("*")) - existing_paths
        if path.is_file()
    )


def test_split_by_position_shuffles_once_with_bounded_disk_usage(
    spark, daily, bytes_kept
):
    with work_of(spark) as metrics:
        split = splits.split_by_position(build_training_examples(daily))
    assert split.n_train == split.train.count() == NUM_EXAMPLES * 4 // 5
    assert metrics.shuffled_rows < 1.2 * LOCATIONS * DAYS
    assert 0 < bytes_kept() < 16 * NUM_EXAMPLES


@pytest.mark.parametrize(
    "location", ["nullif(id % 7, 3)", "if(id < 95, NULL, id)", "id", "bigint(NULL)"]
)
def test_split_by_position_is_exact_with_null_and_duplicate_keys(spark, location):
    df = spark.range(101).selectExpr(
        f"{location} AS location_id", "date_from_unix_date(nullif(id % 3, 1)) AS date"
    )
    split = splits.split_by_position(df, numbered=True)
    expected = [
        (row_number, *row, row_number <= 80, row_number > 80)
        for row_number, row in enumerate(values(df), 1)
    ]
    assert values(split.examples) == expected


def test_binned_forest_does_not_cache_training_examples(daily, monkeypatch):
    split = splits.split_by_position(build_training_examples(daily))
    monkeypatch.setattr(
        type(daily), "persist", lambda *_: pytest.fail("the examples were cached")
    )
    assert not fit_forest(split.train, BINNED_SETTINGS).is_blank


def random_tree(
    depth: int, num_bins: int
) -> tuple[binned_forest.TreeEnsemble, np.ndarray, np.ndarray]:
    """Return a random tree, binned examples, and each example's leaf index from a node-by-node traversal."""
    rng = np.random.default_rng(depth)
    num_leaves = 1 << depth
    num_examples = 1001
    tree = binned_forest.TreeEnsemble(
        *(rng.integers(limit, size=(1, num_leaves)) for limit in (5, num_bins, 500))
    )
    bins = rng.integers(num_bins, size=(5, num_examples)).astype(
        np.min_scalar_type(num_bins - 1)
    )
    nodes = np.ones(num_examples, int)
    for _ in range(depth):
        nodes = 2 * nodes + (
            bins[tree.feature[0, nodes], np.arange(num_examples)]
            > tree.last_left[0, nodes]
        )
    return tree, bins, nodes - num_leaves


@pytest.mark.parametrize(
    ("depth", "width"), [(1, 1), (2, 256), (8, 64), (9, 64), (11, 300)]
)
def test_histogram_subtraction_recovers_sibling_histograms(depth, width):
    tree, bins, leaves = random_tree(depth, width)
    terms = 1 + 1j * np.arange(len(leaves))
    expected = np.zeros((5, 1 << depth, width), complex)
    np.add.at(expected, (np.arange(5)[:, None], leaves, bins), terms)
    is_summed = np.resize([True, False, False, True, False, True], 1 << depth)
    child_histograms = np.zeros_like(expected[:, ::2])

    layout = binned_forest.TreeLayout(tree, 0, width)
    indices, parents = binned_forest.BinnedBlock(bins, width).reaching(
        layout, is_summed, np.ones(len(leaves), bool)
    )
    np.add.at(
        child_histograms,
        (np.arange(5)[:, None], parents, bins[:, indices]),
        terms[indices],
    )
    pairs = [(0, (child_histograms, expected[:, ::2] + expected[:, 1::2]))]
    ((_, histograms),) = binned_forest._add_sibling_histograms(
        SimpleNamespace(value=(tree, [is_summed])), pairs
    )
    assert np.array_equal(histograms, expected)


def test_walk_forward_has_bounded_disk_usage(daily, bytes_kept):
    folds_df = evaluation.walk_forward(build_training_examples(daily), BINNED_SETTINGS)
    assert values(folds_df, "n_train", "n_test") == [(24 * LOCATIONS, 16 * LOCATIONS)]
    assert 0 < bytes_kept() < 16 * NUM_EXAMPLES


def test_small_partitions_are_packed_in_few_tasks_without_changing_sampling(
    spark, daily, monkeypatch
):
    task_count = spark.sparkContext.accumulator(0)
    original_pack = binned_forest._packed
    monkeypatch.setattr(
        binned_forest,
        "_packed",
        lambda *args: task_count.add(1) or original_pack(*args),
    )
    examples_df = build_training_examples(daily)
    forest = fit_forest(
        examples_df,
        ForestSettings(trees=3, max_mllib_examples=0, examples_per_task=3000),
    )
    assert values(
        forest.predict(examples_df).agg(F.sum(floor(col("prediction") * 1000)))
    ) == [4090860903]
    assert 0 < task_count.value <= spark.sparkContext.defaultParallelism


def test_challenger_and_forest_are_fitted_concurrently(store, daily, monkeypatch):
    start_barrier = Barrier(2, timeout=30)

    def with_barrier(fit):
        def wait_and_fit(*args):
            start_barrier.wait()
            return fit(*args)

        return wait_and_fit

    for name in ("fit_forest", "fit_least_squares"):
        monkeypatch.setattr(train, name, with_barrier(getattr(train, name)))
    store.write(DAILY, daily.filter("date <= '2026-05-08'"))
    assert values(train.try_challenger(store, BINNED_SETTINGS), "n_test") == [
        LOCATIONS // 5
    ]


@pytest.mark.parametrize(
    ("depth", "width"), [(0, 1), (3, 256), (8, 64), (10, 64), (14, 300)]
)
def test_block_leaf_indices_match_reference_traversal(depth, width):
    tree, bins, leaves = random_tree(depth, width)
    assert np.array_equal(
        binned_forest.BinnedBlock(bins, width).leaves(
            binned_forest.TreeLayout(tree, 0, width)
        ),
        leaves,
    )


def test_split_by_date_has_bounded_disk_usage(daily, bytes_kept):
    split = splits.split_by_date(build_training_examples(daily))
    assert (split.n_train, split.train.count(), split.test.count()) == (
        32 * LOCATIONS,
        32 * LOCATIONS,
        9 * LOCATIONS,
    )
    assert 0 < bytes_kept() < 16 * NUM_EXAMPLES


def test_learning_curve_has_bounded_disk_usage(daily, bytes_kept):
    curve_df = evaluation.learning_curve(
        build_training_examples(daily), (7,), BINNED_SETTINGS
    )
    assert values(curve_df, "n_train", "n_test") == [(7 * LOCATIONS, 34 * LOCATIONS)]
    assert 0 < bytes_kept() < 16 * NUM_EXAMPLES
