"""Spark session configuration, shared storage for intermediate data, and execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 4

_SQL_DEFAULTS = {
    # The default timestamp encoding has no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON and must not cause all of a response's records to be dropped.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split join partitions skewed by high-volume locations, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow coalescing cached batches so that small ones are not written as hundreds of files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # File creation dominates the cost of small files, so writing many day partitions needs many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Listing a year of day partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "366",
}

_APPLICATION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the library's jobs. ``settings`` override the defaults."""
    options = {**_APPLICATION_DEFAULTS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults the library relies on, without overriding explicitly set values."""
    for name, value in _SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override one SQL setting within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/airledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint_df`, but as Parquet for compact storage and column pruning."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Collect aggregate ``metrics`` during the first action on the returned DataFrame, without an extra job.

    Run the action directly on that DataFrame. Spark counts each result-stage task once regardless of
    retries, but may double-count a re-executed shuffle map task.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before work that costs far more than a shuffle.

    A few small, highly compressed files would otherwise be parsed by only a few tasks. A scan with
    enough partitions to use most cores, as any large scan has, is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if 2 * df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Wait for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
