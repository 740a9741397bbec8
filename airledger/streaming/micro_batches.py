"""Read a landing folder as a stream, and apply each micro-batch to the store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from airledger.jobs.setup import compact_day_partitions
from airledger.operators.ordering import compute_quantile_bounds
from airledger.session import cached, configured, configure_session, new_scratch_path
from airledger.sources import files
from airledger.sources.store import Store
from airledger.sources.tables import Table

# How long a stream retains state for deduplicating redelivered rows.
DEDUP_RETENTION = timedelta(hours=2)

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_landing(
    spark: SparkSession, table: Table, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files that land in ``folder`` as a stream with the table's schema.

    Each batch reads all available files. File order does not reflect row order, so limiting files per
    trigger could process rows out of order. Use :func:`replay_backlog` to split a backlog safely.
    """
    return (
        configure_session(spark)
        .readStream.format(file_format)
        .schema(table.schema)
        .load(folder)
    )


def build_trigger_options(interval: str | None) -> dict[str, object]:
    """Return options to trigger every ``interval`` (e.g. '5 minutes') or, if unset, process available data and stop."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def apply_to_store(
    store: Store,
    name: str,
    stream: DataFrame,
    apply: Callable[[DataFrame], object],
    interval: str | None = None,
    stateful: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply`` on each micro-batch, inside a store transaction.

    The batch ID is committed with the batch's writes, so a batch that Spark redelivers after a
    failure is skipped. The query's checkpoint is kept in the store under ``name``.

    Spark saves the state of a ``stateful`` stream as it computes a batch, so each batch is fully materialized
    exactly once, even if it is skipped. Empty batches, which only evict state, are not applied.

    Spark also disables adaptive query execution for stateful streams. It is restored once a batch is materialized:
    without it, joins on skewed locations are not split, and every task writes a file to every day partition.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"{name}/{query_id(batch_df)}"
        with store.transaction():
            last_batch_id = store.progress(progress_key)
            if last_batch_id is None or batch_id > last_batch_id:
                apply(batch_df)
                store.record_progress(progress_key, batch_id)
        compact_day_partitions(store)

    def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                with configured(
                    batch_df.sparkSession,
                    _AQE_ENABLED_KEY,
                    store.spark.conf.get(_AQE_ENABLED_KEY),
                ):
                    apply_once(batch_df, batch_id)

    return (
        stream.writeStream.foreachBatch(
            materialize_and_apply if stateful else apply_once
        )
        .outputMode(output_mode)
        .option("checkpointLocation", _checkpoint_path(store, name))
        .trigger(**build_trigger_options(interval))
        .start()
    )


def query_id(batch_df: DataFrame) -> str:
    """Return the ID of the batch's streaming query. It is tied to the checkpoint, so a new checkpoint gets a new ID."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def has_checkpoint(store: Store, name: str) -> bool:
    """Return whether the query ``name`` has a checkpoint in the store from an earlier run."""
    return files.exists(store.spark, _checkpoint_path(store, name))


def make_snapshot_check(get_version: Callable[[], object]) -> Callable[[], None]:
    """Return a check that raises if the static tables joined to a stream have changed, according to ``get_version``."""
    initial_version = get_version()

    def check_snapshot() -> None:
        if get_version() != initial_version:
            raise RuntimeError(
                "another job has changed a table that this stream is joined with; start it again"
            )

    return check_snapshot


def deduplicate_stream(
    stream: DataFrame, memory: timedelta = DEDUP_RETENTION
) -> DataFrame:
    """Drop exact duplicates of rows seen within roughly the retention period ``memory``.

    Spark's state holds two numbers per row and evicts them after that period. The watermark uses
    processing time rather than event time, so no row is ever dropped for being late.
    Duplicates that arrive after eviction pass through and are left to the store's own deduplication.
    """
    hashed_df = stream.withColumns(
        {"_content": xxhash64(struct("*")), "_seen_at": current_timestamp()}
    )
    watermarked_df = hashed_df.withWatermark(
        "_seen_at", f"{memory // timedelta(milliseconds=1)} milliseconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(
        ["ingest_seq", "_content"]
    ).select(*stream.columns)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in the block, so that state that grows with every row stays off-heap.

    A provider already set on the session or recorded in an existing checkpoint takes precedence.
    """
    return configured(
        spark,
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER,
    )


def replay_backlog(
    table: Table,
    backlog_df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    order_by: Column | str = "ingest_seq",
    batches: int = 3,
) -> None:
    """Replay ``backlog_df`` through a streaming job in roughly equal batches, split on the integer column ``order_by``.

    Executors write each batch to the landing folder in parallel, in any number of files. The query then starts,
    processes the batch and stops, so every batch after the first resumes from the checkpoint.
    """
    spark = backlog_df.sparkSession
    landing_path = new_scratch_path(spark, f"landing-{table.name}")
    order_column = col(order_by) if isinstance(order_by, str) else order_by
    bounds = [
        int(bound)
        for bound in compute_quantile_bounds(
            backlog_df.select(order_column.alias("place")), "place", batches
        )
    ]
    for lower_bound, upper_bound in pairwise([None, *bounds, None]):
        batch_df = (
            backlog_df
            if lower_bound is None
            else backlog_df.filter(order_column > lower_bound)
        )
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(order_column <= upper_bound)
        )
        batch_df.write.mode("append").parquet(landing_path)
        start_query(read_landing(spark, table, landing_path)).awaitTermination()


def _checkpoint_path(store: Store, name: str) -> str:
    return f"{store.root}/_streams/{name}"
