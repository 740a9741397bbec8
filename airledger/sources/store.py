"""The store: Parquet tables partitioned by day, and a small manifest that lists the active folders.

New rows go into new folders. A day partition is rewritten only if an existing row is updated or deleted.
A job commits by writing the next manifest, so all its tables and its batch ID change atomically.
Files are never overwritten or deleted, so a DataFrame keeps the snapshot it was read from.

The store supports a single writer. If two jobs overlap, the second to commit fails without effect.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    xxhash64,
)

from airledger.operators import bloom
from airledger.operators.calendar import DayRange, build_covering_ranges, is_in_days
from airledger.operators.keys import (
    with_diff_flag,
    difference,
    anti_join,
    filter_new_rows,
)
from airledger.session import run_concurrently, observe_metrics, configure_session
from airledger.sources import files
from airledger.sources.layout import (
    TableLayout,
    folder_day,
    folder_write,
    partition_day_column,
)
from airledger.sources.tables import Table

# Maximum number of changed rows to broadcast. A row of an updatable table is about 100 bytes.
MAX_BROADCAST_CHANGES = 500_000

# Mean file size above which compaction is unnecessary. Smaller files are merged when their partition is rewritten.
LARGE_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class WriteStats:
    """The row ``count`` and partition ``days`` of a write, collected while writing."""

    count: int
    days: frozenset[date]
    _read: Callable[[], DataFrame]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back lazily so that their folders are listed only on first access."""
        return self._read()


class Store:
    """The tables, saved models and published reports under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._in_transaction = False
        latest_path = next(
            files.glob_paths(spark, f"{self.root}/_manifests/*.json"), None
        )
        empty_manifest = {
            "number": 0,
            "writes": 0,
            "tables": {},
            "outputs": {},
            "progress": {},
        }
        self._manifest = (
            json.loads(files.read_text(spark, latest_path))
            if latest_path
            else empty_manifest
        )

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        while files.exists(self.spark, self._next_manifest()):
            self._manifest = json.loads(
                files.read_text(self.spark, self._next_manifest())
            )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll them back if the block raises.

        Reads inside the block see its writes. A nested block joins the outer transaction.
        """
        if self._in_transaction:
            yield
            return
        self.refresh()
        snapshot = copy.deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            if self._manifest != snapshot:
                path = self._next_manifest()
                self._manifest["number"] += 1
                files.create_text_atomically(
                    self.spark, path, json.dumps(self._manifest, indent=1)
                )
        except BaseException:
            self._manifest = snapshot
            raise
        finally:
            self._in_transaction = False

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._manifest["tables"]

    def create(self, table: Table, source: str | None = None) -> None:
        """Create a table if it does not exist. ``source`` points to initial Parquet data, which is read in place."""
        with self.transaction():
            if not self.has(table):
                self._switch(
                    replace(
                        self._blank(table),
                        source=source and files.qualify_path(self.spark, source),
                    )
                )

    def layout(self, table: Table) -> TableLayout:
        """Return the table's current storage layout."""
        if not self.has(table):
            return self._blank(table)
        entry = self._manifest["tables"][table.name]
        superseded = frozenset(map(date.fromisoformat, entry["superseded"]))
        return replace(
            self._blank(table),
            source=entry["source"],
            superseded=superseded,
            folders=(*entry["folders"],),
        )

    def read(self, table: Table, days: Sequence[DayRange] | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``days``. A table that was never written is empty."""
        return self.layout(table).rows(days)

    def by_day(self, table: Table) -> DataFrame:
        """Read the table with its partition column ``day``. Filters and joins on that column prune partitions."""
        return self.layout(table).by_day()

    def write(self, table: Table, df: DataFrame) -> WriteStats:
        """Append ``df``, or upsert it if the table is updatable. Keys must be unique within ``df``."""
        with self.transaction():
            return (
                self._upsert(table, table.conform(df))
                if table.updatable
                else self.append(table, df)
            )

    def write_all(self, changes: Mapping[Table, DataFrame]) -> dict[Table, WriteStats]:
        """Run :meth:`write` for several tables as concurrent Spark jobs in one transaction."""
        writes = [partial(self.write, table, df) for table, df in changes.items()]
        with self.transaction():
            return dict(zip(changes, run_concurrently(self.spark, writes)))

    def append(self, table: Table, df: DataFrame) -> WriteStats:
        """Append rows whose keys are known to be new. No existing row is read or rewritten, even in an updatable table."""
        with self.transaction():
            return self._extend(
                self.layout(table), _repartition_for_write(table, table.conform(df))
            )

    def absent(
        self, table: Table, df: DataFrame, days: Sequence[DayRange] | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the table. If given, ``days`` must cover all of ``df``."""
        return (
            filter_new_rows(df, self.read(table, days), table.key)
            if self.has(table)
            else df
        )

    def insert(
        self, table: Table, df: DataFrame, days: Sequence[DayRange] | None = None
    ) -> WriteStats:
        """Append only the rows that are :meth:`absent`, so that reruns are idempotent."""
        with self.transaction():
            return self.append(table, self.absent(table, df, days))

    def overwrite(self, table: Table, df: DataFrame) -> frozenset[date]:
        """Replace the table's contents with ``df``, which may have duplicate keys, and return the days that changed.

        Unchanged partitions are skipped, and those that only gain rows are appended to.
        """
        with self.transaction():
            layout = self.layout(table)
            staged_df = self.stage(table, table.conform(df)).rows
            diff_by_day = difference(staged_df, layout.rows()).groupBy(
                partition_day_column(table)
            )
            has_deletes_by_day = dict(
                diff_by_day.agg(bool_or(col("surplus") < 0)).collect()
            )
            if has_deletes_by_day:
                rewrite_days, append_days = _split_days_by_flag(has_deletes_by_day)
                changed_days_df = staged_df.withColumn(
                    "day", partition_day_column(table)
                ).filter(is_in_days("day", has_deletes_by_day))
                diff_df = difference(
                    changed_days_df.drop("day"), layout.rows_on(append_days)
                )
                inserts_df = diff_df.withColumn(
                    "copy", explode(sequence(lit(1), "surplus"))
                )
                self._extend(
                    layout.without_days(rewrite_days),
                    _repartition_for_write(table, table.conform(inserts_df)),
                )
            self.create(table)
        return frozenset(has_deletes_by_day)

    def stage(self, table: Table, df: DataFrame) -> WriteStats:
        """Materialize ``df`` in a staging folder without adding it to the table."""
        path = f"{self._blank(table).path}/staged-{uuid.uuid4().hex}"
        df, metrics = observe_metrics(
            df,
            count=F.count("*"),
            days=collect_set(partition_day_column(table)).cast("array<string>"),
        )
        df.write.parquet(path)
        days = frozenset(map(date.fromisoformat, metrics.get["days"]))
        return WriteStats(
            metrics.get["count"], days, partial(table.read, self.spark, path)
        )

    def clear(self, table: Table) -> None:
        """Truncate the table without deleting its files."""
        with self.transaction():
            self._switch(self._blank(table))

    def lay_out(self, table: Table) -> None:
        """Copy any external source data into the store, and compact each day partition into one folder."""
        with self.transaction():
            if self.layout(table).source:
                self._extend(
                    self._blank(table), _repartition_for_write(table, self.read(table))
                )
            self.merge_folders(table, 1)

    def merge_folders(self, table: Table, max_folders: int) -> None:
        """Compact day partitions with more than ``max_folders`` folders. If there are none, no Spark job runs.

        The largest ``max_folders // 2`` folders of each day are left untouched, so that small batches
        of late data do not cause most of an old partition to be rewritten repeatedly.
        """
        with self.transaction():
            layout = self.layout(table)
            folders_to_merge = set()
            for folders in layout.folders_per_day().values():
                if len(folders) > max_folders:
                    folders.sort(
                        key=lambda folder: -files.get_storage_usage(
                            self.spark, [f"{layout.path}/{folder}"]
                        ).bytes
                    )
                    folders_to_merge.update(folders[max_folders // 2 :])
            if folders_to_merge:
                retained_folders = tuple(
                    folder
                    for folder in layout.folders
                    if folder not in folders_to_merge
                )
                compacted_df = _repartition_for_write(
                    table, layout.rows_in(sorted(folders_to_merge))
                )
                self._extend(
                    replace(layout, folders=retained_folders),
                    compacted_df,
                    max(map(folder_write, folders_to_merge)),
                )

    @property
    def writes(self) -> int:
        """The total number of writes to the store."""
        return self._manifest["writes"]

    def days(self, table: Table) -> list[date]:
        """Return the days that have partition folders, newest first. Source data read in place has none."""
        return sorted(self.layout(table).folders_per_day(), reverse=True)

    def days_written_after(self, table: Table, write_number: int) -> set[date]:
        """Return the days that may have received new rows since :attr:`writes` was ``write_number``."""
        return {
            folder_day(folder)
            for folder in self.layout(table).folders
            if folder_write(folder) > write_number
        }

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new folder, register that folder as the output ``name``, and return its path."""
        folder = f"outputs/{name}/{uuid.uuid4().hex}"
        write_fn(f"{self.root}/{folder}")
        with self.transaction():
            self._manifest["outputs"][name] = folder
        return self.output_path(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as the Parquet output ``name``, and return a DataFrame over the written files."""
        return self.spark.read.schema(df.schema).parquet(
            self.save(name, df.write.parquet)
        )

    def publish_all(self, outputs: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Run :meth:`publish` for several outputs as concurrent Spark jobs in one transaction."""
        with self.transaction():
            return run_concurrently(
                self.spark,
                [partial(self.publish, name, df) for name, df in outputs.items()],
            )

    def outputs(self) -> list[str]:
        """Return the names of all saved models and published reports."""
        return sorted(self._manifest["outputs"])

    def output_path(self, name: str) -> str:
        """Return the current path of the output ``name``."""
        if name not in self._manifest["outputs"]:
            raise FileNotFoundError(f"the store at {self.root} has no {name!r}")
        return f"{self.root}/{self._manifest['outputs'][name]}"

    def rename_outputs(self, renames: Mapping[str, str]) -> None:
        """Rename outputs atomically. Only the manifest changes."""
        with self.transaction():
            renamed_outputs = {
                new: self.output_path(old).removeprefix(f"{self.root}/")
                for old, new in renames.items()
            }
            for old in renames:
                del self._manifest["outputs"][old]
            self._manifest["outputs"].update(renamed_outputs)

    def progress(self, name: str) -> Any:
        """Return the last committed position of the job or stream ``name``, or ``None``."""
        return self._manifest["progress"].get(name)

    def record_progress(self, name: str, position: Any) -> None:
        """Record a job's or stream's position, a small JSON value, atomically with the transaction's writes."""
        with self.transaction():
            self._manifest["progress"][name] = position

    def _upsert(self, table: Table, df: DataFrame) -> WriteStats:
        """Rewrite the partitions in which an existing row changes, and append new rows to the others.

        If the changes are too large to broadcast, a Bloom filter limits the join to existing rows that may match.
        """
        self.create(table)
        layout = self.layout(table)
        changes = self.stage(table, df)
        if not changes.count:
            return changes
        can_broadcast = changes.count <= MAX_BROADCAST_CHANGES
        changes_df = broadcast(changes.rows) if can_broadcast else changes.rows
        bloom_kwargs = {
            "members": changes.rows,
            "key": xxhash64(*table.key),
            "expected": changes.count,
        }
        rewrite_days, duplicate_days = changes.days, set()

        def filter_candidates(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df
                if can_broadcast
                else bloom.bloom_semi_join(existing_df, **bloom_kwargs)
            )

        if table.time_column:
            matched_df = with_diff_flag(
                filter_candidates(layout.rows_on(changes.days)), changes_df, table.key
            )
            rewrite_days, duplicate_days = _split_days_by_flag(
                dict(
                    matched_df.groupBy(partition_day_column(table))
                    .agg(bool_or("differs"))
                    .collect()
                )
            )
        upserts_df = (
            filter_new_rows(
                changes.rows,
                filter_candidates(layout.rows_on(duplicate_days)),
                table.key,
            )
            if duplicate_days
            else changes.rows
        )

        rewrite_df = layout.rows_on(rewrite_days)
        retained_df = anti_join(filter_candidates(rewrite_df), changes_df, table.key)
        if not can_broadcast:
            retained_df = retained_df.union(
                bloom.bloom_anti_join(rewrite_df, **bloom_kwargs)
            )
        if can_broadcast and _are_days_compacted(layout, rewrite_days):
            partitioned_df = retained_df.withColumn(
                "day", partition_day_column(table)
            ).union(_repartition_for_write(table, upserts_df))
        else:
            partitioned_df = _repartition_for_write(
                table, retained_df.union(upserts_df)
            )
        self._extend(layout.without_days(rewrite_days), partitioned_df)
        return changes

    def _extend(
        self,
        base_layout: TableLayout,
        partitioned_df: DataFrame,
        write_number: int | None = None,
    ) -> WriteStats:
        """Write ``partitioned_df``, which must have a ``day`` column, and set the table to ``base_layout`` plus the new folders.

        Compaction passes the latest ``write_number`` among the merged folders, so that their rows do not appear new.
        """
        self._manifest["writes"] += 1
        write_folder = (
            f"write={write_number or self.writes:09d}-{uuid.uuid4().hex[:12]}"
        )
        path = f"{base_layout.path}/{write_folder}"
        df, metrics = observe_metrics(partitioned_df, count=F.count("*"))
        if base_layout.table.time_column:
            df.write.partitionBy("day").parquet(path)
            new_folders = [
                f"{write_folder}/{entry}"
                for entry in files.list_dir(self.spark, path)
                if entry.startswith("day=")
            ]
        else:
            df.drop("day").write.parquet(path)
            new_folders = [write_folder] if metrics.get["count"] else []
        self._switch(replace(base_layout, folders=(*base_layout.folders, *new_folders)))
        return WriteStats(
            metrics.get["count"],
            frozenset(map(folder_day, new_folders)),
            partial(base_layout.rows_in, new_folders),
        )

    def _blank(self, table: Table) -> TableLayout:
        return TableLayout(self.spark, table, f"{self.root}/tables/{table.name}")

    def _switch(self, layout: TableLayout) -> None:
        superseded = sorted(map(str, layout.superseded))
        entry = {
            "source": layout.source,
            "superseded": superseded,
            "folders": list(layout.folders),
        }
        self._manifest["tables"][layout.table.name] = entry

    def _next_manifest(self) -> str:
        return f"{self.root}/_manifests/{self._manifest['number'] + 1:012d}.json"


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Add ``day`` and rebalance partitioned tables by it, which splits skewed days and writes small ones as one file."""
    with_day_df = df.withColumn("day", partition_day_column(table))
    return with_day_df.hint("rebalance", "day") if table.time_column else with_day_df


def _split_days_by_flag(flags: Mapping[date, bool]) -> tuple[set[date], set[date]]:
    flagged = {day for day, flag in flags.items() if flag}
    return flagged, flags.keys() - flagged


def _are_days_compacted(layout: TableLayout, days: Collection[date]) -> bool:
    """Return whether ``days`` are already partitioned into files large enough to rewrite without a shuffle."""
    if layout.source and not layout.superseded.issuperset(days):
        return False
    usage = files.get_storage_usage(
        layout.spark, [f"{layout.path}/{folder}" for folder in layout.folders_on(days)]
    )
    return usage.bytes > usage.files * LARGE_FILE_BYTES
