"""Snapshots of a table's physical layout, and scans with partition pruning by day."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from airledger.functions.times import utc_date
from airledger.operators.calendar import (
    DayRange,
    clamp_to_python_date,
    build_covering_ranges,
    is_in_days,
    on_days,
)
from airledger.sources.tables import Table

# Partition value for rows with a null time, and for all rows of a table without a time column.
DEFAULT_PARTITION_DAY = date.min


@dataclass(frozen=True)
class TableLayout:
    """A table's partition ``folders`` under ``path``, each named ``write=<number>-<id>/day=<date>``.

    A table can also have a ``source``: external Parquet data that is read in place, excluding
    the days ``superseded`` by later writes.
    """

    spark: SparkSession
    table: Table
    path: str
    source: str | None = None
    superseded: frozenset[date] = frozenset()
    folders: tuple[str, ...] = ()

    def by_day(self, day_ranges: Sequence[DayRange] | None = None) -> DataFrame:
        """Read all rows, or those in ``day_ranges``, including ``day`` (a partition column in the folders)."""
        selected_folders = [
            folder
            for folder in self.folders
            if day_ranges is None
            or any(folder_day(folder) in day_range for day_range in day_ranges)
        ]
        dfs = (
            [self._scan(selected_folders)]
            if selected_folders or not self.source
            else []
        )
        if self.source:
            source_df = self.table.read(self.spark, self.source).withColumn(
                "day", partition_day_column(self.table)
            )
            if self.superseded:
                source_df = source_df.filter(~is_in_days("day", self.superseded))
            dfs.append(
                source_df
                if day_ranges is None
                else on_days(source_df, day_ranges, self.table.time_column)
            )
        return reduce(DataFrame.union, dfs)

    def rows(self, day_ranges: Sequence[DayRange] | None = None) -> DataFrame:
        """Read the same rows as :meth:`by_day`, without the ``day`` column."""
        return self.by_day(day_ranges).drop("day")

    def rows_on(self, days: Collection[date]) -> DataFrame:
        """Read the rows for exactly the given days, which need not be contiguous."""
        pruned_layout = replace(self, folders=tuple(self.folders_on(days)))
        return (
            pruned_layout.by_day(
                build_covering_ranges(days) if self.table.time_column else None
            )
            .filter(is_in_days("day", days))
            .drop("day")
        )

    def rows_in(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given folders, which are relative to the table path."""
        return self._scan(folders).drop("day")

    def folders_on(self, days: Collection[date]) -> list[str]:
        """Return the partition folders for the given days."""
        return [folder for folder in self.folders if folder_day(folder) in days]

    def folders_per_day(self) -> dict[date, list[str]]:
        """Group the partition folders by day."""
        folders_by_day = defaultdict(list)
        for folder in self.folders:
            folders_by_day[folder_day(folder)].append(folder)
        return dict(folders_by_day)

    def without_days(self, days: Collection[date]) -> TableLayout:
        """Return a copy of the layout that excludes all rows for the given days."""
        superseded = self.superseded.union(days) if self.source else frozenset()
        remaining_folders = tuple(
            folder for folder in self.folders if folder_day(folder) not in days
        )
        if superseded and not self.table.time_column:
            return replace(self, source=None, folders=remaining_folders)
        return replace(self, superseded=superseded, folders=remaining_folders)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if paths and self.table.time_column:
            reader = self.spark.read.schema(
                f"{self.table.schema}, write string, day date"
            )
            return reader.option("basePath", self.path).parquet(*paths).drop("write")
        df = (
            self.spark.read.schema(self.table.schema).parquet(*paths)
            if paths
            else self.table.empty(self.spark)
        )
        return df.withColumn("day", partition_day_column(self.table))


def partition_day_column(table: Table) -> Column:
    """Return a column expression for each row's partition day."""
    default_day = expr(f"DATE '{DEFAULT_PARTITION_DAY}'")
    if not table.time_column:
        return default_day
    is_date = table.types[table.time_column] == "date"
    return coalesce(
        clamp_to_python_date(
            table.time_column if is_date else utc_date(table.time_column)
        ),
        default_day,
    )


def folder_day(folder: str) -> date:
    """Parse the partition day from a folder name, falling back to ``DEFAULT_PARTITION_DAY``."""
    _, _, day = folder.partition("/day=")
    return date.fromisoformat(day) if day else DEFAULT_PARTITION_DAY


def folder_write(folder: str) -> int:
    """Parse the write sequence number from a folder name."""
    return int(folder.removeprefix("write=").partition("-")[0])
