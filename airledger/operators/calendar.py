"""UTC date ranges and filters that support predicate pushdown and partition pruning in Parquet scans."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, date_add, expr, lit, when

from airledger.functions.times import as_utc

# Above this many ranges, evaluating the filter costs more than data skipping saves.
MAX_RANGES = 16


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. ``date.min`` and ``date.max`` mean unbounded."""

    first: date
    last: date = date.max

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of(cls, timestamp: datetime) -> DayRange:
        """Return a single-day range for the UTC date of ``timestamp``."""
        return cls(as_utc(timestamp).date(), as_utc(timestamp).date())

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def holds_day(self, day: str) -> Column:
        """Return a predicate that checks whether a date column is in the range."""
        return self._holds(day, f"DATE '{self.first}'", f"DATE '{self.last}'")

    def holds_instant(self, column: str) -> Column:
        """Return a predicate that checks whether a timestamp column is in the range."""
        return self._holds(
            column,
            f"TIMESTAMP '{self.first} 00:00:00Z'",
            f"TIMESTAMP '{self.last} 23:59:59.999999Z'",
        )

    def day_at(self, offset: Column) -> Column:
        """Return the date ``offset`` days after the start of the range."""
        return date_add(lit(self.first), offset.cast("int"))

    def _holds(self, column: str, start: str, end: str) -> Column:
        lower = "true" if self.first == date.min else f"`{column}` >= {start}"
        upper = "true" if self.last == date.max else f"`{column}` <= {end}"
        return expr(f"{lower} AND {upper}")


def clamp_to_python_date(day: Column | str) -> Column:
    """Clamp a date column to Python's supported range, since faulty clocks can produce dates outside it."""
    day = col(day) if isinstance(day, str) else day
    earliest = expr(f"DATE '{date.min}'")
    latest = expr(f"DATE '{date.max}'")
    return when(day < earliest, earliest).when(day > latest, latest).otherwise(day)


def build_covering_ranges(
    days: Iterable[date], max_ranges: int = MAX_RANGES
) -> list[DayRange]:
    """Return at most ``max_ranges`` ranges that cover all ``days`` with as few extra days as possible."""
    sorted_days = sorted(set(days))
    if not sorted_days:
        return []
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_days)
        if (after - before).days > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    starts = [sorted_days[0], *(after for _, after in largest_gaps)]
    ends = [*(before for before, _ in largest_gaps), sorted_days[-1]]
    return [DayRange(start, end) for start, end in zip(starts, ends)]


def split_days_by_row_count(
    rows_per_day: Mapping[date, int], max_sparse_rows: int
) -> tuple[list[DayRange], list[DayRange]]:
    """Split days into dense and sparse ranges, with at most ``max_sparse_rows`` rows across all sparse days."""
    days_by_count = sorted(rows_per_day, key=rows_per_day.get)
    running_totals = accumulate(rows_per_day[day] for day in days_by_count)
    dense = build_covering_ranges(
        day
        for day, total in zip(days_by_count, running_totals)
        if total > max_sparse_rows
    )
    return dense, build_covering_ranges(
        day for day in rows_per_day if not any(day in day_range for day_range in dense)
    )


def collect_distinct_days(rows: DataFrame, day: Column | str) -> set[date]:
    """Collect the distinct days in ``rows`` to the driver."""
    return set(rows.agg(collect_set(clamp_to_python_date(day))).first()[0])


def collect_day_ranges(rows: DataFrame, day: Column | str) -> list[DayRange]:
    """Return ranges that cover the days in ``rows``. Collects one value per distinct day."""
    return build_covering_ranges(collect_distinct_days(rows, day))


def collect_day_ranges_per_column(
    rows: DataFrame, *days: Column | str
) -> list[list[DayRange]]:
    """Compute :func:`collect_day_ranges` for multiple date columns in a single pass."""
    return [
        build_covering_ranges(dates)
        for dates in rows.agg(
            *(collect_set(clamp_to_python_date(day)) for day in days)
        ).first()
    ]


def on_days(
    rows: DataFrame, days: Sequence[DayRange], column: str = "timestamp_utc"
) -> DataFrame:
    """Filter to rows whose date or timestamp ``column`` falls within any range in ``days``."""
    build_predicate = (
        DayRange.holds_day
        if dict(rows.dtypes)[column] == "date"
        else DayRange.holds_instant
    )
    return rows.filter(
        any_of([build_predicate(day_range, column) for day_range in days])
    )


def prune_day_partitions(
    partitioned_df: DataFrame, filter_df: DataFrame, day: Column | str
) -> DataFrame:
    """Filter ``partitioned_df`` to the day partitions that match a ``day`` value in ``filter_df``.

    Uses dynamic partition pruning instead of collecting the days. Spark broadcasts the distinct days
    (fewer than four million are possible) and skips the other partitions at runtime.
    """
    # Dynamic partition pruning requires a filter on the build side; Spark cannot tell that this one is a no-op.
    distinct_days = (
        filter_df.groupBy(clamp_to_python_date(day).alias("day"))
        .count()
        .filter("count > 0")
    )
    return partitioned_df.join(broadcast(distinct_days), "day", "left_semi").select(
        *partitioned_df.columns
    )


def is_in_days(column: str, days: Collection[date]) -> Column:
    """Return a predicate that checks whether a date column is in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"`{column}` IN ({date_literals})") if days else lit(False)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR. An empty sequence evaluates to false."""
    return reduce(or_, conditions, lit(False))
