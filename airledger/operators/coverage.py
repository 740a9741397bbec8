"""Daily data coverage per location over a date range. Interpolated rows count as present.

Each location's dates are aggregated into a bitmap before the shuffle, so the full location-by-date
grid is never joined or shuffled. It is exploded only when needed, in the final stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    flatten,
    floor,
    getbit,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from airledger.functions.aqi import POLLUTANT_BY_CODE, code_of_pollutant
from airledger.functions.times import compact_date
from airledger.operators.calendar import DayRange
from airledger.operators.locations import filter_known_locations, select_location_names
from airledger.operators.ordering import number_rows

_WORD_BITS = 64
_NAMES_PER_CHUNK = 128


def presence_matrix(
    locations: DataFrame, daily: DataFrame, calendar: DayRange
) -> DataFrame:
    """Return each location's ``has_data`` array (0 or 1 per calendar day) and ``days_present`` count."""
    word_cols = [f"_word{index}" for index in range(-(-len(calendar) // _WORD_BITS))]
    day_offset = datediff("date", lit(calendar.first))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), day_offset % _WORD_BITS)
    day_bits = daily.filter(calendar.holds_day("date")).select(
        "location_id",
        floor(day_offset / _WORD_BITS).alias("word"),
        bit_mask.alias("bit"),
    )
    bitmaps = day_bits.groupBy("location_id").agg(
        *(
            bit_or(when(col("word") == index, col("bit"))).alias(name)
            for index, name in enumerate(word_cols)
        )
    )
    has_data = transform(
        sequence(lit(0), lit(len(calendar) - 1)),
        lambda day: getbit(
            col("bitmap")[(day / _WORD_BITS).cast("int")], day % _WORD_BITS
        ).cast("int"),
    )
    days_present = sum(bit_count(name) for name in word_cols)
    return (
        select_location_names(locations)
        .join(bitmaps, "location_id", "left")
        .fillna(0, word_cols)
        .withColumn("bitmap", array(*word_cols))
        .select(
            "location_id",
            "name",
            has_data.alias("has_data"),
            days_present.alias("days_present"),
        )
    )


def build_presence_flags(
    locations: DataFrame, daily: DataFrame, calendar: DayRange
) -> DataFrame:
    """Return one row per location and calendar day, with ``has_data`` set to 0 or 1."""
    exploded = presence_matrix(locations, daily, calendar).select(
        "location_id", "name", posexplode_outer("has_data").alias("offset", "has_data")
    )
    return exploded.select(
        "location_id", "name", calendar.day_at(col("offset")).alias("date"), "has_data"
    )


def pivot_presence_by_name(
    locations: DataFrame, daily: DataFrame, calendar: DayRange, names: Sequence[str]
) -> DataFrame:
    """Pivot the presence flags for charting: one row per date and a 0/1 column for each of ``names``."""
    flags = build_presence_flags(
        locations.filter(col("name").isin(list(names))), daily, calendar
    )
    return flags.groupBy("date").pivot("name", list(names)).agg(F.max("has_data"))


def index_location_names(locations: DataFrame) -> DataFrame:
    """Return each distinct ``name`` with its 1-based ``position`` in code point order."""
    numbered, _ = number_rows(locations.select("name").dropna().distinct(), "name")
    return numbered.withColumnRenamed("row_no", "position")


def presence_by_name(
    locations: DataFrame, daily: DataFrame, calendar: DayRange, name_index: DataFrame
) -> DataFrame:
    """Return each calendar day's ``has_data`` array and ``names_present`` count.

    The array has a 0/1 flag per name from :func:`index_location_names`, set if any location with
    that name has data. Flags are collected in chunks first, so each day's task concatenates a few
    arrays instead of sorting one row per name.
    """
    flags = (
        build_presence_flags(locations, daily, calendar)
        .groupBy("name", "date")
        .agg(F.max("has_data").alias("has_data"))
    )
    chunk_id = floor(col("position") / _NAMES_PER_CHUNK).alias("stretch")
    chunks = (
        flags.join(name_index, "name")
        .groupBy("date", chunk_id)
        .agg(_collect_sorted_flags("position").alias("has_data"))
    )
    flags_by_date = chunks.groupBy("date").agg(
        flatten(_collect_sorted_flags("stretch")).alias("has_data")
    )

    date_spine = locations.sparkSession.range(len(calendar)).select(
        calendar.day_at(col("id")).alias("date")
    )
    presence = date_spine.join(flags_by_date, "date", "left").withColumn(
        "has_data", coalesce("has_data", array())
    )
    return presence.withColumn(
        "names_present", size(array_remove("has_data", 0)).cast("bigint")
    )


def presence_preview(
    locations: DataFrame, daily: DataFrame, calendar: DayRange, num_rows: int = 10
) -> DataFrame:
    """Return the first ``num_rows`` presence flags by name, date and location, numbered from 1.

    Every location has a flag for the first calendar day, so only the first ``num_rows`` locations
    by name and id can appear in the result. Only those are exploded.
    """
    top_locations = locations.orderBy("name", "id").limit(num_rows)
    sort_cols = ("name", "date", "location_id")
    flags = build_presence_flags(
        top_locations, filter_known_locations(daily, broadcast(top_locations)), calendar
    )
    row_no = row_number().over(Window.orderBy(*sort_cols))
    return flags.orderBy(*sort_cols).limit(num_rows).select(row_no.alias("row_no"), "*")


def missing_dates(
    locations: DataFrame, daily: DataFrame, calendar: DayRange
) -> DataFrame:
    """Return each location's calendar days with no daily row, including those before its first row."""
    return (
        build_presence_flags(locations, daily, calendar)
        .filter(col("has_data") == 0)
        .drop("has_data")
    )


def count_missing_days(
    locations: DataFrame, daily: DataFrame, calendar: DayRange
) -> DataFrame:
    """Return each location's ``name`` and ``missing_days`` count, which is 0 for full coverage."""
    missing_days = len(calendar) - col("days_present")
    matrix = presence_matrix(locations, daily, calendar)
    return matrix.select("location_id", "name", missing_days.alias("missing_days"))


def count_missing_days_by_stage(
    locations: DataFrame, calendar: DayRange, **stages: DataFrame
) -> DataFrame:
    """Count missing days per location, with one column for each daily table snapshot in ``stages``."""
    result = select_location_names(locations)
    for stage, daily in stages.items():
        counts = count_missing_days(locations, daily, calendar)
        result = result.join(
            counts.select("location_id", col("missing_days").alias(stage)),
            "location_id",
        )
    return result


def count_missing_days_by_name(
    locations: DataFrame, daily: DataFrame, calendar: DayRange
) -> DataFrame:
    """Sum missing days by location name, in descending order. Names with no gaps are omitted."""
    incomplete = count_missing_days(locations, daily, calendar).filter(
        col("missing_days") > 0
    )
    per_name = incomplete.groupBy("name").agg(
        F.sum("missing_days").alias("missing_days")
    )
    return per_name.orderBy(desc("missing_days"), "name")


def coverage_by_date(
    locations: DataFrame, daily: DataFrame, calendar: DayRange
) -> DataFrame:
    """Count the locations with a real row, an estimated row or no row on each calendar day."""
    daily_in_range = filter_known_locations(
        daily.filter(calendar.holds_day("date")), locations
    )
    counts = daily_in_range.groupBy("date").agg(
        count_if(~col("is_interpolated")).alias("real_locations"),
        count_if("is_interpolated").alias("estimated_locations"),
    )
    day_offsets = daily.sparkSession.range(0, len(calendar), numPartitions=1)
    location_count = locations.agg(count("*")).scalar()
    present_count = col("real_locations") + col("estimated_locations")
    return (
        day_offsets.select(calendar.day_at(col("id")).alias("date"))
        .join(counts, "date", "left")
        .fillna(0)
        .withColumns(
            {
                "missing_locations": location_count - present_count,
                "coverage": try_divide(present_count, location_count),
            }
        )
    )


def get_reported_param_codes(observations: DataFrame) -> DataFrame:
    """Return the distinct pairs of location and history feed ``param_code`` that have readings."""
    supported = observations.filter(
        col("pollutant").isin(list(POLLUTANT_BY_CODE.values()))
    )
    return supported.select(
        "location_id", code_of_pollutant(col("pollutant")).alias("param_code")
    ).distinct()


def build_backfill_worklist(
    locations: DataFrame,
    counties: DataFrame,
    observations: DataFrame,
    daily: DataFrame,
    calendar: DayRange,
) -> DataFrame:
    """Build one history feed request per location, missing day and reported parameter code.

    The feed is queried by county, so locations without a county are skipped.
    """
    eligible = (
        presence_matrix(locations, daily, calendar)
        .join(counties, "location_id")
        .join(get_reported_param_codes(observations), "location_id")
    )
    exploded = eligible.select(
        "*", posexplode_outer("has_data").alias("offset", "is_present")
    )
    request_date = calendar.day_at(col("offset"))
    return exploded.filter(col("is_present") == 0).select(
        "location_id",
        request_date.alias("request_date"),
        "param_code",
        "state",
        "county",
        compact_date(request_date).alias("compact_date"),
    )


def _collect_sorted_flags(sort_col: str) -> Column:
    return sort_array(collect_list(struct(sort_col, "has_data")))["has_data"]
