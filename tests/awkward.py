"""Generators for small tables with many edge cases that are rare in real data.

All data is synthetic, including the malformed responses. Values have low cardinality, so keys
collide often, and the data is skewed: a third of all rows belong to one location.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from airledger.sources import tables
from airledger.sources.tables import Table
from tests.rows import (
    at,
    daily_row,
    day,
    place,
    reading,
    response,
    make_incoming_forecast,
)

NAMES = [
    "Varrowmere",
    "Varrowmere",
    "varrowmere",
    "Varrowmere ",
    "Zürich",
    "Zürich",
    "霧 {name} %s",
    "😀",
    "￮",
]
KNOWN_LOCATION_IDS = list(range(1, len(NAMES) + 1))
UNKNOWN_LOCATION_ID = 99

# The last known location never reports.
REPORTING_LOCATION_IDS = [1] * 4 + KNOWN_LOCATION_IDS[1:-1] + [UNKNOWN_LOCATION_ID]
POLLUTANTS = ["PM2.5", "PM2.5", "O3", "pm2.5", "PM2.5 ", "Ozone", "", None]
AQIS = [-1, 0, 49, 50, 51, 99, 99, 100, 100, 101, 150, 201, 301]
EXTREME_AQIS = [-(2**31), 2**31 - 1]
MODELS = ["random_forest_v1"] * 4 + ["persistence", "Random_Forest_v1", None]

MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "[]",
    " [ ] ",
    "null",
    "7",
    '"text"',
    "{}",
    "[null, 7]",
    "<html>down</html>",
    '[{"DateObserved": "2026-05-16", "HourObs',
    "[] []",
    "[], []",
    '{"Data": []}}',
    "{'AQI': 1}",
]
ABSENT = object()
EDGE_CASE_DATES = [
    "2026-5-16",
    "2026-05-16  ",
    " 2026-05-16",
    "2026-05-16\n",
    "05/16/2026",
    "2026-02-30",
    "2026-05",
    "2026-05-16T01:00",
    "0000-01-01",
    "1500-03-01",
    20260516,
    None,
    ABSENT,
]
EDGE_CASE_HOURS = [
    0,
    23,
    "14",
    "07",
    "007",
    14.7,
    23.9,
    -0.5,
    "14.7",
    " 14",
    "+1",
    24,
    -1,
    10**12,
    True,
    [1],
    None,
    ABSENT,
]
EDGE_CASE_AQIS = [
    "57",
    "-1",
    57.0,
    57.5,
    "57.0",
    "n/a",
    "",
    2**31,
    "2147483648",
    True,
    {"v": 1},
    None,
    ABSENT,
]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    """Generate the rows for every table in a data directory."""
    rng = Random(seed)
    return {
        tables.LOCATIONS: [
            place(location_id, name)
            for location_id, name in zip(KNOWN_LOCATION_IDS, NAMES)
        ],
        tables.NEW_LOCATIONS: [
            {
                "line_no": line_no,
                "id": rng.choice([1, 20, 21, 22, None]),
                "name": rng.choice([*NAMES, None, None]),
            }
            for line_no in rng.sample(range(100), 20)
        ],
        tables.COUNTIES: [
            {"location_id": location_id, "state": "01", "county": "007"}
            for location_id in (1, 2, 3, 9, 99)
        ],
        tables.CURRENT_RESPONSES: _shuffle_with_duplicates(
            rng, [_random_current_response(rng, seq) for seq in range(160)]
        ),
        tables.HISTORY_RESPONSES: _shuffle_with_duplicates(
            rng, [_random_history_response(rng, seq) for seq in range(300)]
        ),
        tables.INCOMING_READINGS: _shuffle_with_duplicates(
            rng, [_random_incoming_reading(rng, seq) for seq in range(400)]
        ),
        tables.INCOMING_FORECASTS: _shuffle_with_duplicates(
            rng, [_random_incoming_forecast(rng, seq) for seq in range(300)]
        ),
        tables.OBSERVATIONS: [
            _random_observation(rng, row_id)
            for row_id in rng.sample(range(10_000), 400)
        ],
        tables.DAILY: [
            row
            for location_id in sorted(set(REPORTING_LOCATION_IDS))
            for row in _random_daily_series(rng, location_id, -40, 16)
        ],
        tables.DAILY_LEGACY: [
            row
            for location_id in (1, 2, 9)
            for row in _random_daily_series(rng, location_id, -50, -35)
        ],
        tables.FORECASTS: [
            _random_stored_forecast(rng, row_id)
            for row_id in rng.sample(range(10_000), 300)
        ],
        tables.ALERT_STATE: [
            {
                "location_id": location_id,
                "in_alert": location_id % 2 == 1,
                "alert_started_at": at(1) if location_id % 3 else None,
            }
            for location_id in (1, 2, 3, 4, 6, 9, UNKNOWN_LOCATION_ID)
        ],
    }


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with some duplicated once and one duplicated many times."""
    rows_with_duplicates = rows + rng.sample(rows, 10) + [rows[len(rows) // 2]] * 30
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _weighted_choice(rng: Random, default: object, edge_cases: list) -> object:
    return default if rng.random() < 0.75 else rng.choice(edge_cases)


def _random_aqi(rng: Random) -> int:
    return rng.choice(EXTREME_AQIS if rng.random() < 0.02 else AQIS)


def _random_timestamp(rng: Random):
    jitter = timedelta(microseconds=_weighted_choice(rng, 0, [1, -1]))
    return (
        at(
            _weighted_choice(rng, rng.choice([14, 15, 16]), [-20, -3, 5, 17]),
            rng.choice([0, 0, 14, 23]),
        )
        + jitter
    )


def _drop_absent_fields(record: dict) -> dict:
    return {name: value for name, value in record.items() if value is not ABSENT}


def _random_current_response(rng: Random, seq: int) -> dict:
    def make_record() -> dict:
        fields = {
            "DateObserved": _weighted_choice(
                rng, day(rng.choice([12, 15, 16, 17, 18])).isoformat(), EDGE_CASE_DATES
            ),
            "HourObserved": _weighted_choice(rng, rng.choice([0, 14]), EDGE_CASE_HOURS),
            "AQI": _weighted_choice(
                rng, rng.choice([20, 40, *AQIS[:8]]), EDGE_CASE_AQIS
            ),
            "ParameterName": rng.choice([*POLLUTANTS, ABSENT]),
            "Category": rng.choice([{"Name": 'Gö"od\n'}, {}, None, "Good", ABSENT]),
            "LocalTimeZone": rng.choice(["PST", None, ABSENT]),
            "aqi": _weighted_choice(rng, ABSENT, [5]),
        }
        return _drop_absent_fields(fields)

    items = [
        _weighted_choice(
            rng, make_record(), [None, 7, [make_record()], json.dumps(make_record())]
        )
        for _ in range(3)
    ]
    body = _weighted_choice(
        rng,
        _weighted_choice(rng, items, [make_record(), f"\n{json.dumps(items)}\r\n"]),
        MALFORMED_BODIES,
    )
    return response(
        seq,
        rng.choice([*REPORTING_LOCATION_IDS, None]),
        body,
        at(16, rng.randrange(0, 48) / 2),
    )


def _random_history_response(rng: Random, seq: int) -> dict:
    request_date = day(rng.randrange(-30, 16))

    def make_record() -> dict:
        fields = {
            "date_local": _weighted_choice(
                rng,
                str(request_date - timedelta(days=_weighted_choice(rng, 0, [1]))),
                EDGE_CASE_DATES,
            ),
            "parameter_code": _weighted_choice(
                rng, rng.choice(["88101", "44201"]), ["81102", None, ABSENT]
            ),
            "parameter": rng.choice(["Dust", "PM2.5", None, ABSENT]),
            "sample_duration_code": _weighted_choice(rng, "X", ["x", "1", None]),
            "aqi": _weighted_choice(rng, _random_aqi(rng), EDGE_CASE_AQIS),
        }
        return _drop_absent_fields(fields)

    data = _weighted_choice(
        rng,
        [make_record(), None, make_record(), make_record()],
        [None, [], "none", make_record()],
    )
    body = _weighted_choice(
        rng,
        {"Data": data},
        [*MALFORMED_BODIES, [make_record()], {"data": [make_record()]}],
    )
    location_id = rng.choice([1, 1, 2, 3, 4, UNKNOWN_LOCATION_ID, None])
    return response(
        seq,
        location_id,
        body,
        request_date=request_date,
        param_code=rng.choice(["88101", "44201"]),
    )


def _random_observation(rng: Random, row_id: int) -> dict:
    time_zone_json = json.dumps(
        {
            "LocalTimeZone": rng.choice(
                ["PST", "MST", "CST", "EST", "pst", "PDT", "", 8, None]
            )
        }
    )
    raw_json = _weighted_choice(
        rng,
        time_zone_json,
        [
            None,
            "{",
            time_zone_json + "}",
            f"[{time_zone_json}]",
            f'{{"inner": {time_zone_json}}}',
        ],
    )
    extra_fields = {
        "pollutant": rng.choice(POLLUTANTS),
        "category": rng.choice(["Good", "good", "Moderate", None]),
    }
    return reading(
        row_id,
        rng.choice(REPORTING_LOCATION_IDS),
        _random_timestamp(rng),
        _random_aqi(rng),
        raw_json=raw_json,
        **extra_fields,
    )


def _random_incoming_reading(rng: Random, seq: int) -> dict:
    row = _random_observation(rng, seq)
    delay = timedelta(
        hours=rng.choice([-24, 0, 1, 1, 48, 500]),
        microseconds=_weighted_choice(rng, 0, [1, -1]),
    )
    row["received_at"] = row["timestamp_utc"] + delay
    for name in ("location_id", "timestamp_utc", "aqi"):
        row[name] = row[name] if rng.random() < 0.9 else None
    return row


def _random_incoming_forecast(rng: Random, seq: int) -> dict:
    is_low_aqi_run = seq % 50 == 0
    return make_incoming_forecast(
        seq,
        rng.choice(REPORTING_LOCATION_IDS),
        20 if is_low_aqi_run else _weighted_choice(rng, _random_aqi(rng), [None, 100]),
        run_at=(
            at(15, 12.5) + timedelta(microseconds=999_999)
            if is_low_aqi_run
            else at(15, rng.randrange(6))
        ),
        target_date=day(rng.randrange(14, 19)),
        model_name=rng.choice(MODELS),
    )


def _random_stored_forecast(rng: Random, row_id: int) -> dict:
    target_date = day(
        _weighted_choice(rng, rng.randrange(12, 18), list(range(-60, 12)))
    )
    row = make_incoming_forecast(
        0,
        rng.choice(REPORTING_LOCATION_IDS),
        _random_aqi(rng),
        target_date=target_date,
        model_name=rng.choice(MODELS),
    )
    return {"id": row_id, "created_at": at(rng.randrange(10)), **row}


def _random_daily_series(
    rng: Random, location_id: int, first_day: int, last_day: int
) -> list[dict]:
    """Generate a daily series with gaps of varying length. Location 7 starts late, 8 ends early, and 99 ends late."""
    day_number = {7: last_day - 1}.get(location_id, first_day)
    last_day = {8: last_day - 20, UNKNOWN_LOCATION_ID: last_day + 9}.get(
        location_id, last_day
    )
    rows = []
    while day_number <= last_day:
        max_aqi, min_aqi = (
            None if rng.random() < 0.03 else rng.choice(AQIS) for _ in range(2)
        )
        mean_aqi = _weighted_choice(rng, rng.uniform(0, 200), [None, 0.5])
        rows.append(
            daily_row(
                location_id,
                day_number,
                max_aqi,
                rng.random() < 0.15,
                mean_aqi=mean_aqi,
                min_aqi=min_aqi,
            )
        )
        day_number += rng.choice([1] * 14 + [2, 2, 3, 4, 8, 9])
    return rows
