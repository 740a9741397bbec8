"""Test the alert state machine against a sequential reference, with input split across blocks and batches."""

from __future__ import annotations

from random import Random

import pytest

from airledger.jobs.notify import apply_scoring_runs
from airledger.operators import alerts
from airledger.sources.tables import (
    ALERT_LOG,
    ALERT_STATE,
    INCOMING_FORECASTS,
    LOCATIONS,
    OUTBOX,
    REJECTED_FORECASTS,
)
from tests.rows import at, place, make_incoming_forecast, values

TRANSITION_COLUMNS = (
    "ingest_seq",
    "was_in_alert",
    "in_alert",
    "event",
    "alert_started_at",
)

# Every combination of alert flag and start time; location 5 has no initial state.
STATES = [
    {"location_id": 1, "in_alert": True, "alert_started_at": at(0)},
    {"location_id": 2, "in_alert": True, "alert_started_at": None},
    {"location_id": 3, "in_alert": False, "alert_started_at": at(0)},
    {"location_id": 4, "in_alert": False, "alert_started_at": None},
]


def generate_forecast_streaks(seed: int) -> list[dict]:
    """Generate forecasts that cross the threshold infrequently, so that streaks span block boundaries."""
    rng = Random(seed)
    is_breaching = dict.fromkeys(range(1, 6), seed % 2 == 0)
    rows = []
    for seq in range(200):
        location_id = rng.choice([1, 1, 1, 2, 3, 4, 5])
        is_breaching[location_id] ^= rng.random() < 0.2
        rows.append(
            make_incoming_forecast(
                seq,
                location_id,
                (
                    rng.choice([100, 170])
                    if is_breaching[location_id]
                    else rng.choice([99, 3])
                ),
            )
        )
    return rows


def reference_transitions(forecasts: list[dict], states: list[dict]) -> list[tuple]:
    alert_flags = {state["location_id"]: state["in_alert"] for state in states}
    start_times = {state["location_id"]: state["alert_started_at"] for state in states}
    events = {(False, True): "alert", (True, False): "all_clear"}
    transitions = []
    for row in forecasts:
        location_id = row["location_id"]
        transition = (alert_flags.get(location_id, False), row["forecast_aqi"] >= 100)
        alert_flags[location_id] = transition[1]
        start_times[location_id] = (
            (start_times.get(location_id) or row["run_at"]) if transition[1] else None
        )
        transitions.append(
            (
                row["ingest_seq"],
                *transition,
                events.get(transition),
                start_times[location_id],
            )
        )
    return transitions


def test_emits_events_only_on_state_change_and_preserves_alert_start_time(frame):
    rows = [
        make_incoming_forecast(seq, 1, aqi)
        for seq, aqi in enumerate([80, 100, 130, 99, 99, 120])
    ]
    transitions_df = alerts.compute_transitions(
        frame(INCOMING_FORECASTS, rows), frame(ALERT_STATE, [])
    )
    assert values(transitions_df, "ingest_seq", "event", "alert_started_at") == [
        (0, None, None),
        (1, "alert", at(1, 1)),
        (2, None, at(1, 1)),
        (3, "all_clear", None),
        (4, None, None),
        (5, "alert", at(1, 5)),
    ]


@pytest.mark.parametrize(
    ("seed", "blocks"), [(0, 1), (1, 2), (2, 7), (3, 40), (4, 60), (6, 500)]
)
def test_transitions_match_sequential_reference(frame, seed, blocks):
    rows = generate_forecast_streaks(seed)
    forecasts_df = frame(INCOMING_FORECASTS, rows[::-1])
    skew_threshold = 0 if seed % 2 else len(rows) // 5
    transitions_df = alerts.compute_transitions(
        forecasts_df,
        frame(ALERT_STATE, STATES),
        blocks=blocks,
        busy_rows=skew_threshold,
    )
    assert values(transitions_df, *TRANSITION_COLUMNS) == reference_transitions(
        rows, STATES
    )


@pytest.mark.parametrize("aqi", [99, 100])
def test_single_step_matches_sequential_reference(frame, aqi):
    rows = [
        make_incoming_forecast(location_id, location_id, aqi)
        for location_id in range(1, 6)
    ]
    transitions_df = alerts.step(
        frame(INCOMING_FORECASTS, rows), frame(ALERT_STATE, STATES)
    )
    assert values(transitions_df, *TRANSITION_COLUMNS) == reference_transitions(
        rows, STATES
    )


def test_episodes_are_independent_of_block_count(frame):
    forecasts_df = frame(INCOMING_FORECASTS, generate_forecast_streaks(8))
    assert values(
        alerts.compute_episodes(forecasts_df, blocks=50, busy_rows=0)
    ) == values(alerts.compute_episodes(forecasts_df, blocks=1))


def test_messages_include_configured_threshold(store, frame):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1, "Bay")]))
    apply_scoring_runs(
        store,
        frame(
            INCOMING_FORECASTS,
            [make_incoming_forecast(1, 1, 150), make_incoming_forecast(2, 1, 149)],
        ),
        threshold=150,
    )
    assert values(store.read(OUTBOX), "ingest_seq", "subject", "body") == [
        (
            1,
            "⚠️ AQI Alert: Bay forecast 150",
            "Air quality alert for Bay.\n\nForecast AQI: 150\nTarget date: 2026-05-02\nThreshold: 150\n",
        ),
        (
            2,
            "✅ AQI All-Clear: Bay",
            "Air quality has returned to acceptable levels for Bay.\n\n"
            "Forecast AQI: 149\nTarget date: 2026-05-02\nNow below threshold of 150.\n",
        ),
    ]


def test_redelivered_forecasts_do_not_duplicate_outbox_or_log_rows(store, frame):
    rows = generate_forecast_streaks(10)
    store.write_all(
        {
            LOCATIONS: frame(LOCATIONS, map(place, range(1, 6))),
            ALERT_STATE: frame(ALERT_STATE, STATES),
        }
    )
    for batch in (rows[:120], rows[60:], rows):
        apply_scoring_runs(store, frame(INCOMING_FORECASTS, batch))

    expected = reference_transitions(rows, STATES)
    events = [(seq, event) for seq, _, _, event, _ in expected if event]
    breaches = [(seq, "breach") for seq, _, in_alert, _, _ in expected if in_alert]
    expected_state = {
        row["location_id"]: (transition[2], transition[4])
        for row, transition in zip(rows, expected)
    }
    assert values(store.read(OUTBOX), "ingest_seq", "event") == events
    assert values(
        store.read(ALERT_LOG).filter("kind != 'summary'"), "ingest_seq", "kind"
    ) == sorted(events + breaches)
    actual_state = values(
        store.read(ALERT_STATE), "location_id", "in_alert", "alert_started_at"
    )
    assert actual_state == [
        (location_id, *expected_state[location_id]) for location_id in range(1, 6)
    ]
    assert store.read(REJECTED_FORECASTS).isEmpty()


def test_out_of_order_forecast_is_quarantined_with_reject_reason(store, frame):
    store.write(LOCATIONS, frame(LOCATIONS, [place(1), place(2)]))
    second_batch = [
        make_incoming_forecast(3, 1, 20),
        make_incoming_forecast(2, 1, 150),
        make_incoming_forecast(1, 2, 150),
    ]
    for batch in ([make_incoming_forecast(3, 1, 20)], second_batch, second_batch):
        apply_scoring_runs(store, frame(INCOMING_FORECASTS, batch), write_log=False)
    assert values(store.read(OUTBOX), "ingest_seq", "event") == [(1, "alert")]
    rejected = values(
        store.read(REJECTED_FORECASTS), "ingest_seq", "forecast_aqi", "reject_reason"
    )
    assert rejected == [(2, 150, "out_of_order")]
