"""Test report queries on small event datasets against hand-calculated expected results."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from clicksieve.plans.catalogue import discover_queries
from tests.rows import NOON, make_audit_row, event, write_tables

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)
MONDAY, PAID = NOON.date(), "search / paid"

# Events 2, 4 and 5 are invalid. Of those, only event 2 (a duplicate event ID) passes the quality gate.
# Event 3 reuses the transaction ID of order 1.
SHOP_EVENTS = [
    event(1),
    event(2, event_id="E-1", source_medium="Search / Paid", transaction_id="order-1"),
    event(3, currency="brl", value=Decimal(5), transaction_id="ORDER-1"),
    event(4, currency=None, value=Decimal(-7), source_medium="mail", session_id=2),
    event(
        5,
        event_name="page_view",
        source_medium=None,
        session_id=None,
        event_ts=NOON + 2 * DAY,
    ),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, events, where="true", **tables):
        result_df = discover_queries()[query_name](
            spark, write_tables(tmp_path, web_events=events, **tables)
        ).filter(where)
        return [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]

    return run_query


def view(row_id, **overrides):
    return event(row_id, event_name="page_view", **overrides)


def test_invalid_records_are_counted_once_overall_by_day_and_by_channel(run):
    assert run("kpi_overview", SHOP_EVENTS, audit_history=[make_audit_row(1)]) == [
        (5, 3, 0.6, 1, 0.2)
    ]
    assert run("quality_trend", SHOP_EVENTS) == [
        (MONDAY, 4, 2, 0.5),
        (MONDAY + DAY, 0, 0, None),
        (MONDAY + 2 * DAY, 1, 1, 1),
    ]
    assert run("channel_impact", SHOP_EVENTS) == [
        ("(null)", 1, 1, 1, 1 / 3),
        ("Search / Paid", 3, 1, 1 / 3, 1 / 3),
        ("mail", 1, 1, 1, 1 / 3),
    ]


def test_financial_reports_include_all_purchases(run):
    assert run("financial_impact", SHOP_EVENTS) == [
        ("(null)", 1, -7, 1, -7),
        ("BRL", 3, 25, 1, 10),
    ]
    assert run("daily_financial_impact", SHOP_EVENTS) == [
        (MONDAY, "Search / Paid", "BRL", 2024, 1, 1, 3, 25, 1, 10),
        (MONDAY, "mail", "(null)", 2024, 1, 1, 1, -7, 1, -7),
    ]
    assert run("channel_revenue", SHOP_EVENTS) == [
        ("Search / Paid", "BRL", 3, 25, 1, 10),
        ("mail", "(null)", 1, -7, 0, 0),
    ]


def test_currency_label_is_consistent_across_days_and_derived_only_from_purchases(run):
    events = [
        event(1, currency="usd"),
        event(2, currency="Usd", event_ts=NOON - 15 * DAY),
        view(3, currency="USD"),
    ]
    assert run("daily_financial_impact", events) == [
        (MONDAY - 15 * DAY, PAID, "Usd", 2023, 4, 12, 1, 10, 0, 0),
        (MONDAY, PAID, "Usd", 2024, 1, 1, 1, 10, 0, 0),
    ]


def test_visitor_cohort_is_assigned_from_first_event_per_scenario(run):
    events = [
        view(1, source_medium="mail", session_id=None),
        view(2),
        event(3, event_ts=NOON + 7 * DAY),
        event(4, event_ts=NOON + 13 * DAY),
        event(5, user_pseudo_id="Visitor", event_ts=NOON + 6 * DAY),
        view(
            6, user_pseudo_id="Visitor", event_ts=NOON + 14 * DAY, source_medium="mail"
        ),
    ]
    assert run("channel_cohort_conversion", events) == [
        ("all", "mail", MONDAY, 0, 1, 1, 0, 0),
        ("all", "mail", MONDAY, 1, 1, 1, 1, 1),
        ("all", PAID, MONDAY, 0, 1, 1, 1, 1),
        ("all", PAID, MONDAY, 2, 1, 1, 0, 1),
        ("quality", PAID, MONDAY, 0, 2, 2, 1, 1),
        ("quality", PAID, MONDAY, 1, 2, 1, 1, 2),
        ("quality", PAID, MONDAY, 2, 2, 1, 0, 2),
    ]


def test_audit_report_includes_rows_from_all_runs_at_latest_timestamp(run):
    history = [
        make_audit_row(1),
        make_audit_row(2, run_at=datetime(2024, 1, 31), violations=4, status="FAIL"),
    ]
    actual = run("audit_and_report", SHOP_EVENTS, audit_history=history)
    assert [row[7] for row in actual if row[0] == "detail"] == [
        6,
        8,
        4,
        7,
        3,
        9,
        5,
        10,
        12,
        2,
        13,
        11,
    ]
    assert [(row[1], *row[3:8]) for row in actual if row[0] == "summary"] == [
        (1, "HIGH", "FAIL", 2, 2, None),
        (2, "HIGH", "PASS", 2, 0, None),
        (3, "MEDIUM", "FAIL", 2, 2, None),
        (4, "MEDIUM", "PASS", 3, 0, None),
        (5, "LOW", "FAIL", 2, 5, None),
        (6, "LOW", "PASS", 1, 0, None),
    ]


def test_gate_audit_reconciliation_counts_mismatches_in_both_directions(run):
    actual = run(
        "gate_audit_reconciliation", [*SHOP_EVENTS, view(6, source_medium="(null)")]
    )
    assert actual == [
        ("(null)", 0, 0, 1, 1),
        ("Search / Paid", 2, 1, 0, 0),
        ("mail", 0, 0, 0, 1),
    ]


def test_url_scheme_match_is_case_insensitive_and_accent_sensitive(run):
    urls = [
        "HTTPS://A.example?x=/y",
        "http://a.example/#top",
        "http://a.example:80/Cart",
        "ĥttps://a.example/x",
    ]
    events = [
        view(n, page_location=url, currency=None if n else "BRL")
        for n, url in enumerate(urls)
    ]
    assert run("page_quality", events) == [
        ("a.example", "/", 2, 1, 1),
        ("a.example:80", "/Cart", 1, 1, 1),
    ]


def test_calendar_join_does_not_duplicate_events_or_audit_rows(run):
    history = [
        make_audit_row(1),
        make_audit_row(2, status="FAIL"),
        make_audit_row(3, run_at=NOON + HOUR),
    ]
    actual = run("calendar_daily_facts", SHOP_EVENTS, audit_history=history)
    assert [row[4:] for row in actual] == [
        (15, 4, 2, 3, 1),
        (16, 0, 0, 0, 0),
        (17, 1, 0, 0, 0),
    ]


def test_cooccurrence_reports_checks_that_fail_together(run):
    events = [
        view(1, currency=None, session_id=None),
        view(2, currency=None),
        view(3),
        view(4),
    ]
    assert run("check_cooccurrence", events) == [
        ("INVALID_currency", "NULL_session_id", 2, 1, 1, 0.5, 2)
    ]


def test_suggests_nearest_allowed_value_and_picks_first_on_ties(run):
    events = [
        view(1, currency=""),
        view(2, currency="usd "),
        view(3, currency="eur"),
        event(4, event_name="PURCHSE"),
    ]
    assert [
        (row[1], *row[-2:]) for row in run("invalid_value_suggestions", events)
    ] == [
        ("", "BRL", 3),
        ("usd ", "USD", 1),
        ("PURCHSE", "purchase", 1),
    ]


def test_channel_aliases_map_to_most_frequent_whitespace_variant(run):
    events = [
        view(1),
        view(2),
        view(3, source_medium="search/paid"),
        view(4, source_medium="mail"),
    ]
    assert run("channel_alias_suggestions", events) == [("search/paid", 1, PAID, 2)]


def test_segments_with_equal_excess_defects_are_ranked_by_name(run):
    events = [view(1, is_mobile=1, session_id=None), view(2), view(3), view(4)]
    assert [row[1:] for row in run("defect_segments", events)] == [
        (1, "event_date=2024-01-15;is_mobile=1", 1, 1, 0.75),
        (2, "is_mobile=1", 1, 1, 0.75),
        (3, "is_mobile=1;user_agent=TestBrowser", 1, 1, 0.75),
    ]


def test_spike_baseline_uses_previous_seven_days(run):
    session_ids_by_day = {0: [None, 1, 1, 1, 1], 7: [None] * 4, 15: [None]}
    events = [
        view(100 * day + n, session_id=session_id, event_ts=NOON + day * DAY)
        for day in session_ids_by_day
        for n, session_id in enumerate(session_ids_by_day[day])
    ]
    actual = [
        row[2:]
        for row in run(
            "violation_rate_spikes", events, "check_name = 'NULL_session_id'"
        )
    ]
    assert actual == [
        (5, 1, None, None, False),
        (4, 4, 0.2, pytest.approx(4), True),
        (1, 1, None, None, False),
    ]


def test_column_profile_uses_exact_string_comparison(run):
    events = [
        view(n, user_agent=agent)
        for n, agent in enumerate(["a", "a", "A", "", None, "😀😀"])
    ]
    actual = run("column_profile", events, "column_name IN ('items', 'user_agent')")
    assert actual == [
        ("items", 6, 0, 1, 6, None, None),
        ("user_agent", 6, 1, 4, 2, 1, 2),
    ]


def test_distribution_drift_requires_consecutive_weeks(run):
    day_currency_pairs = [
        (-1, "BRL"),
        (-1, None),
        (0, "BRL"),
        (6, "brl"),
        (6, "brl"),
        (6, "brl"),
        (14, "BRL"),
    ]
    events = [
        view(n, currency=code, event_ts=NOON + day * DAY)
        for n, (day, code) in enumerate(day_currency_pairs)
    ]
    actual = run("weekly_distribution_drift", events, "column_name = 'currency'")
    assert actual == [("currency", MONDAY, 4, 2, 1, 1, 0.75)]


def test_ingestion_lag_of_exactly_one_day_is_neither_late_nor_future(run):
    lags = [-DAY - TICK, -DAY, 0 * TICK, TICK, DAY, DAY + TICK]
    micros_per_day = DAY // TICK
    events = [
        view(n, event_ts=NOON - lag, ingested_at=NOON) for n, lag in enumerate(lags)
    ]
    assert run("ingestion_lag_profile", events) == [
        (
            MONDAY,
            6,
            2,
            1,
            1,
            0,
            micros_per_day + 1,
            micros_per_day + 1,
            micros_per_day + 1,
        )
    ]


def test_audit_backfill_evaluates_duplicates_and_future_events_as_of_each_run(run):
    future_event = view(2, event_ts=datetime(2024, 1, 18), ingested_at=NOON)
    actual = run(
        "audit_backfill",
        [future_event, view(1, event_id="e-2", ingested_at=datetime(2024, 1, 16))],
        "violations > 0",
    )
    assert actual == [
        (datetime(2024, 1, 16), "FUTURE_events", 1, 1, "FAIL"),
        (datetime(2024, 1, 17), "DUP_event_id", 2, 1, "FAIL"),
    ]


def test_mart_backfill_counts_session_spanning_weeks_once(run):
    next_monday = datetime(2024, 1, 22)
    events = [
        view(1),
        view(2, event_ts=next_monday),
        event(3, event_ts=next_monday, items=0),
    ]
    assert run("mart_backfill", events) == [
        (next_monday, PAID, 1, 0, 1, 0, 1, 1, 0, 0),
        (datetime(2024, 1, 29), PAID, 1, 0, 1, 1, 2, 3, 0, 1),
    ]


def test_attribution_uses_thirty_day_lookback_and_breaks_ties_by_id(run):
    touch_offsets = {
        "old": -30 * DAY - TICK,
        "first": -30 * DAY,
        "tied": 0 * TICK,
        "last": 0 * TICK,
        "after": TICK,
    }
    views = [
        view(n, source_medium=channel, event_ts=NOON + offset)
        for n, (channel, offset) in enumerate(touch_offsets.items(), 10)
    ]
    actual = run(
        "purchase_attribution", [event(1), event(2, user_pseudo_id="Visitor"), *views]
    )
    assert actual == [(1, PAID, 3, "first", "last"), (2, PAID, 0, None, None)]


def test_funnel_steps_count_only_in_order(run):
    steps = ["page_view", "add_to_cart", "begin_checkout", "purchase"]
    ordered_events = [
        event(n, event_name=name, items=0) for n, name in enumerate(steps)
    ]
    reversed_events = [
        event(20 - n, event_name=name, session_id=2) for n, name in enumerate(steps)
    ]
    assert run("ordered_funnel", ordered_events + reversed_events) == [
        (PAID, "all", 2, 1, 1, 1),
        (PAID, "quality", 2, 1, 1, 0),
    ]


def test_session_integrity_reports_only_inconsistent_sessions(run):
    valid_session = [view(1), event(2, source_medium="SEARCH / PAID")]
    multi_channel_session = [
        view(3, session_id=2),
        event(4, session_id=2, source_medium="mail", event_ts=NOON + HOUR),
    ]
    assert run("session_integrity", valid_session + multi_channel_session) == [
        (2, 2, 2, 1, 1, NOON, NOON + HOUR)
    ]


def test_inactivity_gap_of_exactly_thirty_minutes_does_not_split_session(run):
    at_timeout_ts = NOON + 30 * MINUTE
    after_timeout_ts = NOON + HOUR + TICK
    events = [
        view(1),
        view(2, event_ts=at_timeout_ts, session_id=None),
        event(3, event_ts=after_timeout_ts),
    ]
    assert run("inactivity_sessions", events) == [
        ("visitor", NOON, at_timeout_ts, 2, 1, 1, True, False),
        ("visitor", after_timeout_ts, after_timeout_ts, 1, 1, 0, False, True),
    ]
