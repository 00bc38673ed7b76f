"""Tests for the standard checks and quality gate: boundary values, violation samples and known results."""

import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from itertools import count

import pytest

from clicksieve.operators.audit import check_verdicts, run_quality_checks
from clicksieve.operators.checks import STANDARD_CHECKS, Check, get_standard_check
from clicksieve.operators.conversion import channel_summary, mart_report
from clicksieve.operators.gate import apply_quality_gate
from clicksieve.operators.history import latest_run_report, summarise_audit
from clicksieve.operators.violations import event_violations
from clicksieve.plans.catalogue import discover_queries
from clicksieve.plans.inputs import AS_OF
from clicksieve.schemas import AUDIT_SCHEMA, MART_SCHEMA
from tests.compare import run_reference_sql
from tests.rows import collect_dicts, event, make_df

FUTURE_CUTOFF = AS_OF + timedelta(hours=24)

# Each case is (overrides for a valid purchase, expected failing check, whether it passes the gate).
BOUNDARY_CASES = [
    ({}, None, True),
    ({"event_ts": FUTURE_CUTOFF}, None, True),
    ({"event_ts": FUTURE_CUTOFF + timedelta(microseconds=1)}, "FUTURE_events", False),
    ({"source_medium": None}, "NULL_source_medium", False),
    ({"source_medium": "(null)"}, None, False),
    ({"source_medium": ""}, None, True),
    ({"event_name": "purchases"}, "INVALID_event_name", False),
    ({"event_name": "purchase "}, "INVALID_event_name", False),
    (
        {"event_name": "PÚRCHASE", "currency": "brl", "page_location": "HTTP://x"},
        None,
        True,
    ),
    ({"transaction_id": None}, "PURCHASE_missing_txid", False),
    ({"transaction_id": ""}, "PURCHASE_missing_txid", False),
    ({"transaction_id": " "}, None, True),
    ({"value": None}, "PURCHASE_bad_value", False),
    ({"value": Decimal(0)}, "PURCHASE_bad_value", False),
    ({"value": Decimal(-10)}, "PURCHASE_bad_value", False),
    ({"value": Decimal("0.01")}, None, True),
    ({"value": Decimal(1_000_000)}, None, True),
    ({"value": Decimal("1000000.01")}, "PURCHASE_bad_value", True),
    ({"currency": None}, "INVALID_currency", False),
    ({"currency": ""}, "INVALID_currency", False),
    (
        {"event_name": "page_view", "currency": None, "value": None, "items": None},
        "INVALID_currency",
        True,
    ),
    ({"items": None}, "PURCHASE_bad_items", False),
    ({"items": 0}, "PURCHASE_bad_items", False),
    ({"items": 1000}, None, True),
    ({"items": 1001}, "PURCHASE_bad_items", True),
    ({"page_location": None}, "NULL_page_location", False),
    ({"page_location": ""}, "MALFORMED_page_location", False),
    ({"page_location": "http:/x"}, "MALFORMED_page_location", False),
    ({"page_location": "http://"}, None, True),
    ({"session_id": None}, "NULL_session_id", False),
    ({"event_id": "E-0"}, "DUP_event_id", True),
    ({"event_id": None}, None, True),
    ({"event_id": None}, None, True),
]

# Per channel (the first five are clean): page view, purchase and add-to-cart counts, then the expected
# conversion rate, percentage of clean records, percentage of all records and percentage difference.
KNOWN_CHANNELS = {
    "a": (10, 11, 24, "1.1", "18", "15", "3"),
    "b": (16, 16, 27, "1", "23.6", "19.6667", "3.9333"),
    "c": (9, 14, 25, "1.5556", "19.2", "16", "3.2"),
    "d": (8, 10, 25, "1.25", "17.2", "14.3333", "2.8667"),
    "e": (13, 20, 22, "1.5385", "22", "18.3333", "3.6667"),
    "(null)": (0, 0, 0, "0", "0", "10.3333", "-10.3333"),
    "junk": (0, 0, 0, "0", "0", "6.3333", "-6.3333"),
}


@pytest.fixture(scope="module")
def known_events(spark):
    """Build 250 valid events, each in its own session, and 50 events that fail multiple checks."""
    ids = count(1)
    valid_events = [
        event(row_id, session_id=row_id, source_medium=channel, event_name=name)
        for channel, metrics in KNOWN_CHANNELS.items()
        for name, n_rows in zip(("page_view", "purchase", "add_to_cart"), metrics)
        for _, row_id in zip(range(n_rows), ids)
    ]
    duplicate_ids = [
        f"shared-{group}"
        for group, size in enumerate((4, 3, 2, 2, 2, 2, 2))
        for _ in range(size)
    ]
    invalid_events = [
        event(
            next(ids),
            event_id=duplicate_ids[i] if i < len(duplicate_ids) else None,
            event_name="unplanned",
            currency="???",
            source_medium=None if i < 31 else "junk",
            event_ts=AS_OF + timedelta(days=3 if i < 20 else 0),
            page_location=None if i < 10 else "nowhere",
            session_id=None if i < 10 else 0,
        )
        for i in range(50)
    ]
    return make_df(spark, valid_events + invalid_events)


def test_checks_and_gate_on_boundary_values(spark):
    events = make_df(
        spark,
        [
            event(row_id, **overrides)
            for row_id, (overrides, _, _) in enumerate(BOUNDARY_CASES)
        ],
    )
    violations = sorted(
        (row.id, row.check_name) for row in event_violations(events, AS_OF).collect()
    )
    assert violations == [
        (row_id, check) for row_id, (_, check, _) in enumerate(BOUNDARY_CASES) if check
    ]
    passed_ids = sorted(row.id for row in apply_quality_gate(events, AS_OF).collect())
    assert passed_ids == [
        row_id
        for row_id, (_, _, passes_gate) in enumerate(BOUNDARY_CASES)
        if passes_gate
    ]


def test_audit_matches_expected_results(spark, known_events):
    audit_rows = sorted(
        collect_dicts(run_quality_checks(known_events, AS_OF, after_id=22)),
        key=lambda row: row["id"],
    )
    assert [row["id"] for row in audit_rows] == list(range(23, 34))
    assert [row["violations"] for row in audit_rows] == [
        31,
        20,
        50,
        10,
        0,
        0,
        50,
        0,
        10,
        40,
        10,
    ]
    assert all(
        (row["sample_json"] is None) == (row["status"] == "PASS") for row in audit_rows
    )

    history = make_df(spark, audit_rows, AUDIT_SCHEMA)
    assert {tuple(row[1:]) for row in summarise_audit(history).collect()} == {
        ("HIGH", "FAIL", 2, 30),
        ("HIGH", "PASS", 2, 0),
        ("MEDIUM", "FAIL", 4, 171),
        ("MEDIUM", "PASS", 1, 0),
        ("LOW", "FAIL", 2, 20),
    }
    assert [row.violations for row in latest_run_report(history).collect()] == [
        20,
        10,
        0,
        0,
        50,
        50,
        40,
        31,
        0,
        10,
        10,
    ]


def test_mart_matches_expected_results(known_events):
    mart = mart_report(channel_summary(known_events, AS_OF))
    assert mart.dtypes == [
        (field.name, field.dataType.simpleString()) for field in MART_SCHEMA
    ]
    rows = mart.collect()
    assert [row.source_medium for row in rows] == [
        "b",
        "e",
        "a",
        "c",
        "d",
        "(null)",
        "junk",
    ]
    for row in rows:
        views, purchases, _, *expected = KNOWN_CHANNELS[row.source_medium]
        assert (row.quality_sessions, row.quality_purchases) == (
            row.all_sessions,
            row.all_purchases,
        )
        assert (row.all_sessions, row.all_purchases) == (views, purchases)
        actual = (
            row.all_conversion_rate,
            row.pct_quality_records,
            row.pct_all_records,
            row.pct_diff_quality_minus_all,
        )
        assert actual == tuple(map(Decimal, expected))


def test_conversion_rate_rounds_half_up(spark):
    views = [
        event(row_id, session_id=row_id, event_name="page_view") for row_id in range(32)
    ]
    assert channel_summary(
        make_df(spark, [*views, event(99)]), AS_OF
    ).first().all_conversion_rate == Decimal("0.0313")


def test_mart_without_clean_events_has_zero_quality_percentage(spark):
    row = channel_summary(make_df(spark, [event(1, page_location=None)]), AS_OF).first()
    assert (row.pct_quality_records, row.pct_diff_quality_minus_all) == (0, -100)
    assert (row.all_sessions, row.all_purchases, row.all_conversion_rate) == (0, 1, 0)


def test_empty_table_passes_all_checks(spark):
    audit_df = run_quality_checks(make_df(spark, []), AS_OF)
    assert audit_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in AUDIT_SCHEMA
    ]
    assert [
        (row.violations, row.status, row.sample_json) for row in audit_df.collect()
    ] == [(0, "PASS", None)] * 11


def test_sample_json_matches_ranked_violations(spark, awkward_dir):
    samples = sorted(
        run_reference_sql("violation_samples", awkward_dir).to_pylist(),
        key=lambda row: row["sample_rank"],
    )
    for sample in samples:
        sample["event_ts"] = sample["event_ts"] and sample["event_ts"].isoformat(
            " ", "microseconds"
        )
    json_by_check = dict(
        discover_queries()["samples_json"](spark, awkward_dir).collect()
    )
    for check in STANDARD_CHECKS:
        fields = (
            ("id", *check.sample_fields)
            if check.is_row_level
            else ("event_id", "count")
        )
        expected = [
            {name: row[name] for name in fields}
            for row in samples
            if row["check_name"] == check.name
        ]
        assert json.loads(json_by_check[check.name], parse_float=Decimal) == expected


def test_individual_checks_match_full_suite(spark, awkward_dir):
    queries = discover_queries()
    excluded = ("check_verdicts", "check_cooccurrence")
    check_queries = [
        query
        for name, query in queries.items()
        if name.startswith("check_") and name not in excluded
    ]
    individual_results = [
        row for query in check_queries for row in query(spark, awkward_dir).collect()
    ]
    assert individual_results == sorted(
        queries["run_quality_checks"](spark, awkward_dir).collect()
    )


def test_check_fails_only_when_violations_exceed_threshold(spark):
    events = make_df(spark, [event(1, session_id=None), event(2, session_id=None)])
    checks = [
        replace(get_standard_check("NULL_session_id"), threshold=threshold)
        for threshold in (1, 2)
    ]
    assert [row.status for row in check_verdicts(events, AS_OF, checks).collect()] == [
        "FAIL",
        "PASS",
    ]


def test_suite_supports_multiple_uniqueness_checks(spark):
    events = make_df(
        spark,
        [
            event(1),
            event(2, transaction_id="ORDER-1"),
            event(3, event_name="page_view"),
        ],
    )
    checks = [
        Check("one_order", "HIGH", "unique", "transaction_id"),
        Check("one_purchase", "LOW", "unique", "session_id", scope_event="purchase"),
    ]
    audit_rows = run_quality_checks(events, AS_OF, checks).orderBy("id").collect()
    assert [(row.violations, json.loads(row.sample_json)) for row in audit_rows] == [
        (1, [{"transaction_id": "ORDER-1", "count": 2}]),
        (1, [{"session_id": 1, "count": 2}]),
    ]
    assert [row.id for row in event_violations(events, AS_OF, checks).collect()] == [
        2,
        2,
    ]


@pytest.mark.parametrize(
    ("kind", "column", "complaint"),
    [
        ("checksum", "id", "unknown kind"),
        ("not_null", "coupon", "unknown column"),
        ("range", "currency", "cannot test"),
    ],
)
def test_invalid_check_raises_value_error(spark, kind, column, complaint):
    with pytest.raises(ValueError, match=complaint):
        check_verdicts(
            make_df(spark, []), AS_OF, [Check("broken", "LOW", kind, column)]
        )
