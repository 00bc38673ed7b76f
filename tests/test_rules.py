"""Tests for large check suites and rule tables, and for recording custom rule results in the audit history."""

import json
from datetime import date, datetime
from decimal import Decimal

from clicksieve.jobs.audit import run_rule_audit
from clicksieve.jobs.incremental import update_audit
from clicksieve.operators import rules
from clicksieve.operators.audit import run_quality_checks
from clicksieve.operators.checks import Check
from clicksieve.operators.violations import count_failed_checks, flag_events, is_bad
from clicksieve.plans.auditing import queries
from clicksieve.plans.inputs import AS_OF
from clicksieve.schemas import AUDIT_SCHEMA, CHECK_RULES_SCHEMA, SEVERITIES
from tests.rows import make_audit_row, event, make_df, read_rows, rule, write_rows


def test_suite_supports_more_than_64_checks(spark, tmp_path):
    suite = [
        Check(f"at most {limit}", "LOW", "range", "items", max_value=limit)
        for limit in range(69)
    ]
    suite.append(Check("once", "HIGH", "unique", "session_id"))
    rows = [event(1, items=66), event(2, items=0)]
    expected = [1] * 66 + [0] * 3 + [1]
    audit_rows = (
        run_quality_checks(make_df(spark, rows), AS_OF, suite).orderBy("id").collect()
    )
    assert [row.violations for row in audit_rows] == expected
    assert [row.sample_json for row in audit_rows[65:67]] == ['[{"id":1}]', None]
    flagged = flag_events(make_df(spark, rows), AS_OF, checks=suite)
    assert sorted(
        flagged.select("id", is_bad(suite), count_failed_checks("LOW", suite)).collect()
    ) == [(1, 1, 66), (2, 1, 0)]
    incremental_audit = update_audit(
        spark,
        write_rows(tmp_path / "events", rows),
        str(tmp_path / "audit"),
        AS_OF,
        checks=suite,
    )
    assert dict(incremental_audit.select("check_name", "violations").collect()) == {
        row[2]: row.violations for row in audit_rows
    }


def test_large_rule_table_returns_one_result_per_rule(spark, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PAGE", 14)
    rule_rows = [
        rule(n, "range", "items", max_value=Decimal(n % 30), threshold_violations=n % 7)
        for n in range(5000)
    ]
    events = make_df(spark, [event(items, items=items) for items in range(30)])
    results = rules.run_custom_rules(
        events,
        make_df(spark, [*rule_rows, rule(5000, "?", "items")], CHECK_RULES_SCHEMA),
        AS_OF,
    )
    expected = [
        (n, 29 - n % 30, "PASS" if 29 - n % 30 <= n % 7 else "FAIL")
        for n in range(5000)
    ]
    assert sorted(results.select("rule_id", "violations", "status").collect()) == [
        *expected,
        (5000, None, "ERROR"),
    ]


def test_invalid_rule_is_recorded_as_failed_without_blocking_other_rules(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rules, "RULES_PER_SCAN", 2)
    rule_rows = [
        rule(10, "not_null", "colour"),
        rule(20, "allowed", "currency", accepted=["USD", None]),
        rule(30, "unique", "session_id", threshold_violations=1),
    ]
    events_path = write_rows(
        tmp_path / "events.parquet", [event(1, currency="usd"), event(2)]
    )
    rules_path = write_rows(tmp_path / "rules.parquet", rule_rows, CHECK_RULES_SCHEMA)
    seed_path = write_rows(tmp_path / "seed.parquet", [make_audit_row(5)], AUDIT_SCHEMA)
    audit_df = run_rule_audit(
        spark,
        events_path,
        rules_path,
        str(tmp_path / "history"),
        AS_OF,
        seed_path,
        fail_broken=True,
    )
    assert sorted(
        audit_df.select(
            "id", "description", "violations", "status", "sample_json"
        ).collect()
    ) == [
        (6, "Rule 10 could not run: unknown column 'colour'", 0, "FAIL", None),
        (7, "Rule 20: allowed on currency", 1, "FAIL", '[{"id":2,"currency":"BRL"}]'),
        (8, "Rule 30: unique on session_id", 1, "PASS", '[{"id":2,"session_id":1}]'),
    ]


def test_stored_rule_results_match_direct_evaluation(spark, awkward_dir):
    audit_df = (
        queries.rule_audit_run(spark, awkward_dir)
        .orderBy("id")
        .select("check_name", "violations", "status")
    )
    direct_results = (
        queries.custom_rule_checks(spark, awkward_dir).orderBy("rule_id").collect()
    )
    assert audit_df.collect() == [
        (row[1], row.violations or 0, row.status.replace("ERROR", "FAIL"))
        for row in direct_results
    ]


def test_invalid_rules_are_logged_and_leave_no_gaps_in_audit_ids(
    spark, tmp_path, caplog
):
    rule_rows = [
        rule(1, "range", "currency"),
        rule(2, "range", "id", max_value=Decimal(1), threshold_violations=6),
        rule(3, "not_null", "items", severity="high"),
        rule(4, "not_future", "event_ts"),
        rule(5, "unique", "event_date", scope_event="page_view"),
        rule(6, "not_null", "value"),
        rule(7, "not_null", "items"),
    ]
    rows = [
        event(1, event_ts=datetime(2024, 3, 1)),
        event(2, value=None),
        event(3),
        event(4),
        event(5),
    ]
    rows += [event(row_id, event_name="page_view") for row_id in (6, 7)]
    input_paths = write_rows(tmp_path / "events.parquet", rows), write_rows(
        tmp_path / "rules.parquet", rule_rows, CHECK_RULES_SCHEMA
    )
    audit_df = run_rule_audit(spark, *input_paths, str(tmp_path / "history"), AS_OF)
    assert sorted(
        audit_df.select("id", "violations", "status", "sample_json").collect()
    ) == [
        (1, 6, "PASS", '[{"id":7},{"id":6},{"id":5},{"id":4},{"id":3}]'),
        (2, 1, "FAIL", '[{"id":1,"event_ts":"2024-03-01 00:00:00.000000"}]'),
        (3, 1, "FAIL", '[{"id":7,"event_date":"2024-01-15"}]'),
        (4, 1, "FAIL", '[{"id":2,"value":null}]'),
        (5, 0, "PASS", None),
    ]
    assert caplog.messages == [
        "Rule 1 (rule) is broken: kind 'range' cannot test currency:string",
        "Rule 3 (rule) is broken: unknown severity 'high'",
    ]


def test_samples_of_valid_rules_contain_values_from_violating_rows(spark, awkward_dir):
    def format_sample_value(value):
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return str(value) if isinstance(value, date) else value

    events_by_id = {row["id"]: row for row in read_rows(awkward_dir)}
    columns_by_rule_id = {
        row["rule_id"]: row["column_name"]
        for row in read_rows(awkward_dir, "check_rules")
    }
    results = (
        queries.custom_rule_checks(spark, awkward_dir).orderBy("rule_id").collect()
    )
    valid_results = [
        row for row in results if row.status != "ERROR" and row.severity in SEVERITIES
    ]
    audit_rows = (
        queries.custom_rule_audit_run(spark, awkward_dir).orderBy("id").collect()
    )
    max_history_id = max(row["id"] for row in read_rows(awkward_dir, "audit_history"))
    for row_id, (row, result) in enumerate(
        zip(audit_rows, valid_results, strict=True), max_history_id + 1
    ):
        column, sample_ids = columns_by_rule_id[result.rule_id], json.loads(
            f"[{result.sample_ids or ''}]"
        )
        expected_samples = [
            {
                "id": sample_id,
                column: format_sample_value(events_by_id[sample_id][column]),
            }
            for sample_id in sample_ids
        ]
        assert (row.id, row.violations, row.status) == (
            row_id,
            result.violations,
            result.status,
        )
        assert (
            json.loads(row.sample_json or "[]", parse_float=Decimal) == expected_samples
        )


def test_rule_passes_on_empty_input(spark, tmp_path):
    events_path = write_rows(tmp_path / "events.parquet", [])
    rules_path = write_rows(
        tmp_path / "rules.parquet", [rule(1, "unique", "event_id")], CHECK_RULES_SCHEMA
    )
    audit_df = run_rule_audit(
        spark, events_path, rules_path, str(tmp_path / "history"), AS_OF
    )
    assert audit_df.select("id", "violations", "status", "sample_json").collect() == [
        (1, 0, "PASS", None)
    ]
