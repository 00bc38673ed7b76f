"""Queries that run quality checks over the events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clicksieve.jobs.audit import (
    backfill_audits,
    create_summary_view,
    run_audit,
    run_audit_and_report,
    run_rule_audit,
)
from clicksieve.jobs.incremental import update_audit
from clicksieve.operators import audit, defects, duplicates, rules, sampling, violations
from clicksieve.operators.checks import STANDARD_CHECKS, get_standard_check
from clicksieve.plans.inputs import (
    AS_OF,
    RUN_TIMES,
    check_rules,
    events_path,
    history_path,
    rules_path,
    web_events,
)
from clicksieve.sources.storage import create_scratch_folder

_SAMPLE_FIELDS = (
    "id",
    "event_id",
    "event_name",
    "event_ts",
    "value",
    "currency",
    "items",
    "page_location",
    "count",
)


def _new_history_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'audit')}/history"


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard check suite and return its audit rows without writing them."""
    return audit.run_quality_checks(web_events(spark, data_dir), AS_OF)


def quality_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an audit and return the rows appended to the history."""
    return run_audit(
        spark,
        events_path(data_dir),
        _new_history_path(spark),
        AS_OF,
        history_path(data_dir),
    )


def audit_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an audit and report the latest results, most severe first, with totals by severity and status."""
    return run_audit_and_report(
        spark,
        events_path(data_dir),
        _new_history_path(spark),
        AS_OF,
        history_path(data_dir),
    )


def audit_rerun_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the audit in the last minute of a day, replacing that day's runs, and return the history summary."""
    output_path = _new_history_path(spark)
    run_at = AS_OF - timedelta(minutes=1)
    run_audit(
        spark,
        events_path(data_dir),
        output_path,
        run_at,
        history_path(data_dir),
        replace_day=True,
    )
    return create_summary_view(spark, output_path)


def incremental_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental audits ten days apart, each reading only new events."""
    output_path = _new_history_path(spark)
    for run_at in RUN_TIMES:
        runs = update_audit(
            spark, events_path(data_dir), output_path, run_at, drain=run_at == AS_OF
        )
    return runs


def audit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill audit results as of midnight on each past day."""
    return backfill_audits(spark, events_path(data_dir), _new_history_path(spark))


def check_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's violation count and status without the cost of collecting samples."""
    return audit.check_verdicts(web_events(spark, data_dir), AS_OF).drop(
        "position", "description"
    )


def event_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event and failed check."""
    return violations.event_violations(web_events(spark, data_dir), AS_OF)


def violation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sample violations that an audit stores for each check."""
    samples = audit.violation_samples(web_events(spark, data_dir), AS_OF)
    return samples.select("check_name", "sample_rank", *_SAMPLE_FIELDS)


def samples_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed check's samples in the JSON format stored in the history."""
    return audit.samples_json(
        audit.violation_samples(web_events(spark, data_dir), AS_OF)
    ).drop("position")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event ids with their counts."""
    return duplicates.find_duplicate_keys(web_events(spark, data_dir), "event_id")


def top_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five event ids with the most duplicates."""
    return duplicates.top_duplicate_keys(web_events(spark, data_dir), "event_id")


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event ids, distinguishing resent events from id collisions."""
    return duplicates.duplicate_event_ids(web_events(spark, data_dir))


def custom_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule in the custom rules table."""
    return rules.run_custom_rules(
        web_events(spark, data_dir), check_rules(spark, data_dir), AS_OF
    )


def custom_rule_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the custom rules and return the rows appended to the history, with samples. Invalid rules are only logged."""
    input_paths = events_path(data_dir), rules_path(data_dir)
    return run_rule_audit(
        spark, *input_paths, _new_history_path(spark), AS_OF, history_path(data_dir)
    )


def rule_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the custom rules in strict mode: all are recorded in the history, invalid ones as failures with a reason."""
    input_paths = events_path(data_dir), rules_path(data_dir)
    return run_rule_audit(
        spark,
        *input_paths,
        _new_history_path(spark),
        AS_OF,
        history_path(data_dir),
        fail_broken=True,
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the events with a known defect injected into one in six, for testing checks."""
    events = web_events(spark, data_dir)
    return defects.inject_defects(events, events.count() // 6, AS_OF)


def planted_defect_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which injected defects the audit and the quality gate detect."""
    return defects.detection_rates(web_events(spark, data_dir), AS_OF)


def sampled_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row-level check results from a 10% sample of the events."""
    return sampling.sampled_audit(web_events(spark, data_dir), AS_OF)


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of failing events for manual review, stratified by check and day."""
    return sampling.stratified_review_sample(web_events(spark, data_dir), AS_OF)


def _run_standard_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run one standard check and return its audit row, reading only the columns it needs."""
    check = get_standard_check(name)
    return audit.run_quality_checks(
        web_events(spark, data_dir), AS_OF, [check], STANDARD_CHECKS.index(check)
    )


def check_null_source_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for events with a missing channel."""
    return _run_standard_check(spark, data_dir, "NULL_source_medium")


def check_future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for events with a timestamp more than a day in the future."""
    return _run_standard_check(spark, data_dir, "FUTURE_events")


def check_invalid_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for events whose name is not in the tracking plan."""
    return _run_standard_check(spark, data_dir, "INVALID_event_name")


def check_duplicate_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate event ids, counting each row after the first occurrence."""
    return _run_standard_check(spark, data_dir, "DUP_event_id")


def check_purchase_missing_txid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for purchases with a missing transaction id."""
    return _run_standard_check(spark, data_dir, "PURCHASE_missing_txid")


def check_purchase_bad_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for purchases with a missing or invalid amount."""
    return _run_standard_check(spark, data_dir, "PURCHASE_bad_value")


def check_invalid_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for events without an accepted currency."""
    return _run_standard_check(spark, data_dir, "INVALID_currency")


def check_purchase_bad_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for purchases with a missing or invalid item count."""
    return _run_standard_check(spark, data_dir, "PURCHASE_bad_items")


def check_null_page_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for events with a missing page URL."""
    return _run_standard_check(spark, data_dir, "NULL_page_location")


def check_malformed_page_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for events with a malformed page URL."""
    return _run_standard_check(spark, data_dir, "MALFORMED_page_location")


def check_null_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for events with a missing session id."""
    return _run_standard_check(spark, data_dir, "NULL_session_id")
