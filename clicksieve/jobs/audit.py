"""Jobs that write the audit history: running, backfilling, importing and restoring."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from clicksieve.functions.times import run_date
from clicksieve.operators import old_exports
from clicksieve.operators.audit import run_quality_checks
from clicksieve.operators.backfill import backfill_nightly_audits
from clicksieve.operators.checks import STANDARD_CHECKS, Check
from clicksieve.operators.history import SUMMARY_SQL, findings_with_summary
from clicksieve.operators.rules import rule_audit_rows, rule_findings
from clicksieve.schemas import AUDIT_SCHEMA, CHECK_RULES_SCHEMA, EXPORT_LINES_SCHEMA
from clicksieve.sources.audit_table import AuditTable
from clicksieve.sources.storage import materialize, scratch_scope
from clicksieve.sources.tables import (
    highest_id,
    read_events,
    read_table,
    replace_partitions,
    replace_table,
)

_log = logging.getLogger(__name__)

# Restored rows record their source export in export_id; it is null for all other rows.
RESTORED_AUDIT = StructType([*AUDIT_SCHEMA, StructField("export_id", LongType())])


def run_audit(
    spark: SparkSession,
    events_path: str,
    audit_path: str,
    as_of: datetime,
    seed_path: str | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
    replace_day: bool = False,
) -> DataFrame:
    """Audit all events at ``as_of``, append the run to the history, and return its stored rows.

    With ``replace_day``, the run replaces earlier runs from the same date.
    """
    build_run = partial(
        run_quality_checks, read_events(spark, events_path), as_of, checks
    )
    return _store_run(AuditTable(spark, audit_path), build_run, seed_path, replace_day)


@scratch_scope()
def run_rule_audit(
    spark: SparkSession,
    events_path: str,
    rules_path: str,
    audit_path: str,
    as_of: datetime,
    seed_path: str | None = None,
    replace_day: bool = False,
    fail_broken: bool = False,
) -> DataFrame:
    """Run an audit like :func:`run_audit`, using a user-defined rule table as the check suite.

    An invalid rule is logged with the reason and does not block other rules. It is omitted from the history
    unless ``fail_broken`` is set, which records it as a failed check so that it appears on the dashboard.
    """
    findings = rule_findings(
        read_events(spark, events_path),
        read_table(spark, rules_path, CHECK_RULES_SCHEMA),
        as_of,
    )
    findings = materialize(findings, "rule-findings")
    for invalid_rule in (
        findings.filter("problem IS NOT NULL").orderBy("rule_id").toLocalIterator()
    ):
        _log.warning(
            "Rule %d (%s) is broken: %s",
            invalid_rule.rule_id,
            invalid_rule.check_name,
            invalid_rule.problem,
        )
    build_run = partial(
        rule_audit_rows,
        findings if fail_broken else findings.filter("problem IS NULL"),
        as_of,
    )
    return _store_run(AuditTable(spark, audit_path), build_run, seed_path, replace_day)


def run_audit_and_report(
    spark: SparkSession,
    events_path: str,
    audit_path: str,
    as_of: datetime,
    seed_path: str | None = None,
) -> DataFrame:
    """Append a standard audit to the history and return the latest run's findings with their summary."""
    run_audit(spark, events_path, audit_path, as_of, seed_path)
    return findings_with_summary(AuditTable(spark, audit_path).read())


def _store_run(
    history: AuditTable,
    build_run: Callable[[int], DataFrame],
    seed_path: str | None,
    replace_day: bool,
) -> DataFrame:
    history.create(seed_path)
    max_id = highest_id(history.read())
    run = build_run(max_id)
    if replace_day:
        history.replace_days(run)
    else:
        history.append(run)
    return history.read().filter(col("id") > max_id)


def create_summary_view(
    spark: SparkSession, audit_path: str, name: str = "audit_summary"
) -> DataFrame:
    """Register the audit history summary as a temporary view that also reflects later runs."""
    summary_sql = SUMMARY_SQL.format(audit=f"parquet.{_quote_identifier(audit_path)}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS {summary_sql}"
    )
    return spark.table(name)


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


def backfill_audits(
    spark: SparkSession, events_path: str, history_path: str
) -> DataFrame:
    """Backfill an audit run as of each past midnight, overwriting the partitions for those dates."""
    runs = backfill_nightly_audits(read_events(spark, events_path))
    replace_partitions(runs.select("*", run_date()), history_path, "run_date")
    return read_table(spark, history_path, runs.schema)


@scratch_scope()
def import_exports(
    spark: SparkSession, lines_path: str, records_path: str, quarantine_path: str
) -> DataFrame:
    """Import old audit exports into a typed table and quarantine malformed lines."""
    return replace_table(
        _read_valid_records(spark, lines_path, quarantine_path), records_path
    )


@scratch_scope()
def restore_history(
    spark: SparkSession,
    lines_path: str,
    audit_path: str,
    quarantine_path: str,
    seed_path: str | None = None,
) -> DataFrame:
    """Insert exported rows whose ids are missing from the history, and return the full history."""
    history = AuditTable(spark, audit_path)
    history.create(seed_path)
    records = _read_valid_records(spark, lines_path, quarantine_path)
    history.append(old_exports.find_missing_records(records, history.read()))
    return history.read(RESTORED_AUDIT)


def _read_valid_records(
    spark: SparkSession, lines_path: str, quarantine_path: str
) -> DataFrame:
    parsed = old_exports.parse_export_lines(
        read_table(spark, lines_path, EXPORT_LINES_SCHEMA)
    )
    parsed = materialize(parsed, "export-lines")
    replace_table(old_exports.select_malformed_lines(parsed), quarantine_path)
    return old_exports.select_valid_records(parsed)
