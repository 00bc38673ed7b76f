"""Queries over past audit runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clicksieve.jobs.audit import import_exports, restore_history
from clicksieve.operators import history
from clicksieve.plans.inputs import (
    AS_OF,
    audit_history,
    export_lines_path,
    history_path,
    web_events,
)
from clicksieve.sources.storage import create_scratch_folder


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checks and violations by run, severity and status, flagging the latest run."""
    audit = audit_history(spark, data_dir)
    return history.summarise_audit(audit).select("*", history.is_latest(audit))


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary of the latest audit run."""
    audit = audit_history(spark, data_dir)
    return history.latest_run(history.summarise_audit(audit), audit)


def latest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's results, most severe first."""
    return history.latest_run_report(audit_history(spark, data_dir))


def audit_purge_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit history excluding runs from the day before ``AS_OF``."""
    return history.purge_day(
        audit_history(spark, data_dir), AS_OF.date() - timedelta(days=1)
    )


def audit_sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the full event records for the samples stored by past runs."""
    return history.resolve_sampled_events(
        audit_history(spark, data_dir), web_events(spark, data_dir)
    )


def audit_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each audit result with the previous result for the same check."""
    return history.run_changes(audit_history(spark, data_dir))


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the length of each check's failure streaks and when it recovered."""
    return history.failure_streaks(audit_history(spark, data_dir))


def audit_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical audit exports as typed records."""
    scratch_dir = create_scratch_folder(spark, "import")
    return import_exports(
        spark,
        export_lines_path(data_dir),
        f"{scratch_dir}/records",
        f"{scratch_dir}/damaged",
    )


def audit_history_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing runs from historical exports and return the updated audit history."""
    scratch_dir = create_scratch_folder(spark, "restore")
    return restore_history(
        spark,
        export_lines_path(data_dir),
        f"{scratch_dir}/history",
        f"{scratch_dir}/damaged",
        history_path(data_dir),
    )


def audit_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct logical runs from the audit history and report the checks missing from each."""
    return history.reconstruct_runs(audit_history(spark, data_dir))
