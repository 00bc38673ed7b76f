"""Queries that feed the dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from clicksieve.jobs.dashboard import (
    EXPORTS,
    build_daily_amounts,
    build_model,
    export_reports,
)
from clicksieve.jobs.mart import refresh_mart
from clicksieve.operators import impact
from clicksieve.plans.inputs import (
    AS_OF,
    audit_history,
    events_path,
    history_path,
    web_events,
)
from clicksieve.schemas import AUDIT_SCHEMA, EVENTS_SCHEMA
from clicksieve.sources.csv_files import read_csv, read_csv_text, write_csv
from clicksieve.sources.storage import create_scratch_folder

_ROW_KEYS = {
    "audit": ("id",),
    "summary": ("run_at", "severity", "status"),
    "mart": ("source_medium",),
}


def dashboard_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three CSV exports, read them back as strings and unpivot to one row per cell."""
    scratch_dir = create_scratch_folder(spark, "export")
    refresh_mart(spark, events_path(data_dir), f"{scratch_dir}/mart", AS_OF)
    export_reports(
        spark, history_path(data_dir), f"{scratch_dir}/mart", f"{scratch_dir}/csv"
    )
    unpivoted_exports = (
        read_csv_text(spark, f"{scratch_dir}/csv/{dataset}", schema.names)
        .select(
            lit(dataset).alias("dataset"),
            concat_ws("|", *_ROW_KEYS[dataset]).alias("row_key"),
            "*",
        )
        .unpivot(["dataset", "row_key"], schema.names, "column_name", "cell_text")
        for dataset, schema in EXPORTS.items()
    )
    return reduce(DataFrame.union, unpivoted_exports)


def event_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the events through CSV, restoring their column types."""
    path = f"{create_scratch_folder(spark, 'export')}/events"
    write_csv(web_events(spark, data_dir), path)
    return read_csv(spark, path, EVENTS_SCHEMA)


def csv_import_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the audit history through CSV, including its JSON values."""
    path = f"{create_scratch_folder(spark, 'export')}/audit"
    write_csv(audit_history(spark, data_dir), path)
    return read_csv(spark, path, AUDIT_SCHEMA)


def dashboard_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard model and return its daily metrics per channel."""
    model = build_model(
        spark,
        events_path(data_dir),
        history_path(data_dir),
        create_scratch_folder(spark, "model"),
        AS_OF,
    )
    return model.daily_channel_figures()


def calendar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the calendar dimension."""
    return impact.join_calendar(
        web_events(spark, data_dir).select("id", "event_date"), "event_date"
    )


def calendar_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise events and audit runs for every calendar day."""
    return impact.calendar_daily_facts(
        web_events(spark, data_dir), audit_history(spark, data_dir)
    )


def kpi_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total event count."""
    return impact.record_count(web_events(spark, data_dir))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level KPIs: event count, bad event count and bad event rate."""
    return impact.kpi_overview(
        web_events(spark, data_dir), audit_history(spark, data_dir), AS_OF
    )


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily bad event rate."""
    return impact.quality_trend(web_events(spark, data_dir), AS_OF)


def channel_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise bad events per channel."""
    return impact.channel_impact(web_events(spark, data_dir), AS_OF)


def financial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the purchase value of bad events per currency."""
    return impact.financial_impact(web_events(spark, data_dir), AS_OF)


def daily_financial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase value of bad events by reporting day, channel and currency, as in the dashboard model."""
    return build_daily_amounts(
        spark, events_path(data_dir), create_scratch_folder(spark, "model"), AS_OF
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pages that emit bad events."""
    return impact.page_quality(web_events(spark, data_dir), AS_OF)


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's recorded revenue with its revenue from valid, deduplicated orders."""
    return impact.channel_revenue(web_events(spark, data_dir), AS_OF)
