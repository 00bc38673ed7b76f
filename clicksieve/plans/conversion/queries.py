"""Queries that count each channel's sessions, purchases and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.functions.text import label
from clicksieve.jobs import mart
from clicksieve.jobs.incremental import update_mart
from clicksieve.operators import breakdowns, conversion, gate, sketches
from clicksieve.plans.inputs import AS_OF, RUN_TIMES, events_path, web_events
from clicksieve.sources.storage import create_scratch_folder

# Event columns that analysts need in addition to the id and channel.
_ANALYSIS_FIELDS = (
    "event_id",
    "event_ts",
    "event_name",
    "session_id",
    "page_location",
    "transaction_id",
    "value",
    "currency",
    "items",
)


def _new_table_path(spark: SparkSession, name: str) -> str:
    return f"{create_scratch_folder(spark, 'conversion')}/{name}"


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the channel mart without writing it."""
    return conversion.channel_summary(web_events(spark, data_dir), AS_OF)


def channel_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the channel mart and return the stored rows, highest-traffic channels first."""
    return mart.refresh_mart(
        spark, events_path(data_dir), _new_table_path(spark, "mart"), AS_OF
    )


def channel_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a non-null channel label to every event."""
    label_column = label("source_medium").alias("source_medium_label")
    return web_events(spark, data_dir).select("id", label_column, *_ANALYSIS_FIELDS)


def channel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channels across both scenarios. Clean events are a subset of all events, so one scan is enough."""
    return conversion.get_channel_names(web_events(spark, data_dir)).select(
        "source_medium"
    )


def complete_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events except purchases missing a transaction id, amount, currency or items."""
    return gate.drop_incomplete_purchases(web_events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pass the quality gate."""
    return gate.apply_quality_gate(web_events(spark, data_dir), AS_OF).select(
        "id", "source_medium", *_ANALYSIS_FIELDS
    )


def session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view and purchase flags per session, for clean events and all events."""
    return conversion.session_flags(web_events(spark, data_dir), AS_OF)


def records_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean and total records per channel."""
    return conversion.records_by_channel(web_events(spark, data_dir), AS_OF)


def record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean and total records in the events table."""
    return conversion.record_totals(web_events(spark, data_dir), AS_OF)


def channel_record_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of clean and total records, and the change caused by the quality gate."""
    return conversion.with_record_shares(records_by_channel(spark, data_dir))


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion per channel without applying the quality gate."""
    return breakdowns.channel_conversion(web_events(spark, data_dir))


def scenario_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's conversion rate between clean events and all events."""
    counts = conversion.channel_counts(web_events(spark, data_dir), AS_OF)
    return conversion.with_conversion_rates(counts).drop(*conversion.RECORD_COUNTS)


def gate_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of each quality gate rule on each channel."""
    return breakdowns.gate_rule_sensitivity(web_events(spark, data_dir), AS_OF)


def rolling_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day conversion per channel and day."""
    return breakdowns.rolling_channel_conversion(web_events(spark, data_dir), AS_OF)


def conversion_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion subtotals for the dashboard's channel, device and month filters."""
    return breakdowns.conversion_subtotals(web_events(spark, data_dir), AS_OF)


def incremental_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart after three incremental upserts ten days apart, each reading only new events."""
    scratch_dir = create_scratch_folder(spark, "conversion")
    paths = events_path(data_dir), f"{scratch_dir}/state", f"{scratch_dir}/mart"
    for run_at in RUN_TIMES:
        channel_mart = update_mart(spark, *paths, run_at, drain=run_at == AS_OF)
    return channel_mart


def mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a mart snapshot for each past Monday."""
    return mart.backfill_marts(
        spark, events_path(data_dir), _new_table_path(spark, "snapshots")
    )


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily metrics that were restated due to late-arriving events."""
    metrics_path = _new_table_path(spark, "daily")
    mart.publish_daily_metrics(spark, events_path(data_dir), metrics_path)
    return mart.restate_daily_metrics(spark, events_path(data_dir), metrics_path)


def approx_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conversion per channel using HLL sketches instead of per-session state."""
    return sketches.approx_channel_conversion(web_events(spark, data_dir), AS_OF)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all visitors and those affected by the quality gate over 1, 7 and 28 days, from stored daily sketches."""
    daily_sketches = mart.store_reach_sketches(
        spark, events_path(data_dir), _new_table_path(spark, "reach"), AS_OF
    )
    return sketches.rolling_reach(daily_sketches)


def conversion_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels where bad data shifts the conversion rate by more than its margin of error."""
    return breakdowns.conversion_distortion(web_events(spark, data_dir), AS_OF)
