"""Queries that replay a stored table through a streaming job, restarting it between increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.plans.inputs import AS_OF, event_feed, web_events
from clicksieve.schemas import EVENTS_SCHEMA
from clicksieve.sources.storage import create_scratch_folder
from clicksieve.sources.tables import read_or_empty, replace_table
from clicksieve.streaming.bursts import (
    BURST_SCHEMA,
    write_closed_bursts,
    read_open_bursts,
)
from clicksieve.streaming.checkouts import (
    MATCH_SCHEMA,
    settle_purchases,
    read_pending_purchases,
)
from clicksieve.streaming.ingest import INGESTED_LINE_SCHEMA, ingest_feed
from clicksieve.streaming.mart import maintain_channel_mart, read_channel_mart
from clicksieve.streaming.monitoring import (
    HOURLY_CHECK_RESULT_SCHEMA,
    QUARANTINED_EVENT_SCHEMA,
    maintain_hourly_check_results,
    validate_and_route_events,
)
from clicksieve.streaming.resends import drop_resends
from clicksieve.streaming.running import StreamingJob, replay


def _new_table_paths(spark: SparkSession, *names: str) -> list[str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return [f"{scratch_dir}/{name}" for name in names]


def _replay_events(spark: SparkSession, data_dir: str, job: StreamingJob) -> None:
    replay(
        web_events(spark, data_dir),
        "ingested_at",
        job,
        create_scratch_folder(spark, "replay"),
    )


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines written by the streaming ingestion job."""
    table_path, quarantine_path = _new_table_paths(spark, "events", "quarantine")
    feed = event_feed(spark, data_dir)
    replay_dir = create_scratch_folder(spark, "replay")
    replay(
        feed,
        "received_at",
        lambda lines: ingest_feed(lines, table_path, quarantine_path),
        replay_dir,
    )
    return read_or_empty(spark, table_path, INGESTED_LINE_SCHEMA)


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's route and failed conditions from the streaming quality gate."""
    clean_path, quarantine_path = _new_table_paths(spark, "clean", "quarantine")
    _replay_events(
        spark,
        data_dir,
        lambda events: validate_and_route_events(events, clean_path, quarantine_path),
    )
    passed = read_or_empty(spark, clean_path, EVENTS_SCHEMA).selectExpr(
        "id", "'clean' AS route", "NULL AS failed_conditions"
    )
    quarantined = read_or_empty(spark, quarantine_path, QUARANTINED_EVENT_SCHEMA)
    return passed.union(
        quarantined.selectExpr("id", "'quarantine'", "failed_conditions")
    )


def stream_hourly_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming result of each row-level check per ingestion hour."""
    (results_path,) = _new_table_paths(spark, "verdicts")
    _replay_events(
        spark,
        data_dir,
        lambda events: maintain_hourly_check_results(events, results_path),
    )
    return read_or_empty(spark, results_path, HOURLY_CHECK_RESULT_SCHEMA)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by event id, retaining each id in state for one day."""
    table_path, state_path = _new_table_paths(spark, "events", "state")
    _replay_events(
        spark, data_dir, lambda events: drop_resends(events, table_path, state_path)
    )
    return read_or_empty(spark, table_path, EVENTS_SCHEMA).select(
        "id", "event_id", "event_name", "ingested_at"
    )


def stream_channel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming channel mart after all events have been processed."""
    (mart_path,) = _new_table_paths(spark, "mart")
    _replay_events(
        spark, data_dir, lambda events: maintain_channel_mart(events, mart_path, AS_OF)
    )
    return read_channel_mart(spark, mart_path)


def stream_session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closed and open activity bursts for each session id."""
    closed_path, state_path = _new_table_paths(spark, "closed", "state")
    _replay_events(
        spark,
        data_dir,
        lambda events: write_closed_bursts(events, closed_path, state_path),
    )
    return read_or_empty(spark, closed_path, BURST_SCHEMA).union(
        read_open_bursts(spark, closed_path, state_path)
    )


def stream_purchase_checkout_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to its checkout, returning both finalized and pending matches."""
    settled_path, pending_path, state_path = _new_table_paths(
        spark, "settled", "waiting", "state"
    )
    _replay_events(
        spark,
        data_dir,
        lambda events: settle_purchases(events, settled_path, state_path),
    )
    pending = replace_table(
        read_pending_purchases(spark, settled_path, state_path), pending_path
    )
    return read_or_empty(spark, settled_path, MATCH_SCHEMA).union(pending)
