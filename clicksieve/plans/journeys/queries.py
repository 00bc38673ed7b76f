"""Queries that correlate events by session, visitor or event id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.jobs.cleanse import publish_deduplicated, publish_repaired
from clicksieve.operators import attribution, cohorts, identity, repair, sessions
from clicksieve.plans.inputs import AS_OF, events_path, web_events
from clicksieve.sources.storage import create_scratch_folder


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered session funnel: view, cart, checkout, purchase."""
    return sessions.ordered_funnel(web_events(spark, data_dir), AS_OF)


def session_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session ids that distort conversion metrics."""
    return sessions.session_integrity(web_events(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events, starting a new session after more than 30 minutes of inactivity."""
    return sessions.inactivity_sessions(web_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to first-touch and last-touch channels within a 30-day lookback window."""
    return attribution.purchase_attribution(web_events(spark, data_dir), AS_OF)


def channel_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention and conversion per acquisition channel, for clean events and all events."""
    return cohorts.channel_cohort_conversion(web_events(spark, data_dir), AS_OF)


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor identities by linking cookie ids that share a session."""
    return identity.visitor_identity_groups(web_events(spark, data_dir))


def repair_missing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing channels from other events in the same session."""
    return repair.find_channel_repairs(web_events(spark, data_dir))


def repair_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing session ids from the same visitor's other events."""
    return repair.find_session_repairs(web_events(spark, data_dir))


def repaired_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of channel and session repairs on each channel's clean records and conversion."""
    repaired = publish_repaired(
        spark, events_path(data_dir), f"{create_scratch_folder(spark, 'repair')}/events"
    )
    return repair.measure_repair_impact(web_events(spark, data_dir), repaired, AS_OF)


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the events table by event id."""
    scratch_dir = create_scratch_folder(spark, "deduplicate")
    return publish_deduplicated(
        spark, events_path(data_dir), f"{scratch_dir}/events", f"{scratch_dir}/surplus"
    )
