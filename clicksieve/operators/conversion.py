"""Conversion metrics per channel, on clean events (``quality_``) and on all events (``all_``).

Sessions are keyed by channel and session id. ``sessions`` counts those with a page view and
``purchases`` those with a purchase, with or without a page view, so their ratio can exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    stack,
    when,
)

from clicksieve.functions.events import channel_key, is_event
from clicksieve.functions.numbers import (
    to_wide_decimal,
    global_aggregates,
    rate,
    total,
    sum_columns,
)
from clicksieve.functions.text import label
from clicksieve.functions.times import TimestampLike, to_timestamp_column
from clicksieve.operators.gate import is_clean
from clicksieve.operators.skew import join_lookup
from clicksieve.schemas import MART_SCHEMA
from clicksieve.sources.tables import union_by_name

SCENARIOS = ("quality", "all")

# Maps each session measure to the flag column that it counts.
SESSION_COUNTS = {
    "quality_sessions": "quality_has_view",
    "quality_purchases": "quality_has_purchase",
    "all_sessions": "all_has_view",
    "all_purchases": "all_has_purchase",
}
RECORD_COUNTS = ("quality_records", "all_records")
COUNTS = (*SESSION_COUNTS, *RECORD_COUNTS)


def mark_events(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Add ``channel_key``, ``is_clean`` and the page-view and purchase flags for both scenarios."""
    return with_session_flags(events, is_clean(as_of))


def with_session_flags(events: DataFrame, clean_condition: Column) -> DataFrame:
    """Add the same columns as :func:`mark_events`, using a custom condition for ``is_clean``."""
    flagged_events = events.select(
        "*",
        channel_key(),
        clean_condition.alias("is_clean"),
        is_event("page_view").alias("all_has_view"),
        is_event("purchase").alias("all_has_purchase"),
    )
    return flagged_events.selectExpr(
        "*",
        "is_clean AND all_has_view AS quality_has_view",
        "is_clean AND all_has_purchase AS quality_has_purchase",
    )


def record_aggregates() -> list[Column]:
    """Return aggregates that count clean and total records in :func:`mark_events` output."""
    return [
        count_if("is_clean").alias("quality_records"),
        count("*").alias("all_records"),
    ]


def flag_aggregates() -> list[Column]:
    """Return session-level aggregates: the record count and flags for all events, then for clean events."""
    quality_records, all_records = record_aggregates()
    return [
        all_records,
        *_scenario_flag_aggregates("all"),
        quality_records,
        *_scenario_flag_aggregates("quality"),
    ]


def _scenario_flag_aggregates(scenario: str) -> list[Column]:
    return [
        bool_or(flag).alias(flag)
        for flag in (f"{scenario}_has_view", f"{scenario}_has_purchase")
    ]


def session_aggregates() -> list[Column]:
    """Return aggregates that count flagged sessions, excluding groups with a null session id."""
    has_session = col("session_id").isNotNull()
    return [
        count_if(has_session & col(flag)).alias(name)
        for name, flag in SESSION_COUNTS.items()
    ]


def explode_session_measures(flagged_events: DataFrame) -> DataFrame:
    """Explode each event into one row per session ``measure`` it contributes to."""
    measures = array(*(when(col(flag), name) for name, flag in SESSION_COUNTS.items()))
    return flagged_events.select(
        "channel_key", "session_id", explode(measures).alias("measure")
    ).dropna()


def distinct_session_measures(flagged_events: DataFrame) -> DataFrame:
    """Deduplicate :func:`explode_session_measures` output to one row per session and measure."""
    return explode_session_measures(flagged_events).dropDuplicates()


def get_channel_names(events: DataFrame) -> DataFrame:
    """Return each channel key with its display name, the spelling that sorts first in byte order."""
    spellings = events.select(label("source_medium").alias("source_medium")).distinct()
    # Use min_by: with a plain min, the optimizer would drop the distinct and then sort all events.
    return spellings.groupBy(channel_key()).agg(
        min_by("source_medium", "source_medium").alias("source_medium")
    )


def join_channel_names(
    df: DataFrame, events: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Replace ``channel_key`` with the channel's display name.

    Pass ``spread_by`` if a channel can have many rows, to distribute the skewed join across tasks.
    """
    channel_names = get_channel_names(events)
    joined = (
        join_lookup(df, channel_names, ["channel_key"], spread_by)
        if spread_by
        else df.join(channel_names, "channel_key")
    )
    return joined.select(
        *("source_medium" if name == "channel_key" else name for name in df.columns)
    )


def session_flags(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return each session's page-view and purchase flags, for all events and for clean events."""
    session_events = mark_events(events, as_of).filter(col("session_id").isNotNull())
    sessions = session_events.groupBy("channel_key", "session_id").agg(
        *flag_aggregates()
    )
    return join_channel_names(sessions, events, spread_by="session_id")


def records_by_channel(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Count clean and total records per channel, including those without a session id."""
    counts_by_spelling = (
        mark_events(events, as_of).groupBy("source_medium").agg(*record_aggregates())
    )
    display_name = F.min(label("source_medium")).alias("source_medium")
    return (
        counts_by_spelling.groupBy(channel_key())
        .agg(display_name, *sum_columns(*RECORD_COUNTS))
        .drop("channel_key")
    )


def record_totals(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return a single row with the table's clean and total record counts."""
    return mark_events(events, as_of).agg(*record_aggregates())


def channel_counts(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Compute each channel's name and its session, purchase and record counts for both scenarios in one scan."""
    # Each event is grouped once by session and once by channel spelling. Computing the minimum spelling
    # in the session aggregation would force a sort aggregate over the events instead of a hash aggregate.
    stacked_keys = stack(
        lit(2), "session_id", lit(None), lit(None), label("source_medium")
    )
    grouped = (
        mark_events(events, as_of)
        .select(
            "channel_key",
            "is_clean",
            *SESSION_COUNTS.values(),
            stacked_keys.alias("session_id", "source_medium"),
        )
        .groupBy("channel_key", "session_id", "source_medium")
        .agg(*flag_aggregates())
    )
    record_sums = [
        total(name, col("source_medium").isNotNull()).alias(name)
        for name in RECORD_COUNTS
    ]
    partial_counts = grouped.groupBy("channel_key", "source_medium").agg(
        *session_aggregates(), *record_sums
    )
    return sum_channel_counts([partial_counts]).drop("channel_key")


def sum_channel_counts(
    partial_counts: Sequence[DataFrame], *extra_aggregates: Column
) -> DataFrame:
    """Sum partial counts by channel key. An input may omit columns that it does not contribute to."""
    display_name = F.min("source_medium").alias("source_medium")
    return (
        union_by_name(partial_counts)
        .groupBy("channel_key")
        .agg(display_name, *sum_columns(*COUNTS), *extra_aggregates)
    )


def with_conversion_rates(counts: DataFrame) -> DataFrame:
    """Add the conversion rate (purchases per session) for both scenarios, or 0 if there are no sessions."""
    return counts.withColumns(
        {
            f"{scenario}_conversion_rate": rate(
                col(f"{scenario}_purchases"), col(f"{scenario}_sessions")
            )
            for scenario in SCENARIOS
        }
    )


def with_record_shares(channels: DataFrame) -> DataFrame:
    """Add each channel's percentage of clean records and of all records, and the difference between them."""
    # Sum every count, not just the records, so the subquery has the same shuffles as the main
    # query and Spark can reuse the exchanges.
    grand_totals = global_aggregates(
        channels, *sum_columns(*(name for name in COUNTS if name in channels.columns))
    )
    quality_scaled, all_scaled = (
        to_wide_decimal(col(name)) * 100 for name in RECORD_COUNTS
    )
    quality_total, all_total = (
        to_wide_decimal(greatest(f"_table.{name}", lit(1))) for name in RECORD_COUNTS
    )
    shares = {
        "pct_quality_records": rate(quality_scaled, quality_total),
        "pct_all_records": rate(all_scaled, all_total),
        "pct_diff_quality_minus_all": rate(
            quality_scaled * all_total - all_scaled * quality_total,
            quality_total * all_total,
        ),
    }
    return (
        channels.withColumn("_table", grand_totals).withColumns(shares).drop("_table")
    )


def rename_mart_columns(channels: DataFrame) -> DataFrame:
    """Rename the record count columns to match the mart schema."""
    return channels.withColumnsRenamed(
        {name: f"{name}_by_source" for name in RECORD_COUNTS}
    )


def build_running_mart(channel_totals: DataFrame) -> DataFrame:
    """Build a mart from running totals. Shares are omitted because one new event would change them for all channels."""
    return rename_mart_columns(with_conversion_rates(channel_totals))


def channel_summary(events: DataFrame, as_of: datetime) -> DataFrame:
    """Build the channel mart: conversion rates and record shares per channel, with and without bad data."""
    channels = with_conversion_rates(with_record_shares(channel_counts(events, as_of)))
    return (
        rename_mart_columns(channels)
        .withColumn("updated_at", to_timestamp_column(as_of))
        .select(*MART_SCHEMA.names)
    )


def mart_report(mart: DataFrame) -> DataFrame:
    """Sort the mart by descending session count, then by channel name."""
    return mart.orderBy(desc("all_sessions"), "source_medium")
