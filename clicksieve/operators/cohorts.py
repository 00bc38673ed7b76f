"""Weekly retention and conversion for visitor cohorts, by acquisition channel and week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    first,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from clicksieve.functions.times import TimestampLike, week_start
from clicksieve.operators.conversion import mark_events, join_channel_names

_COHORT_KEYS = ("scenario", "channel_key", "cohort_week")


def channel_cohort_conversion(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return cohort size, active visitors, buyers and cumulative converted visitors per cohort and active week.

    A visitor's first event, by timestamp and then id, determines the cohort's channel and week; weeks start on Monday.
    The ``quality`` scenario uses only clean events, so it may assign a visitor to a different cohort than ``all`` does.
    """
    # Both windows run over one row per week, so placeholder visitor ids and large channels do not cause skew.
    visitor_window = Window.partitionBy("scenario", "user_pseudo_id")
    cumulative_window = Window.partitionBy(*_COHORT_KEYS).orderBy("weeks_since")
    week = col("week")
    cohort_week = F.min("week").over(visitor_window)
    visitor_weeks = _aggregate_visitor_weeks(events, as_of).select(
        "scenario",
        min_by("channel_key", "week").over(visitor_window).alias("channel_key"),
        cohort_week.alias("cohort_week"),
        (datediff(week, cohort_week) / 7).cast("int").alias("weeks_since"),
        "bought",
        (week == F.min(when(col("bought"), week)).over(visitor_window)).alias(
            "converted"
        ),
    )
    weekly_counts = visitor_weeks.groupBy(*_COHORT_KEYS, "weeks_since").agg(
        count("*").alias("active_visitors"),
        count_if("bought").alias("buyers"),
        count_if("converted").alias("first_buyers"),
    )
    cohort_metrics = weekly_counts.select(
        *_COHORT_KEYS,
        "weeks_since",
        first("active_visitors").over(cumulative_window).alias("cohort_visitors"),
        "active_visitors",
        "buyers",
        F.sum("first_buyers").over(cumulative_window).alias("converted_visitors"),
    )
    return join_channel_names(cohort_metrics, events)


def _aggregate_visitor_weeks(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return the first event's channel and a ``bought`` flag per scenario, visitor and week."""

    def aggregate_scenario(scenario: str, is_included: Column) -> Column:
        first_channel = F.min(
            when(is_included, struct("event_ts", "id", "channel_key"))
        )["channel_key"]
        has_purchase = bool_or(f"{scenario}_has_purchase")
        return struct(
            lit(scenario).alias("scenario"),
            first_channel.alias("channel_key"),
            has_purchase.alias("bought"),
        )

    return (
        mark_events(events, as_of)
        .groupBy(
            "user_pseudo_id", week_start(col("event_ts").cast("date")).alias("week")
        )
        .agg(
            array(
                aggregate_scenario("quality", col("is_clean")),
                aggregate_scenario("all", lit(True)),
            ).alias("scenarios")
        )
        .select("user_pseudo_id", "week", inline("scenarios"))
        .filter(col("channel_key").isNotNull())
    )
