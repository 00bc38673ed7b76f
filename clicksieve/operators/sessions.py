"""Session analysis: funnels, integrity checks and inactivity-based sessionization."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
)

from clicksieve.functions.events import channel_key, event_kind, is_event
from clicksieve.functions.numbers import total
from clicksieve.functions.times import TimestampLike, time_bucket
from clicksieve.operators.conversion import SCENARIOS, join_channel_names
from clicksieve.operators.gate import is_clean
from clicksieve.operators.skew import salted_join, collect_salts
from clicksieve.schemas import EVENT_NAMES
from clicksieve.sources.storage import materialize

IDLE_TIMEOUT = timedelta(minutes=30)

FUNNEL_STEPS = ("viewed", "carted", "checked_out", "purchased")


def _drop_null_sessions(events: DataFrame) -> DataFrame:
    return events.filter(col("session_id").isNotNull())


def session_starts(events: DataFrame, *columns: str) -> DataFrame:
    """Return each session id with the timestamp and ``columns`` of its first event, and a ``purchased`` flag."""
    sessions = (
        _drop_null_sessions(events)
        .groupBy("session_id")
        .agg(
            F.min(struct("event_ts", "id", *columns)).alias("first"),
            bool_or(is_event("purchase")).alias("purchased"),
        )
    )
    return sessions.select("session_id", "purchased", "first.*")


def ordered_funnel(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Count sessions that view, add to cart, check out and purchase in that order, per channel and scenario.

    Sessions do not need sorting. The first view and last purchase give the widest interval, so it is enough
    to find the first cart event after that view and the last checkout before that purchase.
    """
    session_keys = ["channel_key", "session_id"]
    sort_key = struct("event_ts", "id")
    # Each scenario has a column holding the event's sort key, or null if the scenario excludes the event.
    positions = when(is_clean(as_of), sort_key).alias("quality"), when(
        col("session_id").isNotNull(), sort_key
    ).alias("all")
    funnel_events = events.select(
        channel_key(), "session_id", "id", event_kind(), *positions
    )
    is_view, is_cart, is_checkout, is_purchase = (
        col("event_kind") == name for name in EVENT_NAMES
    )

    def build_funnel_bounds(scenario: str) -> Column:
        position = col(scenario)
        bounds = F.min(when(is_view, position)).alias("first_view"), F.max(
            when(is_purchase, position)
        ).alias("last_purchase")
        return struct(*bounds).alias(f"{scenario}_ends")

    def build_step_flags(scenario: str) -> Iterator[Column]:
        position = col(scenario)
        bounds = col(f"{scenario}_ends")
        first_cart = F.min(when(is_cart & (position > bounds["first_view"]), position))
        is_before_purchase = position < bounds["last_purchase"]
        yield first_cart.isNotNull().alias(f"{scenario}_carted")
        yield (F.max(when(is_checkout, position)) > first_cart).alias(
            f"{scenario}_checked_out"
        )
        yield (
            F.max(when(is_checkout & is_before_purchase, position)) > first_cart
        ).alias(f"{scenario}_purchased")

    def count_funnel_steps(scenario: str) -> Column:
        counts = (count_if(f"{scenario}_{step}").alias(step) for step in FUNNEL_STEPS)
        return struct(lit(scenario).alias("scenario"), *counts)

    session_bounds = funnel_events.groupBy(*session_keys).agg(
        *map(build_funnel_bounds, SCENARIOS), collect_salts("id", is_cart | is_checkout)
    )
    session_bounds = materialize(session_bounds, "funnel")
    step_flags = (
        salted_join(
            funnel_events.filter(is_cart | is_checkout),
            session_bounds,
            session_keys,
            "id",
        )
        .groupBy(*session_keys)
        .agg(*chain.from_iterable(map(build_step_flags, SCENARIOS)))
    )
    viewed_flags = {
        f"{scenario}_viewed": col(f"{scenario}_ends.first_view").isNotNull()
        for scenario in SCENARIOS
    }
    funnels = (
        session_bounds.withColumns(viewed_flags)
        .unionByName(step_flags, allowMissingColumns=True)
        .groupBy("channel_key")
        .agg(array(*map(count_funnel_steps, SCENARIOS)).alias("funnels"))
    )
    return join_channel_names(funnels, events).select(
        "source_medium", inline("funnels")
    )


def session_integrity(events: DataFrame) -> DataFrame:
    """Find sessions that span multiple channels or visitors, or have a purchase with no page view in its channel."""
    grouped_stats = (
        _drop_null_sessions(events)
        .select(
            "*",
            channel_key(),
            is_event("page_view").alias("view"),
            is_event("purchase").alias("purchase"),
        )
        .groupingSets(
            [["session_id", "channel_key"], ["session_id", "user_pseudo_id"]],
            "session_id",
            "channel_key",
            "user_pseudo_id",
        )
        .agg(
            count("*").alias("records"),
            (bool_or("purchase") & ~bool_or("view")).alias("viewless"),
            *_time_span("event_ts", "event_ts"),
        )
    )
    is_channel_group = col("channel_key").isNotNull()
    sessions = grouped_stats.groupBy("session_id").agg(
        total("records", is_channel_group).alias("records"),
        count_if(is_channel_group).alias("channels"),
        count_if(~is_channel_group).alias("visitors"),
        count_if(is_channel_group & col("viewless")).alias("viewless_channels"),
        *_time_span("started_at", "ended_at"),
    )
    return sessions.filter("channels > 1 OR visitors > 1 OR viewless_channels > 0")


def _time_span(start_column: str, end_column: str) -> list[Column]:
    return [
        F.min(start_column).alias("started_at"),
        F.max(end_column).alias("ended_at"),
    ]


def inactivity_sessions(
    events: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Sessionize each visitor's events by inactivity, for comparison with the recorded session ids.

    Time buckets are as long as the idle timeout, so a visitor's events in one bucket share a session. The window
    then runs over a visitor's buckets, whose number is bounded by the date range, instead of over their events.
    """
    bucket_keys = ["user_pseudo_id", "slot"]
    bucketed_events = events.select(
        "id",
        "user_pseudo_id",
        "event_ts",
        "session_id",
        is_event("page_view").alias("view"),
        is_event("purchase").alias("purchase"),
        time_bucket(col("event_ts"), idle_timeout).alias("slot"),
    )
    buckets = bucketed_events.groupBy(*bucket_keys).agg(
        *_time_span("event_ts", "event_ts"), collect_salts("id")
    )
    visitor_window = Window.partitionBy("user_pseudo_id").orderBy("slot")
    is_same_session = (
        col("started_at") <= lag("ended_at").over(visitor_window) + idle_timeout
    )
    bucket_sessions = (
        buckets.withColumn(
            "opens_at", when(is_same_session, None).otherwise(col("started_at"))
        )
        .withColumn("started_at", F.max("opens_at").over(visitor_window))
        .drop("opens_at", "ended_at")
    )
    return (
        salted_join(bucketed_events, bucket_sessions, bucket_keys, "id")
        .groupBy("user_pseudo_id", "started_at")
        .agg(
            F.max("event_ts").alias("ended_at"),
            count("*").alias("records"),
            count_distinct("session_id").alias("recorded_sessions"),
            count_if(col("session_id").isNull()).alias("records_without_session"),
            bool_or("view").alias("has_view"),
            bool_or("purchase").alias("has_purchase"),
        )
    )
