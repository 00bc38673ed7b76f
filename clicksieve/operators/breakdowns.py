"""Conversion breakdowns by waived gate condition, rolling week, dashboard filter and reporting day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    date_from_unix_date,
    explode,
    expr,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
)

from clicksieve.functions.events import channel_key, device, is_event
from clicksieve.functions.numbers import rate, total, sum_columns
from clicksieve.functions.times import TimestampLike, start_of_day
from clicksieve.operators.conversion import (
    COUNTS,
    RECORD_COUNTS,
    SCENARIOS,
    SESSION_COUNTS,
    flag_aggregates,
    mark_events,
    join_channel_names,
    session_aggregates,
    with_conversion_rates,
)
from clicksieve.operators.gate import gate_conditions

ALL_LABEL = "(all)"

# Time from the start of a reporting day until its metrics are first published.
PUBLICATION_DELAY = timedelta(hours=48)

_BLOCK_DAYS = 64


def count_sessions_and_purchases(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count records, page-view sessions and purchase sessions per channel key and ``group_cols``.

    No quality gate is applied to the input.
    """
    sessions = events.groupBy(*group_cols, channel_key(), "session_id").agg(
        count("*").alias("records"),
        bool_or(is_event("page_view")).alias("viewed"),
        bool_or(is_event("purchase")).alias("bought"),
    )
    return sessions.groupBy(*group_cols, "channel_key").agg(
        F.sum("records").alias("records"),
        expr("count(session_id) FILTER (WHERE viewed) AS sessions"),
        expr("count(session_id) FILTER (WHERE bought) AS purchases"),
    )


def channel_conversion(events: DataFrame) -> DataFrame:
    """Compute each channel's conversion rate, leaving any quality filtering to the caller."""
    counts = join_channel_names(count_sessions_and_purchases(events), events)
    return counts.withColumn("conversion_rate", rate(col("purchases"), col("sessions")))


def conversion_distortion(
    events: DataFrame, as_of: TimestampLike, z_score: float = 1.96
) -> DataFrame:
    """Test whether bad data shifts each channel's conversion rate by more than the margin of error.

    The margin is estimated with the delta method, treating the all-data rate as a ratio of two sums over
    sessions. The rate is not a binomial proportion, because a session can have a purchase without a page view.
    """
    sessions = (
        mark_events(events, as_of)
        .groupBy("channel_key", "session_id")
        .agg(*flag_aggregates())
    )
    overlap_count = expr(
        "count(session_id) FILTER (WHERE all_has_view AND all_has_purchase) AS both"
    )
    channels = join_channel_names(
        sessions.groupBy("channel_key").agg(*session_aggregates(), overlap_count),
        events,
    )
    quality_rate, all_rate = (
        try_divide(f"{scenario}_purchases", f"{scenario}_sessions")
        for scenario in SCENARIOS
    )
    squared_residuals = (
        col("all_purchases")
        - 2 * all_rate * col("both")
        + all_rate**2 * col("all_sessions")
    )
    return channels.select(
        "source_medium",
        "all_sessions",
        quality_rate.alias("quality_rate"),
        all_rate.alias("all_rate"),
        (quality_rate - all_rate).alias("shift"),
        try_divide(z_score * sqrt(squared_residuals), "all_sessions").alias("margin"),
    ).withColumn("is_material", coalesce(F.abs("shift") > col("margin"), lit(False)))


def gate_rule_sensitivity(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Compute each channel's conversion on clean events, waiving one gate condition at a time."""
    conditions = gate_conditions(as_of)
    failure_mask = sum(
        when(condition, 0).otherwise(1 << bit)
        for bit, condition in enumerate(conditions.values())
    )
    # Bitmask of the waivers under which an event passes: all bits if it is clean, the failed
    # condition's bit if it fails exactly one, and none otherwise.
    waiver_mask = expr(
        "CASE bit_count(unmet) WHEN 0 THEN -1 WHEN 1 THEN unmet ELSE 0 END"
    )
    regained_cols = [f"regained_{name}" for name in conditions]
    sessions = (
        events.withColumn("unmet", failure_mask)
        .groupBy(channel_key(), "session_id")
        .agg(
            bit_or(when(is_event("page_view"), waiver_mask)).alias("viewed"),
            bit_or(when(is_event("purchase"), waiver_mask)).alias("bought"),
            *(
                count_if(col("unmet") == 1 << bit).alias(name)
                for bit, name in enumerate(regained_cols)
            ),
        )
    )
    counts_by_mask = sessions.groupBy("channel_key", "viewed", "bought").agg(
        count("session_id").alias("sessions"),
        array(*sum_columns(*regained_cols)).alias("regained"),
    )
    counts = (
        counts_by_mask.select(
            "*", posexplode(lit(list(conditions))).alias("bit", "waived")
        )
        .groupBy("channel_key", "waived")
        .agg(
            total(get("regained", "bit")).alias("regained_records"),
            total("sessions", bit_get("viewed", "bit") == 1).alias("sessions"),
            total("sessions", bit_get("bought", "bit") == 1).alias("purchases"),
        )
    )
    return join_channel_names(counts, events).withColumn(
        "conversion_rate", rate(col("purchases"), col("sessions"))
    )


def rolling_channel_conversion(
    events: DataFrame, as_of: TimestampLike, days: int = 7
) -> DataFrame:
    """Compute conversion per channel and reporting day, counting distinct sessions over the trailing ``days``.

    Instead of being exploded into one row per day it contributes to, an event sets those days' bits
    in a bitmask. Dates are bucketed into 64-day blocks, so a session needs one long per flag and block.
    """
    if not 0 < days < _BLOCK_DAYS:
        raise ValueError(f"the span must be 1 to {_BLOCK_DAYS - 1} days")
    epoch_day = unix_date("event_date")
    blocks = sequence(
        floor(epoch_day / _BLOCK_DAYS), floor((epoch_day + (days - 1)) / _BLOCK_DAYS)
    )
    window_mask = f"{(1 << days) - 1}L"
    shifted_mask = expr(
        f"IF(offset < 0, shiftright({window_mask}, -offset), shiftleft({window_mask}, offset))"
    )
    sessions = (
        mark_events(events, as_of)
        .withColumn("block", explode(blocks))
        .withColumn("offset", (epoch_day - col("block") * _BLOCK_DAYS).cast("int"))
        .groupBy("channel_key", "session_id", "block")
        .agg(
            expr("bit_or(IF(offset < 0, 0L, shiftleft(1L, offset))) AS active"),
            *(
                bit_or(when(col(flag), shifted_mask)).alias(flag)
                for flag in SESSION_COUNTS.values()
            ),
        )
    )
    counts_by_mask = sessions.groupBy(*sessions.drop("session_id").columns).agg(
        count("session_id").alias("sessions")
    )
    event_date = date_from_unix_date(
        (col("block") * _BLOCK_DAYS + col("offset")).cast("int")
    )
    daily_counts = (
        counts_by_mask.withColumn(
            "offset", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1)))
        )
        .groupBy("channel_key", event_date.alias("event_date"))
        .agg(
            bool_or(bit_get("active", "offset") == 1).alias("has_events"),
            *(
                total("sessions", bit_get(flag, "offset") == 1).alias(name)
                for name, flag in SESSION_COUNTS.items()
            ),
        )
    )
    return with_conversion_rates(
        join_channel_names(daily_counts.filter("has_events").drop("has_events"), events)
    )


def conversion_subtotals(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Compute a cube of counts over channel, device and month, including all subtotals."""
    # A session can span devices and months, so sessions are regrouped when those are rolled up. It
    # never spans channels, so counts are additive across channels.
    session_keys = ["channel_key", "session_id"]
    filter_cols = ["device", "event_month"]
    sessions = (
        mark_events(events, as_of)
        .select("*", device(), trunc("event_date", "month").alias("event_month"))
        .groupingSets(
            [
                session_keys,
                *([*session_keys, name] for name in filter_cols),
                session_keys + filter_cols,
            ],
            *session_keys,
            *filter_cols,
        )
        .agg(*flag_aggregates())
    )
    channels = sessions.groupBy("channel_key", *filter_cols).agg(
        *session_aggregates(), *sum_columns(*RECORD_COUNTS)
    )
    dimensions = ["source_medium", *filter_cols]
    cube = (
        join_channel_names(channels, events)
        .withColumn("event_month", date_format("event_month", "yyyy-MM"))
        .groupingSets([dimensions, filter_cols], *dimensions)
        .agg(*sum_columns(*COUNTS))
    )
    grouping_bits = (
        col(name).isNull().cast("int") * (1 << bit)
        for bit, name in enumerate(reversed(dimensions))
    )
    return cube.select(
        sum(grouping_bits).alias("rolled_up"),
        *(coalesce(name, lit(ALL_LABEL)).alias(name) for name in dimensions),
        *(
            f"{scenario}_{measure}"
            for scenario in SCENARIOS
            for measure in ("records", "sessions", "purchases")
        ),
    )


def is_late() -> Column:
    """Return whether the event was ingested at or after the first publication of its reporting day's metrics."""
    return col("ingested_at") >= start_of_day(col("event_date")) + PUBLICATION_DELAY
