"""Impute missing session ids and channels from neighbouring (donor) events. Repaired events are never donors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, least, lit, struct, when

from clicksieve.functions.times import TimestampLike, micros_between
from clicksieve.operators.breakdowns import count_sessions_and_purchases
from clicksieve.operators.conversion import get_channel_names
from clicksieve.operators.gate import apply_quality_gate
from clicksieve.operators.ordering import with_running_aggregates, max_before, min_after
from clicksieve.operators.sessions import IDLE_TIMEOUT
from clicksieve.sources.storage import materialize


def find_session_repairs(
    events: DataFrame, max_gap: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """For each event without a session id, find the visitor's nearest donor within ``max_gap`` and its time offset."""
    has_session = col("session_id").isNotNull()
    donor = struct("id", "session_id", "event_ts").alias("donor")
    # Events without a session sort after donors with the same timestamp. Ties between donors go to the
    # lowest id, so the backward search takes the maximum of the bitwise-inverted id.
    with_donors = with_running_aggregates(
        events.select(
            "id",
            "user_pseudo_id",
            "event_ts",
            "session_id",
            (~has_session).alias("lacks_session"),
        ),
        ["user_pseudo_id"],
        ["event_ts", "lacks_session", "id"],
        earlier=max_before(
            when(has_session, struct("event_ts", bitwise_not("id"), donor))
        ),
        later=min_after(when(has_session, struct("event_ts", "id", donor))),
    )
    gap_before = col("event_ts") - col("earlier.event_ts")
    gap_after = col("later.event_ts") - col("event_ts")
    earlier_donor = when(
        gap_before <= least(gap_after, lit(max_gap)), col("earlier.donor")
    )
    offset = micros_between(col("event_ts"), col("donor.event_ts"))
    return (
        with_donors.filter("lacks_session")
        .withColumn(
            "donor", earlier_donor.when(gap_after <= max_gap, col("later.donor"))
        )
        .select(
            "id",
            col("donor.id").alias("donor_id"),
            "donor.session_id",
            offset.alias("offset_micros"),
        )
    )


def find_channel_repairs(events: DataFrame) -> DataFrame:
    """For each event without a channel, find the previous donor in its session, falling back to the next."""
    has_channel = col("source_medium").isNotNull()
    has_session = col("session_id").isNotNull()
    donor = when(has_channel, struct("event_ts", "id", "source_medium"))
    with_donors = with_running_aggregates(
        events.filter(has_session).select(
            "id", "session_id", "event_ts", "source_medium"
        ),
        ["session_id"],
        ["event_ts", "id"],
        earlier=max_before(donor),
        later=min_after(donor),
    )
    return (
        with_donors.filter(~has_channel)
        .select("id", coalesce("earlier", "later").alias("donor"))
        .unionByName(
            events.filter(~has_channel & ~has_session).select("id"),
            allowMissingColumns=True,
        )
        .select("id", col("donor.id").alias("donor_id"), "donor.source_medium")
    )


def repair_events(events: DataFrame, max_gap: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Return all events with session ids imputed first, then channels; ``*_filled`` flags the imputed values."""
    session_repairs = _materialize_repairs(
        find_session_repairs(events, max_gap), "session_id"
    )
    channel_repairs = _materialize_repairs(
        find_channel_repairs(_fill_missing_values(events, session_repairs)),
        "source_medium",
    )
    return _fill_missing_values(
        events, session_repairs.join(channel_repairs, "id", "full")
    )


def _materialize_repairs(repairs: DataFrame, column: str) -> DataFrame:
    return materialize(
        repairs.filter(col("donor_id").isNotNull()).select("id", column), "repairs"
    )


def _fill_missing_values(events: DataFrame, repairs: DataFrame) -> DataFrame:
    columns = repairs.columns[1:]
    joined = events.join(
        repairs.select("id", struct(*columns).alias("recovered")), "id", "left"
    )
    filled_values = {
        column: coalesce(column, f"recovered.{column}") for column in columns
    }
    filled_flags = {
        f"{column}_filled": col(f"recovered.{column}").isNotNull() for column in columns
    }
    return joined.withColumns(filled_values | filled_flags).drop("recovered")


def measure_repair_impact(
    original: DataFrame, repaired: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Count each channel's clean records, sessions and purchases before and after the repair."""
    impact = get_channel_names(original)
    for stage, events in {"before": original, "after": repaired}.items():
        counts = count_sessions_and_purchases(apply_quality_gate(events, as_of))
        stage_counts = counts.withColumnsRenamed(
            {name: f"{name}_{stage}" for name in counts.columns[1:]}
        )
        impact = impact.join(stage_counts, "channel_key", "left")
    return impact.drop("channel_key").fillna(0)
