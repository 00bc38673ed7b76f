"""Attribute purchases to first-touch and last-touch channels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from clicksieve.functions.events import is_event
from clicksieve.functions.times import TimestampLike
from clicksieve.operators.gate import apply_quality_gate
from clicksieve.operators.ordering import (
    with_running_aggregates,
    max_before,
    min_after,
    sum_before,
)

# Timeline roles: window start, touch, window end. Ties sort in this order, so both bounds are inclusive.
_OPENS, _TOUCH, _CLOSES = range(3)


def purchase_attribution(
    events: DataFrame, as_of: TimestampLike, look_back: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return the touch count and the first-touch and last-touch channels for each clean purchase.

    A touch is a clean page view by the same visitor within the purchase's lookback window. To avoid
    a range join, each purchase adds a window-start and a window-end row to the visitor's timeline,
    and a single pass of running aggregates finds the touches between them.
    """
    roles = when(is_event("purchase"), lit([_OPENS, _CLOSES])).when(
        is_event("page_view"), lit([_TOUCH])
    )
    is_window_start, is_touch, is_window_end = (
        col("role") == role for role in (_OPENS, _TOUCH, _CLOSES)
    )
    timeline = (
        apply_quality_gate(events, as_of)
        .select(
            "id",
            "user_pseudo_id",
            "source_medium",
            "event_ts",
            explode(roles).alias("role"),
        )
        .withColumn(
            "event_ts",
            when(is_window_start, col("event_ts") - look_back).otherwise(
                col("event_ts")
            ),
        )
    )
    touch = when(is_touch, struct("event_ts", "id", "source_medium"))
    enriched_timeline = with_running_aggregates(
        timeline,
        ["user_pseudo_id"],
        ["event_ts", "role", "id"],
        touches_so_far=sum_before(is_touch.cast("int")),
        previous_touch=max_before(touch),
        next_touch=min_after(touch),
    )
    touch_count = F.max("touches_so_far") - F.min("touches_so_far")
    first_channel = F.max(when(is_window_start, col("next_touch.source_medium")))
    last_channel = F.max(when(is_window_end, col("previous_touch.source_medium")))
    return (
        enriched_timeline.filter(~is_touch)
        .groupBy("id", col("source_medium").alias("recorded_channel"))
        .agg(
            touch_count.alias("touches"),
            when(touch_count > 0, first_channel).alias("first_touch_channel"),
            when(touch_count > 0, last_channel).alias("last_touch_channel"),
        )
    )
