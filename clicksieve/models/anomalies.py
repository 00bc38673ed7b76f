"""Detect anomalous sessions that pass the quality gate, such as crawlers, stuck ids and tags firing in a loop.

The baseline models each of a few session counts with a median and a geometric tail above it. Extreme
values are capped during fitting, so that outliers cannot skew the baseline. A session is scored by its
most anomalous feature, which is reported as the reason for the flag.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from clicksieve.functions.events import channel_key, is_event
from clicksieve.functions.numbers import total
from clicksieve.functions.times import TimestampLike, time_bucket
from clicksieve.operators.gate import apply_quality_gate
from clicksieve.sources.storage import materialize
from clicksieve.sources.tables import replace_table

# Maps each session feature to the anomaly type that an unusually high value suggests.
FEATURE_ANOMALY_TYPES = {
    "records": "bot_like",
    "busiest_minute": "bot_like",
    "visitors": "mis_tagged",
    "channels": "mis_tagged",
    "purchases": "mis_tagged",
    "purchases_beyond_views": "mis_tagged",
}

# Values are capped (winsorized) at this quantile when the tail is fitted.
_TRUSTED_QUANTILE = 0.999

# Lower bound on the decay: each extra unit reduces the tail probability by at most a factor of 50.
_MIN_DECAY = 0.02


def session_traits(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Compute features per session id, from the same clean events that conversion metrics use."""
    dimensions = ["minute", "user_pseudo_id", "channel_key"]
    clean_events = apply_quality_gate(events, as_of).select(
        "session_id",
        "user_pseudo_id",
        channel_key(),
        time_bucket(col("event_ts"), timedelta(minutes=1)).alias("minute"),
        is_event("page_view").alias("view"),
        is_event("purchase").alias("purchase"),
    )
    counts = clean_events.groupingSets(
        [["session_id", dim] for dim in dimensions], "session_id", *dimensions
    ).agg(
        count("*").alias("events"),
        count_if("view").alias("views"),
        count_if("purchase").alias("buys"),
    )
    is_minute_group = col("minute").isNotNull()
    return counts.groupBy("session_id").agg(
        total("events", is_minute_group).alias("records"),
        F.max(when(is_minute_group, col("events"))).alias("busiest_minute"),
        count("user_pseudo_id").alias("visitors"),
        count("channel_key").alias("channels"),
        total("buys", is_minute_group).alias("purchases"),
        greatest(total(col("buys") - col("views"), is_minute_group), lit(0)).alias(
            "purchases_beyond_views"
        ),
    )


def fit_baseline_model(features: DataFrame) -> DataFrame:
    """Fit each feature's median (``usual``), the fraction of sessions ``above`` it, and the tail's ``decay``."""
    values = features.unpivot([], list(FEATURE_ANOMALY_TYPES), "trait", "value")
    median, cap = (
        percentile_approx("value", [0.5, _TRUSTED_QUANTILE])[i] for i in (0, 1)
    )
    quantiles = values.groupBy("trait").agg(median.alias("usual"), cap.alias("ceiling"))
    excess = when(col("value") > col("usual"), least("value", "ceiling") - col("usual"))
    # The quantiles have one row per feature, so they are safe to broadcast.
    return (
        values.join(broadcast(quantiles), "trait")
        .groupBy("trait", "usual")
        .agg(
            ((count(excess) + 1) / (count("*") + 1)).alias("above"),
            greatest(1 - try_divide(lit(1), avg(excess)), lit(_MIN_DECAY)).alias(
                "decay"
            ),
        )
    )


def score_sessions(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add each session's most anomalous feature, its anomaly type, and its ``score`` (-log10 tail probability)."""

    def score_feature(
        feature: str, median: int = 0, tail_fraction: float = 1, decay: float = 1
    ) -> Column:
        excess = col(feature) - median
        score = when(
            excess > 0, -math.log10(tail_fraction) - (excess - 1) * math.log10(decay)
        ).otherwise(0.0)
        reason = lit(feature).alias("rarest_trait"), lit(
            FEATURE_ANOMALY_TYPES[feature]
        ).alias("suspicion")
        return struct(score.alias("score"), *reason)

    baselines = {feature: params for feature, *params in model.collect()}
    top_anomaly = greatest(
        *(
            score_feature(feature, *baselines.get(feature, ()))
            for feature in FEATURE_ANOMALY_TYPES
        )
    )
    return features.withColumn("verdict", top_anomaly).select(
        *features.columns, "verdict.*"
    )


def anomalous_sessions(
    events: DataFrame, as_of: TimestampLike, model_path: str, min_score: float = 4.5
) -> DataFrame:
    """Fit and save the baseline model, and return the sessions that score at least ``min_score``."""
    features = materialize(session_traits(events, as_of), "session-traits")
    model = replace_table(fit_baseline_model(features), model_path)
    return score_sessions(features, model).filter(col("score") >= min_score)
