"""Predict a session's channel from its landing page and device.

The model is a lookup table of the most frequent channel per context: page and device, page only, device
only, and a global fallback. It needs no limit on page or channel cardinality, and can be queried directly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    struct,
)

from clicksieve.functions import urls
from clicksieve.functions.events import channel_key, device
from clicksieve.functions.times import to_timestamp_column
from clicksieve.operators.sessions import session_starts
from clicksieve.operators.skew import salted_join, join_lookup, collect_salts
from clicksieve.sources.storage import materialize
from clicksieve.sources.tables import replace_table

_LANDING_COLUMNS = ["page", "device"]

# Pseudo-count added to each context's session total, so that small samples get low confidence.
_CONFIDENCE_SMOOTHING = 10


def predict_missing_channels(
    events: DataFrame, train_before: datetime, model_path: str
) -> DataFrame:
    """Predict the channel of sessions that start without one, or that start at or after ``train_before``.

    The model is trained on all other sessions and saved; predictions use the saved model.
    """
    is_training = col("source_medium").isNotNull() & (
        col("event_ts") < to_timestamp_column(train_before)
    )
    sessions = materialize(
        session_starts(events, "source_medium", "is_mobile", "page_location").select(
            "session_id",
            "source_medium",
            is_training.alias("is_training"),
            coalesce(lower(urls.path("page_location")), lit("")).alias("page"),
            device(),
        ),
        "session-starts",
    )
    model = replace_table(_fit(sessions.filter("is_training")), model_path)
    return _predict(sessions.filter("NOT is_training"), model).select(
        "session_id",
        col("source_medium").alias("recorded_channel"),
        "predicted_channel",
        "confidence",
    )


def _explode_contexts() -> Column:
    contexts = (
        _LANDING_COLUMNS,
        [col("page"), lit("*")],
        [lit("*"), col("device")],
        [lit("*"), lit("*")],
    )
    return explode(array(*(concat_ws(" on ", *context) for context in contexts))).alias(
        "context"
    )


def _fit(sessions: DataFrame) -> DataFrame:
    landing_counts = sessions.groupBy(*_LANDING_COLUMNS, "source_medium").count()
    channel_counts = (
        landing_counts.select("*", _explode_contexts())
        .groupBy("context", channel_key())
        .agg(F.sum("count").alias("sessions"), F.min("source_medium").alias("channel"))
    )
    return channel_counts.groupBy("context").agg(
        F.max(struct("sessions", "channel"))["channel"].alias("predicted_channel"),
        (F.max("sessions") / (F.sum("sessions") + _CONFIDENCE_SMOOTHING)).alias(
            "confidence"
        ),
    )


def _predict(sessions: DataFrame, model: DataFrame) -> DataFrame:
    """Select the highest-confidence prediction per distinct (page, device), and join it back to the sessions."""
    landings = sessions.groupBy(*_LANDING_COLUMNS).agg(collect_salts("session_id"))
    predictions = (
        join_lookup(
            landings.select("*", _explode_contexts()), model, ["context"], "page"
        )
        .groupBy(*landings.columns)
        .agg(F.max(struct("confidence", "predicted_channel")).alias("best"))
        .select(*landings.columns, "best.*")
    )
    return salted_join(sessions, predictions, _LANDING_COLUMNS, "session_id", "left")
