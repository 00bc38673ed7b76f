"""Incrementally update the channel mart from events that may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from clicksieve.functions.numbers import sum_columns
from clicksieve.functions.text import label
from clicksieve.functions.times import TimestampLike
from clicksieve.jobs.running_mart import RunningMart
from clicksieve.operators.conversion import (
    COUNTS,
    SESSION_COUNTS,
    sum_channel_counts,
    mark_events,
    distinct_session_measures,
)
from clicksieve.schemas import CHANNEL_COUNTS_SCHEMA
from clicksieve.sources.storage import materialize, scratch_scope


def maintain_channel_mart(
    events: DataFrame, mart_path: str, as_of: TimestampLike
) -> DataStreamWriter:
    """Add each micro-batch's records and newly qualifying sessions to the mart's per-channel counts."""
    flagged_events = mark_events(events, as_of)
    record_counts = flagged_events.select(
        "channel_key",
        label("source_medium").alias("source_medium"),
        col("is_clean").cast("long").alias("quality_records"),
        lit(1).alias("all_records"),
    )

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            batch_df.groupBy("channel_key", "source_medium").agg(*sum_columns(*COUNTS)),
            "additions",
        )
        mart = RunningMart(batch_df.sparkSession, mart_path, CHANNEL_COUNTS_SCHEMA)
        mart.upsert(
            batch_id,
            batch_counts,
            lambda existing: sum_channel_counts([existing, batch_counts]),
        )

    count_deltas = record_counts.unionByName(
        _count_new_sessions(flagged_events), allowMissingColumns=True
    )
    return count_deltas.writeStream.foreachBatch(upsert_batch)


def _count_new_sessions(flagged_events: DataFrame) -> DataFrame:
    """Emit 1 the first time a session qualifies for each measure, deduplicating through the state store."""
    indicators = (
        (col("measure") == name).cast("long").alias(name) for name in SESSION_COUNTS
    )
    return distinct_session_measures(flagged_events).select("channel_key", *indicators)


def read_channel_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """Read the mart written by :func:`maintain_channel_mart`. It is empty before the first event."""
    return RunningMart(spark, mart_path, CHANNEL_COUNTS_SCHEMA).read()
