"""Deduplicate resent events in a stream ordered by ``ingested_at``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from clicksieve.functions.events import event_key
from clicksieve.functions.times import time_bucket
from clicksieve.sources.storage import materialize, scratch_scope
from clicksieve.sources.tables import append_commit
from clicksieve.streaming.carry_over import RecentRowsBuffer

_LAST_SEEN_SCHEMA = (
    StructType().add("event_key", StringType()).add("ingested_at", TimestampNTZType())
)


def drop_resends(
    events: DataFrame,
    table_path: str,
    state_path: str,
    memory: timedelta = timedelta(hours=24),
) -> DataStreamWriter:
    """Append each event immediately, unless its event id was seen within the TTL given by ``memory``.

    Every occurrence resets the TTL, including dropped duplicates. ``dropDuplicatesWithinWatermark`` measures
    from the first occurrence instead, and its output depends on the micro-batch size.
    """
    seen_keys_buffer = RecentRowsBuffer(state_path, _LAST_SEEN_SCHEMA, memory)

    @scratch_scope()
    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_start, batch_end = batch_df.agg(
            F.min("ingested_at"), F.max("ingested_at")
        ).first()
        has_id = col("event_id").isNotNull()
        batch_keys = batch_df.filter(has_id).select(event_key(), "ingested_at", "id")
        last_seen = materialize(
            batch_keys.groupBy("event_key").agg(
                F.max("ingested_at").alias("ingested_at")
            ),
            "keys",
        )
        # Spark knows the size of the materialized keys, so a small batch scans the state without shuffling it.
        prior_keys = seen_keys_buffer.left_by(
            batch_df.sparkSession, batch_id - 1, batch_start
        ).join(last_seen, "event_key", "left_semi")
        occurrences = batch_keys.unionByName(prior_keys, allowMissingColumns=True)

        deduplicated = batch_df.join(
            _find_ids_after_gap(occurrences, memory), "id", "left_semi"
        )
        append_commit(
            deduplicated.unionByName(batch_df.filter(~has_id)), table_path, batch_id
        )
        if batch_end:
            seen_keys_buffer.add(last_seen, batch_id, batch_start, batch_end)

    return events.writeStream.foreachBatch(deduplicate_batch)


def _find_ids_after_gap(occurrences: DataFrame, memory: timedelta) -> DataFrame:
    """Return the ids of rows whose event key was not seen in the preceding ``memory`` interval.

    Only a key's first row in a bucket of that length can qualify, so hot keys are aggregated before the window.
    """
    buckets = occurrences.groupBy(
        "event_key", time_bucket(col("ingested_at"), memory).alias("slot")
    ).agg(
        F.min(struct("ingested_at", "id")).alias("first"),
        F.max("ingested_at").alias("last_seen"),
    )
    previous_seen_at = lag("last_seen").over(
        Window.partitionBy("event_key").orderBy("slot")
    )
    is_resend = coalesce(
        col("first.ingested_at") <= previous_seen_at + memory, lit(False)
    )
    return buckets.select("first.id", is_resend.alias("is_resend")).filter(
        "NOT is_resend"
    )
