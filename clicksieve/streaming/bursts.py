"""Sessionize a stream by idle timeout, and report whether invalid data cost a session its view or purchase."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampNTZType

from clicksieve.functions.times import time_bucket
from clicksieve.operators.conversion import flag_aggregates, mark_events
from clicksieve.operators.sessions import IDLE_TIMEOUT
from clicksieve.sources.storage import materialize, scratch_scope
from clicksieve.sources.tables import append_commit, get_latest_commit
from clicksieve.streaming.carry_over import TableStateStore

BURST_SCHEMA = (
    StructType()
    .add("session_id", LongType())
    .add("opened_at", TimestampNTZType())
    .add("last_seen_at", TimestampNTZType())
    .add("all_records", LongType())
    .add("all_has_view", BooleanType())
    .add("all_has_purchase", BooleanType())
    .add("quality_records", LongType())
    .add("quality_has_view", BooleanType())
    .add("quality_has_purchase", BooleanType())
)


def write_closed_bursts(
    events: DataFrame,
    table_path: str,
    state_path: str,
    idle_timeout: timedelta = IDLE_TIMEOUT,
    allowed_lateness: timedelta = timedelta(minutes=10),
) -> DataStreamWriter:
    """Append each burst of session activity once it times out, and evict it from state.

    A burst stays open an extra ``allowed_lateness`` for events that are out of ``ingested_at`` order. An event
    that arrives even later is counted in a separate burst, whereas a watermark would silently drop it.
    """
    state_store = TableStateStore(state_path, BURST_SCHEMA)
    time_bounds = F.min("ingested_at").alias("opened_at"), F.max("ingested_at").alias(
        "last_seen_at"
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A session's events in one timeout-sized bucket always share a burst, so hot keys are aggregated map-side.
        partial_bursts = (
            mark_events(batch_df.filter(col("session_id").isNotNull()), "ingested_at")
            .groupBy("session_id", time_bucket(col("ingested_at"), idle_timeout))
            .agg(*time_bounds, *flag_aggregates())
            .select(*BURST_SCHEMA.names)
            .union(state_store.left_by(batch_df.sparkSession, batch_id - 1))
        )
        bursts = materialize(
            _merge_partial_bursts(partial_bursts, idle_timeout), "bursts"
        )
        is_closed = (
            col("last_seen_at") + (idle_timeout + allowed_lateness)
            < bursts.agg(F.max("last_seen_at")).scalar()
        )
        state_store.hand_on(bursts.filter(~is_closed), batch_id)
        append_commit(bursts.filter(is_closed), table_path, batch_id)

    return events.writeStream.foreachBatch(process_batch)


def read_open_bursts(
    spark: SparkSession, table_path: str, state_path: str
) -> DataFrame:
    """Read the bursts that are still open in a stopped job's state."""
    return TableStateStore(state_path, BURST_SCHEMA).left_by(
        spark, get_latest_commit(spark, table_path)
    )


def _merge_partial_bursts(
    partial_bursts: DataFrame, idle_timeout: timedelta
) -> DataFrame:
    """Merge a session's partial bursts that are at most ``idle_timeout`` apart."""
    window = Window.partitionBy("session_id").orderBy("opened_at")
    previous_end = F.max("last_seen_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = (
        (F.sum if isinstance(field.dataType, LongType) else F.max)(field.name).alias(
            field.name
        )
        for field in BURST_SCHEMA[2:]
    )
    return (
        partial_bursts.withColumn(
            "after_silence", col("opened_at") > previous_end + idle_timeout
        )
        .withColumn("burst", count_if("after_silence").over(window))
        .groupBy("session_id", "burst")
        .agg(F.min("opened_at").alias("opened_at"), *aggregates)
        .drop("burst")
    )
