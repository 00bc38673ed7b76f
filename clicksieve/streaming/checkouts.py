"""Match purchases to their checkouts in a stream ordered by ``ingested_at``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampNTZType

from clicksieve.functions.times import EPOCH, to_timestamp_column
from clicksieve.operators.checkouts import (
    MAX_ARRIVAL_GAP,
    select_checkout_steps,
    match_checkouts,
)
from clicksieve.operators.skew import join_lookup
from clicksieve.sources.storage import materialize, scratch_scope
from clicksieve.sources.tables import append_commit, get_latest_commit, single_row
from clicksieve.streaming.carry_over import TableStateStore, RecentRowsBuffer

MATCH_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("session_id", LongType())
    .add("checkout_id", LongType())
)

_FUNNEL_STEP_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("session_id", LongType())
    .add("event_ts", TimestampNTZType())
    .add("ingested_at", TimestampNTZType())
    .add("is_purchase", BooleanType())
)

_CLOCK_SCHEMA = StructType().add("now", TimestampNTZType())


def settle_purchases(
    events: DataFrame, table_path: str, state_path: str
) -> DataStreamWriter:
    """Append each purchase's match once no better checkout can arrive, and expire state that can no longer match.

    A stream-stream join would emit every purchase-checkout pair in a session, so the job buffers recent
    funnel steps itself and runs a batch match only for sessions with a purchase ready to finalize.
    """
    state = _MatchState(state_path)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous_stream_time, buffered_steps = state.left_by(spark, batch_id - 1)
        stream_time = max(
            filter(
                None,
                (previous_stream_time, batch_df.agg(F.max("ingested_at")).first()[0]),
            ),
            default=EPOCH,
        )
        new_steps = materialize(select_checkout_steps(batch_df), "steps")
        steps = new_steps.unionByName(buffered_steps)
        ready_purchases = materialize(
            steps.filter(col("is_purchase") & ~_is_pending(stream_time)).distinct(),
            "due",
        )
        sessions = ready_purchases.select("session_id").distinct()
        checkouts = join_lookup(
            steps.filter("NOT is_purchase"), sessions, ["session_id"], "id", "left_semi"
        )
        steps_to_match = materialize(
            ready_purchases.unionByName(checkouts.distinct()), "to-match"
        )
        state.steps.add(
            new_steps, batch_id, previous_stream_time or stream_time, stream_time
        )
        state.clock.hand_on(
            single_row(spark, now=to_timestamp_column(stream_time)), batch_id
        )
        append_commit(match_checkouts(steps_to_match), table_path, batch_id)

    return events.writeStream.foreachBatch(process_batch)


def read_pending_purchases(
    spark: SparkSession, table_path: str, state_path: str
) -> DataFrame:
    """Return the current best match for each purchase still pending in a stopped job's state."""
    _, steps = _MatchState(state_path).left_by(
        spark, get_latest_commit(spark, table_path)
    )
    return match_checkouts(steps.distinct())


def _is_pending(stream_time: datetime) -> Column:
    return col("ingested_at") >= to_timestamp_column(stream_time - MAX_ARRIVAL_GAP)


class _MatchState:
    """The stream time (latest ``ingested_at`` seen) and the funnel steps still eligible for matching."""

    def __init__(self, path: str) -> None:
        self.clock = TableStateStore(f"{path}/clock", _CLOCK_SCHEMA)
        self.steps = RecentRowsBuffer(
            f"{path}/steps", _FUNNEL_STEP_SCHEMA, 2 * MAX_ARRIVAL_GAP
        )

    def left_by(
        self, spark: SparkSession, batch_id: int
    ) -> tuple[datetime | None, DataFrame]:
        (stream_time,) = self.clock.left_by(spark, batch_id).first() or [None]
        steps = self.steps.left_by(spark, batch_id, stream_time)
        return stream_time, steps.filter(
            ~col("is_purchase") | _is_pending(stream_time or EPOCH)
        )
