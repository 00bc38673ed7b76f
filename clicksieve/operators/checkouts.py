"""Match each purchase to its preceding checkout.

A checkout is a candidate if it is in the same session, at most an hour before the purchase in event
time, and within a day of it in ingestion time. The latest candidate is selected. The two range
conditions rule out a plain as-of join, and a pairwise comparison would not scale to the skewed
sessions that placeholder session ids produce.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from clicksieve.functions.events import is_event
from clicksieve.functions.times import epoch_seconds
from clicksieve.operators.ordering import with_running_aggregates, max_before
from clicksieve.operators.skew import join_lookup
from clicksieve.sources.storage import materialize

LOOK_BACK = timedelta(minutes=60)
MAX_ARRIVAL_GAP = timedelta(hours=24)

_GAP_SECONDS = int(MAX_ARRIVAL_GAP.total_seconds())
_BLOCK_LEVELS = (2 * _GAP_SECONDS + 1).bit_length()

# A checkout sorts before a purchase with the same event timestamp.
_DEVICE_ORDER = ("event_ts", "is_purchase", "id")


def select_checkout_steps(events: DataFrame) -> DataFrame:
    """Select purchase and checkout events, keeping only the columns needed for matching."""
    steps = events.filter(
        is_event("purchase")
        | (is_event("begin_checkout") & col("session_id").isNotNull())
    )
    return steps.select(
        "id",
        "session_id",
        "event_ts",
        "ingested_at",
        is_event("purchase").alias("is_purchase"),
    )


def match_checkouts(steps: DataFrame) -> DataFrame:
    """Return each purchase's ``checkout_id``, or null if its checkout tag never fired.

    Nearly every purchase matches the nearest checkout in its session. If that checkout exceeds
    ``MAX_ARRIVAL_GAP``, a fallback pass searches the checkouts ingested within the allowed gap.
    """
    has_session = col("session_id").isNotNull()
    nearest_matches = _with_nearest_checkout(steps.filter(has_session), "session_id")
    purchases = materialize(
        nearest_matches.unionByName(
            steps.filter(~has_session), allowMissingColumns=True
        ),
        "checkouts",
    )
    exceeds_gap = coalesce(
        F.abs(col("checkout.ingested_at") - col("ingested_at")) > MAX_ARRIVAL_GAP,
        lit(False),
    )
    resolved = purchases.filter(~exceeds_gap).select(
        "id", "session_id", col("checkout.id").alias("checkout_id")
    )
    unresolved = purchases.filter(exceeds_gap).drop("checkout")
    if unresolved.isEmpty():
        return resolved
    return resolved.unionByName(
        _match_by_arrival_block(unresolved, steps.filter(~col("is_purchase")))
    )


def _with_nearest_checkout(steps: DataFrame, *keys: str) -> DataFrame:
    """Return each purchase with the latest ``checkout`` sharing its ``keys`` in the preceding hour."""
    checkout = when(~col("is_purchase"), struct("event_ts", "id", "ingested_at"))
    purchases = with_running_aggregates(
        steps, keys, _DEVICE_ORDER, checkout=max_before(checkout)
    ).filter("is_purchase")
    within_lookback = col("checkout.event_ts") >= col("event_ts") - LOOK_BACK
    return purchases.withColumn("checkout", when(within_lookback, col("checkout")))


def _match_by_arrival_block(purchases: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Match purchases to checkouts by encoding the ingestion-time range in the partition key.

    Ingestion times, which are whole seconds, are bucketed into aligned blocks of 1, 2, 4, ... seconds
    (dyadic intervals). A checkout falls in one block of each size, and a purchase's range is covered
    exactly by its first and last fully contained block of each size.
    """
    arrival_seconds = epoch_seconds(col("ingested_at"))
    levels = explode(sequence(lit(0), lit(_BLOCK_LEVELS - 1))).alias("level")

    def to_block_index(seconds: Column) -> Column:
        return call_function("shiftright", seconds, col("level"))

    first_block = to_block_index(arrival_seconds - (_GAP_SECONDS + 1)) + 1
    last_block = to_block_index(arrival_seconds + (_GAP_SECONDS + 1)) - 1
    covering_blocks = when(
        first_block <= last_block, array_distinct(array(first_block, last_block))
    )
    purchase_blocks = purchases.select("*", levels).withColumn(
        "block", explode(covering_blocks)
    )
    sessions = purchases.select("session_id").distinct()
    checkout_blocks = (
        join_lookup(checkouts, sessions, ["session_id"], "id", "left_semi")
        .select("*", levels)
        .withColumn("block", to_block_index(arrival_seconds))
    )
    block_matches = _with_nearest_checkout(
        purchase_blocks.unionByName(checkout_blocks), "session_id", "level", "block"
    )
    return block_matches.groupBy("id", "session_id").agg(
        F.max("checkout")["id"].alias("checkout_id")
    )
