"""Markov chain attribution: measure each channel's removal effect on the conversion probability.

Given the fundamental matrix ``N = (I - Q)^-1`` of expected visits, a journey reaches channel ``c`` with
probability ``N[start, c] / N[c, c]`` and then converts with ``N[c, won]``. Removing the channel loses
exactly that product, so each channel needs only two columns of ``N``: its own and the conversion state's.

Spark aggregates the events into sparse transition counts. The channels are then partitioned into blocks, and
each task solves for the columns of one block, keeping three values per column. ``N`` is never materialized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from clicksieve.functions.events import channel_key, is_event
from clicksieve.functions.numbers import total
from clicksieve.functions.times import TimestampLike
from clicksieve.operators.conversion import join_channel_names
from clicksieve.operators.gate import apply_quality_gate
from clicksieve.operators.ordering import (
    with_running_aggregates,
    max_before,
    sum_before,
)
from clicksieve.session import get_shuffle_partitions
from clicksieve.sources.storage import materialize

# Channel keys are lowercase, so these sentinel states cannot collide with one.
START, WON = "START", "WON"

# Transitions among this many of the most visited states are solved directly in each iteration.
# This affects the convergence speed, but not the result.
BUSY_STATES = 256

# Iteration stops when the residual falls below double precision.
_TOLERANCE = 1e-16

_BLOCK_CHANNELS = 128


def channel_removal_effects(
    events: DataFrame, as_of: TimestampLike, max_dense_states: int = BUSY_STATES
) -> DataFrame:
    """Return the conversion probability with and without each channel that appears in a journey.

    A journey is a visitor's clean events up to and including a purchase, or up to their last event.
    """
    counts = materialize(_count_transitions(events, as_of), "steps")
    is_transition = col("source").isNotNull()
    channels = counts.groupBy(col("target").alias("channel_key")).agg(
        total("events", is_transition).alias("visits"),
        total("purchases", is_transition).alias("wins"),
        total("groups", ~is_transition).alias("journeys"),
    )
    channel_transitions = counts.filter(is_transition).select(
        "source", "target", "events"
    )
    conversions = channels.filter("wins > 0").select("channel_key", lit(WON), "wins")
    starts = (
        channel_transitions.filter(col("source") == START)
        .groupBy("source")
        .agg(F.sum("events").alias("visits"))
    )
    transitions = channel_transitions.union(conversions).join(
        starts.union(channels.select("channel_key", "visits")), "source"
    )

    n_blocks = min(
        channels.count() // _BLOCK_CHANNELS + 1,
        get_shuffle_partitions(events.sparkSession),
    )
    probabilities = _solve_in_blocks(transitions, n_blocks, max_dense_states)
    probability_without = greatest(col("base_probability") - col("loss"), lit(0.0))
    return join_channel_names(
        channels.join(probabilities, "channel_key"), events
    ).select(
        "source_medium",
        "journeys",
        "base_probability",
        probability_without.alias("probability_without"),
        try_divide(probability_without, "base_probability").alias("retained_share"),
    )


def _count_transitions(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Count events and purchases per (``source``, ``target``). Rows with a null source count journeys per target."""
    touchpoints = apply_quality_gate(events, as_of).select(
        "user_pseudo_id",
        "event_ts",
        "id",
        channel_key().alias("target"),
        is_event("purchase").alias("buys"),
    )
    state_after_event = when(col("buys"), START).otherwise(col("target")).alias("state")
    journeys = with_running_aggregates(
        touchpoints,
        ["user_pseudo_id"],
        ["event_ts", "id"],
        previous=max_before(struct("event_ts", "id", state_after_event)),
        journey=sum_before(col("buys").cast("int")),
    ).withColumn("source", coalesce("previous.state", lit(START)))
    transition_keys = ["source", "target"]
    visit_keys = ["user_pseudo_id", "journey", "target"]
    return (
        journeys.groupingSets([transition_keys, visit_keys], "source", *visit_keys)
        .agg(count("*").alias("events"), count_if("buys").alias("purchases"))
        .groupBy(*transition_keys)
        .agg(
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            count("*").alias("groups"),
        )
    )


def _solve_in_blocks(
    transitions: DataFrame, n_blocks: int, max_dense_states: int
) -> DataFrame:
    """Return, for each state, the base conversion probability and the ``loss`` from removing that state."""

    def solve_block(block_key: tuple[pa.Scalar], chain: pa.Table) -> pa.Table:
        chain = chain.sort_by(
            [("visits", "descending"), ("source", "ascending"), ("target", "ascending")]
        )
        states = pc.unique(
            pa.chunked_array([*chain["source"].chunks, *chain["target"].chunks, [WON]])
        )
        source, target = (
            pc.index_in(chain[name], states).to_numpy() for name in ("source", "target")
        )
        weight = chain["events"].to_numpy() / chain["visits"].to_numpy()

        n_dense = min(max_dense_states, len(states))
        is_dense = (source < n_dense) & (target < n_dense)
        dense_matrix = np.eye(n_dense)
        dense_matrix[source[is_dense], target[is_dense]] -= weight[is_dense]
        dense_inverse = np.linalg.inv(dense_matrix)
        source, target, weight = source[~is_dense], target[~is_dense], weight[~is_dense]

        def solve_column(state: int) -> np.ndarray:
            """Compute a column of N. Each iteration adds paths with one more transition outside the dense submatrix."""
            column = np.zeros(len(states))
            delta = np.eye(1, len(states), state)[0]
            while delta.max() > _TOLERANCE:
                delta[:n_dense] = dense_inverse @ delta[:n_dense]
                column += delta
                delta = np.bincount(source, weight * delta[target], len(states))
            return column

        start = states.index(START).as_py()
        conversion_probs = solve_column(states.index(WON).as_py())
        block_states = np.arange(block_key[0].as_py(), len(states), n_blocks)
        losses = [
            column[start] / column[state] * conversion_probs[state]
            for state, column in zip(block_states, map(solve_column, block_states))
        ]
        probabilities = {
            "base_probability": np.full(len(block_states), conversion_probs[start]),
            "loss": np.array(losses, float),
        }
        return pa.table({"channel_key": states.take(block_states)} | probabilities)

    replicated = transitions.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    ).repartition(n_blocks, "block")
    return replicated.groupBy("block").applyInArrow(
        solve_block, "channel_key string, base_probability double, loss double"
    )
