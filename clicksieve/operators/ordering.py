"""Compute running aggregates per key on skewed data.

A window partitioned by visitor would sort a placeholder visitor's events in a single task. Instead,
hash-sampled boundaries split hot keys into slices of consecutive rows. The window runs within each
slice, and per-slice aggregates carry its result over to the others. The rows are shuffled once
regardless of their distribution, and the choice of boundaries never affects the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from clicksieve.functions.numbers import is_sampled
from clicksieve.session import get_shuffle_partitions

# The fraction of rows sampled as boundary candidates, and the number kept per shuffle partition.
CUT_CANDIDATE_SHARE = 1 / 512
BOUNDARIES_PER_PARTITION = 8

# A key with fewer boundaries has about half a partition's rows or less, and is not split.
MIN_BOUNDARIES = 4

# Limits the size of both broadcasts: the boundaries and the per-slice aggregates.
MAX_BOUNDARIES = 2**16 - 1


class RunningAggregate(NamedTuple):
    """An aggregate over preceding or following rows whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc

    def over_passed_rows(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate preceding rows. Lookahead reverses the sort, as a frame of following rows takes quadratic time."""
        window = Window.partitionBy(*partition_by).orderBy(
            *map(self.direction, order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum a value over the key's preceding rows, giving 0 for its first row."""
    return RunningAggregate(
        value, F.sum, lambda local, carryover: zeroifnull(local) + zeroifnull(carryover)
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over preceding rows. Pass a struct starting with the sort key to get the nearest row."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over following rows. Pass a struct starting with the sort key to get the nearest row."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed over each key's rows sorted ascending by ``order_by``.

    Keys must not be null; without keys, the whole table is one group. Ties in ``order_by`` are
    ordered arbitrarily. ``rows`` is scanned eagerly to find the slice boundaries, and up to twice more
    when the result is evaluated, so materialize it first if it is expensive to compute.
    """
    keys = list(keys)
    slice_keys = [*keys, "_slice"]
    sliced = rows.withColumns({"_position": struct(*order_by), "_slice": lit(0)})
    local_aggs = {
        f"_near_{name}": agg.over_passed_rows(agg.value, slice_keys, order_by)
        for name, agg in aggs.items()
    }

    boundaries, max_boundary_count = _compute_slice_boundaries(sliced, keys)
    if max_boundary_count:
        sliced = _assign_slices(sliced, keys, boundaries, max_boundary_count)
        partials = sliced.withColumns(local_aggs).join(
            broadcast(_compute_slice_carryover(sliced, keys, aggs)), slice_keys, "left"
        )
    else:
        partials = sliced.withColumns(
            local_aggs | {f"_far_{name}": lit(None) for name in aggs}
        )

    combined = (
        agg.combine(col(f"_near_{name}"), col(f"_far_{name}")).alias(name)
        for name, agg in aggs.items()
    )
    return partials.select(*rows.columns, *combined)


def assign_ids(
    rows: DataFrame, order_by: Sequence[str], after: int = 0, name: str = "id"
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, in ascending order of ``order_by``."""
    counted = with_running_aggregates(rows, [], order_by, _earlier=sum_before(lit(1)))
    return counted.withColumn(name, col("_earlier") + (after + 1)).drop("_earlier")


def _compute_slice_boundaries(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, int]:
    """Return the sorted slice boundaries of each hot key, and the largest boundary count of any key."""
    spark = rows.sparkSession
    num_buckets = min(
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(spark), MAX_BOUNDARIES
    )
    hashed = rows.select(
        xxhash64(*keys, "_position").alias("_hash"), *keys, "_position"
    )
    boundaries = (
        hashed.filter(is_sampled(col("_hash"), CUT_CANDIDATE_SHARE))
        .groupBy(pmod("_hash", lit(num_buckets)))
        .agg(F.min(struct(*hashed.columns)).alias("cut"))
        .select("cut.*")
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
        .filter(size("_cuts") >= MIN_BOUNDARIES)
    )
    arrow_table = boundaries.toArrow()
    return spark.createDataFrame(arrow_table, boundaries.schema), max(
        map(len, arrow_table["_cuts"]), default=0
    )


def _assign_slices(
    rows: DataFrame, keys: list[str], boundaries: DataFrame, max_boundary_count: int
) -> DataFrame:
    """Set ``_slice`` to the number of the key's boundaries at or before the row, using binary search."""
    sliced = (
        rows.join(broadcast(boundaries), keys, "left")
        if keys
        else rows.withColumn("_cuts", boundaries.scalar())
    )
    for bit in reversed(range(max_boundary_count.bit_length())):
        probe_index = f"_slice + {1 << bit}"
        step = expr(
            f"IF(try_element_at(_cuts, {probe_index}) <= _position, {probe_index}, _slice)"
        )
        sliced = sliced.withColumn("_slice", step)
    # The optimizer traces a join key by inlining projections, which triples the expression size with
    # every step. A generator acts as an optimization barrier.
    return sliced.withColumn("_slice", explode(array("_slice")))


def _compute_slice_carryover(
    sliced: DataFrame, keys: list[str], aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a hot key, aggregate the slices that precede it in each aggregate's sort direction."""
    slice_aggs = (
        sliced.filter(col("_cuts").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
    )
    carryover = (
        agg.over_passed_rows(col(name), keys, ["_slice"]).alias(f"_far_{name}")
        for name, agg in aggs.items()
    )
    return slice_aggs.select(*keys, "_slice", *carryover)
