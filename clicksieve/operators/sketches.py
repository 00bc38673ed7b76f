"""Approximate aggregations using mergeable sketches.

Each needs a single scan, and shuffle size does not grow with session or key cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from clicksieve.functions.events import channel_key, currency_code, is_event
from clicksieve.functions.numbers import sum_columns
from clicksieve.functions.text import label
from clicksieve.functions.times import TimestampLike
from clicksieve.operators.conversion import (
    RECORD_COUNTS,
    SCENARIOS,
    SESSION_COUNTS,
    mark_events,
    record_aggregates,
    rename_mart_columns,
)
from clicksieve.operators.gate import is_clean

# 2**14 registers give a standard error below 1% and use at most 16 KB per sketch.
HLL_PRECISION = 14

# With a million scan tasks, neither aggregation stage merges more than about 1,000 sketches per key.
_MERGE_PARTS = 1024

KEY_COLUMNS = ("event_id", "user_pseudo_id", "session_id", "transaction_id")


def group_in_parts(df: DataFrame, *keys: str) -> GroupedData:
    """Group by the keys and a partition bucket, ``part``, as the first stage of a two-stage aggregation.

    With a single stage, one task would have to merge a sketch from every scan task.
    """
    return df.withColumn("part", spark_partition_id() % _MERGE_PARTS).groupBy(
        "part", *keys
    )


def _build_hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, HLL_PRECISION)


def _estimate_cardinality(sketches: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches)).alias(sketches)


def approx_channel_conversion(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Estimate sessions, purchases and conversion rates per channel. Record counts are exact."""
    sketches = (
        _build_hll_sketch(when(col(flag), col("session_id"))).alias(name)
        for name, flag in SESSION_COUNTS.items()
    )
    partial_aggregates = group_in_parts(
        mark_events(events, as_of), "source_medium"
    ).agg(*sketches, *record_aggregates())
    channels = partial_aggregates.groupBy(channel_key()).agg(
        F.min(label("source_medium")).alias("source_medium"),
        *map(_estimate_cardinality, SESSION_COUNTS),
        *sum_columns(*RECORD_COUNTS),
    )
    rates = {
        f"{scenario}_conversion_rate": zeroifnull(
            try_divide(f"{scenario}_purchases", f"{scenario}_sessions")
        )
        for scenario in SCENARIOS
    }
    return rename_mart_columns(channels.drop("channel_key")).withColumns(rates)


def daily_reach_sketches(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Build HLL sketches of all visitors and of visitors affected by the quality gate.

    Returns one row of bounded size per reporting day.
    """
    # Hash the id first, because HLL sketches ignore empty strings.
    visitor_hash = xxhash64("user_pseudo_id")
    visits = events.select(
        "event_date",
        visitor_hash.alias("visitor"),
        when(~is_clean(as_of), visitor_hash).alias("affected"),
    )
    partial_aggregates = group_in_parts(visits, "event_date").agg(
        count("*").alias("records"),
        _build_hll_sketch(col("visitor")).alias("visitors"),
        _build_hll_sketch(col("affected")).alias("affected_visitors"),
    )
    merged_sketches = (
        hll_union_agg(name).alias(name) for name in ("visitors", "affected_visitors")
    )
    return partial_aggregates.groupBy("event_date").agg(
        *sum_columns("records"), *merged_sketches
    )


def rolling_reach(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors over rolling windows ending on each reporting day, using only the daily sketches."""
    return (
        daily_sketches.withColumn("span_days", explode(lit(list(window_days))))
        .withColumn("age", explode(sequence(lit(0), col("span_days") - 1)))
        .groupBy(date_add("event_date", "age").alias("event_date"), "span_days")
        .agg(
            *sum_columns("records"),
            _estimate_cardinality("visitors"),
            _estimate_cardinality("affected_visitors"),
            F.min("age").alias("age"),
        )
        .filter("age = 0")
        .drop("age")
    )


def approx_purchase_quantiles(
    events: DataFrame,
    as_of: TimestampLike,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    sketch_size: int = 4_000,
) -> DataFrame:
    """Estimate purchase amount percentiles per currency and scenario, with rank error within about ``3 / sketch_size``."""
    scenarios = when(is_clean(as_of), lit(list(SCENARIOS))).otherwise(lit(["all"]))
    amounts = (
        events.filter(is_event("purchase"))
        .select(
            currency_code(),
            explode(scenarios).alias("scenario"),
            expr("bigint(value * 100) AS cents"),
        )
        .dropna()
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint(kll_merge_agg_bigint("sketch"), ranks)
    percentile_amounts = arrays_zip(lit(list(percentiles)).alias("percentile"), "cents")
    return (
        group_in_parts(amounts, "currency", "scenario")
        .agg(
            count("*").alias("purchases"),
            kll_sketch_agg_bigint("cents", sketch_size).alias("sketch"),
        )
        .groupBy("currency", "scenario")
        .agg(*sum_columns("purchases"), quantiles.alias("cents"))
        .select("currency", "scenario", "purchases", inline(percentile_amounts))
        .selectExpr(
            "currency",
            "scenario",
            "percentile",
            "purchases",
            "CAST(cents * 0.01 AS DECIMAL(10,2)) AS amount",
        )
    )


def approx_frequent_keys(
    events: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.002
) -> DataFrame:
    """Find hot keys using a frequent-items sketch per column.

    Every repeated value in at least ``min_share`` of a column's non-null rows is reported, and none
    below half that share. The sketch's count error is under a quarter of ``min_share``, so the cutoff
    is set midway between the two bounds.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    string_keys = events.select(*(col(name).cast("string") for name in columns))
    non_null_keys = string_keys.unpivot(
        [], list(columns), "column_name", "key_text"
    ).filter(col("key_text").isNotNull())
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
    )
    column_stats = (
        group_in_parts(non_null_keys, "column_name")
        .agg(
            expr(f"approx_top_k_accumulate(key_text, {max_items_tracked}) AS sketch"),
            count("*").alias("filled_records"),
        )
        .groupBy("column_name")
        .agg(top_items, *sum_columns("filled_records"))
    )
    key_counts = column_stats.select(
        "column_name",
        inline("top").alias("key_text", "estimated_records"),
        "filled_records",
    )
    return key_counts.filter(
        col("estimated_records")
        >= greatest(lit(2), 0.75 * min_share * col("filled_records"))
    )
