"""Profile events independently of any rule: column statistics, weekly drift and ingestion lag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    log1p,
    signum,
    when,
)

from clicksieve.functions.events import ingest_date
from clicksieve.functions.numbers import to_wide_decimal, total
from clicksieve.functions.times import MICROSECOND, micros_between, week_start
from clicksieve.operators.ordering import with_running_aggregates, sum_before
from clicksieve.sources.storage import materialize

DRIFT_COLUMNS = (
    "event_name",
    "source_medium",
    "currency",
    "page_location",
    "user_agent",
)
LAG_PERCENTILES = (50, 95, 99)

# Log-scale histogram bands are about 1% wide, which gives fewer than 9,000 bands per day.
_BANDS_PER_E_FOLD = 100


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and top value frequency in a single scan."""
    stringified = rows.select(*(col(name).cast("string") for name in rows.columns))
    # A task holds every distinct value it reads, so rebalance compressed splits into fixed-size partitions.
    rebalanced = stringified.hint("rebalance", *stringified.columns)
    value_counts = (
        rebalanced.unpivot([], rows.columns, "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    # Ensure every column gets an output row even when the input is empty.
    placeholders = rows.sparkSession.range(1).select(
        explode(lit(rows.columns)).alias("column_name")
    )
    text = col("text")
    is_string_column = col("column_name").isin(
        [name for name, dtype in rows.dtypes if dtype == "string"]
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("count").alias("records"),
            total("count", text.isNull()).alias("null_records"),
            count(text).alias("distinct_values"),
            F.max(when(text.isNotNull(), col("count")).otherwise(0)).alias(
                "top_records"
            ),
            when(is_string_column, total("count", text == "")).alias("empty_records"),
            when(is_string_column, F.max(length(text))).alias("max_length"),
        )
    )


def weekly_distribution_drift(
    events: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the week-over-week total variation distance of each column's value distribution."""
    weekly_events = events.select(
        week_start(ingest_date()).alias("week_start"), *columns
    )
    unpivoted = weekly_events.unpivot(
        "week_start", list(columns), "column_name", "value"
    )
    value_counts = _join_previous_week(unpivoted, "column_name", "value")
    weekly_totals = _join_previous_week(weekly_events).toDF(
        "week_start", "records", "previous_records"
    )
    comparable_weeks = weekly_totals.filter("records > 0 AND previous_records > 0")

    current_count = col("now")
    previous_count = col("before")
    current_total = col("records")
    previous_total = col("previous_records")
    scaled_distance = F.sum(
        F.abs(
            to_wide_decimal(current_count) * previous_total
            - to_wide_decimal(previous_count) * current_total
        )
    ).cast("double")
    # The totals are safe to broadcast: there is one row per calendar week.
    return (
        value_counts.join(broadcast(comparable_weeks), "week_start")
        .groupBy("column_name", "week_start", "records", "previous_records")
        .agg(
            count_if(previous_count == 0).alias("new_values"),
            count_if(current_count == 0).alias("lost_values"),
            (scaled_distance / (2.0 * current_total * previous_total)).alias("drift"),
        )
    )


def _join_previous_week(rows: DataFrame, *keys: str) -> DataFrame:
    """Count rows per key in each week (``now``) and the previous week (``before``), where either is nonzero."""
    counts = rows.groupBy("week_start", *keys).count()
    stack_expr = "stack(2, week_start, count, 0L, date_add(week_start, 7), 0L, count) AS (week_start, now, before)"
    return (
        counts.selectExpr(*keys, stack_expr)
        .groupBy("week_start", *keys)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )


def ingestion_lag_profile(
    events: DataFrame, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute daily ingestion lag statistics in microseconds, with exact percentiles.

    To avoid sorting a full day, a histogram locates the narrow band containing each percentile, and only
    the lags in those bands are ranked.
    """
    lag = col("lag")
    tolerance_micros = tolerance // MICROSECOND
    lags = events.select(
        ingest_date(), micros_between(col("event_ts"), col("ingested_at")).alias("lag")
    )
    lags = lags.withColumn(
        "band", (signum(lag) * log1p(F.abs(lag)) * _BANDS_PER_E_FOLD).cast("int")
    )
    bands = materialize(_percentile_bands(lags), "lag-bands")

    # The bands are safe to broadcast: there is at most one per calendar day and percentile.
    candidate_lags = (
        lags.join(broadcast(bands), ["ingest_date", "band"])
        .groupBy(*bands.columns, "lag")
        .count()
    )
    ranked = with_running_aggregates(
        materialize(candidate_lags, "lags"),
        ["ingest_date", "band"],
        ["lag"],
        lower=sum_before(col("count")),
    )
    cumulative_count = col("below") + col("lower") + col("count")
    percentiles = ranked.groupBy("ingest_date").agg(
        *(
            F.min(when(cumulative_count >= col(f"rank_{p}"), lag)).alias(f"p{p}_lag")
            for p in LAG_PERCENTILES
        )
    )
    daily_stats = lags.groupBy("ingest_date").agg(
        count("*").alias("records"),
        count_if(lag < 0).alias("early_records"),
        count_if(lag < -tolerance_micros).alias("future_records"),
        count_if(lag > tolerance_micros).alias("late_records"),
        F.max(lag).alias("max_lag"),
    )
    return daily_stats.join(percentiles, "ingest_date").select(
        *daily_stats.columns[:-1], *percentiles.columns[1:], "max_lag"
    )


def _percentile_bands(lags: DataFrame) -> DataFrame:
    """Return the bands containing a percentile, with the day's row count ``below`` each and the percentile ranks."""
    day_window = Window.partitionBy("ingest_date")
    histogram = lags.groupBy("ingest_date", "band").count()
    cumulative = histogram.withColumns(
        {
            "below": F.sum("count").over(day_window.orderBy("band")) - col("count"),
            "records": F.sum("count").over(day_window),
        }
    )
    ranks = {
        f"rank_{p}": expr(f"(records * {p} + 99) div 100") for p in LAG_PERCENTILES
    }
    contains_percentile = " OR ".join(
        f"{rank} - below BETWEEN 1 AND count" for rank in ranks
    )
    return (
        cumulative.withColumns(ranks)
        .filter(contains_percentile)
        .select("ingest_date", "band", "below", *ranks)
    )
