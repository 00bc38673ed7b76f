"""Root cause analysis for violations: co-occurring failures, affected segments, rate spikes and suggested fixes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    levenshtein,
    lit,
    regexp_replace,
    row_number,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from clicksieve.functions.events import channel_key, ingest_date
from clicksieve.functions.numbers import to_wide_decimal, sum_columns
from clicksieve.functions.text import is_one_of, label, lower_ascii
from clicksieve.functions.times import TimestampLike
from clicksieve.operators.checks import STANDARD_CHECKS
from clicksieve.operators.skew import with_group_aggregates
from clicksieve.operators.violations import (
    count_violations,
    fails,
    flag_events,
    explode_checks,
)
from clicksieve.sources.storage import materialize

SEGMENT_FIELDS = ("event_date", "is_mobile", "user_agent")


def check_cooccurrence(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Count how often each pair of checks fails on the same event, with the Jaccard index and lift."""
    # Aggregate by failure bitmask first to reduce the row count before exploding into check pairs.
    patterns = (
        flag_events(events, as_of).groupBy("failures").agg(count("*").alias("events"))
    )
    for side in "ab":
        patterns = explode_checks(patterns).select(
            *patterns.columns,
            col("check_name").alias(f"check_{side}"),
            fails(col("position")).alias(side),
        )
    pairs = (
        patterns.filter("check_a < check_b")
        .groupBy("check_a", "check_b")
        .agg(
            expr("sum(events) FILTER (WHERE a) AS events_a"),
            expr("sum(events) FILTER (WHERE b) AS events_b"),
            expr("sum(events) FILTER (WHERE a AND b) AS events_both"),
            F.sum("events").alias("records"),
        )
    )
    return (
        pairs.filter("events_both > 0")
        .selectExpr(
            "*",
            "events_both / (events_a + events_b - events_both) AS jaccard",
            "double(events_both) * records / (double(events_a) * events_b) AS lift",
        )
        .drop("records")
    )


def defect_segments(events: DataFrame, as_of: TimestampLike, k: int = 10) -> DataFrame:
    """Return the top ``k`` segments per check, ranked by violations in excess of the check's overall rate.

    A segment is defined by one or two of reporting day, device flag and user agent.
    """
    flagged = flag_events(
        events,
        as_of,
        "event_date",
        "is_mobile",
        label("user_agent").alias("user_agent"),
    )
    grouping_sets = [
        list(fields)
        for size in (0, 1, 2)
        for fields in combinations(SEGMENT_FIELDS, size)
    ]
    name = concat_ws(
        ";",
        *(
            concat(lit(f"{field}="), col(field).cast("string"))
            for field in SEGMENT_FIELDS
        ),
    )
    segments = materialize(
        count_violations(flagged, *SEGMENT_FIELDS)
        .groupingSets(
            [["check_name", *fields] for fields in grouping_sets],
            "check_name",
            *SEGMENT_FIELDS,
        )
        .agg(*sum_columns("records", "violations"))
        .select("check_name", name.alias("segment"), "records", "violations"),
        "segments",
    )
    check_totals = segments.filter("segment = ''").selectExpr(
        "check_name", "records AS all_records", "violations AS all_violations"
    )
    # Scaling the excess by the total row count keeps it an integer, so near ties are ranked exactly.
    scaled_excess = to_wide_decimal(col("violations")) * col(
        "all_records"
    ) - to_wide_decimal(col("records")) * col("all_violations")
    rank = row_number().over(
        Window.partitionBy("check_name").orderBy(scaled_excess.desc(), "segment")
    )
    excess = scaled_excess.cast("double") / col("all_records")
    return (
        segments.join(broadcast(check_totals), "check_name")
        .filter(scaled_excess > 0)
        .select(
            "check_name",
            rank.alias("segment_rank"),
            "segment",
            "records",
            "violations",
            excess.alias("excess"),
        )
        .filter(col("segment_rank") <= k)
    )


def violation_rate_spikes(
    events: DataFrame,
    as_of: TimestampLike,
    baseline_days: int = 7,
    z_threshold: float = 3,
) -> DataFrame:
    """Flag spikes in each check's violation rate per ingest date, using a z-score against a trailing baseline."""
    daily = count_violations(flag_events(events, as_of, ingest_date()), "ingest_date")
    # Each window partition holds only one row per calendar day.
    baseline_window = (
        Window.partitionBy("check_name")
        .orderBy(unix_date("ingest_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = try_divide(
        F.sum("violations").over(baseline_window),
        F.sum("records").over(baseline_window),
    )
    p = col("baseline_rate")
    records = col("records")
    violations = col("violations")
    is_spike = (col("z_score") > z_threshold) | ((p == 0) & (violations > 0))
    return (
        daily.select(
            "check_name",
            "ingest_date",
            "records",
            "violations",
            baseline.alias("baseline_rate"),
        )
        .withColumn(
            "z_score", try_divide(violations / records - p, sqrt(p * (1 - p) / records))
        )
        .withColumn("is_spike", coalesce(is_spike, lit(False)))
    )


def invalid_value_suggestions(events: DataFrame) -> DataFrame:
    """Return each value rejected by an ``allowed`` check, with the nearest allowed value by Levenshtein distance."""
    checks = [check for check in STANDARD_CHECKS if check.kind == "allowed"]
    rejected_fields = (
        struct(
            lit(check.column).alias("column_name"),
            when(~is_one_of(check.column, check.accepted), col(check.column)).alias(
                "raw_text"
            ),
        )
        for check in checks
    )
    invalid_values = (
        events.select(inline(array(*rejected_fields)), "ingested_at")
        .filter(col("raw_text").isNotNull())
        .groupBy("column_name", "raw_text")
        .agg(
            count("*").alias("records"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    allowed = coalesce(
        *(when(col("column_name") == c.column, lit(list(c.accepted))) for c in checks)
    )
    candidates = transform(
        allowed,
        lambda value: struct(
            levenshtein(lower_ascii("raw_text"), lower_ascii(value)).alias("distance"),
            value.alias("suggestion"),
        ),
    )
    nearest = invalid_values.withColumn("nearest", array_min(candidates))
    return nearest.select(
        *invalid_values.columns, "nearest.suggestion", "nearest.distance"
    )


def channel_alias_suggestions(events: DataFrame) -> DataFrame:
    """Find channels that differ from a higher-volume one only in whitespace or separators, splitting its metrics."""
    variant_counts = (
        events.filter(col("source_medium").isNotNull()).groupBy("source_medium").count()
    )
    channels = variant_counts.groupBy(channel_key()).agg(
        F.min("source_medium").alias("source_medium"), F.sum("count").alias("records")
    )
    normalized = materialize(
        channels.withColumn("outline", regexp_replace("channel_key", r"[\s_-]", "")),
        "channels",
    )
    top_channel = F.min(struct(-col("records"), "source_medium", "records")).alias(
        "busiest"
    )
    return (
        with_group_aggregates(
            normalized, ["outline"], top_channel, spread_by="source_medium"
        )
        .filter("source_medium != busiest.source_medium")
        .select("source_medium", "records", "busiest.source_medium", "busiest.records")
        .toDF("source_medium", "records", "suggestion", "suggestion_records")
    )
