"""Backfill point-in-time snapshots of the audit results and the channel mart.

Nothing is recomputed per run. Each event, key or session is counted at the first run that it
affects, and later runs are derived from cumulative totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, expr, greatest, lit, when

from clicksieve.functions.events import ingest_date
from clicksieve.functions.numbers import total
from clicksieve.functions.times import ceil_to_date, start_of_day, week_start
from clicksieve.operators.checks import STANDARD_CHECKS, Check
from clicksieve.operators.conversion import (
    COUNTS,
    SESSION_COUNTS,
    mark_events,
    join_channel_names,
    build_running_mart,
)
from clicksieve.operators.gate import CLOCK_TOLERANCE
from clicksieve.operators.impact import calendar
from clicksieve.operators.violations import (
    count_violations,
    explode_checks,
    row_failure_bitmask,
    verdict,
)


def backfill_nightly_audits(
    events: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Compute the audit results as of each midnight, using only the events ingested by then."""
    arrivals = events.withColumn("run_at", start_of_day(date_add(ingest_date(), 1)))
    initial_counts = count_violations(
        arrivals.select("run_at", row_failure_bitmask("run_at", checks)),
        "run_at",
        checks=checks,
    )
    deltas = [initial_counts.select("run_at", "position", "records", "violations")]
    for position, check in enumerate(checks):
        if compute_deltas := {
            "not_future": _expired_future_violations,
            "unique": _new_duplicate_counts,
        }.get(check.kind):
            deltas.append(
                compute_deltas(arrivals, check).select(
                    "run_at", lit(position), lit(0), "violations"
                )
            )
    nightly_deltas = (
        reduce(DataFrame.union, deltas)
        .groupBy("run_at", "position")
        .agg(F.sum("records").alias("records"), F.sum("violations").alias("violations"))
    )

    date_spine = calendar(arrivals.select(col("run_at").cast("date")))
    runs = explode_checks(
        date_spine.select(start_of_day(col("calendar_date")).alias("run_at")), checks
    )
    # Each window partition holds only one row per calendar day.
    cumulative_window = Window.partitionBy("position").orderBy("run_at")
    return (
        runs.join(nightly_deltas, ["run_at", "position"], "left")
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("records", "violations")
            }
        )
        .select("run_at", "check_name", "records", "violations", verdict())
    )


def _expired_future_violations(arrivals: DataFrame, check: Check) -> DataFrame:
    """Emit a -1 violation delta for each future-dated event at the first run where it passes the check."""
    run_at = start_of_day(ceil_to_date(col(check.column) - check.time_ahead))
    return arrivals.filter(check.offends("run_at")).select(
        run_at.alias("run_at"), lit(-1).alias("violations")
    )


def _new_duplicate_counts(arrivals: DataFrame, check: Check) -> DataFrame:
    """Emit duplicate count deltas: +1 per row with a non-null key, and -1 per key at the run that first sees it."""
    keyed = arrivals.select(
        "run_at", check.unique_key(arrivals.schema).alias("key")
    ).dropna(subset="key")
    first_seen = keyed.groupBy("key").agg(F.min("run_at").alias("run_at"))
    return keyed.selectExpr("run_at", "1 AS violations").union(
        first_seen.selectExpr("run_at", "-1")
    )


def _monday_on_or_after(day: Column) -> Column:
    return week_start(date_add(day, 6))


def backfill_weekly_marts(events: DataFrame) -> DataFrame:
    """Compute the channel mart as of each Monday at 00:00, using only the events ingested by then."""
    visible_from = _monday_on_or_after(date_add(ingest_date(), 1))
    timestamp_valid_from = _monday_on_or_after(
        ceil_to_date(col("event_ts") - CLOCK_TOLERANCE)
    )
    # With event_ts as the as-of time, the future-timestamp rule always passes; timestamp_valid_from enforces it instead.
    flagged_events = mark_events(events, "event_ts").withColumns(
        {
            "all_records": visible_from,
            "quality_records": when(
                col("is_clean"), greatest(visible_from, timestamp_valid_from)
            ),
        }
    )
    records = flagged_events.select("channel_key", "quality_records", "all_records")
    sessions = (
        flagged_events.filter(col("session_id").isNotNull())
        .groupBy("channel_key", "session_id")
        .agg(
            *(
                F.min(when(col(flag), col(f"{name.partition('_')[0]}_records"))).alias(
                    name
                )
                for name, flag in SESSION_COUNTS.items()
            )
        )
        .drop("session_id")
    )
    # Each measure column now holds the first Monday on which the event or session counts towards it.
    deltas = (
        records.unpivot("channel_key", None, "measure", "since")
        .union(sessions.unpivot("channel_key", None, "measure", "since"))
        .groupBy("channel_key", "measure", "since")
        .count()
    )
    snapshots = (
        deltas.withColumn("last", events.agg(F.max(visible_from)).scalar())
        .filter("since <= last")
        .withColumn("monday", explode(expr("sequence(since, last, INTERVAL 7 DAYS)")))
        .groupBy(start_of_day(col("monday")).alias("updated_at"), "channel_key")
        .agg(*(total("count", col("measure") == name).alias(name) for name in COUNTS))
    )
    return build_running_mart(join_channel_names(snapshots, events))
