"""Jobs that write conversion tables: the channel mart, its historical snapshots, daily metrics and reach."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from clicksieve.operators.backfill import backfill_weekly_marts
from clicksieve.operators.breakdowns import is_late, count_sessions_and_purchases
from clicksieve.operators.conversion import (
    get_channel_names,
    channel_summary,
    mart_report,
)
from clicksieve.operators.sketches import daily_reach_sketches
from clicksieve.sources.increments import next_increment
from clicksieve.sources.storage import materialize, materialize_result
from clicksieve.sources.tables import (
    read_events,
    read_table,
    replace_partitions,
    replace_table,
)

_DAY_AND_CHANNEL = ["event_date", "channel_key"]
_METRICS = ("records", "sessions", "purchases")


def refresh_mart(
    spark: SparkSession, events_path: str, mart_path: str, as_of: datetime
) -> DataFrame:
    """Fully rebuild the channel mart and return it with the highest-traffic channels first."""
    return mart_report(
        replace_table(
            channel_summary(read_events(spark, events_path), as_of), mart_path
        )
    )


def backfill_marts(
    spark: SparkSession, events_path: str, snapshots_path: str
) -> DataFrame:
    """Backfill a snapshot of the mart as of each past Monday, since every refresh overwrites the mart."""
    snapshots = backfill_weekly_marts(read_events(spark, events_path))
    dated_snapshots = snapshots.withColumn(
        "snapshot_date", col("updated_at").cast("date")
    )
    return replace_table(dated_snapshots, snapshots_path, "snapshot_date").drop(
        "snapshot_date"
    )


def store_reach_sketches(
    spark: SparkSession, events_path: str, sketches_path: str, as_of: datetime
) -> DataFrame:
    """Write one visitor sketch per reporting day, for estimating reach over any date range."""
    return replace_table(
        daily_reach_sketches(read_events(spark, events_path), as_of), sketches_path
    )


def publish_daily_metrics(
    spark: SparkSession, events_path: str, metrics_path: str
) -> DataFrame:
    """Write daily metrics per channel, excluding late-arriving events."""
    events = read_events(spark, events_path)
    return replace_table(
        _compute_daily_metrics(events.filter(~is_late()), get_channel_names(events)),
        metrics_path,
        "event_date",
    )


def restate_daily_metrics(
    spark: SparkSession, events_path: str, metrics_path: str
) -> DataFrame:
    """Recompute the dates that received late events since the last run, and return the metrics that changed.

    Only date partitions with a changed metric are rewritten.
    """
    return materialize_result(
        spark, lambda: _restate(spark, events_path, metrics_path), "restatements"
    )


def _restate(spark: SparkSession, events_path: str, metrics_path: str) -> DataFrame:
    with next_increment(spark, events_path, f"{metrics_path}/_runs") as run:
        new_names = get_channel_names(run.events)
        channel_names = run.store(
            "names",
            get_channel_names(
                new_names.union(run.last_state("names", new_names.schema))
            ),
        )
        affected_events = read_events(spark, events_path).filter(
            _build_date_filter(run.events.filter(is_late()))
        )
        restated = materialize(
            _compute_daily_metrics(affected_events, channel_names), "restated"
        )
        published = read_table(spark, metrics_path, restated.schema).filter(
            _build_date_filter(restated)
        )
        metric_cols = {
            f"{version}_{metric}": zeroifnull(f"{version}.{metric}")
            for version in ("published", "restated")
            for metric in _METRICS
        }
        comparison = (
            restated.alias("restated")
            .join(published.alias("published"), _DAY_AND_CHANNEL, "left")
            .select(
                "event_date",
                "restated.source_medium",
                *(column.alias(name) for name, column in metric_cols.items()),
            )
        )
        has_changed = " OR ".join(
            f"published_{metric} != restated_{metric}" for metric in _METRICS
        )
        changed = materialize(comparison.filter(has_changed), "changed")
        replace_partitions(
            restated.filter(_build_date_filter(changed)), metrics_path, "event_date"
        )
    return changed


def _build_date_filter(df: DataFrame) -> Column:
    """Build a filter on the event dates in ``df``, using literals to enable partition pruning."""
    return col("event_date").isin(
        [event_date for (event_date,) in df.select("event_date").distinct().collect()]
    )


def _compute_daily_metrics(events: DataFrame, channel_names: DataFrame) -> DataFrame:
    metrics = count_sessions_and_purchases(events, "event_date").join(
        channel_names, "channel_key"
    )
    return metrics.select("event_date", "source_medium", *_METRICS, "channel_key")
