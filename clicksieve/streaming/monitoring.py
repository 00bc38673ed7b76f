"""Validate streaming events, using each event's ``ingested_at`` as its reference time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, make_dt_interval
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from clicksieve.functions.events import ingest_date
from clicksieve.functions.times import start_of_day
from clicksieve.operators.checks import ROW_LEVEL_CHECKS
from clicksieve.operators.gate import failed_conditions, is_clean
from clicksieve.operators.violations import (
    count_violations,
    row_failure_bitmask,
    verdict,
)
from clicksieve.schemas import EVENTS_SCHEMA
from clicksieve.sources.storage import materialize, scratch_scope
from clicksieve.sources.tables import append_commit, read_partitions, rewrite_partitions

QUARANTINED_EVENT_SCHEMA = StructType(
    [*EVENTS_SCHEMA, StructField("failed_conditions", StringType())]
)

HOURLY_CHECK_RESULT_SCHEMA = (
    StructType()
    .add("hour_start", TimestampNTZType())
    .add("check_name", StringType())
    .add("records", LongType())
    .add("violations", LongType())
    .add("status", StringType())
)

_PARTITIONED_RESULT_SCHEMA = StructType(
    [*HOURLY_CHECK_RESULT_SCHEMA, StructField("day", DateType())]
)


def validate_and_route_events(
    events: DataFrame, clean_path: str, quarantine_path: str
) -> DataStreamWriter:
    """Append valid events to the clean table, and quarantine the rest with their failed conditions."""
    is_valid = is_clean("ingested_at")
    failures = failed_conditions("ingested_at")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_commit(batch_df.filter(is_valid), clean_path, batch_id)
        append_commit(
            batch_df.filter(~is_valid).withColumn("failed_conditions", failures),
            quarantine_path,
            batch_id,
        )

    return events.writeStream.foreachBatch(route_batch)


def maintain_hourly_check_results(
    events: DataFrame, results_path: str
) -> DataStreamWriter:
    """Maintain a table with the result of every row-level check per ingestion hour.

    The state is one row per calendar hour, so no watermark is needed and late events are never dropped.
    Each micro-batch emits only the updated hours and rewrites only their daily partitions.
    """
    hour_start = start_of_day(ingest_date()) + make_dt_interval(
        hours=hour("ingested_at")
    )
    flagged_events = events.select(
        hour_start.alias("hour_start"),
        row_failure_bitmask("ingested_at", ROW_LEVEL_CHECKS),
    )
    counts = count_violations(flagged_events, "hour_start", checks=ROW_LEVEL_CHECKS)
    results = counts.select(
        "*", verdict(), col("hour_start").cast("date").alias("day")
    ).select(*_PARTITIONED_RESULT_SCHEMA.names)

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df, "hours")
        affected_days = updates.select("day").distinct()

        def merge_with_existing() -> DataFrame:
            dates = [row.day for row in affected_days.collect()]
            existing = read_partitions(
                batch_df.sparkSession,
                results_path,
                _PARTITIONED_RESULT_SCHEMA,
                "day",
                dates,
            )
            return existing.join(updates, "hour_start", "left_anti").unionByName(
                updates
            )

        rewrite_partitions(
            affected_days,
            merge_with_existing,
            results_path,
            f"{results_path}/_journal/{batch_id}",
        )

    return results.writeStream.outputMode("update").foreachBatch(upsert_batch)
