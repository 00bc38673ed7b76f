"""Entry point for the full refresh pipeline: load, audit, mart and export."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from clicksieve.functions.times import to_timestamp_column, to_naive_utc
from clicksieve.jobs.audit import run_audit
from clicksieve.jobs.dashboard import EXPORTS, export_reports
from clicksieve.jobs.load import load_batches
from clicksieve.jobs.mart import refresh_mart
from clicksieve.schemas import MART_SCHEMA
from clicksieve.sources.audit_table import AuditTable
from clicksieve.sources.csv_files import read_csv
from clicksieve.sources.event_table import EventTable
from clicksieve.sources.storage import exists, make_folder
from clicksieve.sources.tables import (
    create_table_if_not_exists,
    highest_id,
    read_table,
    single_row,
)

STAGES = ("load", "audit", "mart", "export")


@dataclass(frozen=True)
class Locations:
    """Input and output paths for a refresh. The seeds initialise the event and audit tables if they do not exist."""

    feed: str
    events: str
    audit: str
    mart: str
    exports: str
    progress: str
    event_seed: str | None = None
    audit_seed: str | None = None

    @classmethod
    def under(
        cls,
        root: str,
        feed: str,
        event_seed: str | None = None,
        audit_seed: str | None = None,
    ) -> Locations:
        """Return the default layout, with all outputs under ``root``."""
        output_paths = {
            name: f"{root}/{name}"
            for name in ("events", "audit", "mart", "exports", "progress")
        }
        return cls(
            feed=feed, event_seed=event_seed, audit_seed=audit_seed, **output_paths
        )


def full_refresh(spark: SparkSession, at: Locations, as_of: datetime) -> DataFrame:
    """Run the stages not yet completed for ``as_of``, and return a report on the stored outputs.

    ``as_of`` identifies the refresh: to resume after a failure, call this again with the same value. Stages are
    idempotent, so a failure between finishing a stage and writing its completion marker is harmless.
    """
    progress_path = f"{at.progress}/{to_naive_utc(as_of):%Y%m%dT%H%M%S%f}"
    start = _get_start_watermarks(spark, at, f"{progress_path}/start")

    def run_audit_if_needed() -> None:
        if _read_new_audit_rows(spark, at, as_of, start).isEmpty():
            run_audit(spark, at.events, at.audit, as_of)

    stage_runners = {
        "load": lambda: load_batches(spark, at.feed, at.events),
        "audit": run_audit_if_needed,
        "mart": lambda: refresh_mart(spark, at.events, at.mart, as_of),
        "export": lambda: export_reports(spark, at.audit, at.mart, at.exports),
    }
    for stage in STAGES:
        if not exists(spark, f"{progress_path}/finished/{stage}"):
            stage_runners[stage]()
            make_folder(spark, f"{progress_path}/finished/{stage}")
    return _build_report(spark, at, as_of, start)


def _get_start_watermarks(spark: SparkSession, at: Locations, path: str) -> Row:
    """Return each table's highest id before the first attempt, used to identify the rows added by this refresh."""
    if not exists(spark, path):
        events = EventTable(spark, at.events)
        audit = AuditTable(spark, at.audit)
        events.create(at.event_seed)
        audit.create(at.audit_seed)
        event_id, audit_id = (
            lit(max_id).cast("long")
            for max_id in (events.highest_id(), highest_id(audit.read()))
        )
        create_table_if_not_exists(
            single_row(spark, event_id=event_id, audit_id=audit_id), path
        )
    return spark.read.schema("event_id long, audit_id long").parquet(path).first()


def _read_new_audit_rows(
    spark: SparkSession, at: Locations, as_of: datetime, start: Row
) -> DataFrame:
    return (
        AuditTable(spark, at.audit)
        .read()
        .filter(
            (col("id") > start.audit_id) & (col("run_at") == to_timestamp_column(as_of))
        )
    )


def _build_report(
    spark: SparkSession, at: Locations, as_of: datetime, start: Row
) -> DataFrame:
    """Build a report with one ``amount`` per stage, subject and measure."""

    def unpivot_measures(
        stage: str, subject: Column, df: DataFrame, *measure_cols: str
    ) -> DataFrame:
        labelled = df.select(
            lit(stage).alias("stage"), subject.alias("subject"), *measure_cols
        )
        return labelled.unpivot(["stage", "subject"], None, "measure", "amount")

    appended_count = count_if(col("id") > start.event_id).alias("appended_rows")
    load_stats = (
        EventTable(spark, at.events)
        .read()
        .agg(appended_count, count("*").alias("table_rows"))
    )
    mart = read_table(spark, at.mart, MART_SCHEMA)
    parts = [
        unpivot_measures("load", lit("events"), load_stats, *load_stats.columns),
        unpivot_measures(
            "audit",
            col("check_name"),
            _read_new_audit_rows(spark, at, as_of, start),
            "violations",
        ),
        unpivot_measures(
            "mart",
            col("source_medium"),
            mart,
            *(name for name, dtype in mart.dtypes if dtype == "bigint"),
        ),
    ]
    for name, schema in EXPORTS.items():
        export_stats = read_csv(spark, f"{at.exports}/{name}", schema).agg(
            count("*").alias("data_rows")
        )
        parts.append(unpivot_measures("export", lit(name), export_stats, "data_rows"))
    return reduce(DataFrame.union, parts)
