"""Queries that validate, load, merge and store events."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, percentile_approx, pmod

from clicksieve.functions.events import ingest_date
from clicksieve.jobs import load
from clicksieve.jobs.cleanse import publish_audited_batches
from clicksieve.jobs.compaction import compact_days, read_events_with_files
from clicksieve.jobs.incremental import update_metrics
from clicksieve.jobs.refresh import Locations, full_refresh
from clicksieve.operators import feed, ordering
from clicksieve.operators.feed_mending import suggest_repairs
from clicksieve.operators.impact import summarise_daily_events
from clicksieve.operators.skew import join_lookup
from clicksieve.plans.inputs import (
    AS_OF,
    event_feed,
    events_path,
    feed_path,
    history_path,
    web_events,
)
from clicksieve.schemas import EVENTS_SCHEMA
from clicksieve.session import get_shuffle_partitions
from clicksieve.sources.event_table import EventTable
from clicksieve.sources.storage import materialize, create_scratch_folder
from clicksieve.sources.tables import (
    commit_path,
    highest_id,
    read_events,
    replace_table,
    union_by_name,
)


def _new_table_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'load')}/events"


def events_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table with its declared schema."""
    return web_events(spark, data_dir)


def events_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events, validated against the table's types, length limits and required fields."""
    return feed.conform_events(web_events(spark, data_dir), AS_OF)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a gapless sequence number in ingestion order."""
    events = web_events(spark, data_dir).select("id", "ingested_at")
    return ordering.assign_ids(events, ["ingested_at", "id"], name="arrival_no")


def events_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically append the events to a new table, reassigning ids in ingestion order."""
    table_path = _new_table_path(spark)
    load.append_events(
        web_events(spark, data_dir), table_path, AS_OF, ["ingested_at", "id"]
    )
    return read_events(spark, table_path)


def feed_contract_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed line, field and reason for each violation of the event table's contract."""
    return feed.find_contract_breaches(event_feed(spark, data_dir))


def load_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batches and return the newly inserted events."""
    table_path = _new_table_path(spark)
    load.load_batches(spark, feed_path(data_dir), table_path, events_path(data_dir))
    return read_events(spark, table_path).filter(
        col("id") > highest_id(web_events(spark, data_dir))
    )


def load_restart_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after a load is stopped halfway, resumed and then rerun as a no-op."""
    paths = feed_path(data_dir), _new_table_path(spark), events_path(data_dir)
    median_batch_id = (
        event_feed(spark, data_dir).agg(percentile_approx("batch_id", 0.5)).first()[0]
    )
    load.load_batches(spark, *paths, through_batch=median_batch_id)
    load.load_batches(spark, *paths)
    return load.load_batches(spark, *paths).drop("reason")


def merge_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed by event id and return each line's merge action and resulting row."""
    return load.merge_batches(
        spark, feed_path(data_dir), _new_table_path(spark), events_path(data_dir)
    )


def audit_before_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each loadable batch independently and report whether it is published or held."""
    return publish_audited_batches(
        spark, feed_path(data_dir), create_scratch_folder(spark, "publish"), AS_OF
    )


def event_date_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events partitioned by ``event_date`` and summarise each partition."""
    return summarise_daily_events(
        replace_table(web_events(spark, data_dir), _new_table_path(spark), "event_date")
    )


def event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files from daily loads and return each event with the minimum id in its file."""
    table_path = _new_table_path(spark)
    _write_by_arrival_date(web_events(spark, data_dir), commit_path(table_path, 0))
    compact_days(spark, table_path)
    events = read_events_with_files(spark, table_path)
    file_min_ids = events.groupBy("file").agg(F.min("id").alias("file_first_id"))
    return join_lookup(events, file_min_ids, ["file"], "id").select(
        *EVENTS_SCHEMA.names, "file_first_id"
    )


def _write_by_arrival_date(events: DataFrame, path: str) -> None:
    """Write each ingestion date in separate tasks, so it gets its own files in each ``event_date`` partition."""
    ingest_dates = [day for (day,) in events.select(ingest_date()).distinct().collect()]
    if ingest_dates:
        tasks_per_day = max(
            get_shuffle_partitions(events.sparkSession) // len(ingest_dates), 1
        )
        partition_offset = (
            array_position(lit(ingest_dates), ingest_date()).cast("int") - 1
        ) * tasks_per_day
        partition_id = partition_offset + pmod(F.hash("id"), lit(tasks_per_day))
        events = events.repartitionById(len(ingest_dates) * tasks_per_day, partition_id)
    events.write.partitionBy("event_date").parquet(path)


def change_driven_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit and mart counts as ``stored``, and incrementally updated after the feed is ``loaded`` or ``merged``."""

    def run_scenario(
        apply_feed: Callable[[SparkSession, str, str], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        table_path = _new_table_path(spark)
        metrics_dir = create_scratch_folder(spark, "figures")
        EventTable(spark, table_path).create(events_path(data_dir))
        baseline = materialize(
            update_metrics(spark, table_path, metrics_dir, AS_OF), "figures"
        )
        apply_feed(spark, feed_path(data_dir), table_path)
        return baseline, update_metrics(spark, table_path, metrics_dir, AS_OF)

    # The two tables are independent, so their jobs run concurrently.
    with ThreadPoolExecutor(2) as pool:
        jobs = load.load_batches, load.merge_batches
        (stored, loaded), (_, merged) = pool.map(
            inheritable_thread_target(spark)(run_scenario), jobs
        )
    scenarios = {"stored": stored, "loaded": loaded, "merged": merged}
    return union_by_name(
        metrics.select(lit(name).alias("scenario"), "*")
        for name, metrics in scenarios.items()
    )


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh (load, audit, mart and export) and return its metrics."""
    refresh_dir = create_scratch_folder(spark, "refresh")
    paths = Locations.under(
        refresh_dir, feed_path(data_dir), events_path(data_dir), history_path(data_dir)
    )
    return full_refresh(spark, paths, AS_OF)


def feed_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for the feed's contract violations and report which rejected batches they would recover."""
    return suggest_repairs(event_feed(spark, data_dir))
