"""Load events into the event table by appending or merging feed batches, or by appending a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from clicksieve.jobs.compaction import finish_compaction
from clicksieve.operators import feed
from clicksieve.operators.ordering import assign_ids
from clicksieve.operators.sieve import prefilter_by_keys
from clicksieve.operators.skew import join_lookup
from clicksieve.schemas import EVENTS_SCHEMA, FEED_SCHEMA, LEDGER_SCHEMA
from clicksieve.sources.event_table import (
    CLEAN_UP,
    PARTITION_COLUMNS,
    REPLACED_LOG,
    RESTATES,
    STORED_EVENTS_SCHEMA,
    EventTable,
    log_path,
)
from clicksieve.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    exists,
    make_folder,
    materialize,
    publishing,
    scratch_scope,
)
from clicksieve.sources.tables import (
    as_stored,
    commit_path,
    get_latest_commit,
    read_table,
    rewrite_partitions,
    create_partitioned_writer,
)

# The action taken for each merged feed line, and the partition of the row it matched.
MERGE_LOG = (
    StructType()
    .add("batch_id", LongType())
    .add("line_no", IntegerType())
    .add("action", StringType())
    .add("id", LongType())
    .add("commit", IntegerType())
    .add("event_date", DateType())
)
MERGED_LINES = StructType(
    [*(MERGE_LOG[name] for name in (*feed.LINE_KEY, "action")), *EVENTS_SCHEMA]
)


@scratch_scope()
def load_batches(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    seed_path: str | None = None,
    through_batch: int | None = None,
) -> DataFrame:
    """Append each pending batch atomically, rejecting the whole batch if any field fails validation.

    New ids continue from the table's highest id, in batch and line order. Batches already in the ledger
    are skipped, so the job is safe to restart or rerun. ``through_batch`` defers later batches to
    another run. Returns the ledger, which records the reason for each rejection.
    """
    table = _open_table(spark, table_path, seed_path)
    lines = _read_pending_lines(table, feed_path, through_batch)
    if not lines.isEmpty():
        with table.next_commit() as (commit_dir, max_id):
            with_ids = assign_ids(feed.accepted_lines(lines), feed.LINE_KEY, max_id)
            with_ids = materialize(with_ids, "numbered", HIGH_COMPRESSION_CODEC)
            # Store each row's batch id and line number so the ledger can count the rows actually written.
            with as_stored(with_ids) as df:
                create_partitioned_writer(df, "event_date").mode("append").parquet(
                    commit_dir
                )
            _record_batches(
                lines, read_table(spark, commit_dir, with_ids.schema), commit_dir
            )
    return table.ledger()


@scratch_scope()
def merge_batches(
    spark: SparkSession, feed_path: str, table_path: str, seed_path: str | None = None
) -> DataFrame:
    """Upsert pending batches by event id, so that resent events update rows instead of duplicating them.

    Only partitions containing an updated row are rewritten. The commit log keeps the previous values
    for incremental jobs to retract. Returns every feed line merged so far, with its ``action`` and
    the currently stored row.
    """
    table = _open_table(spark, table_path, seed_path)
    lines = _read_pending_lines(table, feed_path)
    previous_log = table.log("merged", MERGE_LOG)
    if lines.isEmpty():
        return _with_stored_rows(previous_log, table)
    with table.next_commit() as (commit_dir, max_id):
        changes = feed.compute_upsert_changes(
            table.read(STORED_EVENTS_SCHEMA), feed.accepted_lines(lines), max_id
        )
        changes = materialize(changes, "changes", HIGH_COMPRESSION_CODEC)
        # Store each row's line key and action so the new rows can be reported without a join.
        new_rows = changes.filter(col("action") != "UNCHANGED").select(
            *MERGED_LINES.names
        )
        with as_stored(new_rows) as df:
            create_partitioned_writer(df, "event_date").mode("append").parquet(
                commit_dir
            )
        old_partition_cols = (f"old.{name}" for name in PARTITION_COLUMNS)
        changes.select(
            *feed.LINE_KEY, "action", "id", *old_partition_cols
        ).write.parquet(log_path(commit_dir, "merged"))
        _record_batches(lines, new_rows, commit_dir)
        replaced = changes.filter(col("action") == "UPDATED").select("old.*")
        if not replaced.isEmpty():
            replaced.write.parquet(log_path(commit_dir, REPLACED_LOG))
            make_folder(spark, log_path(commit_dir, RESTATES))
    _finish_merge(table)
    commit_dir = commit_path(table_path, get_latest_commit(spark, table_path))
    unchanged = read_table(spark, log_path(commit_dir, "merged"), MERGE_LOG).filter(
        col("action") == "UNCHANGED"
    )
    return read_table(spark, commit_dir, MERGED_LINES).union(
        _with_stored_rows(previous_log.union(unchanged), table)
    )


@scratch_scope()
def append_events(
    rows: DataFrame, table_path: str, as_of: datetime, order: Sequence[str]
) -> None:
    """Atomically append rows from any source, assigning ids by ``order``. Reject all rows if any is invalid."""
    table = _open_table(rows.sparkSession, table_path, None)
    conformed = materialize(feed.conform_events(rows, as_of), "conformed")
    with table.next_commit() as (commit_dir, max_id):
        with_ids = assign_ids(conformed, order, max_id)
        create_partitioned_writer(
            with_ids.select(*EVENTS_SCHEMA.names), "event_date"
        ).mode("append").parquet(commit_dir)


def compact_events(spark: SparkSession, table_path: str, compacted_path: str) -> None:
    """Compact a table into a new table with a single commit and a few large files per day.

    The ledger and commit numbering are preserved, so loads and incremental jobs can resume on the new table.
    The source table is left in place for existing readers.
    """
    if exists(spark, compacted_path):
        raise FileExistsError(f"{compacted_path} exists already")
    table = EventTable(spark, table_path)
    finish_compaction(table)
    _finish_merge(table)
    with publishing(
        spark, commit_path(compacted_path, get_latest_commit(spark, table_path) + 1)
    ) as commit_dir:
        create_partitioned_writer(table.read(), "event_date").mode("append").parquet(
            commit_dir
        )
        table.ledger().write.parquet(log_path(commit_dir, "batches"))
        make_folder(spark, log_path(commit_dir, RESTATES))


def _open_table(
    spark: SparkSession, table_path: str, seed_path: str | None
) -> EventTable:
    table = EventTable(spark, table_path)
    table.create(seed_path)
    finish_compaction(table)
    _finish_merge(table)
    return table


def _read_pending_lines(
    table: EventTable, feed_path: str, through_batch: int | None = None
) -> DataFrame:
    pending = feed.filter_lines_by_batch(
        read_table(table.spark, feed_path, FEED_SCHEMA), table.ledger(), "left_anti"
    )
    if through_batch is not None:
        pending = pending.filter(col("batch_id") <= through_batch)
    return materialize(feed.deduplicate_lines(pending), "lines", HIGH_COMPRESSION_CODEC)


def _with_stored_rows(merge_log: DataFrame, table: EventTable) -> DataFrame:
    candidates = prefilter_by_keys(table.read(), merge_log, ["id"]).suspects
    return (
        merge_log.drop(*PARTITION_COLUMNS)
        .join(candidates, "id")
        .select(*MERGED_LINES.names)
    )


def _record_batches(lines: DataFrame, written_rows: DataFrame, commit_dir: str) -> None:
    load_stats = written_rows.groupBy("batch_id").agg(
        count("*").alias("loaded_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    ledger_entries = (
        feed.validate_batches(lines)
        .join(load_stats, "batch_id", "left")
        .fillna({"loaded_rows": 0})
    )
    ledger_entries.select(*LEDGER_SCHEMA.names).write.parquet(
        log_path(commit_dir, "batches")
    )


def _finish_merge(table: EventTable) -> None:
    """Rewrite older partitions to remove the rows superseded by the latest commit.

    Every writer calls this first, to complete any merge that was interrupted after its commit.
    """
    if not table.has_unfinished_merge():
        return
    commit_dir = commit_path(table.path, get_latest_commit(table.spark, table.path))
    updated = read_table(table.spark, log_path(commit_dir, "merged"), MERGE_LOG).filter(
        col("action") == "UPDATED"
    )
    affected_partitions = updated.select(*PARTITION_COLUMNS).distinct()

    def get_retained_rows() -> DataFrame:
        # Filter on date literals to enable partition pruning. There are few distinct dates to collect.
        dates = [
            event_date
            for (event_date,) in affected_partitions.select("event_date")
            .distinct()
            .collect()
        ]
        old_rows = table.read(STORED_EVENTS_SCHEMA).filter(
            col("event_date").isin(dates)
        )
        candidates, unmatched = prefilter_by_keys(
            join_lookup(
                old_rows, affected_partitions, PARTITION_COLUMNS, "id", "left_semi"
            ),
            updated,
            ["id"],
        )
        return unmatched.unionByName(candidates.join(updated, "id", "left_anti"))

    rewrite_partitions(
        affected_partitions,
        get_retained_rows,
        table.path,
        log_path(commit_dir, CLEAN_UP),
    )
