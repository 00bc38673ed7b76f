"""Compact small files in an event table's date partitions, in place.

Each partition's rows are staged and then written back over it. Rows never change partition, so the ledger
is unchanged and incremental jobs have nothing to reprocess. For the same reason, a table partitioned by commit
is compacted within each commit; :func:`clicksieve.jobs.load.compact_events` merges commits into a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from clicksieve.operators.skew import join_lookup
from clicksieve.sources.event_table import (
    PARTITION_COLUMNS,
    STORED_EVENTS_SCHEMA,
    EventTable,
)
from clicksieve.sources.storage import (
    list_names,
    make_folder,
    materialize,
    scratch_scope,
    staged_rows,
)
from clicksieve.sources.tables import get_latest_commit

EVENTS_PER_FILE = 500_000


@scratch_scope()
def compact_days(
    spark: SparkSession, table_path: str, events_per_file: int = EVENTS_PER_FILE
) -> int:
    """Compact partitions that miss the target file layout, and return the number of distinct dates rewritten.

    The target for ``n`` events is at most ``ceil(n / events_per_file)`` files, none with more than twice
    ``events_per_file`` rows. Other partitions are only counted, so a rerun writes nothing. An interrupted
    compaction is completed by the next compaction, load or merge; nothing else may write before that.
    """
    if events_per_file < 1:
        raise ValueError("events_per_file must be positive")
    table = EventTable(spark, table_path)
    finish_compaction(table)
    partition_cols = _partition_columns(table)
    partitions = materialize(
        _find_partitions_to_compact(table, partition_cols, events_per_file), "folders"
    )
    # There are few distinct dates, so collect them and filter on literals to enable partition pruning.
    days = [day for (day,) in partitions.select("event_date").distinct().collect()]

    def read_rows_to_compact() -> DataFrame:
        # Merge schemas to preserve columns that only some files have, such as a loaded row's batch and line.
        events = (
            spark.read.option("mergeSchema", True)
            .parquet(table_path)
            .filter(col("event_date").isin(days))
        )
        bucket = pmod(xxhash64("id"), "shares").alias("_share")
        max_records = lit(2 * events_per_file).alias("_limit")
        return join_lookup(events, partitions, partition_cols, "id").select(
            *events.columns, bucket, max_records
        )

    if days:
        _overwrite_partitions(table, read_rows_to_compact)
    return len(days)


def finish_compaction(table: EventTable) -> None:
    """Complete an interrupted compaction from its staged rows. Every writer calls this first."""
    if table.has_unfinished_compaction():
        _overwrite_partitions(table, _raise_missing_staged_rows)


def read_events_with_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored events with their source ``file`` path and, if the table has commits, their ``commit``."""
    events = spark.read.schema(STORED_EVENTS_SCHEMA).parquet(table_path)
    return events.select(
        *STORED_EVENTS_SCHEMA.names, col("_metadata.file_path").alias("file")
    )


def _raise_missing_staged_rows() -> DataFrame:
    raise RuntimeError(
        "the staged rows of a compaction are gone; is another job writing to the same table?"
    )


def _partition_columns(table: EventTable) -> list[str]:
    """Return the partition columns. Raise on files outside date partitions, whose rows a rewrite would duplicate."""
    has_commits = get_latest_commit(table.spark, table.path) >= 0
    names = list_names(
        table.spark, f"{table.path}/commit=*/*" if has_commits else f"{table.path}/*"
    )
    if not (names or has_commits) or not all(
        name.startswith(("event_date=", "_", ".")) for name in names
    ):
        raise ValueError(f"{table.path} is not a table that is divided by event_date")
    return list(PARTITION_COLUMNS) if has_commits else ["event_date"]


def _find_partitions_to_compact(
    table: EventTable, partition_cols: list[str], events_per_file: int
) -> DataFrame:
    """Return the partitions to rewrite and their hash bucket counts (``shares``), without reading data columns.

    A bucket holds about ``3 * events_per_file`` events and is split into files of ``2 * events_per_file``. Each
    bucket adds at most one partially filled file, so the target is met regardless of hash skew.
    """
    file_row_counts = (
        read_events_with_files(table.spark, table.path)
        .groupBy(*partition_cols, "file")
        .count()
    )
    max_files = ceil(F.sum("count") / events_per_file)
    needs_compaction = (count("*") > max_files) | (F.max("count") > 2 * events_per_file)
    partitions = file_row_counts.groupBy(*partition_cols).agg(
        needs_compaction.alias("is_off"), ceil(max_files / 3).alias("shares")
    )
    return partitions.filter("is_off").drop("is_off")


def _overwrite_partitions(table: EventTable, rows: Callable[[], DataFrame]) -> None:
    """Stage the rows, or reuse those from an earlier attempt, and overwrite their partitions by hash bucket."""
    journal = table.compaction_journal()
    partition_cols = _partition_columns(table)
    with staged_rows(table.spark, f"{journal}-rows-", rows) as staged:
        (max_records,) = staged.select("_limit").first()
        # Sort by id so that id range scans can skip most of each file.
        bucketed = staged.repartition(*partition_cols, "_share").sortWithinPartitions(
            *partition_cols, "id"
        )
        writer = bucketed.drop("_share", "_limit").write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=max_records
        )
        writer.parquet(table.path, mode="overwrite", partitionBy=partition_cols)
        make_folder(table.spark, f"{journal}-finished")
