"""Storage for the event table and its commit logs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from clicksieve.schemas import EVENTS_SCHEMA, LEDGER_SCHEMA
from clicksieve.sources.storage import (
    exists,
    has_staged_rows,
    list_names,
    make_folder,
    publishing,
)
from clicksieve.sources.tables import (
    append_commit,
    as_stored,
    commit_path,
    empty_table,
    is_rewritten,
    get_latest_commit,
    read_events,
    read_or_empty,
    read_table,
)

PARTITION_COLUMNS = ("commit", "event_date")
STORED_EVENTS_SCHEMA = StructType(
    [*EVENTS_SCHEMA, StructField("commit", IntegerType())]
)

# Commit log entries: a marker that the commit restates earlier rows, and the journal for deleting their old versions.
RESTATES, CLEAN_UP = "restates", "clean-up"

# Merge log entry: the pre-images of updated rows, each with its original commit number.
REPLACED_LOG = "replaced"


def log_path(commit_dir: str, name: str) -> str:
    """Return the path of a commit log entry. Table readers skip directories that start with ``_``."""
    return f"{commit_dir}/_log/{name}"


@dataclass(frozen=True)
class EventTable:
    """Event table partitioned as ``commit=N/event_date=D``.

    A commit's events and batch ledger entries share a directory and are published by a single
    rename, so the table and its ledger stay consistent if a job is interrupted at any point.
    """

    spark: SparkSession
    path: str

    def create(self, seed_path: str | None) -> None:
        """Seed the table with the events at ``seed_path`` if it has no commits yet."""
        if any(
            not name.startswith(("commit=", "_", "."))
            for name in list_names(self.spark, f"{self.path}/*")
        ):
            raise ValueError(
                f"{self.path} is not a table of commits; give it as the seed of a new table instead"
            )
        if seed_path and get_latest_commit(self.spark, self.path) < 0:
            with as_stored(read_events(self.spark, seed_path)) as seed:
                append_commit(seed, self.path, 0, "event_date")

    def read(self, schema: StructType = EVENTS_SCHEMA) -> DataFrame:
        """Return all stored events, or an empty DataFrame if the table does not exist."""
        return read_or_empty(self.spark, self.path, schema)

    def highest_id(self) -> int:
        """Return the high-water mark for assigning new row ids. Only the latest commit needs to be read."""
        latest_commit = get_latest_commit(self.spark, self.path)
        if latest_commit < 0:
            return 0
        commit_dir = commit_path(self.path, latest_commit)
        id_offsets = map(
            int, list_names(self.spark, log_path(commit_dir, "ids-after/*"))
        )
        max_id_rows = (
            read_events(self.spark, commit_dir).agg(F.max("id")).dropna().collect()
        )
        return max([*id_offsets, *(row_id for (row_id,) in max_id_rows)], default=0)

    @contextmanager
    def next_commit(self) -> Iterator[tuple[str, int]]:
        """Yield a staging directory and the id offset for new rows, then publish the next commit on success."""
        id_offset = self.highest_id()
        with publishing(
            self.spark,
            commit_path(self.path, get_latest_commit(self.spark, self.path) + 1),
        ) as staging_dir:
            make_folder(self.spark, log_path(staging_dir, f"ids-after/{id_offset}"))
            yield staging_dir, id_offset

    def commits_with(self, name: str, commits: Iterable[int]) -> list[int]:
        """Filter ``commits`` to those whose log contains the named entry."""
        return [
            commit
            for commit in commits
            if exists(self.spark, log_path(commit_path(self.path, commit), name))
        ]

    def replaced_rows(self, merge_commits: Sequence[int]) -> DataFrame:
        """Return the pre-images of the rows updated by the given merge commits."""
        paths = [
            log_path(commit_path(self.path, commit), REPLACED_LOG)
            for commit in merge_commits
        ]
        return (
            self.spark.read.schema(STORED_EVENTS_SCHEMA).parquet(*paths)
            if paths
            else empty_table(self.spark, STORED_EVENTS_SCHEMA)
        )

    def compaction_journal(self) -> str:
        """Return the journal path prefix of the in-progress compaction, or of the next one if there is none."""
        compactions_dir = f"{self.path}/_compactions"
        return f"{compactions_dir}/{len(list_names(self.spark, f'{compactions_dir}/*-finished'))}"

    def has_unfinished_compaction(self) -> bool:
        """Return whether a compaction has staged rows that may be missing from their partitions."""
        return has_staged_rows(self.spark, f"{self.compaction_journal()}-rows-")

    def has_unfinished_merge(self) -> bool:
        """Return whether the table may still contain stale versions of rows updated by the latest commit."""
        commit_dir = commit_path(self.path, get_latest_commit(self.spark, self.path))
        has_updates = all(
            exists(self.spark, log_path(commit_dir, name))
            for name in ("merged", RESTATES)
        )
        return has_updates and not is_rewritten(
            self.spark, log_path(commit_dir, CLEAN_UP)
        )

    def log(self, name: str, schema: StructType) -> DataFrame:
        """Read the named log across all commits."""
        pattern = log_path(f"{self.path}/commit=*", name)
        if not list_names(self.spark, pattern):
            return empty_table(self.spark, schema)
        return read_table(self.spark, pattern, schema)

    def ledger(self) -> DataFrame:
        """Return the load outcome of every feed batch submitted to the table."""
        return self.log("batches", LEDGER_SCHEMA)
