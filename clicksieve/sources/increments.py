"""Incremental reads of the event table, with job state persisted between runs.

Each run writes its results and the state for the next run in a single commit, so runs are atomic.
New events are detected by when they were written rather than by ``ingested_at``, which loaders
backdate.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from clicksieve.functions.times import MICROSECOND, to_timestamp_column, to_naive_utc
from clicksieve.sources.event_table import (
    REPLACED_LOG,
    RESTATES,
    STORED_EVENTS_SCHEMA,
    EventTable,
)
from clicksieve.sources.storage import publishing
from clicksieve.sources.tables import (
    commit_path,
    empty_table,
    get_latest_commit,
    overwrite,
    read_table,
    single_row,
)


class _Cursor(NamedTuple):
    """A run's read position. Covers rows that existed at run time and were ingested before ``read_until``."""

    run_at: datetime = datetime.min
    read_until: datetime = datetime.min
    # The event table's first commit that may contain unread rows, and its latest commit.
    open_commit: int = 0
    newest_commit: int = -1
    # In a table without commits, the id high-water mark is the only way to detect newly written rows.
    highest_id: int | None = None
    records: int = 0
    # The job's own earliest commit whose state is still valid.
    first_state: int = 0

    def is_unread(self) -> Column:
        """Return a predicate matching event table rows that have not been read yet."""
        commit = col("commit")
        stored_later = coalesce(
            commit > self.newest_commit, col("id") > self.highest_id, lit(True)
        )
        ingested_later = col("ingested_at") >= to_timestamp_column(self.read_until)
        return coalesce(commit >= self.open_commit, lit(True)) & (
            stored_later | ingested_later
        )


_TIMESTAMP_FIELDS = ("run_at", "read_until")
_CURSOR_SCHEMA = StructType(
    [
        StructField(
            name, TimestampNTZType() if name in _TIMESTAMP_FIELDS else LongType()
        )
        for name in _Cursor._fields
    ]
)


def last_state(
    spark: SparkSession, table: str, name: str, schema: StructType
) -> DataFrame:
    """Read the named state snapshot, which every run rewrites, from the latest commit."""
    latest_commit = get_latest_commit(spark, table)
    if latest_commit < 0:
        return empty_table(spark, schema)
    return read_table(
        spark, f"{commit_path(table, latest_commit)}/_state/{name}", schema
    )


@dataclass(frozen=True)
class Increment:
    """An in-progress incremental run. Everything written to ``folder`` is committed atomically.

    ``events`` holds the rows to process, and ``replaced`` holds previously processed rows that have since been updated.
    If ``starts_over`` is true, the run has no prior state and processes all eligible events. ``new_records`` counts only
    rows that no earlier run processed in any version.
    """

    events: DataFrame
    replaced: DataFrame
    new_records: int
    run_at: datetime
    table: str
    folder: str
    number: int
    first_state: int

    @property
    def starts_over(self) -> bool:
        """Whether this run is a full recompute that ignores earlier state."""
        return self.first_state == self.number

    @property
    def changes(self) -> DataFrame:
        """The changelog: ``change`` is 1 for events and -1 for replaced rows."""
        return self.events.selectExpr("*", "1L AS change").union(
            self.replaced.selectExpr("*", "-1L")
        )

    def last_state(self, name: str, schema: StructType) -> DataFrame:
        """Read the named state written by the previous run."""
        spark = self.events.sparkSession
        return (
            empty_table(spark, schema)
            if self.starts_over
            else last_state(spark, self.table, name, schema)
        )

    def all_state(self, name: str, schema: StructType) -> DataFrame:
        """Read the named state from all earlier runs, starting at the last full recompute."""
        spark = self.events.sparkSession
        if self.starts_over:
            return empty_table(spark, schema)
        schema_with_run = StructType([*schema, StructField("run", IntegerType())])
        rows = read_table(
            spark, f"{self.table}/commit=*/_state/{name}", schema_with_run
        )
        return rows.filter(col("run") >= self.first_state).drop("run")

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Save ``rows`` as state for later runs and read them back. The result is only valid until the commit."""
        return overwrite(
            rows.withColumn("run", lit(self.number)), f"{self.folder}/_state/{name}"
        ).drop("run")


@contextmanager
def next_increment(
    spark: SparkSession,
    events_path: str,
    table: str,
    run_at: datetime | None = None,
    drain: bool = True,
    retracts: bool = False,
) -> Iterator[Increment | None]:
    """Yield a run over the unread events ingested before ``run_at``, or over all unread events if ``drain`` is set.

    Yields None if ``run_at`` precedes the previous run's timestamp, or equals it with no new event table commit,
    which makes reruns idempotent. Omitting ``run_at`` always yields a run.
    With ``retracts``, the run receives the rows replaced by merges; otherwise, an update triggers a full
    recompute. Running against a copy of the event table always triggers a full recompute.
    """
    previous = _Cursor(
        *last_state(spark, table, "cursor", _CURSOR_SCHEMA).first() or ()
    )
    latest_commit = get_latest_commit(spark, events_path)
    run_at = to_naive_utc(run_at) if run_at else previous.run_at + MICROSECOND
    if (run_at, latest_commit) <= (previous.run_at, previous.newest_commit):
        yield None
        return

    source = EventTable(spark, events_path)
    run_number = get_latest_commit(spark, table) + 1
    previous_count = previous.records
    if source.has_unfinished_merge():
        raise RuntimeError(
            f"a merge into {events_path} has not finished; run it again first"
        )
    if source.has_unfinished_compaction():
        raise RuntimeError(
            f"a compaction of {events_path} has not finished; run it again first"
        )
    restating_commits = (
        source.commits_with(
            RESTATES, range(previous.newest_commit + 1, latest_commit + 1)
        )
        if run_number
        else []
    )
    if restating_commits and not (
        retracts
        and source.commits_with(REPLACED_LOG, restating_commits) == restating_commits
    ):
        previous = _Cursor(read_until=previous.read_until, first_state=run_number)
        restating_commits = []
    # Row versions replaced before any run read them were never counted, so they need no retraction.
    replaced = (
        source.replaced_rows(restating_commits)
        .filter(~previous.is_unread())
        .drop("commit")
    )

    # Spark cannot push TIMESTAMP_NTZ filters down to Parquet. Instead, prune fully read commits (if the table
    # has commits) and filter on the new events' id range so the run's scans can skip all other row groups.
    snapshot = read_table(spark, events_path, STORED_EVENTS_SCHEMA).filter(
        coalesce(col("commit") <= latest_commit, lit(True))
    )
    unread = snapshot.filter(previous.is_unread())
    cutoff = max(run_at, previous.read_until)
    is_eligible = (
        lit(True) if drain else col("ingested_at") < to_timestamp_column(cutoff)
    )
    stats = unread.agg(
        count_if(is_eligible).alias("records"),
        F.min(when(is_eligible, col("id"))).alias("first_id"),
        F.max(when(is_eligible, col("id"))).alias("last_id"),
        greatest(
            F.max(when(is_eligible, col("ingested_at"))) + MICROSECOND,
            to_timestamp_column(cutoff),
        ).alias("read_until"),
        coalesce(
            F.min(when(~is_eligible, col("commit"))), lit(latest_commit + 1)
        ).alias("open_commit"),
        greatest(F.max("id"), lit(previous.highest_id)).alias("highest_id"),
    ).first()
    events = unread.filter(
        is_eligible & col("id").between(stats.first_id, stats.last_id)
    ).drop("commit")
    total_count = (
        previous.records
        + stats.records
        - (replaced.count() if restating_commits else 0)
    )
    cursor = _Cursor(
        run_at,
        stats.read_until,
        stats.open_commit,
        latest_commit,
        stats.highest_id,
        total_count,
        previous.first_state,
    )

    with publishing(spark, commit_path(table, run_number)) as staging_dir:
        increment = Increment(
            events,
            replaced,
            total_count - previous_count,
            run_at,
            table,
            staging_dir,
            run_number,
            previous.first_state,
        )
        yield increment
        columns = (
            (
                to_timestamp_column(value)
                if isinstance(value, datetime)
                else lit(value).cast("long")
            )
            for value in cursor
        )
        increment.store(
            "cursor", single_row(spark, **dict(zip(cursor._fields, columns)))
        )
