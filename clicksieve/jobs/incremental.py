"""Incrementally update the audit and the mart from changes to the event table since the last run.

A run reads the events ingested before ``run_at``, or all remaining events if ``drain`` is set. For a corrected
row, the new values are added and the previous values, logged by the merge, are retracted. Runs are
idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    signum,
    zeroifnull,
)
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from clicksieve.functions.numbers import total, sum_columns
from clicksieve.functions.text import label
from clicksieve.functions.times import to_timestamp_column
from clicksieve.jobs.running_mart import RunningMart
from clicksieve.operators.checks import STANDARD_CHECKS, Check
from clicksieve.operators.conversion import (
    COUNTS,
    SESSION_COUNTS,
    sum_channel_counts,
    with_session_flags,
)
from clicksieve.operators.gate import gate_conditions, is_clean
from clicksieve.operators.sieve import prefilter_by_keys
from clicksieve.operators.violations import (
    count_violations,
    suite_failure_bitmasks,
    validate_checks,
    verdict,
)
from clicksieve.schemas import CHANNEL_COUNTS_SCHEMA, EVENTS_SCHEMA
from clicksieve.sources.increments import Increment, last_state, next_increment
from clicksieve.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    scratch_scope,
)
from clicksieve.sources.tables import get_latest_commit, read_table

INCREMENTAL_AUDIT = (
    StructType()
    .add("run_at", TimestampNTZType())
    .add("check_name", StringType())
    .add("new_records", LongType())
    .add("violations", LongType())
    .add("status", StringType())
)

_TIMESTAMPED_COUNTS = StructType(list(CHANNEL_COUNTS_SCHEMA)).add(
    "updated_at", TimestampNTZType()
)


def update_metrics(
    spark: SparkSession, events_path: str, root: str, run_at: datetime
) -> DataFrame:
    """Apply all pending event table changes to the audit and the mart under ``root``, and return their counts.

    The result has one ``amount`` per ``dataset``, ``subject`` (check or channel) and ``measure``.
    """

    def unpivot_measures(
        dataset: str, df: DataFrame, subject_col: str, *measure_cols: str
    ) -> DataFrame:
        labelled = df.select(
            lit(dataset).alias("dataset"),
            col(subject_col).alias("subject"),
            *measure_cols,
        )
        return labelled.unpivot(["dataset", "subject"], None, "measure", "amount")

    update_audit(spark, events_path, f"{root}/audit", run_at, drain=True)
    mart = update_mart(
        spark, events_path, f"{root}/state", f"{root}/mart", run_at, drain=True
    )
    audit = last_state(spark, f"{root}/audit", "results", INCREMENTAL_AUDIT)
    count_cols = (name for name, dtype in mart.dtypes if dtype == "bigint")
    return unpivot_measures("audit", audit, "check_name", "violations").union(
        unpivot_measures("mart", mart, "source_medium", *count_cols)
    )


def update_audit(
    spark: SparkSession,
    events_path: str,
    audit_path: str,
    run_at: datetime,
    drain: bool = False,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Append an incremental run whose counts match a full audit, and return the results of all runs.

    The state holds per-key counts, because duplicates can span runs, and future timestamps, because they stop
    being violations once ``run_at`` reaches them. All runs on a table must use the same checks.
    """
    validate_checks(checks, EVENTS_SCHEMA)
    with next_increment(
        spark, events_path, audit_path, run_at, drain, retracts=True
    ) as run:
        if run:
            run.store("results", _compute_audit_results(run, checks)).write.mode(
                "append"
            ).parquet(run.folder)
    return read_table(spark, audit_path, INCREMENTAL_AUDIT)


def _compute_audit_results(run: Increment, checks: Sequence[Check]) -> DataFrame:
    """Compute violations per check: previous total + new events - replaced rows + deltas from stateful checks."""

    def count_row_violations(events: DataFrame) -> DataFrame:
        return count_violations(
            events.select(*suite_failure_bitmasks(run.run_at, checks)), checks=checks
        )

    parts = [
        run.last_state("results", INCREMENTAL_AUDIT).select("check_name", "violations"),
        count_row_violations(run.replaced).selectExpr("check_name", "-violations"),
    ]
    for index, check in enumerate(checks):
        if tracker := {
            "unique": _track_duplicate_keys,
            "not_future": _track_future_timestamps,
        }.get(check.kind):
            parts.append(
                tracker(run, check, f"check-{index}").select(lit(check.name), "change")
            )
    carried_over = (
        reduce(DataFrame.union, parts)
        .groupBy("check_name")
        .agg(F.sum("violations").alias("carried"))
    )
    return (
        count_row_violations(run.events)
        .join(broadcast(carried_over), "check_name", "left")
        .withColumn("violations", col("violations") + zeroifnull("carried"))
        .select(
            to_timestamp_column(run.run_at),
            "check_name",
            lit(run.new_records).cast("long"),
            "violations",
            verdict(),
        )
        .toDF(*INCREMENTAL_AUDIT.names)
    )


def _update_key_counts(run: Increment, name: str, deltas: DataFrame) -> DataFrame:
    """Store each key's net row count ``change`` and add ``entered``: 1 if the key was added, -1 if removed, else 0."""
    key_cols = deltas.drop("change").columns
    net_deltas = run.store(
        name,
        deltas.groupBy(*key_cols).agg(*sum_columns("change")).filter("change != 0"),
    )
    # Prefilter the state so that only keys that may have changed are shuffled.
    previous_state = prefilter_by_keys(
        run.all_state(name, net_deltas.schema), net_deltas, key_cols
    ).suspects
    key_counts = net_deltas.join(
        previous_state.groupBy(*key_cols).agg(F.sum("change").alias("before")),
        key_cols,
        "left",
    )
    previous_count = zeroifnull("before")
    return key_counts.withColumn(
        "entered",
        (signum(previous_count + col("change")) - signum(previous_count)).cast("long"),
    )


def _track_duplicate_keys(run: Increment, check: Check, name: str) -> DataFrame:
    """Return violation deltas for a uniqueness check. Every row beyond the first for a key is a violation."""
    key_deltas = run.changes.select(
        check.unique_key(EVENTS_SCHEMA).alias("key"), "change"
    ).dropna()
    return _update_key_counts(run, name, key_deltas).selectExpr(
        "change - entered AS change"
    )


def _track_future_timestamps(run: Increment, check: Check, name: str) -> DataFrame:
    """Store timestamps that are still in the future, and retract violations for those that no longer are."""
    is_future = check.offends(run.run_at)
    new_violations = run.changes.filter(is_future).select(
        "event_name", check.column, "change"
    )
    previous_state = run.last_state(name, new_violations.schema)
    run.store(name, new_violations.union(previous_state.filter(is_future)))
    return previous_state.filter(~is_future).selectExpr("-change AS change")


@scratch_scope()
def update_mart(
    spark: SparkSession,
    events_path: str,
    state_path: str,
    mart_path: str,
    run_at: datetime,
    drain: bool = False,
) -> DataFrame:
    """Apply new and corrected events to the channel counts, and return a mart that matches a full rebuild.

    ``updated_at`` is the time of the last run that added or corrected one of the channel's events. Unaffected
    channels keep their rows. The mart holds the running counts, so it must be kept or dropped with the state.
    """
    mart = RunningMart(spark, mart_path, _TIMESTAMPED_COUNTS)
    _publish_last_run(mart, state_path)
    with next_increment(
        spark, events_path, state_path, run_at, drain, retracts=True
    ) as run:
        if run:
            run.store("channels", _compute_channel_updates(run, mart))
    _publish_last_run(mart, state_path)
    return mart.read()


def _publish_last_run(mart: RunningMart, state_path: str) -> None:
    """Upsert the rows committed by the latest run into the mart, unless they were already applied."""
    updates = last_state(mart.spark, state_path, "channels", _TIMESTAMPED_COUNTS)

    def merge_updates(existing: DataFrame) -> DataFrame:
        return existing.join(updates, "channel_key", "left_anti").unionByName(
            updates.filter("all_records > 0")
        )

    mart.upsert(get_latest_commit(mart.spark, state_path), updates, merge_updates)


def _compute_channel_updates(run: Increment, mart: RunningMart) -> DataFrame:
    """Return the updated row for each channel changed by the run. A channel with no events left has no counts."""
    flagged_events = _mark_due_events(run)
    max_updated_at = F.max("updated_at").alias("updated_at")
    by_spelling = flagged_events.groupBy(
        "channel_key", label("source_medium").alias("source_medium")
    ).agg(
        total("change", col("is_clean")).alias("quality_records"),
        total("change", col("updated_at").isNotNull()).alias("all_records"),
        max_updated_at,
    )
    record_deltas = run.store("spellings", by_spelling)
    parts = [
        record_deltas.drop("source_medium"),
        _get_active_spellings(run, record_deltas),
        _compute_session_deltas(run, flagged_events),
    ]
    if run.starts_over:
        existing = mart.counts()
        recomputed = materialize(sum_channel_counts(parts, max_updated_at), "recount")
        removed = existing.select("channel_key").join(
            recomputed, "channel_key", "left_anti"
        )
        changed = recomputed.join(
            existing, ["channel_key", "source_medium", *COUNTS], "left_anti"
        )
        return changed.unionByName(removed, allowMissingColumns=True)
    existing = mart.counts(like=record_deltas).join(
        record_deltas, "channel_key", "left_semi"
    )
    return sum_channel_counts([existing.drop("source_medium"), *parts], max_updated_at)


def _get_active_spellings(run: Increment, record_deltas: DataFrame) -> DataFrame:
    """Return the changed channels' spellings that still have events; a correction can remove the one sorting first."""
    previous_state = run.all_state("spellings", record_deltas.schema).join(
        record_deltas, "channel_key", "left_semi"
    )
    spellings = (
        record_deltas.unionByName(previous_state)
        .groupBy("channel_key", "source_medium")
        .agg(*sum_columns("all_records"))
    )
    return spellings.filter("all_records > 0").drop("all_records")


def _mark_due_events(run: Increment) -> DataFrame:
    """Flag the changed events, plus earlier events that failed the quality gate only due to a future timestamp.

    Future-dated events stay in the state until a run can count them as clean. Only changed events have ``updated_at``.
    """
    is_otherwise_clean = is_clean(run.run_at, waived="clock").alias("is_sound")
    changes = run.changes.select(
        "source_medium",
        "session_id",
        "event_name",
        "event_ts",
        is_otherwise_clean,
        "change",
    )
    events = (
        materialize(changes, "increment", HIGH_COMPRESSION_CODEC)
        .withColumn("updated_at", to_timestamp_column(run.run_at))
        .unionByName(
            run.last_state("waiting", changes.schema), allowMissingColumns=True
        )
    )
    is_due = gate_conditions(run.run_at)["clock"]
    run.store(
        "waiting", events.filter(col("is_sound") & ~is_due).select(*changes.columns)
    )
    return with_session_flags(events, col("is_sound") & is_due).filter(
        "is_clean OR updated_at IS NOT NULL"
    )


def _compute_session_deltas(run: Increment, flagged_events: DataFrame) -> DataFrame:
    """Return session count deltas per channel. A session counts while it has at least one qualifying event."""
    deltas = array(
        *(total("change", col(flag)) for flag in SESSION_COUNTS.values())
    ).alias("changes")
    # Shuffle one row per session, then explode it into one row per measure.
    by_session = (
        flagged_events.dropna(subset="session_id")
        .groupBy("channel_key", "session_id")
        .agg(deltas)
    )
    measures = explode(map_from_arrays(lit(list(SESSION_COUNTS)), "changes")).alias(
        "measure", "change"
    )
    sessions = _update_key_counts(
        run, "sessions", by_session.select("channel_key", "session_id", measures)
    )
    return sessions.groupBy("channel_key").agg(
        *(
            total("entered", col("measure") == name).alias(name)
            for name in SESSION_COUNTS
        )
    )
