"""Audit history queries: summaries, the latest run, changes, incidents and stored samples."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    row_number,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from clicksieve.functions.events import event_key
from clicksieve.functions.times import run_date
from clicksieve.operators.checks import STANDARD_CHECKS
from clicksieve.operators.ordering import (
    assign_ids,
    with_running_aggregates,
    max_before,
    min_after,
)
from clicksieve.operators.skew import join_lookup
from clicksieve.schemas import SEVERITIES
from clicksieve.sources.storage import materialize
from clicksieve.sources.tables import union_by_name

SUMMARY_SQL = """
    SELECT run_at, severity, status, count(*) AS checks, sum(violations) AS total_violations
    FROM {audit}
    GROUP BY run_at, severity, status
"""

_RUN_ORDER = ("run_at", "id")


def purge_day(audit: DataFrame, day: date) -> DataFrame:
    """Return the audit history excluding runs on the given day."""
    return audit.filter(run_date() != day)


def summarise_audit(audit: DataFrame) -> DataFrame:
    """Aggregate check and violation counts by run, severity and status."""
    return audit.sparkSession.sql(SUMMARY_SQL, audit=audit)


def is_latest(audit: DataFrame) -> Column:
    """Return whether a row's ``run_at`` is the latest in the audit history."""
    return (col("run_at") == audit.agg(F.max("run_at")).scalar()).alias("is_latest")


def latest_run(df: DataFrame, audit: DataFrame) -> DataFrame:
    """Filter audit or summary rows to the latest run in the audit history."""
    return df.filter(is_latest(audit))


def _severity_sort_keys() -> dict[str, Column]:
    """Return sort keys that order a report by highest severity, then by most violations."""
    return {
        "_mildness": array_position(lit(list(reversed(SEVERITIES))), col("severity")),
        "_fewer": bitwise_not("violations"),
    }


def latest_run_report(audit: DataFrame) -> DataFrame:
    """Rank the latest run's results by severity and then by violation count, both descending."""
    sort_keys = _severity_sort_keys()
    ranked = assign_ids(
        latest_run(audit, audit).withColumns(sort_keys),
        [*sort_keys, "id"],
        name="report_rank",
    )
    return ranked.select(col("report_rank").cast("int"), *audit.columns).orderBy(
        "report_rank"
    )


def findings_with_summary(audit: DataFrame) -> DataFrame:
    """Combine :func:`latest_run_report` (section ``detail``) with its totals by severity and status (``summary``).

    The run is materialized once, so both sections stay consistent if another run is appended concurrently.
    """
    run = materialize(latest_run(audit, audit), "latest-run")
    detail = latest_run_report(run).withColumns(
        {"section": lit("detail"), "checks": lit(1)}
    )
    # The window partition holds only one row per severity and status.
    rank = row_number().over(
        Window.partitionBy("run_at").orderBy(*_severity_sort_keys().values(), "status")
    )
    summary = summarise_audit(run).withColumnRenamed("total_violations", "violations")
    summary = summary.select(
        lit("summary").alias("section"), rank.alias("report_rank"), "*"
    )
    return union_by_name([summary, detail]).orderBy("section", "report_rank")


def run_changes(audit: DataFrame) -> DataFrame:
    """Compare each result with the check's previous result to detect new failures and recoveries."""
    results = audit.select(*_RUN_ORDER, "check_name", "violations", "status")
    previous = max_before(struct(*_RUN_ORDER, "violations", "status"))
    is_failing = col("status") == "FAIL"
    transition = (
        when(col("previous").isNull(), "FIRST")
        .when(
            col("previous.status") != col("status"),
            when(is_failing, "BROKE").otherwise("RECOVERED"),
        )
        .otherwise(when(is_failing, "STILL_FAILING").otherwise("STILL_PASSING"))
    )
    return with_running_aggregates(
        results, ["check_name"], _RUN_ORDER, previous=previous
    ).select(
        "id",
        "run_at",
        "check_name",
        "violations",
        col("previous.violations").alias("previous_violations"),
        (col("violations") - col("previous.violations")).alias("violations_change"),
        transition.alias("transition"),
    )


def failure_streaks(audit: DataFrame) -> DataFrame:
    """Group each check's consecutive failures into incidents, with the recovery time if resolved."""
    results = audit.select(*_RUN_ORDER, "check_name", "violations", "status")
    next_pass = min_after(when(col("status") == "PASS", struct(*_RUN_ORDER)))
    streaks = (
        with_running_aggregates(results, ["check_name"], _RUN_ORDER, recovery=next_pass)
        .filter(col("status") == "FAIL")
        .groupBy("check_name", "recovery")
        .agg(
            F.min(struct(*_RUN_ORDER))["id"].alias("first_id"),
            F.min("run_at").alias("started_at"),
            F.max("run_at").alias("last_failed_at"),
            count("*").alias("failed_runs"),
            F.max("violations").alias("peak_violations"),
        )
    )
    recovered_at = col("recovery.run_at")
    return streaks.withColumns(
        {
            "recovered_at": recovered_at,
            "seconds_to_recover": (recovered_at - col("started_at")).cast("long"),
        }
    ).drop("recovery")


def reconstruct_runs(
    audit: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Sessionize audit rows into runs and list the standard checks missing from each.

    Grouping by ``run_at`` alone would split a run with several timestamps and merge runs that started together.
    Instead, in id order, a run continues while checks stay in suite order and time gaps stay within ``max_gap``.
    """
    check_names = [check.name for check in STANDARD_CHECKS]
    check_position = nullif(
        array_position(lit(check_names), col("check_name")), lit(0)
    ).alias("place")
    results = audit.select(
        "id", "run_at", "check_name", "status", "violations", check_position
    )
    exceeds_gap = F.abs(col("run_at") - col("previous.run_at")) > max_gap
    is_run_start = (
        col("previous").isNull() | exceeds_gap | (col("place") <= col("previous.place"))
    )
    marked = with_running_aggregates(
        results, [], ["id"], previous=max_before(struct("id", "run_at", "place"))
    )
    marked = materialize(
        marked.select(*results.columns, when(is_run_start, col("id")).alias("opens")),
        "run-starts",
    )
    missing = concat_ws(
        ",", *(when(~bool_or(col("check_name") == name), name) for name in check_names)
    )
    return (
        with_running_aggregates(marked, [], ["id"], opened=max_before(col("opens")))
        .groupBy(coalesce("opens", "opened").alias("first_id"))
        .agg(
            F.min("run_at").alias("started_at"),
            F.max("run_at").alias("finished_at"),
            count("*").alias("checks"),
            count_if(col("status") == "FAIL").alias("failed_checks"),
            F.sum("violations").alias("total_violations"),
            nullif(missing, lit("")).alias("missing_checks"),
        )
    )


def resolve_sampled_events(audit: DataFrame, events: DataFrame) -> DataFrame:
    """Join stored samples to the events that still exist, returning one row per check and event.

    Samples from the duplicate check reference an event id, so they match every event with that id.
    """
    parsed_samples = try_variant_get(
        try_parse_json("sample_json"), "$", "array<variant>"
    )
    samples = audit.select(
        col("id").alias("audit_id"),
        "run_at",
        "check_name",
        explode(parsed_samples).alias("sample"),
    )
    is_duplicate_check = col("check_name") == "DUP_event_id"

    row_ids = samples.filter(~is_duplicate_check).withColumn(
        "id", _extract_sample_field("id", "BIGINT")
    )
    by_row_id = events.join(_aggregate_samples(row_ids, "id"), "id")

    event_ids = samples.filter(is_duplicate_check).withColumn(
        "event_id", _extract_sample_field("event_id", "STRING")
    )
    sampled_keys = _aggregate_samples(event_ids.select("*", event_key()), "event_key")
    by_event_id = join_lookup(
        events.select("*", event_key()), sampled_keys, ["event_key"], "id"
    ).drop("event_key")

    return by_row_id.unionByName(by_event_id).select(
        "check_name", "times_sampled", "first_run_at", "last_run_at", *events.columns
    )


def _extract_sample_field(name: str, sql_type: str) -> Column:
    """Extract a field from a sample object, returning null unless its type is exactly ``sql_type``."""
    field = try_variant_get("sample", f"$.{name}", "variant")
    return when(schema_of_variant(field) == sql_type, field.try_cast(sql_type))


def _aggregate_samples(samples: DataFrame, join_key: str) -> DataFrame:
    return samples.groupBy("check_name", join_key).agg(
        count_distinct("audit_id").alias("times_sampled"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )
