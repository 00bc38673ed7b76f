"""Run a data quality audit, reporting a violation count, status and sample violations per check.

The standard suite scans the events three times: to count violations, to sample them, and to find
duplicate ids. Only the last scan shuffles more than a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from clicksieve.functions.numbers import total
from clicksieve.functions.times import TimestampLike, to_timestamp_column
from clicksieve.operators.checks import STANDARD_CHECKS, Check
from clicksieve.operators.duplicates import find_duplicate_keys
from clicksieve.operators.violations import (
    count_violations,
    explode_failures,
    suite_failure_bitmasks,
    validate_checks,
    verdict,
)

SAMPLE_SIZE = 5

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _find_duplicates_by_check(
    events: DataFrame, checks: Sequence[Check]
) -> dict[int, DataFrame]:
    """Map each ``unique`` check's position to the duplicate keys it finds."""
    return {
        position: find_duplicate_keys(events.filter(check.in_scope()), check.column)
        for position, check in enumerate(checks)
        if not check.is_row_level
    }


def _get_sample_fields(check: Check) -> tuple[str, ...]:
    return (
        ("id", *check.sample_fields) if check.is_row_level else (check.column, "count")
    )


def _value_by_check_position(values: dict[int, Column]) -> Column:
    """Look up the row's check position in ``values``, returning null if it has no entry."""
    cases = (
        when(col("position") == position, value) for position, value in values.items()
    )
    return coalesce(*cases, lit(None))


def check_verdicts(
    events: DataFrame, as_of: TimestampLike, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return one row per check with its violation count and status, even if the input is empty."""
    validate_checks(checks, events.schema)
    # Count duplicates as rows minus distinct keys. This reads the same columns as the sample query,
    # so both share one shuffle.
    duplicate_counts = {
        position: duplicates.agg(
            total("count") - count(checks[position].column)
        ).scalar()
        for position, duplicates in _find_duplicates_by_check(events, checks).items()
    }
    counts = count_violations(
        events.select(*suite_failure_bitmasks(as_of, checks)), checks=checks
    )
    return counts.withColumn(
        "violations", coalesce(_value_by_check_position(duplicate_counts), "violations")
    ).select(
        "position",
        "check_name",
        "description",
        "severity",
        col("threshold_violations").cast("long"),
        "violations",
        verdict(),
    )


def violation_samples(
    events: DataFrame,
    as_of: TimestampLike,
    checks: Sequence[Check] = STANDARD_CHECKS,
    k: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return up to ``k`` violations per check, ranked from 1. Fields a check does not sample are null.

    Rows are ranked newest first, by id. A ``not_future`` check ranks the latest timestamps first,
    and a ``unique`` check ranks the most frequent duplicate values first.
    """
    validate_checks(checks, events.schema)
    positions_by_field: dict[str, list[int]] = {}
    for position, check in enumerate(checks):
        for field in _get_sample_fields(check):
            positions_by_field.setdefault(field, []).append(position)

    candidates = explode_failures(
        events.select("*", *suite_failure_bitmasks(as_of, checks)), checks
    )
    sort_keys = [desc("id")]
    for position, duplicates in _find_duplicates_by_check(events, checks).items():
        tagged = duplicates.withColumns(
            {"position": lit(position), "check_name": lit(checks[position].name)}
        )
        candidates = candidates.unionByName(tagged, allowMissingColumns=True)
        sort_keys += [
            desc("count"),
            _value_by_check_position({position: col(checks[position].column)}),
        ]
    timestamps = {
        position: col(check.column)
        for position, check in enumerate(checks)
        if check.kind == "not_future"
    }

    # Spark keeps only the top k rows per check in each task before it shuffles for this window.
    rank = row_number().over(
        Window.partitionBy("position").orderBy(
            _value_by_check_position(timestamps).desc(), *sort_keys
        )
    )
    fields = (
        when(col("position").isin(positions), col(field)).alias(field)
        for field, positions in positions_by_field.items()
    )
    return (
        candidates.withColumn("sample_rank", rank)
        .filter(col("sample_rank") <= k)
        .select("position", "check_name", "sample_rank", *fields)
    )


def to_sample_json(*fields: str) -> Column:
    """Serialize a sample as JSON for the audit history, preserving nulls and microsecond precision."""
    return to_json(struct(*fields), _JSON_OPTIONS)


def collect_samples_json(sample: Column, rank: Column) -> Column:
    """Aggregate a check's few :func:`to_sample_json` samples into a ``sample_json`` array ordered by rank."""
    ranked = sort_array(
        collect_list(struct(rank.alias("rank"), sample.alias("object")))
    )
    return concat(lit("["), array_join(ranked["object"], ","), lit("]")).alias(
        "sample_json"
    )


def samples_json(
    samples: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return one JSON array of sample objects per check, ordered by rank."""
    json_by_position = {
        position: to_sample_json(*_get_sample_fields(check))
        for position, check in enumerate(checks)
    }
    return samples.groupBy("position", "check_name").agg(
        collect_samples_json(
            _value_by_check_position(json_by_position), col("sample_rank")
        )
    )


def run_quality_checks(
    events: DataFrame,
    as_of: datetime,
    checks: Sequence[Check] = STANDARD_CHECKS,
    after_id: int = 0,
) -> DataFrame:
    """Run the checks and return the rows to append to the audit history, with ids starting at ``after_id + 1``."""
    samples = samples_json(violation_samples(events, as_of, checks), checks)
    # The samples have at most one row per check, so they are safe to broadcast.
    results = check_verdicts(events, as_of, checks).join(
        broadcast(samples), ["position", "check_name"], "left"
    )
    return results.select(
        (col("position").cast("long") + (after_id + 1)).alias("id"),
        to_timestamp_column(as_of).alias("run_at"),
        *results.drop("position").columns,
    )
