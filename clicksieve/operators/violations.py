"""Flag and count the events that fail each quality check.

An event's check results are packed into a 64-bit mask, ``failures``, where bit ``i`` is set if the
event fails check ``i``. Suites too large for one mask continue in ``failures_1`` and so on.
Any number of checks therefore costs a single scan, plus one bit per check in downstream shuffles.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_get,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    when,
)
from pyspark.sql.types import StructType

from clicksieve.functions.times import TimestampLike
from clicksieve.operators.checks import STANDARD_CHECKS, Check
from clicksieve.operators.duplicates import with_duplicate_stats

_CHECKS_PER_LONG = 63


def validate_checks(checks: Sequence[Check], schema: StructType) -> None:
    """Raise ValueError if the suite is empty or any check is invalid for this schema."""
    if not checks:
        raise ValueError("a suite needs at least one check")
    for check in checks:
        if error := check.problem(schema):
            raise ValueError(f"{check.name}: {error}")


def _bitmask_column_name(position: int) -> str:
    """Return the name of the bitmask column for the check at this position."""
    return f"failures_{position // _CHECKS_PER_LONG}".removesuffix("_0")


def _group_checks_by_bitmask(checks: Sequence[Check]) -> dict[str, Sequence[Check]]:
    return {
        _bitmask_column_name(start): checks[start : start + _CHECKS_PER_LONG]
        for start in range(0, len(checks), _CHECKS_PER_LONG)
    }


def _failure_bit(position: int, condition: Column) -> Column:
    return when(condition, 1 << position % _CHECKS_PER_LONG).otherwise(0).cast("long")


@lru_cache(maxsize=64)
def _build_failure_bitmask(checks: tuple[Check, ...], as_of: TimestampLike) -> Column:
    bits = [
        _failure_bit(position, check.offends(as_of))
        for position, check in enumerate(checks)
        if check.is_row_level
    ]
    return sum(bits, lit(0).cast("long"))


def row_failure_bitmask(
    as_of: TimestampLike, checks: Sequence[Check] = STANDARD_CHECKS
) -> Column:
    """Build the ``failures`` bitmask for row-level checks only, which requires no shuffle."""
    (bitmask,) = suite_failure_bitmasks(as_of, checks)
    return bitmask


def suite_failure_bitmasks(
    as_of: TimestampLike, checks: Sequence[Check]
) -> list[Column]:
    """Build bitmask columns like :func:`row_failure_bitmask`, for a suite of any size."""
    return [
        _build_failure_bitmask(tuple(chunk), as_of).alias(name)
        for name, chunk in _group_checks_by_bitmask(checks).items()
    ]


def flag_events(
    events: DataFrame,
    as_of: TimestampLike,
    *extra_columns: Column | str,
    checks: Sequence[Check] = STANDARD_CHECKS,
    unique_within: Sequence[str] = (),
) -> DataFrame:
    """Return each event's ``id``, ``extra_columns`` and ``failures`` bitmask.

    Uniqueness is checked across the whole table, or within the groups defined by ``unique_within``,
    whose columns must be among ``extra_columns``.
    """
    validate_checks(checks, events.schema)
    unique_keys = {
        position: check.unique_key(events.schema).alias(f"_key_{position}")
        for position, check in enumerate(checks)
        if not check.is_row_level
    }
    flagged = events.select(
        "id",
        *extra_columns,
        *suite_failure_bitmasks(as_of, checks),
        *unique_keys.values(),
    )
    for position in unique_keys:
        bitmask_name = _bitmask_column_name(position)
        flagged = (
            with_duplicate_stats(flagged, [*unique_within, f"_key_{position}"])
            .withColumn(
                bitmask_name,
                col(bitmask_name) + _failure_bit(position, col("id") > col("first_id")),
            )
            .drop(f"_key_{position}", "first_id", "copies")
        )
    return flagged


def is_bad(checks: Sequence[Check] = STANDARD_CHECKS) -> Column:
    """Return whether a flagged event fails any check."""
    return reduce(
        operator.or_, (col(name) != 0 for name in _group_checks_by_bitmask(checks))
    )


def fails(position: Column | int, checks: Sequence[Check] = STANDARD_CHECKS) -> Column:
    """Return whether a flagged event fails the check at this position in the suite."""
    position = lit(position)
    bitmask = col("failures")
    for start in range(_CHECKS_PER_LONG, len(checks), _CHECKS_PER_LONG):
        bitmask = when(position >= start, col(_bitmask_column_name(start))).otherwise(
            bitmask
        )
    return bit_get(bitmask, position % _CHECKS_PER_LONG) == 1


def count_failed_checks(
    severity: str, checks: Sequence[Check] = STANDARD_CHECKS
) -> Column:
    """Count the checks of this severity that a flagged event fails."""
    masks = {
        name: sum(
            1 << bit for bit, check in enumerate(chunk) if check.severity == severity
        )
        for name, chunk in _group_checks_by_bitmask(checks).items()
    }
    return reduce(
        operator.add,
        (bit_count(col(name).bitwiseAND(mask)) for name, mask in masks.items()),
    )


@lru_cache(maxsize=64)
def _check_metadata_array(checks: tuple[Check, ...]) -> Column:
    attributes = {
        "position": range(len(checks)),
        "check_name": [check.name for check in checks],
        "description": [check.description or check.name for check in checks],
        "severity": [check.severity for check in checks],
        "threshold_violations": [check.threshold for check in checks],
    }
    return arrays_zip(
        *(lit(list(values)).alias(name) for name, values in attributes.items())
    )


def explode_checks(
    df: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Explode each row into one row per check, adding the check's position, name and other metadata."""
    return df.select("*", inline(_check_metadata_array(tuple(checks))))


def explode_failures(
    flagged: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Explode each flagged event into one row per failed check."""
    return explode_checks(flagged, checks).filter(fails(col("position"), checks))


def count_violations(
    flagged: DataFrame,
    *group_by: Column | str,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Count ``records`` and ``violations`` per group and check, including checks with no violations."""
    bits = (
        f"bit_get({_bitmask_column_name(position)}, {position % _CHECKS_PER_LONG})"
        for position in range(len(checks))
    )
    counts = array(*(expr(f"count_if({bit} = 1)") for bit in bits))
    groups = flagged.groupBy(*group_by).agg(
        count("*").alias("records"), counts.alias("_counts")
    )
    return (
        explode_checks(groups, checks)
        .withColumn("violations", get("_counts", "position"))
        .drop("_counts")
    )


def verdict() -> Column:
    """Return a check's ``status``: PASS if its violation count is within the threshold, otherwise FAIL."""
    passed = col("violations") <= col("threshold_violations")
    return when(passed, "PASS").otherwise("FAIL").alias("status")


def event_violations(
    events: DataFrame, as_of: TimestampLike, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return one row per event and failed check, so audit counts can be traced to source rows."""
    return explode_failures(flag_events(events, as_of, checks=checks), checks).select(
        "id", "check_name", "severity"
    )
