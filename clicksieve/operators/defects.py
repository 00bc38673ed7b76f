"""Inject known defects into events to measure the detection rates of the audit and the quality gate."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, pmod, when

from clicksieve.functions.times import to_timestamp_column
from clicksieve.operators.gate import is_clean
from clicksieve.operators.sampling import digest, is_among_lowest
from clicksieve.operators.violations import flag_events, is_bad


def defect_kinds(as_of: datetime) -> list[tuple[str, Column]]:
    """Return the target column and injected value for each defect kind. The list index is the defect id."""
    return [
        ("source_medium", lit(None)),
        ("event_ts", to_timestamp_column(as_of + timedelta(days=3))),
        ("event_name", lit("mystery")),
        ("event_id", lit("planted")),
        ("transaction_id", lit(None)),
        ("value", lit(Decimal("9999999.99"))),
        ("currency", lit("")),
        ("items", lit(-1)),
        ("page_location", lit("")),
        ("session_id", lit(None)),
        ("source_medium", lit("junk")),
    ]


def assign_defects(
    events: DataFrame, count: int, as_of: datetime, seed: int
) -> DataFrame:
    """Add a ``defect`` column with a defect id for exactly ``count`` sampled events and null for the rest."""
    is_sampled = is_among_lowest(events, digest(lit(seed)), count)
    return events.withColumn(
        "defect",
        when(is_sampled, pmod("id", lit(len(defect_kinds(as_of)))).cast("int")),
    )


def _inject_defects(events: DataFrame, defect: Column, as_of: datetime) -> DataFrame:
    replacements: dict[str, Column] = {}
    for defect_id, (name, value) in enumerate(defect_kinds(as_of)):
        injected_value = when(
            defect == defect_id, value.cast(events.schema[name].dataType)
        )
        replacements[name] = injected_value.otherwise(replacements.get(name, col(name)))
    return events.withColumns(replacements)


def inject_defects(
    events: DataFrame, count: int, as_of: datetime, seed: int = 42
) -> DataFrame:
    """Return all events, with one field corrupted in exactly ``count`` of them and the defect id in ``defect``."""
    return _inject_defects(
        assign_defects(events, count, as_of, seed), col("defect"), as_of
    )


def detection_rates(
    events: DataFrame, as_of: datetime, one_in: int = 6, seed: int = 42
) -> DataFrame:
    """Count bad and clean events per defect kind, before and after injection."""
    assigned = assign_defects(events, events.count() // one_in, as_of, seed)
    # Duplicate each event to evaluate its original and corrupted versions in a single pass.
    exploded = assigned.withColumn("after", explode(lit([False, True])))
    is_after = col("after")
    versions = _inject_defects(exploded, when(is_after, col("defect")), as_of)
    flagged_events = flag_events(
        versions,
        as_of,
        "defect",
        "after",
        is_clean(as_of).alias("clean"),
        unique_within=["after"],
    )
    count_aggregates = (
        count_if(has_status & in_stage).alias(f"{status}_{stage}")
        for status, has_status in {"bad": is_bad(), "clean": col("clean")}.items()
        for stage, in_stage in {"before": ~is_after, "after": is_after}.items()
    )
    return (
        flagged_events.dropna(subset="defect")
        .groupBy("defect")
        .agg(count_if(is_after).alias("planted"), *count_aggregates)
    )
