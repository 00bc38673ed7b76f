"""Repair incorrectly formatted feed fields so that rejected batches can be resubmitted.

Only rewrites that preserve the meaning are applied. Values are never truncated, clamped or guessed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from clicksieve.functions.parsing import try_parse
from clicksieve.functions.times import EPOCH, to_timestamp_column
from clicksieve.operators.feed import PARSED_FIELDS, find_contract_breaches, is_required
from clicksieve.operators.skew import with_group_aggregates
from clicksieve.schemas import EVENTS_SCHEMA
from clicksieve.sources.storage import materialize

# Strings that producers send in place of null.
NULL_PLACEHOLDERS = ("", "undefined", "null", "nan", "n/a")

# (pattern, replacement) pairs per field. DD/MM/YYYY dates are only unambiguous when the day is 13 or later.
_FORMAT_REWRITES = {
    "event_ts": [(r"\A([0-9-]{10})T([0-9:.]+)Z?\z", "$1 $2")],
    "event_date": [
        (r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
        (r"\A(1[3-9]|[23][0-9])/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
    ],
    "value": [(r"\A(-?[0-9]+),([0-9]{1,2})\z", "$1.$2")],
    "is_mobile": [(r"(?i)\Atrue\z", "1"), (r"(?i)\Afalse\z", "0")],
}


def _normalize_format(name: str, text: Column) -> Column:
    """Convert the text to the field's expected format, returning null if it still cannot be parsed."""
    normalized = trim(text)
    if name == "event_ts":
        millis = when(normalized.rlike(r"\A[0-9]{13}\z"), normalized.try_cast("long"))
        normalized = coalesce(
            (to_timestamp_column(EPOCH) + millis * lit(timedelta(milliseconds=1))).cast(
                "string"
            ),
            normalized,
        )
    for pattern, replacement in _FORMAT_REWRITES.get(name, ()):
        normalized = regexp_replace(normalized, pattern, replacement)
    return when(
        try_parse(normalized, EVENTS_SCHEMA[name].dataType).isNotNull(), normalized
    )


def _is_null_placeholder(name: str, text: Column) -> Column:
    return (
        lit(False) if is_required(name) else lower(trim(text)).isin(*NULL_PLACEHOLDERS)
    )


def repair_feed(feed: DataFrame) -> DataFrame:
    """Repair feed fields where possible, leaving the rest unchanged."""

    def repair_field(name: str) -> Column:
        text = col(name)
        return when(
            ~_is_null_placeholder(name, text),
            coalesce(_normalize_format(name, text), text),
        )

    return feed.withColumns({name: repair_field(name) for name in PARSED_FIELDS})


def suggest_repairs(feed: DataFrame) -> DataFrame:
    """Return each breach with its ``remedy``, if any, and whether repairs would make its whole batch loadable."""
    text = col("raw_text")
    suggested, is_placeholder = (
        coalesce(
            *(
                when(col("column_name") == name, build_expr(name, text))
                for name in PARSED_FIELDS
            )
        )
        for build_expr in (_normalize_format, _is_null_placeholder)
    )
    remedy = when(is_placeholder, "send_null").when(
        col("suggested_text").isNotNull(), "reformat"
    )
    breaches = (
        find_contract_breaches(feed)
        .withColumn("suggested_text", suggested)
        .withColumn("remedy", remedy)
    )
    is_loadable = bool_and(col("remedy").isNotNull()).alias("batch_loadable")
    return with_group_aggregates(
        materialize(breaches, "breaches"),
        ["batch_id"],
        is_loadable,
        spread_by="line_no",
    )
