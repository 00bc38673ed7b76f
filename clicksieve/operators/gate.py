"""The quality gate that selects clean events for conversion metrics.

Unlike the audit, the gate allows duplicate event ids, sets no upper limit on value or items and
validates the currency only on purchases. It also drops the literal channel ``(null)``, which no check flags.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import timedelta
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, when

from clicksieve.functions.events import channel_key, is_event
from clicksieve.functions.text import is_non_empty, is_one_of, starts_with_any
from clicksieve.functions.times import TimestampLike, to_timestamp_column
from clicksieve.schemas import CURRENCIES, EVENT_NAMES, NULL_LABEL, WEB_SCHEMES

# Allowed device clock skew: how far an event timestamp may be ahead of as_of.
CLOCK_TOLERANCE = timedelta(hours=24)


def is_complete() -> Column:
    """Return true for non-purchases and for purchases with a valid transaction id, value, currency and item count."""
    has_purchase_fields = (
        is_non_empty("transaction_id")
        & (col("value") > 0)
        & (col("items") > 0)
        & is_one_of("currency", CURRENCIES)
    )
    return ~is_event("purchase") | coalesce(has_purchase_fields, lit(False))


@lru_cache(maxsize=16)
def gate_conditions(as_of: TimestampLike) -> Mapping[str, Column]:
    """Return the conditions a clean event must meet, keyed by name. Conditions never evaluate to null."""
    return {
        "session": col("session_id").isNotNull(),
        "clock": col("event_ts").isNotNull()
        & (col("event_ts") <= to_timestamp_column(as_of) + CLOCK_TOLERANCE),
        "name": is_one_of("event_name", EVENT_NAMES),
        "channel": channel_key() != NULL_LABEL,
        "url": starts_with_any("page_location", WEB_SCHEMES),
        "purchase": is_complete(),
    }


def is_clean(as_of: TimestampLike, waived: str | None = None) -> Column:
    """Return whether the event meets every gate condition except ``waived``."""
    return reduce(
        operator.and_,
        (
            condition
            for name, condition in gate_conditions(as_of).items()
            if name != waived
        ),
    )


def failed_conditions(as_of: TimestampLike) -> Column:
    """Return the comma-separated names of the conditions the event fails, or null if it is clean."""
    names = concat_ws(
        ",",
        *(when(~condition, name) for name, condition in gate_conditions(as_of).items()),
    )
    return nullif(names, lit(""))


def drop_incomplete_purchases(events: DataFrame) -> DataFrame:
    """Drop incomplete purchases and keep everything else."""
    return events.filter(is_complete())


def apply_quality_gate(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return the events that pass the quality gate, unchanged."""
    return events.filter(is_clean(as_of))
