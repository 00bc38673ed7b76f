"""What an event is: its kind, channel, device and day of arrival.

The expressions are cached because nearly every plan uses them and each takes many JVM calls to build.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, upper, when

from clicksieve.functions.text import fold, fold_literal, is_one_of, label
from clicksieve.schemas import CURRENCIES, EVENT_NAMES


@cache
def event_kind() -> Column:
    """The key that groups all spellings of the event's name. Planned names are their own keys."""
    name = col("event_name")
    return when(name.isin(*EVENT_NAMES), name).otherwise(fold(name)).alias("event_kind")


@cache
def is_event(name: str) -> Column:
    """Whether the event has this name, in any spelling."""
    return event_kind().eqNullSafe(fold_literal(name))


@cache
def channel_key() -> Column:
    """The key that groups all spellings of the event's channel."""
    return fold(label("source_medium")).alias("channel_key")


@cache
def event_key() -> Column:
    """The key that groups all spellings of the sender's event id."""
    return fold("event_id").alias("event_key")


@cache
def currency_code() -> Column:
    """The event's currency in its standard spelling; null unless it is an accepted one."""
    return when(is_one_of("currency", CURRENCIES), upper(fold("currency"))).alias(
        "currency"
    )


@cache
def device() -> Column:
    """``desktop`` or ``mobile``; any flag other than 0 means mobile."""
    return when(col("is_mobile") == 0, "desktop").otherwise("mobile").alias("device")


@cache
def ingest_date() -> Column:
    """The day on which the event arrived."""
    return col("ingested_at").cast("date").alias("ingest_date")
