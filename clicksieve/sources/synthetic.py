"""Synthetic events that pass every check, for running the jobs at any scale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from clicksieve.functions.times import to_timestamp_column
from clicksieve.schemas import CURRENCIES, EVENT_NAMES, EVENTS_SCHEMA

# Traffic channels, page paths and user agents for a fictional shop.
CHANNELS = (
    "search / paid",
    "search / organic",
    "social / paid",
    "newsletter / email",
    "typed / none",
)
PAGES = ("/", "/offers", "/shoes", "/shoes/trail-runner", "/basket", "/help")
BROWSERS = ("DemoBrowser/1.0 (desktop)", "DemoBrowser/1.0 (handheld)")

EVENTS_PER_SESSION = 4
SESSIONS_PER_VISITOR = 3


def generate_events(
    spark: SparkSession,
    num_rows: int,
    as_of: datetime,
    seed: int = 42,
    lookback: timedelta = timedelta(days=5),
) -> DataFrame:
    """Generate ``num_rows`` events over the ``lookback`` period before ``as_of``.

    Fields are derived by hashing the seed with the row's session or id, so the output is deterministic.
    """
    row_id = col("id")
    session_id = floor((row_id - 1) / EVENTS_PER_SESSION) + 1

    def random_int(key: Column, salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64(key, lit(salt), lit(seed)), lit(upper_bound))

    def random_choice(key: Column, salt: str, choices: Sequence[str]) -> Column:
        return get(lit(list(choices)), random_int(key, salt, len(choices)).cast("int"))

    second = lit(timedelta(seconds=1))
    session_end = (
        to_timestamp_column(as_of)
        - random_int(session_id, "end", int(lookback.total_seconds())) * second
    )
    event_ts = session_end - random_int(row_id, "time", 600) * second
    is_purchase = random_choice(row_id, "name", EVENT_NAMES) == "purchase"
    is_mobile = (random_int(session_id, "device", 5) < 3).cast("int")
    fields = {
        "id": row_id,
        "event_id": format_string("%016x", xxhash64(lit(seed), row_id)),
        "event_ts": event_ts,
        "event_date": event_ts,
        "user_pseudo_id": format_string(
            "visitor-%d", floor(session_id / SESSIONS_PER_VISITOR)
        ),
        "session_id": session_id,
        "event_name": random_choice(row_id, "name", EVENT_NAMES),
        "source_medium": random_choice(session_id, "channel", CHANNELS),
        "page_location": concat(
            lit("https://shop.example"), random_choice(row_id, "page", PAGES)
        ),
        "transaction_id": when(
            is_purchase, format_string("order-%d-%d", lit(seed), row_id)
        ),
        "items": when(is_purchase, 1 + random_int(row_id, "items", 7)),
        "value": when(
            is_purchase, (1_000 + random_int(row_id, "cents", 199_001)) / 100
        ),
        "currency": random_choice(session_id, "currency", CURRENCIES),
        "is_mobile": is_mobile,
        "user_agent": get(lit(list(BROWSERS)), is_mobile),
        "ingested_at": event_ts,
    }
    return spark.range(1, num_rows + 1).select(
        *(fields[f.name].cast(f.dataType).alias(f.name) for f in EVENTS_SCHEMA)
    )
