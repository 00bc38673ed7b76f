"""The dashboard's figures: how many events are bad, and on which days, channels, pages and amounts.

An event is bad if it fails any check of the standard suite, and counts once however many it fails.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    min_by,
    month,
    quarter,
    sequence,
    try_divide,
    when,
    year,
)

from clicksieve.functions import urls
from clicksieve.functions.events import channel_key, currency_code, is_event
from clicksieve.functions.numbers import overall, total, totals
from clicksieve.functions.text import fold, label, lower_ascii
from clicksieve.functions.times import Clock, run_date
from clicksieve.operators.conversion import name_channels
from clicksieve.operators.duplicates import with_first_copy
from clicksieve.operators.gate import is_clean
from clicksieve.operators.skew import join_lookup
from clicksieve.operators.violations import flag_events, is_bad, row_failures
from clicksieve.schemas import WEB_SCHEMES
from clicksieve.sources.storage import materialize


def _record_counts() -> list[Column]:
    return [count("*").alias("records"), count_if(is_bad()).alias("bad_records")]


def _bad_share() -> Column:
    return try_divide("bad_records", "records").alias("bad_share")


def _per_channel(flagged: DataFrame, *counts: Column) -> DataFrame:
    """Add up counts by channel; going through the spellings first keeps the large step a hash aggregation."""
    by_spelling = flagged.groupBy("source_medium").agg(*counts)
    name = F.min(label("source_medium")).alias("source_medium")
    return (
        by_spelling.groupBy(channel_key())
        .agg(name, *totals(*by_spelling.columns[1:]))
        .drop("channel_key")
    )


def calendar(*dates: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest date in the given one-column DataFrames."""
    span = (
        reduce(DataFrame.union, dates)
        .toDF("day")
        .agg(sequence(F.min("day"), F.max("day")).alias("days"))
    )
    day = col("calendar_date")
    return span.select(explode("days").alias("calendar_date")).withColumns(
        {
            "year": year(day),
            "quarter": quarter(day),
            "month": month(day),
            "day": F.day(day),
        }
    )


def calendar_join(facts: DataFrame, date_column: str) -> DataFrame:
    """Relate each fact to its day in the calendar, which has one row per day and so can be broadcast."""
    days = calendar(facts.select(date_column)).withColumnRenamed(
        "calendar_date", date_column
    )
    return facts.join(broadcast(days), date_column, "left").select(
        *facts.columns, *days.columns[1:]
    )


def calendar_daily_facts(events: DataFrame, audit: DataFrame) -> DataFrame:
    """The gap-free calendar with each day's events, audit runs, audit rows and failed checks."""
    event_days = events.groupBy(col("event_date").alias("calendar_date")).agg(
        count("*").alias("records")
    )
    audit_days = audit.groupBy(run_date().alias("calendar_date")).agg(
        count_distinct("run_at").alias("audit_runs"),
        count("*").alias("audit_rows"),
        count_if(col("status") == "FAIL").alias("failed_checks"),
    )
    days = calendar(events.select("event_date"), audit.select(run_date()))
    return (
        days.join(event_days, "calendar_date", "left")
        .join(audit_days, "calendar_date", "left")
        .fillna(0)
    )


def record_count(events: DataFrame) -> DataFrame:
    """The number of events, in one row. Ids are unique, so counting them needs no shuffle."""
    return events.agg(count("id").alias("records"))


def kpi_overview(events: DataFrame, audit: DataFrame, as_of: Clock) -> DataFrame:
    """The headline figures. ``audit_rows`` is the dashboard's older stand-in for ``bad_records``."""
    return (
        flag_events(events, as_of)
        .agg(*_record_counts())
        .select("*", _bad_share(), audit.agg(count("id")).scalar().alias("audit_rows"))
        .withColumn("audit_row_share", try_divide("audit_rows", "records"))
    )


def quality_trend(events: DataFrame, as_of: Clock) -> DataFrame:
    """Records and bad records for every reporting day, including days without events."""
    daily = (
        flag_events(events, as_of, "event_date")
        .groupBy("event_date")
        .agg(*_record_counts())
    )
    days = calendar(events.select("event_date")).select(
        col("calendar_date").alias("event_date")
    )
    return days.join(daily, "event_date", "left").fillna(0).select("*", _bad_share())


def channel_impact(events: DataFrame, as_of: Clock) -> DataFrame:
    """Each channel's bad records, as a share of its own records and of all bad ones."""
    channels = _per_channel(
        flag_events(events, as_of, "source_medium"), *_record_counts()
    )
    all_bad = overall(channels, *totals("records", "bad_records"))["bad_records"]
    return channels.select(
        "*", _bad_share(), try_divide("bad_records", all_bad).alias("share_of_all_bad")
    )


def financial_impact(events: DataFrame, as_of: Clock) -> DataFrame:
    """Recorded purchase value per currency, in all and on bad records. Currencies are never added up."""
    by_currency = _flagged_purchases(events, as_of).groupBy(_currency_key())
    return by_currency.agg(
        F.min(label("currency")).alias("currency"), *_purchase_values()
    ).drop("currency_key")


def daily_financial_impact(events: DataFrame, as_of: Clock) -> DataFrame:
    """The :func:`financial_impact` of each reporting day and channel, to show when and where money is in doubt.

    A currency has its smallest spelling among all purchases on every row, so the rows add up to those totals.
    """
    purchases = _flagged_purchases(events, as_of, "event_date", channel_key())
    figures = purchases.groupBy("event_date", "channel_key", _currency_key()).agg(
        *_purchase_values()
    )
    spellings = (
        events.filter(is_event("purchase"))
        .select(label("currency").alias("currency"))
        .distinct()
    )
    currencies = spellings.groupBy(_currency_key()).agg(
        min_by("currency", "currency").alias("currency")
    )
    named = join_lookup(figures, currencies, ["currency_key"], "channel_key")
    shown = named.select("event_date", "channel_key", "currency", *figures.columns[3:])
    return name_channels(shown, events, spread_by="event_date")


def _currency_key() -> Column:
    return fold(label("currency")).alias("currency_key")


def _flagged_purchases(
    events: DataFrame, as_of: Clock, *keep: Column | str
) -> DataFrame:
    value = col("value").cast("decimal(18,2)")
    is_purchase = is_event("purchase").alias("is_purchase")
    return flag_events(events, as_of, *keep, "currency", value, is_purchase).filter(
        "is_purchase"
    )


def _purchase_values() -> list[Column]:
    return [
        count("*").alias("purchases"),
        total("value").cast("decimal(28,2)").alias("total_value"),
        count_if(is_bad()).alias("bad_purchases"),
        total("value", is_bad()).cast("decimal(28,2)").alias("bad_value"),
    ]


def _shown_currency() -> Column:
    """An accepted currency in its standard spelling, and any other as it was recorded."""
    return coalesce(currency_code(), label("currency")).alias("currency")


def channel_revenue(events: DataFrame, as_of: Clock) -> DataFrame:
    """Each channel's recorded purchase value per currency, accepted or not, beside the part that can be trusted.

    A purchase is trusted if it fails no row-level check and is the first such purchase of its order id.
    """
    order_key = when(row_failures(as_of) == 0, fold("transaction_id")).alias(
        "order_key"
    )
    purchases = events.filter(is_event("purchase")).select(
        "id", channel_key(), _shown_currency(), "value", order_key
    )
    trusted = col("order_key").isNotNull() & (col("id") == coalesce("first_id", "id"))
    value = col("value").cast("decimal(18,2)")
    revenue = (
        with_first_copy(materialize(purchases, "purchases"), ["order_key"])
        .groupBy("channel_key", "currency")
        .agg(
            count("*").alias("recorded_purchases"),
            total(value).alias("recorded_value"),
            count_if(trusted).alias("trusted_orders"),
            total(value, trusted).alias("trusted_value"),
        )
    )
    return name_channels(revenue, events)


def page_quality(events: DataFrame, as_of: Clock) -> DataFrame:
    """Records, bad records and the sessions that they touch, for each well-formed host and path."""
    page = urls.host("page_location").alias("host"), urls.path("page_location").alias(
        "path"
    )
    is_web_page = reduce(
        operator.or_, map(lower_ascii("page_location").startswith, WEB_SCHEMES)
    ).alias("is_web_page")
    flagged = flag_events(events, as_of, "session_id", is_web_page, *page).filter(
        "is_web_page"
    )
    bad_sessions = count_distinct(when(is_bad(), col("session_id"))).alias(
        "bad_sessions"
    )
    return flagged.groupBy("host", "path").agg(*_record_counts(), bad_sessions)


def gate_audit_reconciliation(events: DataFrame, as_of: Clock) -> DataFrame:
    """Each channel's events by whether the gate keeps them and whether the audit finds them sound."""
    kept, bad = col("kept"), is_bad()
    return _per_channel(
        flag_events(events, as_of, "source_medium", is_clean(as_of).alias("kept")),
        count_if(kept & ~bad).alias("kept_sound"),
        count_if(kept & bad).alias("kept_bad"),
        count_if(~kept & ~bad).alias("dropped_sound"),
        count_if(~kept & bad).alias("dropped_bad"),
    )


def daily_contents(events: DataFrame) -> DataFrame:
    """What each reporting day holds, including events whose own time falls on another date."""
    return events.groupBy("event_date").agg(
        count("*").alias("records"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
        count_if(col("event_ts").cast("date") != col("event_date")).alias("misdated"),
    )
