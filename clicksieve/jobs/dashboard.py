"""Build the dashboard's CSV exports and relational data model."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, col, count, count_if

from clicksieve.functions.events import channel_key
from clicksieve.functions.times import run_date
from clicksieve.operators.conversion import get_channel_names, mart_report
from clicksieve.operators.history import summarise_audit
from clicksieve.operators.impact import calendar, daily_financial_impact
from clicksieve.operators.skew import join_lookup
from clicksieve.operators.violations import flag_events, is_bad, explode_failures
from clicksieve.schemas import AUDIT_SCHEMA, AUDIT_SUMMARY_SCHEMA, MART_SCHEMA
from clicksieve.sources.csv_files import SECONDS_FORMAT, write_csv
from clicksieve.sources.tables import (
    read_events,
    read_or_empty,
    read_table,
    replace_table,
)

# Maps each export subdirectory to the schema used to read it back.
EXPORTS = {"audit": AUDIT_SCHEMA, "summary": AUDIT_SUMMARY_SCHEMA, "mart": MART_SCHEMA}


def export_reports(
    spark: SparkSession, audit_path: str, mart_path: str, export_path: str
) -> None:
    """Overwrite the CSV exports of the audit history, its summary and the channel mart."""
    audit = read_table(spark, audit_path, AUDIT_SCHEMA)
    write_csv(audit, f"{export_path}/audit", SECONDS_FORMAT)
    write_csv(summarise_audit(audit), f"{export_path}/summary", SECONDS_FORMAT)
    write_csv(
        mart_report(read_table(spark, mart_path, MART_SCHEMA)),
        f"{export_path}/mart",
        SECONDS_FORMAT,
    )


class DashboardModel(NamedTuple):
    """The dashboard's tables. ``events`` and ``audit`` join to ``calendar``; ``links`` joins to ``events`` on ``id``."""

    calendar: DataFrame
    events: DataFrame
    links: DataFrame
    audit: DataFrame

    def daily_channel_figures(self) -> DataFrame:
        """Count records, bad records and violations per day and channel, with each day's audit row count."""
        audit_counts = self.audit.groupBy("calendar_date").agg(
            count("*").alias("audit_rows")
        )
        date_dim = self.calendar.join(
            audit_counts, "calendar_date", "left"
        ).withColumnRenamed("calendar_date", "event_date")
        metrics = self.events.groupBy(
            "event_date", col("channel").alias("source_medium")
        ).agg(
            count("*").alias("records"),
            count_if("is_bad").alias("bad_records"),
            F.sum(bit_count("failures")).alias("violations"),
        )
        # The date dimension has one row per day, so it is small enough to broadcast.
        return metrics.join(broadcast(date_dim.fillna(0)), "event_date").select(
            "event_date",
            "source_medium",
            "year",
            "quarter",
            "month",
            *metrics.columns[2:],
            "audit_rows",
        )


def build_model(
    spark: SparkSession,
    events_path: str,
    audit_path: str,
    model_path: str,
    as_of: datetime,
) -> DashboardModel:
    """Overwrite the four dashboard model tables and return DataFrames that read them."""
    events = read_events(spark, events_path)
    audit = read_table(spark, audit_path, AUDIT_SCHEMA).withColumn(
        "calendar_date", run_date()
    )
    date_dim = calendar(events.select("event_date"), audit.select("calendar_date"))

    flagged = flag_events(
        events, as_of, *events.drop("id").columns, channel_key()
    ).withColumn("is_bad", is_bad())
    channels = get_channel_names(events).toDF("channel_key", "channel")
    facts = join_lookup(flagged, channels, ["channel_key"], "id").drop("channel_key")
    stored_facts = replace_table(facts, f"{model_path}/events", "event_date")
    links = explode_failures(stored_facts).select("id", "check_name", "severity")
    return DashboardModel(
        calendar=replace_table(date_dim, f"{model_path}/calendar"),
        events=stored_facts,
        links=replace_table(links, f"{model_path}/links"),
        audit=replace_table(audit, f"{model_path}/audit"),
    )


def build_daily_amounts(
    spark: SparkSession, events_path: str, model_path: str, as_of: datetime
) -> DataFrame:
    """Overwrite the model's purchase amounts per day, channel and currency, and return them joined to the calendar.

    The calendar is created or extended to cover the events, preserving dates that other tables reference.
    """
    events = read_events(spark, events_path)
    calendar_path = f"{model_path}/calendar"
    event_dates = events.select(col("event_date").alias("calendar_date"))
    date_dim = replace_table(
        calendar(event_dates, read_or_empty(spark, calendar_path, event_dates.schema)),
        calendar_path,
    )
    amounts = replace_table(
        daily_financial_impact(events, as_of), f"{model_path}/amounts"
    )
    # The date dimension has one row per day, so it is small enough to broadcast.
    joined = amounts.join(
        broadcast(date_dim), col("event_date") == col("calendar_date")
    )
    return joined.select(
        *amounts.columns[:3], "year", "quarter", "month", *amounts.columns[3:]
    )
