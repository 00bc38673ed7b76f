"""Input table paths and readers, and the as-of timestamp used by the predefined queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clicksieve.schemas import AUDIT_SCHEMA, CHECK_RULES_SCHEMA, FEED_SCHEMA
from clicksieve.sources.tables import read_events, read_table

# Fixed so that query results are reproducible. Jobs and operators accept any as-of timestamp.
AS_OF = datetime(2024, 1, 31)

# Run timestamps for incremental jobs, ending at AS_OF.
RUN_TIMES = tuple(AS_OF - timedelta(days=days) for days in (20, 10, 0))


def events_path(data_dir: str) -> str:
    """Return the path to the events table."""
    return f"{data_dir}/web_events.parquet"


def feed_path(data_dir: str) -> str:
    """Return the path to the event batches pending ingestion."""
    return f"{data_dir}/event_feed.parquet"


def history_path(data_dir: str) -> str:
    """Return the path to the audit history table."""
    return f"{data_dir}/audit_history.parquet"


def export_lines_path(data_dir: str) -> str:
    """Return the path to the raw lines of historical audit exports."""
    return f"{data_dir}/audit_export_lines.parquet"


def rules_path(data_dir: str) -> str:
    """Return the path to the custom rules table."""
    return f"{data_dir}/check_rules.parquet"


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events table."""
    return read_events(spark, events_path(data_dir))


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event batches pending ingestion."""
    return read_table(spark, feed_path(data_dir), FEED_SCHEMA)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audit history table."""
    return read_table(spark, history_path(data_dir), AUDIT_SCHEMA)


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the custom rules table."""
    return read_table(spark, rules_path(data_dir), CHECK_RULES_SCHEMA)
