"""Declared schemas of the stored tables, and the tracking plan that events should follow.

All timestamps are timezone-naive UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The tracking plan: event names in funnel order, accepted currencies and page URL schemes.
EVENT_NAMES = ("page_view", "add_to_cart", "begin_checkout", "purchase")
CURRENCIES = ("BRL", "USD", "EUR")
WEB_SCHEMES = ("http://", "https://")

# Check severities in ascending order, and the possible check statuses.
SEVERITIES = ("LOW", "MEDIUM", "HIGH")
STATUSES = ("PASS", "FAIL")

# Placeholder shown in reports for a missing channel, currency or browser.
NULL_LABEL = "(null)"

RATE_TYPE = DecimalType(18, 6)

EVENTS_SCHEMA = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("event_id", StringType())
    .add("event_ts", TimestampNTZType(), nullable=False)
    .add("event_date", DateType(), nullable=False)
    .add("user_pseudo_id", StringType(), nullable=False)
    .add("session_id", LongType())
    .add("event_name", StringType(), nullable=False)
    .add("source_medium", StringType())
    .add("page_location", StringType())
    .add("transaction_id", StringType())
    .add("items", IntegerType())
    .add("value", DecimalType(10, 2))
    .add("currency", StringType())
    .add("is_mobile", ByteType(), nullable=False)
    .add("user_agent", StringType())
    .add("ingested_at", TimestampNTZType(), nullable=False)
)

# Maximum lengths of the event table's string columns, in code points.
MAX_TEXT_LENGTHS = {
    "event_id": 64,
    "user_pseudo_id": 64,
    "event_name": 64,
    "source_medium": 128,
    "page_location": 512,
    "transaction_id": 64,
    "currency": 10,
    "user_agent": 255,
}

# Event table defaults for fields that the source omits.
FIELD_DEFAULTS = {"is_mobile": 0}

# Fields supplied by the source; the loader adds id and ingested_at.
SOURCE_FIELDS = tuple(
    name for name in EVENTS_SCHEMA.names if name not in ("id", "ingested_at")
)

# The event payload: all source fields except the event identifier.
PAYLOAD_FIELDS = tuple(name for name in SOURCE_FIELDS if name != "event_id")

FEED_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), nullable=False),
        StructField("line_no", IntegerType(), nullable=False),
        StructField("received_at", TimestampNTZType(), nullable=False),
        *(StructField(name, StringType()) for name in SOURCE_FIELDS),
    ]
)

LEDGER_SCHEMA = (
    StructType()
    .add("batch_id", LongType(), nullable=False)
    .add("delivered_rows", LongType(), nullable=False)
    .add("batch_lines", LongType(), nullable=False)
    .add("first_bad_line", IntegerType())
    .add("status", StringType(), nullable=False)
    .add("loaded_rows", LongType(), nullable=False)
    .add("first_id", LongType())
    .add("last_id", LongType())
    .add("reason", StringType())
)

AUDIT_SCHEMA = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("run_at", TimestampNTZType(), nullable=False)
    .add("check_name", StringType(), nullable=False)
    .add("description", StringType(), nullable=False)
    .add("severity", StringType(), nullable=False)
    .add("threshold_violations", LongType(), nullable=False)
    .add("violations", LongType(), nullable=False)
    .add("status", StringType(), nullable=False)
    .add("sample_json", StringType())
)

AUDIT_SUMMARY_SCHEMA = (
    StructType()
    .add("run_at", TimestampNTZType(), nullable=False)
    .add("severity", StringType(), nullable=False)
    .add("status", StringType(), nullable=False)
    .add("checks", LongType(), nullable=False)
    .add("total_violations", LongType(), nullable=False)
)

MART_SCHEMA = (
    StructType()
    .add("source_medium", StringType(), nullable=False)
    .add("quality_sessions", LongType(), nullable=False)
    .add("quality_purchases", LongType(), nullable=False)
    .add("quality_conversion_rate", RATE_TYPE, nullable=False)
    .add("all_sessions", LongType(), nullable=False)
    .add("all_purchases", LongType(), nullable=False)
    .add("all_conversion_rate", RATE_TYPE, nullable=False)
    .add("pct_quality_records", RATE_TYPE, nullable=False)
    .add("pct_all_records", RATE_TYPE, nullable=False)
    .add("pct_diff_quality_minus_all", RATE_TYPE, nullable=False)
    .add("quality_records_by_source", LongType(), nullable=False)
    .add("all_records_by_source", LongType(), nullable=False)
    .add("updated_at", TimestampNTZType(), nullable=False)
)

# Running totals used to update the mart incrementally instead of rebuilding it.
CHANNEL_COUNTS_SCHEMA = (
    StructType()
    .add("channel_key", StringType())
    .add("source_medium", StringType())
    .add("quality_sessions", LongType())
    .add("quality_purchases", LongType())
    .add("all_sessions", LongType())
    .add("all_purchases", LongType())
    .add("quality_records", LongType())
    .add("all_records", LongType())
)

EXPORT_LINES_SCHEMA = (
    StructType()
    .add("export_id", LongType(), nullable=False)
    .add("line_no", IntegerType(), nullable=False)
    .add("line_text", StringType(), nullable=False)
)

CHECK_RULES_SCHEMA = (
    StructType()
    .add("rule_id", LongType(), nullable=False)
    .add("check_name", StringType(), nullable=False)
    .add("severity", StringType(), nullable=False)
    .add("threshold_violations", LongType(), nullable=False)
    .add("kind", StringType(), nullable=False)
    .add("column_name", StringType(), nullable=False)
    .add("scope_event", StringType())
    .add("accepted", ArrayType(StringType()))
    .add("min_value", DecimalType(18, 2))
    .add("max_value", DecimalType(18, 2))
)
