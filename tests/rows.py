"""Test data builders. Rows have valid defaults, so tests specify only the fields they override."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve.plans.inputs import AS_OF
from clicksieve.schemas import (
    AUDIT_SCHEMA,
    CHECK_RULES_SCHEMA,
    EVENTS_SCHEMA,
    EXPORT_LINES_SCHEMA,
    FEED_SCHEMA,
    SOURCE_FIELDS,
)

SCHEMAS = {
    "web_events": EVENTS_SCHEMA,
    "event_feed": FEED_SCHEMA,
    "audit_history": AUDIT_SCHEMA,
    "audit_export_lines": EXPORT_LINES_SCHEMA,
    "check_rules": CHECK_RULES_SCHEMA,
}

NOON = datetime(2024, 1, 15, 12)


def event(row_id: int, **overrides) -> dict:
    """Build a purchase event that passes every check by default."""
    event_ts = overrides.get("event_ts", NOON)
    return {
        "id": row_id,
        "event_id": f"e-{row_id}",
        "event_ts": event_ts,
        "event_date": event_ts.date(),
        "user_pseudo_id": "visitor",
        "session_id": 1,
        "event_name": "purchase",
        "source_medium": "search / paid",
        "page_location": "https://shop.example/",
        "transaction_id": f"order-{row_id}",
        "items": 1,
        "value": Decimal("10.00"),
        "currency": "BRL",
        "is_mobile": 0,
        "user_agent": "TestBrowser",
        "ingested_at": min(event_ts, AS_OF).replace(microsecond=0),
        **overrides,
    }


def make_feed_line(
    batch_id: int, line_no: int, base_event: dict | None = None, **overrides
) -> dict:
    """Build a valid feed line from ``base_event``, applying ``overrides`` as raw strings."""
    payload = base_event or event(1_000 * batch_id + line_no)
    raw_fields = {
        name: None if payload[name] is None else str(payload[name])
        for name in SOURCE_FIELDS
    }
    return {
        "batch_id": batch_id,
        "line_no": line_no,
        "received_at": datetime(2024, 1, 25),
        **raw_fields,
        **overrides,
    }


def make_audit_row(row_id: int, **overrides) -> dict:
    return {
        "id": row_id,
        "run_at": NOON,
        "check_name": "NULL_session_id",
        "description": "No session",
        "severity": "LOW",
        "threshold_violations": 0,
        "violations": 0,
        "status": "PASS",
        "sample_json": None,
        **overrides,
    }


def rule(rule_id: int, kind: str, column_name: str, **overrides) -> dict:
    defaults = {
        "rule_id": rule_id,
        "check_name": "rule",
        "severity": "LOW",
        "threshold_violations": 0,
    }
    return {**defaults, "kind": kind, "column_name": column_name, **overrides}


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = EVENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, rows: list[dict], schema: StructType = EVENTS_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_rows(directory / f"{name}.parquet", rows, SCHEMAS[name])
    return str(directory)


def read_rows(data_dir: str, name: str = "web_events") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def files(directory: Path | str) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def corrupt_parquet_files(directory: Path | str) -> None:
    """Corrupt the Parquet files under a directory so that any job that reads them fails."""
    assert files(directory)
    for path in files(directory):
        path.write_bytes(b"made unreadable for the test")
