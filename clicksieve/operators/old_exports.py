"""Parse legacy CSV exports of the audit history.

The JSON field was written with unescaped quotes, so a CSV reader cannot parse these files. Because
it is the last field, it can be recovered as the remainder of the line after the eight scalar fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    expr,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    struct,
    substr,
    when,
)
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from clicksieve.functions.parsing import is_json_array, try_parse
from clicksieve.schemas import AUDIT_SCHEMA, EXPORT_LINES_SCHEMA, SEVERITIES, STATUSES

_SCALAR_FIELDS = AUDIT_SCHEMA.fields[:-1]
_ALLOWED_VALUES = {"severity": SEVERITIES, "status": STATUSES}

# Match a scalar field with its comma (anchored to the previous match) and the trailing JSON field, respectively.
_NEXT_FIELD_PATTERN = r'\G(?:"[^"]++"|[^",]++),'
_SAMPLE_PATTERN = r'(?s)\A"(.+)"\r?\z'


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add the typed audit columns and each line's ``kind``: record, header, blank or damaged."""
    fields = F.slice(
        regexp_extract_all("line_text", lit(_NEXT_FIELD_PATTERN), 0),
        1,
        len(_SCALAR_FIELDS),
    )
    remainder = substr("line_text", length(array_join("fields", "")) + 1)
    parsed_lines = (
        lines.withColumn("fields", fields)
        .select(
            *lines.columns,
            *map(_parse_field, range(len(_SCALAR_FIELDS)), _SCALAR_FIELDS),
            remainder.alias("rest"),
        )
        .withColumn(
            "sample_json", nullif(regexp_extract("rest", _SAMPLE_PATTERN, 1), lit(""))
        )
    )
    has_required_fields = expr(
        " AND ".join(f"{field.name} IS NOT NULL" for field in _SCALAR_FIELDS)
    )
    is_sample_valid = col("rest").isin("NULL", "NULL\r") | is_json_array(
        col("sample_json")
    )
    trimmed_text = btrim("line_text", lit("\N{BYTE ORDER MARK}\r\t "))
    kind = (
        when(has_required_fields & is_sample_valid, "record")
        .when(trimmed_text == ",".join(AUDIT_SCHEMA.names), "header")
        .when(trimmed_text == "", "blank")
        .otherwise("damaged")
    )
    return parsed_lines.withColumn("kind", kind).drop("rest")


def _parse_field(position: int, field: StructField) -> Column:
    text = btrim(rtrim(get("fields", position), lit(",")), lit('"'))
    if isinstance(field.dataType, LongType):
        return when(~text.startswith("-"), try_parse(text, field.dataType)).alias(
            field.name
        )
    if isinstance(field.dataType, TimestampNTZType):
        return when(~text.contains("."), try_parse(text, field.dataType)).alias(
            field.name
        )
    if field.name in _ALLOWED_VALUES:
        return when(text.isin(*_ALLOWED_VALUES[field.name]), text).alias(field.name)
    return text.alias(field.name)


def select_valid_records(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid audit records with their export id and line number."""
    return parsed_lines.filter(col("kind") == "record").select(
        "export_id", "line_no", *AUDIT_SCHEMA.names
    )


def select_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, excluding headers and blank lines."""
    return parsed_lines.filter(col("kind") == "damaged").select(
        *EXPORT_LINES_SCHEMA.names
    )


def find_missing_records(records: DataFrame, audit_history: DataFrame) -> DataFrame:
    """Return the latest exported version of each record missing from the audit history."""
    latest_record = F.max(struct("export_id", "line_no", *AUDIT_SCHEMA.names)).alias(
        "record"
    )
    missing_records = (
        records.groupBy("id").agg(latest_record).join(audit_history, "id", "left_anti")
    )
    return missing_records.select("record.*").select(*AUDIT_SCHEMA.names, "export_id")
