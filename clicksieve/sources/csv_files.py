"""Read and write dashboard CSV exports: UTF-8, a header row, doubled quotes and ``NULL`` for missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from clicksieve.functions.parsing import try_parse
from clicksieve.sources.storage import require_replaceable

NULL_TEXT = "NULL"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROSECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Fields may contain line breaks, so files are not splittable and must stay small.
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # The default is the NUL character, which the parser then drops from fields that contain a quote.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(
    rows: DataFrame, path: str, time_format: str = MICROSECONDS_FORMAT
) -> None:
    """Overwrite the CSV export at ``path`` with ``rows``."""
    require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        timestampNTZFormat=time_format,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)


def read_csv_text(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read a CSV export as unquoted strings, preserving ``NULL`` as literal text.

    The read fails if the header does not match ``column_names`` or a record has the wrong number of fields.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    return (
        spark.read.schema(string_schema)
        .options(**_CSV_OPTIONS, **_READ_OPTIONS)
        .csv(path)
        .fillna(NULL_TEXT)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the types in ``schema``, failing on any value that cannot be parsed.

    The literal string ``NULL`` is read as null, since the export serializes both the same way.
    """
    return read_csv_text(spark, path, schema.names).select(*map(_parse_cell, schema))


def _parse_cell(field: StructField) -> Column:
    cell = col(field.name)
    if isinstance(field.dataType, StringType):
        return nullif(cell, lit(NULL_TEXT)).alias(field.name)
    error_message = concat(
        lit(f"{field.name} does not fit {field.dataType.simpleString()}: "), cell
    )
    parsed = coalesce(try_parse(cell, field.dataType), raise_error(error_message))
    return (when(cell != NULL_TEXT, parsed) if field.nullable else parsed).alias(
        field.name
    )
