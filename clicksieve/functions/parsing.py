"""Strict parsing of typed values from strings. Spark's casts alone trim whitespace and accept loose formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, from_json, lit, md5, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMATS = {
    DateType: _DATE,
    TimestampNTZType: _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    IntegralType: "-?[0-9]+",
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
}

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse the text as a date, timestamp or number. Return null if it is malformed or out of range."""
    pattern = next(
        pattern
        for type_class, pattern in _FORMATS.items()
        if isinstance(data_type, type_class)
    )
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def is_json_array(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON array with no trailing content."""
    # The parser ignores anything after the first value. To detect trailing content, wrap the text in an outer
    # array, followed by a sentinel that it cannot contain, and check that the sentinel is the only other element.
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    trailing_elements = F.slice(
        from_json(wrapped, "array<string>", _STANDARD_JSON), 2, 2
    )
    return coalesce(
        text.rlike(r"\A\s*\[") & (trailing_elements == array(sentinel)), lit(False)
    )
