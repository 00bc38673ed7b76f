"""Declarative data quality checks and the standard check suite."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from clicksieve.functions.events import is_event
from clicksieve.functions.text import (
    fold_case_and_accents,
    is_non_empty,
    is_one_of,
    starts_with_any,
)
from clicksieve.functions.times import MICROSECOND, TimestampLike, to_timestamp_column
from clicksieve.schemas import CURRENCIES, EVENT_NAMES, WEB_SCHEMES

# Maps each check kind to the column type it supports.
CHECK_KINDS = {
    "not_null": DataType,
    "not_blank": StringType,
    "allowed": StringType,
    "prefix": StringType,
    "range": NumericType,
    "not_future": TimestampNTZType,
    "unique": DataType,
}

DEFAULT_HOURS_AHEAD = 24
_MAX_DATETIME_SPAN_MICROS = (datetime.max - datetime.min) // MICROSECOND


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. Depending on ``kind``, an in-scope event fails if its value is:

    - ``not_null``: null;
    - ``not_blank``: null or empty;
    - ``allowed``: null or not in ``accepted``;
    - ``prefix``: non-null and not prefixed by any of ``accepted``;
    - ``range``: null or outside ``min_value`` to ``max_value``, where ``None`` means unbounded;
    - ``not_future``: more than ``max_value`` hours (default 24) after the as-of time;
    - ``unique``: non-null and duplicated on an in-scope event with a lower id.

    ``scope_event`` limits the check to events with that name. The check passes with up to
    ``threshold`` violations. Samples include ``id`` and ``sample_fields``, except that a
    ``unique`` check reports the most frequent duplicate values and their counts.
    """

    name: str
    severity: str
    kind: str
    column: str
    description: str = ""
    scope_event: str | None = None
    accepted: tuple[str, ...] = ()
    min_value: Decimal | int | None = None
    max_value: Decimal | int | None = None
    threshold: int = 0
    sample_fields: tuple[str, ...] = ()

    @property
    def is_row_level(self) -> bool:
        """Whether the check can be evaluated on each row independently."""
        return self.kind != "unique"

    def problem(self, schema: StructType) -> str | None:
        """Validate the check against ``schema`` and return an error message, or ``None`` if it is valid."""
        if self.kind not in CHECK_KINDS:
            return f"unknown kind {self.kind!r}"
        if self.column not in schema.names:
            return f"unknown column {self.column!r}"
        if not isinstance(schema[self.column].dataType, CHECK_KINDS[self.kind]):
            return (
                f"kind {self.kind!r} cannot test {schema[self.column].simpleString()}"
            )
        return None

    def in_scope(self) -> Column:
        """Return whether the check applies to the event."""
        return lit(True) if self.scope_event is None else is_event(self.scope_event)

    def offends(self, as_of: TimestampLike) -> Column:
        """Return whether the event fails this row-level check. The result is never null."""
        return self.in_scope() & self._is_wrong(as_of)

    def unique_key(self, schema: StructType) -> Column:
        """Return the normalized string key used to detect duplicates, or null for an out-of-scope event."""
        is_string = isinstance(schema[self.column].dataType, StringType)
        return when(
            self.in_scope(),
            (
                fold_case_and_accents(self.column)
                if is_string
                else col(self.column).cast("string")
            ),
        )

    def _is_wrong(self, as_of: TimestampLike) -> Column:
        value = col(self.column)
        match self.kind:
            case "not_null":
                return value.isNull()
            case "not_blank":
                return ~is_non_empty(value)
            case "allowed":
                return ~is_one_of(self.column, self.accepted)
            case "prefix":
                return value.isNotNull() & ~starts_with_any(self.column, self.accepted)
            case "range":
                out_of_range = (value < lit(self.min_value)) | (
                    value > lit(self.max_value)
                )
                return coalesce(out_of_range, value.isNull())
            case "not_future":
                return coalesce(
                    value > to_timestamp_column(as_of) + self.time_ahead, lit(False)
                )
        raise ValueError(f"{self.name} cannot judge an event on its own")

    @property
    def time_ahead(self) -> timedelta:
        """The tolerance of a ``not_future`` check: how far a timestamp may exceed the as-of time."""
        micros = int(
            (DEFAULT_HOURS_AHEAD if self.max_value is None else self.max_value)
            * 3_600_000_000
        )
        return (
            max(-_MAX_DATETIME_SPAN_MICROS, min(micros, _MAX_DATETIME_SPAN_MICROS))
            * MICROSECOND
        )


# The standard suite in run order. Dashboards depend on these check names.
STANDARD_CHECKS = (
    Check(
        "NULL_source_medium",
        "MEDIUM",
        "not_null",
        "source_medium",
        "The event has no channel",
        sample_fields=("event_id", "event_name"),
    ),
    Check(
        "FUTURE_events",
        "HIGH",
        "not_future",
        "event_ts",
        "The device time is more than a day ahead of the run",
        sample_fields=("event_id", "event_ts"),
    ),
    Check(
        "INVALID_event_name",
        "MEDIUM",
        "allowed",
        "event_name",
        "The tracking plan has no event of this name",
        accepted=EVENT_NAMES,
        sample_fields=("event_name",),
    ),
    Check(
        "DUP_event_id",
        "HIGH",
        "unique",
        "event_id",
        "An earlier row has the same event id",
    ),
    Check(
        "PURCHASE_missing_txid",
        "HIGH",
        "not_blank",
        "transaction_id",
        "The purchase has no order id",
        scope_event="purchase",
        sample_fields=("event_id",),
    ),
    Check(
        "PURCHASE_bad_value",
        "HIGH",
        "range",
        "value",
        "The purchase has no amount between 0.01 and 1,000,000",
        scope_event="purchase",
        min_value=Decimal("0.01"),
        max_value=1_000_000,
        sample_fields=("value",),
    ),
    Check(
        "INVALID_currency",
        "MEDIUM",
        "allowed",
        "currency",
        "The currency is missing or not accepted",
        accepted=CURRENCIES,
        sample_fields=("currency",),
    ),
    Check(
        "PURCHASE_bad_items",
        "MEDIUM",
        "range",
        "items",
        "The purchase has no item count between 1 and 1,000",
        scope_event="purchase",
        min_value=1,
        max_value=1_000,
        sample_fields=("items",),
    ),
    Check(
        "NULL_page_location",
        "LOW",
        "not_null",
        "page_location",
        "The event has no page address",
    ),
    Check(
        "MALFORMED_page_location",
        "MEDIUM",
        "prefix",
        "page_location",
        "The page address is not a web address",
        accepted=WEB_SCHEMES,
        sample_fields=("page_location",),
    ),
    Check(
        "NULL_session_id",
        "LOW",
        "not_null",
        "session_id",
        "The event has no session",
        sample_fields=("event_name",),
    ),
)

ROW_LEVEL_CHECKS = tuple(check for check in STANDARD_CHECKS if check.is_row_level)


def get_standard_check(name: str) -> Check:
    """Look up a check in the standard suite by name."""
    return {check.name: check for check in STANDARD_CHECKS}[name]
