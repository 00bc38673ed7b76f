"""The event table's contract: typing the feed's text, and finding what the table cannot take.

A field breaches the contract if it is ``missing`` although required, ``too_long``, or ``unfit`` for
its type and range. Quality defects, such as an unknown event name, are not breaches.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    min_by,
    nullif,
    raise_error,
    shiftright,
    struct,
    when,
)

from clicksieve.functions.events import event_key
from clicksieve.functions.parsing import try_parse
from clicksieve.functions.times import TimestampLike, to_timestamp_column
from clicksieve.operators.ordering import assign_ids
from clicksieve.operators.sieve import prefilter_by_keys
from clicksieve.operators.skew import join_lookup
from clicksieve.operators.violations import count_failed_checks, flag_events, is_bad
from clicksieve.schemas import (
    EVENTS_SCHEMA,
    FIELD_DEFAULTS,
    PAYLOAD_FIELDS,
    SOURCE_FIELDS,
    SEVERITIES,
    MAX_TEXT_LENGTHS,
)
from clicksieve.sources.storage import materialize
from clicksieve.sources.tables import union_by_name

LINE_KEY = ("batch_id", "line_no")
TYPED_LINE_COLUMNS = (*LINE_KEY, *SOURCE_FIELDS, "ingested_at")

PARSED_FIELDS = tuple(name for name in SOURCE_FIELDS if name not in MAX_TEXT_LENGTHS)


def is_required(name: str) -> bool:
    """Whether a sender has to supply the field."""
    return not EVENTS_SCHEMA[name].nullable and name not in FIELD_DEFAULTS


def _with_parsed_fields(feed: DataFrame) -> DataFrame:
    return feed.withColumns(
        {f"parsed_{name}": _parse_field(name) for name in PARSED_FIELDS}
    )


@cache
def _parse_field(name: str) -> Column:
    return try_parse(col(name), EVENTS_SCHEMA[name].dataType)


@cache
def _breach_reason(name: str) -> Column:
    """Why the table cannot take this field of a line; null if it can."""
    if_null = when(col(name).isNull(), "missing" if is_required(name) else None)
    if name in MAX_TEXT_LENGTHS:
        return if_null.when(length(name) > MAX_TEXT_LENGTHS[name], "too_long")
    return if_null.when(col(f"parsed_{name}").isNull(), "unfit")


def _stored(name: str) -> Column:
    value = col(name if name in MAX_TEXT_LENGTHS else f"parsed_{name}")
    if name in FIELD_DEFAULTS:
        value = coalesce(
            value, lit(FIELD_DEFAULTS[name]).cast(EVENTS_SCHEMA[name].dataType)
        )
    return value.alias(name)


def find_contract_breaches(feed: DataFrame) -> DataFrame:
    """One row per line and breaching field, with the reason and the text as it was delivered."""
    fields = (
        struct(
            lit(name).alias("column_name"),
            _breach_reason(name).alias("reason"),
            col(name).alias("raw_text"),
        )
        for name in SOURCE_FIELDS
    )
    per_field = _with_parsed_fields(feed).select(*LINE_KEY, inline(array(*fields)))
    return per_field.filter(col("reason").isNotNull()).distinct()


def parse_feed_lines(feed: DataFrame, *keep: Column | str) -> DataFrame:
    """Each line with the event table's types, and its ``breaches`` as text; null if it has none."""
    described = concat_ws(
        ", ", *(concat(lit(f"{name} "), _breach_reason(name)) for name in SOURCE_FIELDS)
    )
    return _with_parsed_fields(feed).select(
        *keep,
        *map(_stored, SOURCE_FIELDS),
        col("received_at").alias("ingested_at"),
        nullif(described, lit("")).alias("breaches"),
    )


def deduplicate_lines(feed: DataFrame) -> DataFrame:
    """Every line once, typed, with the number of its ``deliveries``. Redeliveries are exact copies."""
    suspects, single = prefilter_by_keys(
        feed, feed.groupBy(*LINE_KEY).count().filter("count > 1"), LINE_KEY
    )
    counted = suspects.groupBy(*feed.columns).agg(count("*").alias("deliveries"))
    return parse_feed_lines(
        counted.union(single.selectExpr("*", "1L")), *LINE_KEY, "deliveries"
    )


def validate_batches(lines: DataFrame) -> DataFrame:
    """Whether each batch can be committed and, if not, the first line that prevents it."""
    bad_line = when(col("breaches").isNotNull(), col("line_no"))
    return lines.groupBy("batch_id").agg(
        F.sum("deliveries").alias("delivered_rows"),
        count("*").alias("batch_lines"),
        F.min(bad_line).alias("first_bad_line"),
        when(F.min(bad_line).isNull(), "COMMITTED")
        .otherwise("ROLLED_BACK")
        .alias("status"),
        min_by("breaches", bad_line).alias("reason"),
    )


def filter_lines_by_batch(lines: DataFrame, batches: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the lines of some batches, of which one may be a huge backlog.

    The batches of each range of 64 ids are looked up as the bits of one long, so a long ledger makes a short table.
    """
    id_range = shiftright("batch_id", 6)
    place = col("batch_id").bitwiseAND(63).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), place)
    listed = batches.groupBy(id_range.alias("_range")).agg(bit_or(bit).alias("_listed"))
    joined = join_lookup(
        lines.withColumn("_range", id_range), listed, ["_range"], "line_no", "left"
    )
    is_listed = bit_get("_listed", place).eqNullSafe(1)
    return joined.filter({"left_semi": is_listed, "left_anti": ~is_listed}[how]).select(
        *lines.columns
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The lines of the batches that have no breach at all."""
    refused = lines.filter(col("breaches").isNotNull()).select("batch_id").distinct()
    return join_lookup(
        lines.select(*TYPED_LINE_COLUMNS), refused, ["batch_id"], "line_no", "left_anti"
    )


def conform_events(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Give rows from any source the event table's types and defaults. A breach fails the query.

    Fields that the rows lack are null, ``ingested_at`` defaults to the clock, and columns that the
    sender does not supply, such as ``id``, pass through.
    """
    others = [
        name for name in rows.columns if name not in (*SOURCE_FIELDS, "ingested_at")
    ]
    given = {name: col(name) for name in rows.columns}
    as_text = (
        given.get(name, lit(None)).cast("string").alias(name) for name in SOURCE_FIELDS
    )
    received_at = coalesce(
        given.get("ingested_at", lit(None)).cast("timestamp_ntz"),
        to_timestamp_column(as_of),
    )
    typed = parse_feed_lines(
        rows.select(*others, *as_text, received_at.alias("received_at")), *others
    )
    refusal = raise_error(
        concat(lit("the event table cannot take a row: "), "breaches")
    )
    # As a generator the test is neither pruned away nor, like a filter, copied below the parsing.
    passed = explode(
        when(col("breaches").isNull(), array(lit(True))).otherwise(refusal)
    )
    return typed.withColumn("passed", passed).drop("breaches", "passed")


def audit_batches(lines: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Audit each batch of typed lines on its own, and hold it if it fails a high-severity check."""
    flagged = flag_events(
        lines.withColumn("id", col("line_no")),
        as_of,
        "batch_id",
        unique_within=["batch_id"],
    )
    by_severity = (
        F.sum(count_failed_checks(severity)).alias(f"{severity.lower()}_violations")
        for severity in reversed(SEVERITIES)
    )
    return (
        flagged.groupBy("batch_id")
        .agg(
            count("*").alias("records"),
            count_if(is_bad()).alias("bad_records"),
            *by_severity,
        )
        .withColumn(
            "decision", when(col("high_violations") == 0, "PUBLISH").otherwise("HOLD")
        )
    )


def compute_upsert_changes(
    stored: DataFrame, lines: DataFrame, after_id: int
) -> DataFrame:
    """What upserting typed lines by event id does: each used line's ``action`` and resulting row.

    The last line of an event id corrects the stored row with that event id and the lowest id. Other
    lines are inserted with new ids. ``old`` holds the matched row as it was, with all its columns.

    The event ids are compared alone. Whole lines and rows are only joined if theirs may occur again.
    """
    keyed = lines.select(*TYPED_LINE_COLUMNS, event_key())
    resent = materialize(_find_duplicate_event_keys(stored, keyed), "resent")
    suspects, fresh = prefilter_by_keys(keyed, resent, ["event_key"])
    latest = (
        suspects.filter(col("event_id").isNotNull())
        .groupBy("event_key")
        .agg(F.max(struct(*TYPED_LINE_COLUMNS)).alias("line"))
        .select("event_key", "line.*")
    )
    targets = resent.join(
        prefilter_by_keys(stored, resent, ["id"]).suspects.select(
            "id", struct("*").alias("old")
        ),
        "id",
    )
    anonymous = suspects.filter(col("event_id").isNull())
    matched = latest.join(targets, "event_key", "left").unionByName(
        anonymous, allowMissingColumns=True
    )
    used = materialize(matched, "merge")

    same = expr(" AND ".join(f"{name} <=> old.{name}" for name in PAYLOAD_FIELDS))
    corrections = used.filter(col("id").isNotNull()).withColumns(
        {
            "action": when(same, "UNCHANGED").otherwise("UPDATED"),
            "event_id": col("old.event_id"),
            "ingested_at": col("old.ingested_at"),
        }
    )
    unmatched = union_by_name(
        part.select(*TYPED_LINE_COLUMNS)
        for part in (fresh, used.filter(col("id").isNull()))
    )
    inserts = assign_ids(unmatched, LINE_KEY, after_id).withColumn(
        "action", lit("INSERTED")
    )
    return union_by_name([corrections, inserts]).select(
        *LINE_KEY, "action", *EVENTS_SCHEMA.names, "old"
    )


def _find_duplicate_event_keys(stored: DataFrame, keyed: DataFrame) -> DataFrame:
    """Each ``event_key`` that a line shares with another line or a stored row, and its lowest stored ``id``."""
    return (
        union_by_name(
            [
                keyed.selectExpr("event_key", "true AS is_line"),
                stored.select(event_key(), "id"),
            ]
        )
        .filter(col("event_key").isNotNull())
        .groupBy("event_key")
        .agg(count("is_line").alias("n_lines"), F.min("id").alias("id"))
        .filter("n_lines > 1 OR n_lines = 1 AND id IS NOT NULL")
        .drop("n_lines")
    )
