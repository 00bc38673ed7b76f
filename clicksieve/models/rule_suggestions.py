"""Suggest data quality rules by profiling historical events.

A single pass sketches every column, globally and per event name. Any constraint that nearly all rows satisfy
becomes a candidate, which is run on historical events to set its threshold and validated on later events.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    regexp_extract,
    sqrt,
    struct,
    try_divide,
    when,
)

from clicksieve.functions.events import event_kind
from clicksieve.functions.text import fold_case_and_accents, fold_literal, is_non_empty
from clicksieve.functions.times import to_timestamp_column
from clicksieve.operators.checks import STANDARD_CHECKS, Check
from clicksieve.operators.rules import checks_to_rules, run_custom_rules, rule_to_check
from clicksieve.operators.sketches import group_in_parts
from clicksieve.schemas import (
    EVENT_NAMES,
    EVENTS_SCHEMA,
    SOURCE_FIELDS,
    MAX_TEXT_LENGTHS,
)

# Minimum fraction of in-scope historical events that must satisfy a rule.
MIN_SUPPORT = 0.9

# A value or prefix is accepted if it appears in at least this fraction of events. The sketches track
# far more entries than can reach that frequency, so none is missed.
MIN_ENTRY_SHARE = 0.02
_TRACKED_ENTRIES = 1_000

# Factor by which the violation rate may grow before a suggested rule fails.
TOLERANCE = 1.5

# A leading word and its separator, as in "ord-" or "https://".
_PREFIX_PATTERN = r"\A[a-z]+(?:://|[-_])"

# Candidate columns for uniqueness, prefix, allowed-value and range checks.
_ID_COLUMNS = ("event_id", "session_id", "transaction_id", "user_pseudo_id")
_PREFIX_COLUMNS = ("event_id", "transaction_id", "user_pseudo_id", "page_location")
_CATEGORICAL_COLUMNS = (
    "event_name",
    "source_medium",
    "currency",
    "page_location",
    "user_agent",
)
_NUMERIC_COLUMNS = ("items", "value", "is_mobile")

# Per profile field: the columns it applies to, the SQL to build a sketch, and the SQL to merge and query sketches.
_TOP_K_EXPRESSIONS = (
    f"approx_top_k_accumulate({{}}, {_TRACKED_ENTRIES})",
    f"approx_top_k_estimate(approx_top_k_combine({{}}, {_TRACKED_ENTRIES}), {_TRACKED_ENTRIES})",
)
_SKETCHES = {
    "distinct": (
        _ID_COLUMNS,
        "hll_sketch_agg({})",
        "hll_sketch_estimate(hll_union_agg({}))",
    ),
    "common_values": (_CATEGORICAL_COLUMNS, *_TOP_K_EXPRESSIONS),
    "common_prefixes": (
        _PREFIX_COLUMNS,
        _TOP_K_EXPRESSIONS[0].format("{}_prefix"),
        _TOP_K_EXPRESSIONS[1],
    ),
    "usual_range": (
        ("event_ts", *_NUMERIC_COLUMNS),
        "kll_sketch_agg_double(double({}), 8000)",
        "kll_sketch_get_quantile_double(kll_merge_agg_double({}), array(0.05D, 0.95D))",
    ),
}


def suggest_quality_rules(
    events: DataFrame, rules: DataFrame, train_before: datetime
) -> DataFrame:
    """Return suggested rows for the rule table, with their violation rates before and since ``train_before``.

    Existing rules and standard checks are skipped, but variants with other limits or values may be suggested.
    Thresholds are scaled to the current table size. ``past_events`` is a rule's sample size, and ``holds`` says
    whether later events stayed within tolerance of the historical rate. Both rates check for future
    timestamps against ingestion time, so that neither depends on how long ago its period ended.
    """
    spark = events.sparkSession
    is_past = col("ingested_at") < to_timestamp_column(train_before)
    suggested_checks = {
        _check_signature(check): check
        for check in _infer_checks(events.filter(is_past))
    }
    for check in chain(STANDARD_CHECKS, map(rule_to_check, rules.toLocalIterator())):
        suggested_checks.pop(_check_signature(check), None)
    first_id = (rules.agg(F.max("rule_id")).first()[0] or 0) + 1
    suggested_rules = checks_to_rules(
        spark, dict(enumerate(suggested_checks.values(), first_id))
    )

    # An audit only flags events that are still in the future at audit time, so the threshold must use that rate.
    evaluations = {
        "past": (is_past, suggested_rules, "ingested_at"),
        "later": (~is_past, suggested_rules, "ingested_at"),
        "audited": (
            is_past,
            suggested_rules.filter("kind = 'not_future'"),
            train_before,
        ),
    }
    evaluated = suggested_rules
    for name, (period_filter, candidates, as_of) in evaluations.items():
        results = run_custom_rules(events.filter(period_filter), candidates, as_of)
        evaluated = evaluated.join(
            results.select("rule_id", struct("tested", "violations").alias(name)),
            "rule_id",
            "left",
        )
    past_rate = try_divide("past.violations", "past.tested")
    audited_rate = coalesce(
        try_divide("audited.violations", "audited.tested"), past_rate
    )

    def compute_threshold(rate: Column, n_tested: Column) -> Column:
        return ceil(TOLERANCE * rate * n_tested + 3 * sqrt(rate * n_tested))

    return evaluated.withColumns(
        {
            "threshold_violations": compute_threshold(
                audited_rate, col("past.tested") + col("later.tested")
            ),
            "past_events": col("past.tested"),
            "past_rate": past_rate,
            "later_rate": try_divide("later.violations", "later.tested"),
            "holds": col("later.violations")
            <= compute_threshold(past_rate, col("later.tested")),
        }
    ).drop(*evaluations)


def _infer_checks(events: DataFrame) -> Iterator[Check]:
    global_checks = set()
    # There is one profile per column and scope. Global profiles sort first, so a rule is only
    # scoped to an event name if it does not hold globally.
    for profile in sorted(
        _profile_columns(events).collect(),
        key=lambda row: (row.scope or "", row.column),
    ):
        for check in _generate_candidate_checks(profile):
            if (check.kind, check.column) not in global_checks:
                yield check
            if profile.scope is None:
                global_checks.add((check.kind, check.column))


def _check_signature(check: Check) -> tuple:
    """Return a check's deduplication key, which ignores its name and severity and normalizes its text values."""
    scope = check.scope_event and fold_literal(check.scope_event)
    accepted = frozenset(map(fold_literal, check.accepted))
    return check.kind, check.column, scope, accepted, check.min_value, check.max_value


def _profile_columns(events: DataFrame) -> DataFrame:
    """Return one profile row per column and scope: each planned event name, plus a null scope for all events."""
    hours_ahead = (col("event_ts") - col("ingested_at")).cast("long") / 3600
    scope = when(event_kind().isin(*EVENT_NAMES), event_kind()).otherwise("unplanned")
    normalized = events.withColumns(
        {
            "scope": scope,
            "event_ts": hours_ahead,
            **{name: fold_case_and_accents(name) for name in MAX_TEXT_LENGTHS},
        }
    )
    with_prefixes = normalized.withColumns(
        {
            f"{name}_prefix": regexp_extract(name, _PREFIX_PATTERN, 0)
            for name in _PREFIX_COLUMNS
        }
    )

    sketches = [F.count("*").alias("events")]
    profiles = []
    for name in SOURCE_FIELDS:
        sketches.append(
            (
                count_if(is_non_empty(name))
                if name in MAX_TEXT_LENGTHS
                else F.count(name)
            ).alias(f"{name}_filled")
        )
        fields = [lit(name).alias("column"), F.sum(f"{name}_filled").alias("filled")]
        for field, (columns, sketch_sql, merge_sql) in _SKETCHES.items():
            if name in columns:
                sketches.append(expr(sketch_sql.format(name)).alias(f"{name}_{field}"))
            merged = expr(
                merge_sql.format(f"{name}_{field}") if name in columns else "NULL"
            )
            fields.append(when(F.sum(f"{name}_filled") > 0, merged).alias(field))
        profiles.append(struct(*fields))
    return (
        group_in_parts(with_prefixes, "scope")
        .agg(*sketches)
        .rollup("scope")
        .agg(F.sum("events").alias("events"), array(*profiles).alias("columns"))
        .filter(~col("scope").eqNullSafe("unplanned"))
        .select("scope", "events", inline("columns"))
    )


def _generate_candidate_checks(profile: Row) -> Iterator[Check]:
    """Yield the checks that a column's profile supports."""

    def build_check(kind: str, severity: str, **kwargs) -> Check:
        name = "_".join(filter(None, (profile.scope, profile.column, kind)))
        return Check(
            name, severity, kind, profile.column, scope_event=profile.scope, **kwargs
        )

    def get_frequent_items(entries: list[Row] | None) -> tuple[str, ...]:
        frequent = {
            item: count
            for item, count in entries or ()
            if item and count >= MIN_ENTRY_SHARE * profile.events
        }
        return (
            tuple(sorted(frequent))
            if sum(frequent.values()) >= MIN_SUPPORT * profile.events
            else ()
        )

    if profile.filled < MIN_SUPPORT * profile.events:
        return
    if profile.column in MAX_TEXT_LENGTHS:
        yield build_check("not_blank", "MEDIUM")
    elif EVENTS_SCHEMA[profile.column].nullable:
        yield build_check("not_null", "MEDIUM")
    if (
        profile.column in _ID_COLUMNS
        and profile.distinct >= MIN_SUPPORT * profile.filled
    ):
        yield build_check("unique", "MEDIUM")
    if values := get_frequent_items(profile.common_values):
        yield build_check("allowed", "LOW", accepted=values)
    elif prefixes := get_frequent_items(profile.common_prefixes):
        yield build_check("prefix", "LOW", accepted=prefixes)
    if profile.column == "event_ts":
        yield build_check(
            "not_future", "MEDIUM", max_value=max(math.ceil(profile.usual_range[1]), 1)
        )
    elif profile.column in _NUMERIC_COLUMNS:
        low, high = _widen_range(*profile.usual_range)
        yield build_check("range", "LOW", min_value=low, max_value=high)


def _widen_range(low: float, high: float) -> tuple[Decimal, Decimal]:
    """Widen a range: to [0, 1] for a flag, by a factor of 10 if positive, otherwise by its width on each side."""
    if {low, high} <= {0, 1}:
        low, high = 0, 1
    elif low > 0:
        low, high = low / 10, high * 10
    else:
        low, high = 2 * low - high, 2 * high - low
    return Decimal(math.floor(low * 100)) / 100, Decimal(math.ceil(high * 100)) / 100
