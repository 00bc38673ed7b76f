"""String and array column expressions shared by the Spark-only operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Return the named column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def record(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal. Passing it as JSON takes one JVM call regardless of the number of entries."""
    return from_json(lit(json.dumps(value)), data_type)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not share subexpressions across lambdas, so without this an array that is indexed
    inside a ``transform`` would be rebuilt for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending to an accumulator would take quadratic time."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - offset), lit(0))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return bind(values, scan)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, its ``start`` and ``end`` in code points, and the ``gap`` of text before it."""

    def add_offsets(values: Column, gaps: Column) -> Column:
        ends = prefix_sums(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(
            ends,
            lambda end, i: record(
                start=end - length(values[i]), end=end, value=values[i], gap=gaps[i]
            ),
        )

    def split_if_matched(values: Column) -> Column:
        return bind(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: add_offsets(values, gaps),
        )

    return bind(find_matches(text, pattern), split_if_matched)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of the pattern with the n-th element of ``replacements``."""
    segments = zip_with(
        split(text, pattern), replacements, lambda gap, repl: concat_ws("", gap, repl)
    )
    return array_join(segments, "")
