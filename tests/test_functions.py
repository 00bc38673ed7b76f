"""Test the shared column expressions against plain Python equivalents."""

import json
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clicksieve.functions.numbers import rate
from clicksieve.functions.parsing import is_json_array
from clicksieve.functions.text import fold_case_and_accents, fold_literal
from clicksieve.functions.times import (
    EPOCH,
    epoch_seconds,
    ceil_to_date,
    micros_between,
    to_timestamp_column,
)

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, rows, schema, *expressions):
    return [
        tuple(row)
        for row in spark.createDataFrame(rows, schema).select(*expressions).collect()
    ]


def test_folding_ignores_only_case_and_accents():
    assert {
        fold_literal(text)
        for text in ("promoção", "PROMOÇÃO", "promoc\N{COMBINING CEDILLA}ao")
    } == {"promocao"}
    assert [fold_literal(text) for text in ("Straße", "ŁÓDŹ", "İ", "ΟΔΌΣ")] == [
        "strasse",
        "lodz",
        "i",
        "οδοσ",
    ]
    distinct = ["a", "a ", " a", "a\N{NO-BREAK SPACE}", "", "検索", "🎁", "🎉"]
    assert len(set(map(fold_literal, distinct))) == len(distinct)


@few_examples
@given(st.lists(st.text(st.characters(max_codepoint=0x052F), max_size=8), min_size=40))
def test_column_folding_matches_literal_folding(spark, texts):
    folded = evaluate(
        spark, [(text,) for text in texts], "text string", fold_case_and_accents("text")
    )
    assert folded == [(fold_literal(text),) for text in texts]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**11), 10**11), st.integers(0, 10**13)), min_size=20
    )
)
def test_rate_matches_exact_quotient_rounded_half_up(spark, pairs):
    pairs = [*pairs, (1, 32), (-1, 32), (1, 20_000), (-1, 20_001), (5, 0)]
    with localcontext(prec=60):
        expected = [
            ((Decimal(n) / d).quantize(Decimal("0.0001"), ROUND_HALF_UP) if d else 0,)
            for n, d in pairs
        ]
    assert (
        evaluate(spark, pairs, "n long, d long", rate(col("n"), col("d"))) == expected
    )


def test_time_arithmetic_is_exact_in_any_session_timezone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 1, 1),
    ]
    ts_col = col("at")
    expressions = (
        micros_between(to_timestamp_column(EPOCH), ts_col),
        epoch_seconds(ts_col),
        ceil_to_date(ts_col),
    )
    assert evaluate(
        spark, [(ts,) for ts in timestamps], "at timestamp_ntz", *expressions
    ) == [
        (
            (ts - EPOCH) // timedelta(microseconds=1),
            (ts - EPOCH) // timedelta(seconds=1),
            (ts + timedelta(days=1, microseconds=-1)).date(),
        )
        for ts in timestamps
    ]


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    aware_ts = datetime(2024, 1, 30, 21, tzinfo=timezone(timedelta(hours=-3)))
    assert spark.range(1).select(to_timestamp_column(aware_ts)).first()[0] == datetime(
        2024, 1, 31
    )


def test_is_json_array_matches_strict_parser(spark):
    valid = [
        "[]",
        " [ ] ",
        '[{"a": 1, "a": [null, 1e5]}]',
        '["]", "\\""]',
        json.dumps(["é\n"]),
    ]
    invalid = [
        "",
        "{}",
        '"[]"',
        "[",
        "[1,]",
        "[1]]",
        "[1],[2]",
        "[1] x",
        "['a']",
        "[NaN]",
        "[01]",
        '["\t"]',
        "[{a: 1}]",
    ]
    rows = [(text,) for text in valid + invalid]
    results = evaluate(spark, rows, "text string", "text", is_json_array(col("text")))
    assert results == [(text, text in valid) for text in valid + invalid]
