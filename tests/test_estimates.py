"""Sketch and sample estimates stay within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from clicksieve.functions.text import fold_literal
from clicksieve.operators.sampling import sampled_audit
from clicksieve.operators.sketches import KEY_COLUMNS
from clicksieve.plans.catalogue import discover_queries
from clicksieve.plans.inputs import AS_OF, web_events
from clicksieve.schemas import CURRENCIES
from tests.compare import run_reference_sql
from tests.rows import read_rows


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(data_dir):
    clean_ids = set(run_reference_sql("clean_events", data_dir)["id"].to_pylist())
    return [{**row, "clean": row["id"] in clean_ids} for row in read_rows(data_dir)]


def run(query_name, spark, data_dir):
    return discover_queries()[query_name](spark, data_dir).collect()


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(3, 0.05 * exact) if exact else 0)


def test_rolling_reach_estimates(spark, data_dir, events):
    record_counts = Counter()
    visitors_by_day = defaultdict(set)
    affected_by_day = defaultdict(set)
    for row in events:
        record_counts[row["event_date"]] += 1
        visitors_by_day[row["event_date"]].add(row["user_pseudo_id"])
        if not row["clean"]:
            affected_by_day[row["event_date"]].add(row["user_pseudo_id"])
    estimates = run("approx_rolling_reach", spark, data_dir)
    assert sorted(row[:2] for row in estimates) == [
        (day, span) for day in sorted(record_counts) for span in (1, 7, 28)
    ]
    for row in estimates:
        days = [
            day
            for day in record_counts
            if 0 <= (row.event_date - day).days < row.span_days
        ]
        assert row.records == sum(record_counts[day] for day in days)
        assert is_close(
            row.visitors, len(set().union(*(visitors_by_day[day] for day in days)))
        )
        assert is_close(
            row.affected_visitors,
            len(set().union(*(affected_by_day[day] for day in days))),
        )


def test_purchase_quantile_estimates(spark, data_dir, events):
    amounts = defaultdict(list)
    for row in events:
        if row["value"] is not None and fold_literal(row["event_name"]) == "purchase":
            if (currency := fold_literal(row["currency"] or "").upper()) in CURRENCIES:
                for scenario in ("all", "quality") if row["clean"] else ("all",):
                    amounts[currency, scenario].append(row["value"])
    estimates = run("approx_purchase_quantiles", spark, data_dir)
    assert len(estimates) == 6 * len(amounts)
    for row in estimates:
        values = sorted(amounts[row.currency, row.scenario])
        min_rank = bisect_left(values, row.amount) + 1
        max_rank = bisect_right(values, row.amount)
        tolerance = 0.005 * len(values) + 1
        assert row.purchases == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_frequent_key_estimates(spark, data_dir, events):
    estimates = run("approx_frequent_keys", spark, data_dir)
    for column in KEY_COLUMNS:
        exact = Counter(str(row[column]) for row in events if row[column] is not None)
        non_null_count = exact.total()
        reported = {row.key_text: row for row in estimates if row.column_name == column}
        assert {
            key
            for key, count in exact.items()
            if count >= max(2, 0.002 * non_null_count)
        } <= reported.keys()
        for key, row in reported.items():
            assert row.filled_records == non_null_count and exact[key] >= max(
                2, 0.001 * non_null_count
            )
            assert abs(row.estimated_records - exact[key]) <= 0.001 * non_null_count


def test_sampled_audit_is_within_error_bounds_and_deterministic(
    spark, data_dir, events
):
    exact = {
        row["check_name"]: row["violations"]
        for row in run_reference_sql("check_verdicts", data_dir).to_pylist()
    }
    estimates = run("sampled_audit", spark, data_dir)
    assert {row.check_name for row in estimates} == exact.keys() - {"DUP_event_id"}
    for row in estimates:
        assert (
            abs(row.sampled_records - len(events) / 10)
            <= 1.5 * math.sqrt(len(events)) + 3
        )
        assert (
            abs(row.estimated_violations - exact[row.check_name])
            <= 15 * math.sqrt(exact[row.check_name]) + 30
        )
    assert (
        sampled_audit(web_events(spark, data_dir).repartition(3), AS_OF).collect()
        == estimates
    )
