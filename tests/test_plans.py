"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql.functions import lit

from clicksieve.operators import sampling
from clicksieve.plans.catalogue import discover_queries
from clicksieve.plans.inputs import web_events
from clicksieve.sources.tables import replace_table
from tests.compare import get_executed_plan


def get_final_plan_lines(plan: str) -> list[str]:
    """Return the executed plan's lines, excluding the "Initial Plan" sections printed by adaptive query execution."""
    final_lines, initial_plan_depth = [], None
    for line in plan.splitlines():
        depth = len(re.match(r"[ :]*", line)[0])
        if "== Initial Plan ==" in line and (
            initial_plan_depth is None or depth <= initial_plan_depth
        ):
            initial_plan_depth = depth
        elif initial_plan_depth is None or depth <= initial_plan_depth:
            final_lines.append(line)
            initial_plan_depth = None
    return final_lines


def get_file_scans(plan: str) -> list[str]:
    return [
        line.partition("FileScan")[2]
        for line in get_final_plan_lines(plan)
        if "FileScan" in line
    ]


@pytest.mark.parametrize(
    ("name", "scans"),
    [("channel_summary", 1), ("run_quality_checks", 3), ("column_profile", 1)],
)
def test_plan_has_no_redundant_file_scans(spark, sample_dir, name, scans):
    assert (
        len(
            get_file_scans(
                get_executed_plan(discover_queries()[name](spark, sample_dir))
            )
        )
        == scans
    )


def test_mart_scan_prunes_unused_columns(spark, sample_dir):
    (scan,) = get_file_scans(
        get_executed_plan(discover_queries()["channel_summary"](spark, sample_dir))
    )
    assert not {"user_agent", "user_pseudo_id", "event_id", "ingested_at"} & set(
        re.findall(r"(\w+)#", scan)
    )


def test_channel_spellings_are_deduplicated_before_sorting(spark, sample_dir):
    assert "HashAggregate(keys=[source_medium" in get_executed_plan(
        discover_queries()["channel_keys"](spark, sample_dir)
    )


def test_validation_filters_are_pushed_down_to_parquet(spark, sample_dir):
    (scan,) = get_file_scans(
        get_executed_plan(discover_queries()["clean_events"](spark, sample_dir))
    )
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "IsNotNull(session_id)" in pushed_filters
        and "LessThanOrEqual(event_ts" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["violation_samples", "stratified_review_sample", "defect_segments"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, large_dir, name):
    plan = get_executed_plan(discover_queries()[name](spark, large_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    ["kpi_overview", "check_cooccurrence", "purchase_attribution", "latest_run_report"],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        get_executed_plan(discover_queries()[name](spark, sample_dir)),
    )


def test_date_filter_prunes_other_partitions(spark, sample_dir, tmp_path):
    partitioned_events = replace_table(
        web_events(spark, sample_dir), str(tmp_path), "event_date"
    )
    for other_partition_file in tmp_path.glob("event_date=2023-*/*.parquet"):
        other_partition_file.write_bytes(b"made unreadable for the test")
    assert partitioned_events.where("event_date = DATE '2024-01-09'").collect()


@pytest.mark.parametrize(
    "name",
    ["approx_channel_conversion", "approx_purchase_quantiles", "approx_frequent_keys"],
)
def test_sketches_preserve_scan_parallelism_and_merge_in_two_stages(
    spark, sample_dir, name
):
    final_plan = "\n".join(
        get_final_plan_lines(
            get_executed_plan(discover_queries()[name](spark, sample_dir))
        )
    )
    assert (
        "Coalesce " not in final_plan
        and final_plan.count("Exchange hashpartitioning") == 2
    )


@pytest.mark.parametrize("count", [0, 1, 5_000, 29_999, 30_000])
def test_histogram_refinement_selects_lowest_digests(spark, monkeypatch, count):
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", 2)
    df = spark.range(30_000)
    digest = sampling.digest(lit(42))
    sampled_df = df.where(sampling.is_among_lowest(df, digest, count))
    assert set(sampled_df.collect()) == set(df.orderBy(digest).take(count))
