"""Skew-handling operators match their plain Spark equivalents and spread hot keys across partitions."""

import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, zeroifnull

from clicksieve.operators import ordering, skew
from clicksieve.operators.ordering import (
    assign_ids,
    with_running_aggregates,
    max_before,
    min_after,
    sum_before,
)
from clicksieve.operators.skew import join_lookup, anti_join_seen, with_group_aggregates
from clicksieve.session import session_settings
from tests.compare import assert_same_rows, get_executed_plan

ROWS = 60_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half the rows share one key and time, leaving id as the only tiebreaker."""
    return spark.range(ROWS).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, pmod(hash(id), 5000)) AS key",
        "IF(id % 2 = 0, 7, pmod(hash(id, 1), 20)) AS time",
        "IF(pmod(hash(id, 2), 900) = 0 OR id % 6 = 1, hash(id, 3), NULL) AS amount",
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic a large table."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def get_max_partition_size(df, result_col: str) -> int:
    sizes = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(result_col)).collect()
    )
    return max(size for _, size, _ in sizes)


@pytest.mark.parametrize("share", [0, ordering.CUT_CANDIDATE_SHARE, 1])
def test_running_aggregates_match_window_for_any_range_boundaries(
    lopsided, monkeypatch, share
):
    monkeypatch.setattr(ordering, "CUT_CANDIDATE_SHARE", share)
    amount = col("amount")
    aggregates = {
        "total": sum_before(amount),
        "high": max_before(amount),
        "low": min_after(amount),
    }
    preceding = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, -1)
    expected_df = lopsided.withColumns(
        {
            "total": zeroifnull(F.sum(amount).over(preceding.orderBy("time", "id"))),
            "high": F.max(amount).over(preceding.orderBy("time", "id")),
            "low": F.min(amount).over(preceding.orderBy(desc("time"), desc("id"))),
        }
    )
    assert_same_rows(
        with_running_aggregates(lopsided, ["key"], ["time", "id"], **aggregates),
        expected_df,
    )


def test_assign_ids_follows_sort_order_regardless_of_partitioning(lopsided):
    numbered_rows = assign_ids(
        lopsided.repartition(5), ["key", "time", "id"], after=2**40, name="number"
    ).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (row.key, row.time, row.id))
    assert [row.number for row in sorted_rows] == list(
        range(2**40 + 1, 2**40 + ROWS + 1)
    )


def test_planning_is_fast_with_many_shuffle_partitions(spark, lopsided):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        start_time = time.monotonic()
        assign_ids(lopsided, ["key", "id"], name="number").explain()
        assert time.monotonic() - start_time < 30


@pytest.mark.usefixtures("plain_shuffles")
def test_running_aggregates_distribute_hot_key(lopsided):
    result_df = with_running_aggregates(
        lopsided, ["key"], ["time", "id"], total=sum_before(col("amount"))
    )
    assert get_max_partition_size(result_df, "total") < ROWS / 3


@pytest.mark.usefixtures("plain_shuffles")
def test_group_aggregates_match_window_and_distribute_hot_key(lopsided):
    joined_df = with_group_aggregates(lopsided, ["key"], F.min("id").alias("first"))
    expected_df = lopsided.withColumn(
        "first", F.min("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(joined_df.select(*expected_df.columns), expected_df)
    assert get_max_partition_size(joined_df, "first") < ROWS / 3


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    spark, lopsided, monkeypatch, limit, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    lookup_df = spark.range(100).selectExpr("int(id) AS key", "id * 2 AS found")
    joined_df = join_lookup(lopsided.repartition(8), lookup_df, ["key"], "id", "left")
    assert_same_rows(joined_df, lopsided.join(lookup_df, "key", "left"))
    assert join in get_executed_plan(joined_df)
    assert get_max_partition_size(joined_df, "found") < ROWS / 3


@pytest.mark.usefixtures("plain_shuffles")
def test_salt_count_scales_with_shuffle_partitions(spark, lopsided):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        counts_df = with_group_aggregates(lopsided, ["key"], count("*").alias("rows"))
        rows = counts_df.select(
            "key", "rows", spark_partition_id().alias("task")
        ).collect()
    assert dict(row[:2] for row in rows) == Counter(row.key for row in rows) and all(
        row.rows for row in rows
    )
    assert len({row.task for row in rows if row.key == 0}) > 100


def test_anti_join_seen_keeps_only_new_keys(spark):
    assert sorted(
        row.id
        for row in anti_join_seen(spark.range(8, 12), spark.range(10), ["id"]).collect()
    ) == [10, 11]


def test_salted_group_aggregates_are_never_broadcast(lopsided):
    assert "Broadcast" not in get_executed_plan(
        with_group_aggregates(lopsided, ["key"], F.min("id").alias("first"))
    )
