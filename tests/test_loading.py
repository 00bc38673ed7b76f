"""Loads, merges and refreshes recover to the same table state regardless of where they crash."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, when

from clicksieve.jobs import load, refresh
from clicksieve.jobs.cleanse import publish_audited_batches, publish_deduplicated
from clicksieve.operators.feed import find_contract_breaches, filter_lines_by_batch
from clicksieve.operators.feed_mending import repair_feed, suggest_repairs
from clicksieve.plans.inputs import (
    AS_OF,
    event_feed,
    events_path,
    feed_path,
    history_path,
)
from clicksieve.plans.loading.queries import full_refresh_run
from clicksieve.schemas import FEED_SCHEMA
from clicksieve.sources.event_table import EventTable
from clicksieve.sources.tables import read_events
from tests.compare import assert_same_rows, get_executed_plan
from tests.rows import (
    make_audit_row,
    collect_dicts,
    event,
    make_feed_line,
    files,
    make_df,
    write_rows,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments):
    raise SimulatedCrash


@pytest.fixture
def locations(tmp_path):
    """Return paths to a three-batch feed (batch 2 violates the contract), a table not yet created, and its seed."""
    lines = [
        make_feed_line(1, 1),
        make_feed_line(1, 5),
        make_feed_line(1, 5),
        make_feed_line(2, 1),
        make_feed_line(2, 2, items="two"),
    ]
    feed = write_rows(
        tmp_path / "feed" / "a.parquet", [*lines, make_feed_line(3, 1)], FEED_SCHEMA
    )
    return (
        feed.removesuffix("/a.parquet"),
        str(tmp_path / "events"),
        write_rows(tmp_path / "seed.parquet", [event(7)]),
    )


def read_stored_ids(spark, table: str) -> list[tuple]:
    return sorted(read_events(spark, table).select("id", "event_id").collect())


def test_load_reports_rejected_batches_and_preserves_existing_files(spark, locations):
    load.load_batches(spark, *locations, through_batch=1)
    first_load_files = files(locations[1])
    ledger = {
        row.batch_id: row for row in load.load_batches(spark, *locations).collect()
    }
    assert (ledger[2].status, ledger[2].first_bad_line, ledger[2].reason) == (
        "ROLLED_BACK",
        2,
        "items unfit",
    )
    assert read_stored_ids(spark, locations[1]) == [
        (7, "e-7"),
        (8, "e-1001"),
        (9, "e-1005"),
        (10, "e-3001"),
    ]

    final_files = files(locations[1])
    assert first_load_files.items() <= final_files.items()
    load.load_batches(spark, *locations)
    assert files(locations[1]) == final_files


def test_load_is_atomic_on_crash_between_event_and_ledger_writes(
    spark, locations, monkeypatch
):
    def assert_uncommitted_and_crash(*_arguments):
        assert read_stored_ids(spark, locations[1]) == [(7, "e-7")]
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(load, "_record_batches", assert_uncommitted_and_crash)
        load.load_batches(spark, *locations)
    assert EventTable(spark, locations[1]).ledger().isEmpty()
    load.load_batches(spark, *locations)
    assert [row_id for row_id, _ in read_stored_ids(spark, locations[1])] == [
        7,
        8,
        9,
        10,
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(5, True), (4, False)])
def test_ledger_lookup_is_exact_and_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("clicksieve.operators.skew.MAX_BROADCAST_ROWS", limit)
    processed = [-(2**63), -1, *range(1, 64), 127, 2**63 - 1]
    pending = [-64, 0, 64, 2**40]
    lines_df = make_df(
        spark,
        [make_feed_line(batch_id, 1, event(1)) for batch_id in processed + pending],
        FEED_SCHEMA,
    )
    ledger_df = lines_df.filter(col("batch_id").isin(processed))
    for join_type, expected in {"left_semi": processed, "left_anti": pending}.items():
        result_df = filter_lines_by_batch(lines_df, ledger_df, join_type)
        assert (
            result_df.columns == FEED_SCHEMA.names
            and sorted(row.batch_id for row in result_df.collect()) == expected
        )
    assert ("SortMergeJoin" not in get_executed_plan(result_df)) == is_broadcast


def test_load_rejects_table_with_incompatible_layout(spark, locations, tmp_path):
    write_rows(tmp_path / "events" / "event_date=2024-01-15" / "a.parquet", [event(1)])
    with pytest.raises(ValueError, match="not a table of commits"):
        load.load_batches(spark, *locations)


def test_merge_leaves_no_stale_rows_even_after_crash(spark, tmp_path, monkeypatch):
    moved = event(1, event_ts=datetime(2024, 1, 1))
    untouched = event(4, event_ts=datetime(2024, 1, 2))
    seed = write_rows(tmp_path / "seed.parquet", [moved, event(2), event(3), untouched])
    lines = [
        make_feed_line(1, 1, moved, event_date="2024-01-20"),
        make_feed_line(1, 2, event(2), items="5"),
    ]
    feed = write_rows(
        tmp_path / "feed.parquet",
        [*lines, make_feed_line(1, 3, event_id=None)],
        FEED_SCHEMA,
    )
    table = str(tmp_path / "events")

    def delete_partition_and_crash(*_):
        """Crash at the worst point: after the old files are deleted but before their replacements are moved in."""
        for path in files(f"{table}/commit=0/event_date=2024-01-15"):
            path.unlink()
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            "clicksieve.sources.tables.replace_partitions", delete_partition_and_crash
        )
        load.merge_batches(spark, feed, table, seed)
    untouched_files = files(f"{table}/commit=0/event_date=2024-01-02")
    load.merge_batches(spark, feed, table, seed)

    rows = sorted(collect_dicts(read_events(spark, table)), key=lambda row: row["id"])
    assert rows[:4] == [
        {**moved, "event_date": date(2024, 1, 20)},
        event(2, items=5),
        event(3),
        untouched,
    ]
    assert [(row["id"], row["event_id"]) for row in rows[4:]] == [(5, None)]
    merged_files = files(table)
    assert untouched_files and untouched_files.items() <= merged_files.items()
    load.merge_batches(spark, feed, table, seed)
    assert files(table) == merged_files


def test_compaction_preserves_rows_and_batch_ledger(spark, locations, tmp_path):
    feed, table, _ = locations
    compacted = str(tmp_path / "compacted")
    load.load_batches(spark, *locations, through_batch=2)
    load.compact_events(spark, table, compacted)
    assert_same_rows(read_events(spark, compacted), read_events(spark, table))
    assert len(read_events(spark, compacted).inputFiles()) == 1
    load.load_batches(spark, feed, compacted)
    assert [row_id for row_id, _ in read_stored_ids(spark, compacted)] == [7, 8, 9, 10]


def test_id_sequence_continues_after_commit_with_only_rejected_batches(
    spark, locations
):
    for last_batch in (1, 2, 3):
        load.load_batches(spark, *locations, through_batch=last_batch)
    assert [row_id for row_id, _ in read_stored_ids(spark, locations[1])] == [
        7,
        8,
        9,
        10,
    ]


def test_repair_feed_fixes_exactly_the_repairable_breaches(spark, awkward_dir):
    lines_df = event_feed(spark, awkward_dir)
    unrepairable_df = suggest_repairs(lines_df).filter("remedy IS NULL")
    remaining_df = find_contract_breaches(repair_feed(lines_df))
    assert_same_rows(remaining_df, unrepairable_df.select(*remaining_df.columns))
    valid_df = lines_df.join(
        find_contract_breaches(lines_df), ["batch_id", "line_no"], "left_anti"
    )
    assert_same_rows(repair_feed(valid_df), valid_df)


def test_append_fills_defaults_and_rejects_all_rows_on_any_breach(spark, tmp_path):
    table = str(tmp_path / "events")
    df = make_df(spark, [event(30), event(20)]).drop("is_mobile", "ingested_at")
    load.append_events(df, table, AS_OF, ["id"])
    too_long_df = df.withColumn("currency", when(col("id") == 30, "x" * 11))
    with pytest.raises(Exception, match="currency too_long"):
        load.append_events(too_long_df, table, AS_OF, ["id"])
    stored_df = read_events(spark, table).select(
        "id", "event_id", "is_mobile", "ingested_at"
    )
    assert sorted(stored_df.collect()) == [(1, "e-20", 0, AS_OF), (2, "e-30", 0, AS_OF)]


def test_batches_failing_audit_are_fully_quarantined(spark, tmp_path):
    lines = [
        make_feed_line(1, 1, session_id=None),
        make_feed_line(2, 1),
        make_feed_line(2, 2, value="0"),
        make_feed_line(3, 1, items="x"),
    ]
    published_path = str(tmp_path / "published")
    quarantine_path = str(tmp_path / "held")
    publish_audited_batches(
        spark,
        write_rows(tmp_path / "feed.parquet", lines, FEED_SCHEMA),
        str(tmp_path),
        AS_OF,
    )
    assert [row.batch_id for row in spark.read.parquet(published_path).collect()] == [1]
    assert [row.batch_id for row in spark.read.parquet(quarantine_path).collect()] == [
        2,
        2,
    ]


def test_removed_duplicates_reference_retained_row(spark, tmp_path):
    events = write_rows(
        tmp_path / "events.parquet", [event(1), event(2, event_id="É-1"), event(3)]
    )
    publish_deduplicated(
        spark, events, str(tmp_path / "kept"), str(tmp_path / "removed")
    )
    assert spark.read.parquet(str(tmp_path / "removed")).select(
        "id", "kept_id"
    ).collect() == [(2, 1)]


def test_refresh_writes_no_duplicates_on_crash_before_each_stage_marker(
    spark, tmp_path, monkeypatch
):
    history = [make_audit_row(1, run_at=AS_OF)]
    data_dir = write_tables(
        tmp_path,
        web_events=[event(1)],
        event_feed=[make_feed_line(1, 1)],
        audit_history=history,
    )
    paths = refresh.Locations.under(
        str(tmp_path / "out"),
        feed_path(data_dir),
        events_path(data_dir),
        history_path(data_dir),
    )
    attempts = Counter()
    write_marker = refresh.make_folder

    def crash_on_first_attempt(session, path):
        attempts[path] += 1
        (stop if attempts[path] == 1 else write_marker)(session, path)

    monkeypatch.setattr(refresh, "make_folder", crash_on_first_attempt)
    for _ in refresh.STAGES:
        with pytest.raises(SimulatedCrash):
            refresh.full_refresh(spark, paths, AS_OF)
    metrics = {
        row[:3]: row.amount
        for row in refresh.full_refresh(spark, paths, AS_OF).collect()
    }
    assert list(attempts.values()) == [2, 2, 2, 2]
    assert metrics["load", "events", "appended_rows"] == 1
    assert metrics["load", "events", "table_rows"] == 2
    assert metrics["export", "audit", "data_rows"] == 12
