"""Tests for streaming jobs with small micro-batches, out-of-order events, redelivery and batch replay."""

from datetime import timedelta
from pathlib import Path

import pytest

from clicksieve.plans.inputs import AS_OF, web_events
from clicksieve.schemas import EVENTS_SCHEMA, FEED_SCHEMA
from clicksieve.sources.tables import read_events, read_table
from clicksieve.streaming.bursts import (
    BURST_SCHEMA,
    write_closed_bursts,
    read_open_bursts,
)
from clicksieve.streaming.checkouts import (
    MATCH_SCHEMA,
    settle_purchases,
    read_pending_purchases,
)
from clicksieve.streaming.ingest import ingest_feed
from clicksieve.streaming.mart import maintain_channel_mart, read_channel_mart
from clicksieve.streaming.monitoring import (
    HOURLY_CHECK_RESULT_SCHEMA,
    maintain_hourly_check_results,
    validate_and_route_events,
)
from clicksieve.streaming.resends import drop_resends
from clicksieve.streaming.running import read_parquet_stream, replay, run_stream
from tests.compare import assert_matches_reference_sql
from tests.rows import (
    NOON,
    event,
    make_feed_line,
    files,
    corrupt_parquet_files,
    read_rows,
    write_rows,
)


def run_with_batch_replay(
    spark, base_dir: Path, job, batches, schema=EVENTS_SCHEMA
) -> None:
    """Run the job twice per micro-batch, simulating a crash before the batch is committed to the checkpoint."""
    checkpoint_dir = base_dir / "checkpoint"
    for file_index, rows in enumerate(batches, len(files(base_dir / "inbox"))):
        write_rows(base_dir / "inbox" / f"{file_index}.parquet", rows, schema)
        writer = job(read_parquet_stream(spark, str(base_dir / "inbox"), schema))
        run_stream(writer, str(checkpoint_dir))
        last_batch_id = max(
            int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
        )
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (checkpoint_dir / "commits" / file_name).unlink()
        run_stream(writer, str(checkpoint_dir))


def make_event_ingested_at(row_id: int, offset_hours: float, **overrides) -> dict:
    return event(row_id, ingested_at=NOON + timedelta(hours=offset_hours), **overrides)


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def aside(tmp_path):
    return str(tmp_path / "aside")


def test_feed_lines_are_ingested_exactly_once_despite_late_redelivery(
    spark, tmp_path, table, aside
):
    valid_line = make_feed_line(5, 1)
    invalid_line = make_feed_line(5, 2, event_name=None, value="1,5")
    batches = [
        [valid_line, valid_line, invalid_line],
        [],
        [make_feed_line(1, 1), valid_line, invalid_line],
    ]
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda lines: ingest_feed(lines, table, aside),
        batches,
        FEED_SCHEMA,
    )
    assert sorted(
        spark.read.parquet(table).select("batch_id", "line_no").collect()
    ) == [(1, 1), (5, 1)]
    quarantined = (
        spark.read.parquet(aside).select("line_no", "value", "breaches").collect()
    )
    assert quarantined == [(2, "1,5", "event_name missing, value unfit")]


def test_validation_routes_each_event_exactly_once(spark, tmp_path, table, aside):
    batches = [[event(1), event(2, session_id=None, items=0)], [event(3)]]
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: validate_and_route_events(events, table, aside),
        batches,
    )
    assert sorted(row.id for row in read_events(spark, table).collect()) == [1, 3]
    assert spark.read.parquet(aside).select("id", "failed_conditions").collect() == [
        (2, "session,purchase")
    ]


def test_hourly_check_results_do_not_depend_on_arrival_order(
    spark, tmp_path, table, awkward_dir
):
    rows = read_rows(awkward_dir)
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: maintain_hourly_check_results(events, table),
        [rows[0::2], rows[1::2]],
    )
    assert_matches_reference_sql(
        read_table(spark, table, HOURLY_CHECK_RESULT_SCHEMA),
        "stream_hourly_checks",
        awkward_dir,
    )


def test_mart_does_not_depend_on_arrival_order(spark, tmp_path, table, awkward_dir):
    rows = read_rows(awkward_dir)
    batches = [rows[start::3] for start in range(3)]
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: maintain_channel_mart(events, table, AS_OF),
        batches,
    )
    assert_matches_reference_sql(
        read_channel_mart(spark, table), "stream_channel_mart", awkward_dir
    )


def test_dedup_state_is_refreshed_by_duplicates_and_expires_when_idle(
    spark, tmp_path, table, aside
):
    duplicates = [
        [make_event_ingested_at(row_id, hours, event_id="same")]
        for row_id, hours in enumerate((0, 24, 48, 72.5), 1)
    ]
    batches = [
        duplicates[0] + [make_event_ingested_at(9, 0)],
        duplicates[1],
        [],
        duplicates[2],
        duplicates[3],
    ]
    run_with_batch_replay(
        spark, tmp_path, lambda events: drop_resends(events, table, aside), batches
    )
    assert sorted(row.id for row in read_events(spark, table).collect()) == [1, 4, 9]
    assert {row.event_key for row in spark.read.parquet(aside).collect()} == {"same"}


def test_burst_stays_open_for_exactly_thirty_idle_minutes_then_is_evicted(
    spark, tmp_path, table, aside
):
    batches = [
        [make_event_ingested_at(1, 0), make_event_ingested_at(2, 0.5, session_id=2)],
        [make_event_ingested_at(3, 0.5)],
        [make_event_ingested_at(4, 5)],
    ]
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: write_closed_bursts(events, table, aside),
        batches,
    )
    assert sorted(
        read_table(spark, table, BURST_SCHEMA)
        .select("session_id", "all_records")
        .collect()
    ) == [(1, 2), (2, 1)]
    assert [
        row.opened_at for row in read_open_bursts(spark, table, aside).collect()
    ] == [NOON + timedelta(hours=5)]


def test_purchase_matches_checkout_arriving_up_to_one_day_later(
    spark, tmp_path, table, aside
):
    batches = [
        [
            make_event_ingested_at(1, 0),
            make_event_ingested_at(2, 24, event_name="page_view"),
        ],
        [
            make_event_ingested_at(3, 24, event_name="begin_checkout"),
            make_event_ingested_at(4, 25, event_name="begin_checkout"),
        ],
        [make_event_ingested_at(5, 100)],
    ]
    run_with_batch_replay(
        spark, tmp_path, lambda events: settle_purchases(events, table, aside), batches
    )
    assert read_table(spark, table, MATCH_SCHEMA).collect() == [(1, 1, 3)]
    assert read_pending_purchases(spark, table, aside).collect() == [(5, 1, None)]
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: settle_purchases(events, table, aside),
        [[make_event_ingested_at(6, 122)]],
    )
    assert {row.id for row in spark.read.parquet(f"{aside}/steps").collect()} == {5, 6}


def test_dedup_across_many_micro_batches_matches_reference_sql(
    spark, tmp_path, table, aside, awkward_dir
):
    events = web_events(spark, awkward_dir)
    replay(
        events,
        "ingested_at",
        lambda stream: drop_resends(stream, table, aside),
        str(tmp_path),
        increments=9,
    )
    deduplicated_events = read_events(spark, table).select(
        "id", "event_id", "event_name", "ingested_at"
    )
    assert_matches_reference_sql(deduplicated_events, "stream_event_dedup", awkward_dir)


def test_very_late_event_is_still_counted(spark, tmp_path, table, aside):
    batches = [
        [make_event_ingested_at(1, 0), make_event_ingested_at(2, 9)],
        [make_event_ingested_at(3, 10)],
        [make_event_ingested_at(4, 2)],
    ]
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: write_closed_bursts(events, table, aside),
        batches,
    )
    bursts = read_table(spark, table, BURST_SCHEMA).union(
        read_open_bursts(spark, table, aside)
    )
    assert [row.all_records for row in bursts.collect()] == [1] * 4


def test_ingest_does_not_scan_stored_events_or_other_batch_ranges(
    spark, tmp_path, table, aside
):
    def build_writer(lines):
        return ingest_feed(lines, table, aside)

    run_with_batch_replay(
        spark,
        tmp_path,
        build_writer,
        [[make_feed_line(1, 1), make_feed_line(2_000, 1)]],
        FEED_SCHEMA,
    )
    corrupt_parquet_files(f"{table}/commit=0")
    corrupt_parquet_files(f"{table}/_log/lines/batch_range=1")
    run_with_batch_replay(
        spark,
        tmp_path,
        build_writer,
        [[make_feed_line(1, 1), make_feed_line(9_000, 1)]],
        FEED_SCHEMA,
    )
    assert [
        row.batch_id for row in spark.read.parquet(f"{table}/commit=1").collect()
    ] == [9_000]


@pytest.mark.parametrize(
    ("job", "slots"), [(drop_resends, "aside"), (settle_purchases, "aside/steps")]
)
def test_new_event_only_appends_to_state(spark, tmp_path, table, aside, job, slots):
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: job(events, table, aside),
        [[make_event_ingested_at(n, n) for n in range(20)]],
    )
    files_before = files(tmp_path / slots)
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: job(events, table, aside),
        [[make_event_ingested_at(20, 20)]],
    )
    assert files_before and files_before.items() < files(tmp_path / slots).items()


def test_hourly_check_update_does_not_read_or_rewrite_other_day_partitions(
    spark, tmp_path, table
):
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: maintain_hourly_check_results(events, table),
        [[make_event_ingested_at(1, 0), make_event_ingested_at(2, 24)]],
    )
    corrupt_parquet_files(f"{table}/day=2024-01-15")
    files_before = files(f"{table}/day=2024-01-15")
    run_with_batch_replay(
        spark,
        tmp_path,
        lambda events: maintain_hourly_check_results(events, table),
        [[make_event_ingested_at(3, 25)]],
    )
    assert files(f"{table}/day=2024-01-15") == files_before
    assert spark.read.parquet(f"{table}/day=2024-01-16").count() == 20
