"""Test that in-place compaction meets the target file size and preserves events, even if interrupted."""

from collections import Counter
from datetime import timedelta
from math import ceil

import pyarrow.parquet as pq
import pytest

from clicksieve.jobs import compaction
from clicksieve.jobs.incremental import update_audit
from clicksieve.jobs.load import load_batches
from clicksieve.plans.inputs import AS_OF, web_events
from clicksieve.plans.loading import queries
from clicksieve.schemas import FEED_SCHEMA
from clicksieve.sources.tables import read_events
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    event,
    make_feed_line,
    files,
    make_df,
    corrupt_parquet_files,
    write_rows,
)


def write_day_partition(table_dir, day_offset, ids, per_file):
    rows = [event(row_id, event_ts=NOON + timedelta(days=day_offset)) for row_id in ids]
    partition_dir = table_dir / f"event_date={rows[0]['event_date']}"
    for start in range(0, len(rows), per_file):
        write_rows(
            partition_dir / f"load-{start}.parquet", rows[start : start + per_file]
        )
    return partition_dir, rows


def test_compaction_rewrites_only_off_target_partitions_and_is_idempotent(
    spark, tmp_path
):
    fragmented_dir, fragmented_rows = write_day_partition(
        tmp_path, 0, range(9), per_file=1
    )
    oversized_dir, oversized_rows = write_day_partition(
        tmp_path, 1, range(100, 171), per_file=71
    )
    on_target_dir, on_target_rows = write_day_partition(
        tmp_path, 2, range(200, 210), per_file=5
    )
    on_target_files = files(on_target_dir)
    assert compaction.compact_days(spark, str(tmp_path), events_per_file=5) == 2
    assert_same_rows(
        read_events(spark, str(tmp_path)),
        make_df(spark, fragmented_rows + oversized_rows + on_target_rows),
    )
    for partition_dir in (fragmented_dir, oversized_dir):
        row_counts = [pq.read_metadata(path).num_rows for path in files(partition_dir)]
        assert len(row_counts) <= ceil(sum(row_counts) / 5) and max(row_counts) <= 10
    compacted_files = files(tmp_path)
    assert (
        compacted_files
        == files(fragmented_dir) | files(oversized_dir) | on_target_files
    )
    assert compaction.compact_days(spark, str(tmp_path), events_per_file=5) == 0
    assert files(tmp_path) == compacted_files


def test_load_recovers_interrupted_compaction_before_appending(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "events"
    partition_dir, _ = write_day_partition(
        table_dir / "commit=0", 0, range(1, 5), per_file=1
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(compaction, "make_folder", lambda *_: 1 / 0)
        compaction.compact_days(spark, str(table_dir))
    # Simulate the worst-case interruption: the partition has neither its old nor its compacted files.
    corrupt_parquet_files(partition_dir)
    with pytest.raises(RuntimeError, match="compaction"):
        update_audit(spark, str(table_dir), str(tmp_path / "audit"), AS_OF)
    load_batches(
        spark,
        write_rows(tmp_path / "feed.parquet", [make_feed_line(1, 1)], FEED_SCHEMA),
        str(table_dir),
    )
    assert sorted(row.id for row in read_events(spark, str(table_dir)).collect()) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert len(files(partition_dir)) == 1


def test_compaction_rejects_table_not_partitioned_by_date(spark, tmp_path):
    single_file = write_rows(tmp_path / "events.parquet", [event(1)])
    for path in (single_file, str(tmp_path)):
        with pytest.raises(ValueError, match="divided by event_date"):
            compaction.compact_days(spark, path)


def test_compacting_daily_loads_preserves_data_in_one_file_per_partition(
    spark, awkward_dir, empty_dir
):
    compacted = queries.event_table_compaction(spark, awkward_dir).toArrow()
    assert_same_rows(
        compacted.drop_columns("file_first_id"), web_events(spark, awkward_dir)
    )
    per_file = compacted.group_by(["event_date", "file_first_id"]).aggregate(
        [("id", "min")]
    )
    assert per_file["file_first_id"] == per_file["id_min"]
    assert set(Counter(per_file["event_date"].to_pylist()).values()) == {1}
    assert queries.event_table_compaction(spark, empty_dir).isEmpty()
