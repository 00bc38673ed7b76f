"""Writes and merges avoid moving most of a table's data and still produce the same rows."""

from datetime import date, datetime
from hashlib import sha512

import pytest

from clicksieve.jobs.load import merge_batches
from clicksieve.operators.sieve import prefilter_by_keys
from clicksieve.schemas import FEED_SCHEMA
from clicksieve.session import session_settings
from clicksieve.sources.event_table import EventTable
from tests.effort import measuring
from tests.rows import collect_dicts, event, make_feed_line, files, write_rows


@pytest.mark.parametrize(("words", "most_suspects"), [(1, 5000), (1 << 19, 510)])
def test_prefilter_preserves_all_rows_and_matches_even_when_saturated(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr("clicksieve.operators.sieve.WORDS", words)
    df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    candidate_ids, other_ids = (
        [row.id for row in part.collect()]
        for part in prefilter_by_keys(df, df.filter("id % 10 = 0"), ["key"])
    )
    assert sorted(candidate_ids + other_ids) == list(range(5000))
    assert (
        set(candidate_ids) >= set(range(0, 5000, 10))
        and len(candidate_ids) <= most_suspects
    )


def test_merge_does_not_shuffle_unaffected_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clicksieve.sources.tables.MIN_BYTES_WITH_RUNS", 0)
    monkeypatch.setattr("clicksieve.sources.tables.MIN_RUN_ROWS", 100)
    # Give each row a 128-byte payload that shuffle compression cannot shrink.
    seed_rows = [
        event(row_id, user_agent=sha512(bytes(row_id)).hexdigest())
        for row_id in range(1, 4001)
    ]
    for outlier in seed_rows[::1000]:
        outlier["event_date"] = date(2024, 1, 1)
    for offset in (0, 2000):
        write_rows(
            tmp_path / "the seed" / f"{offset}.parquet",
            seed_rows[offset : offset + 2000],
        )
    upserts = [
        event(2, items=4),
        event(2, items=5),
        seed_rows[2],
        event(4001, ingested_at=datetime(2024, 1, 25)),
    ]
    feed = write_rows(
        tmp_path / "feed.parquet",
        [make_feed_line(1, *line) for line in enumerate(upserts, 1)],
        FEED_SCHEMA,
    )
    table = EventTable(spark, str(tmp_path / "events"))

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measuring(spark) as metrics:
        outcomes = merge_batches(
            spark, feed, table.path, str(tmp_path / "the seed")
        ).collect()
    assert 0 < metrics.shuffled_bytes < 64 * len(seed_rows)
    assert sorted(row[1:4] for row in outcomes) == [
        (2, "UPDATED", 2),
        (3, "UNCHANGED", 3),
        (4, "INSERTED", 4001),
    ]
    assert sorted(collect_dicts(table.read()), key=lambda row: row["id"]) == [
        seed_rows[0],
        upserts[1],
        *seed_rows[2:],
        upserts[3],
    ]
    assert len(files(f"{table.path}/commit=0/event_date=2024-01-01")) == 1


def test_overlapping_session_settings_restore_original_value(spark):
    original = spark.conf.get(conf_key := "spark.sql.files.maxPartitionBytes")
    contexts = [session_settings(spark, {conf_key: "1m"}) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == original
