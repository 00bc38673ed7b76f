"""Test the output tables of the audit, mart and dashboard jobs, including after reruns."""

from datetime import date, datetime, timedelta

import pytest

from clicksieve.jobs import audit, mart
from clicksieve.jobs.dashboard import build_model, export_reports
from clicksieve.jobs.incremental import update_audit, update_mart
from clicksieve.jobs.load import compact_events, load_batches, merge_batches
from clicksieve.operators.audit import check_verdicts
from clicksieve.operators.conversion import channel_summary
from clicksieve.plans.inputs import AS_OF, events_path, history_path, web_events
from clicksieve.schemas import (
    AUDIT_SCHEMA,
    EXPORT_LINES_SCHEMA,
    FEED_SCHEMA,
    MART_SCHEMA,
)
from clicksieve.sources.csv_files import read_csv
from clicksieve.sources.tables import read_events
from tests.compare import assert_matches_reference_sql, assert_same_rows
from tests.rows import (
    NOON,
    make_audit_row,
    event,
    make_feed_line,
    files,
    corrupt_parquet_files,
    write_rows,
)


@pytest.fixture
def events(tmp_path):
    return write_rows(
        tmp_path / "events.parquet",
        [event(1), event(2, session_id=None, source_medium="mail")],
    )


def test_audit_appends_runs_unless_replace_day_is_set(spark, tmp_path, events):
    history = str(tmp_path / "history")
    seed = write_rows(tmp_path / "seed.parquet", [make_audit_row(5)], AUDIT_SCHEMA)
    first_run_df = audit.run_audit(spark, events, history, AS_OF, seed)
    assert sorted(row.id for row in first_run_df.collect()) == list(range(6, 17))
    audit.run_audit(spark, events, history, AS_OF + timedelta(hours=1), seed)
    assert spark.read.parquet(history).count() == 23
    assert len(files(f"{history}/run_date={AS_OF.date()}")) == 2

    earlier_day_files = files(f"{history}/run_date={NOON.date()}")
    audit.create_summary_view(spark, history)
    audit.run_audit(
        spark, events, history, AS_OF + timedelta(hours=2), seed, replace_day=True
    )
    runs = spark.sql(
        "SELECT run_at, sum(checks) FROM audit_summary GROUP BY run_at ORDER BY run_at"
    ).collect()
    assert runs == [(NOON, 1), (AS_OF + timedelta(hours=2), 11)]
    assert files(f"{history}/run_date={NOON.date()}") == earlier_day_files


def test_backfill_replaces_its_own_runs(spark, tmp_path, events):
    for _ in range(2):
        assert (
            audit.backfill_audits(spark, events, str(tmp_path / "history")).count()
            == 11
        )


def test_restore_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    # A synthetic export in which the latest line for row 2 is truncated.
    template = '{},"2023-12-04 01:06:40",name,text,LOW,0,{},FAIL,"[{{"id": 1}}]"'
    lines = [
        ",".join(AUDIT_SCHEMA.names),
        template.format(1, 7),
        template.format(2, 8),
        "",
        template.format(2, 9)[:-4],
    ]
    rows = [
        {"export_id": 4, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]
    lines_path = write_rows(tmp_path / "lines.parquet", rows, EXPORT_LINES_SCHEMA)
    seed = write_rows(tmp_path / "seed.parquet", [make_audit_row(1)], AUDIT_SCHEMA)
    for _ in range(2):
        restored_df = audit.restore_history(
            spark,
            lines_path,
            str(tmp_path / "history"),
            str(tmp_path / "damaged"),
            seed,
        )
        assert sorted(
            restored_df.select("id", "violations", "export_id").collect()
        ) == [(1, 0, None), (2, 8, 4)]
        assert spark.read.parquet(str(tmp_path / "damaged")).collect() == [
            (4, 5, lines[4])
        ]


def test_mart_refresh_and_export_drop_stale_channels(spark, tmp_path, events):
    table = str(tmp_path / "mart")
    export_dir = str(tmp_path / "exports")
    history = write_rows(
        tmp_path / "history.parquet", [make_audit_row(1)], AUDIT_SCHEMA
    )
    for source in (
        events,
        write_rows(tmp_path / "other.parquet", [event(1, source_medium="video")]),
    ):
        refreshed_df = mart.refresh_mart(spark, source, table, AS_OF)
        export_reports(spark, history, table, export_dir)
    assert [row.source_medium for row in refreshed_df.collect()] == ["video"]
    assert_same_rows(read_csv(spark, f"{export_dir}/mart", MART_SCHEMA), refreshed_df)


def test_restatement_overwrites_only_partitions_with_late_events(spark, tmp_path):
    late_event = event(3, session_id=2, ingested_at=datetime(2024, 1, 17))
    events = write_rows(
        tmp_path / "events.parquet",
        [event(1, event_ts=datetime(2024, 1, 1)), event(2), late_event],
    )
    table = str(tmp_path / "daily")
    mart.publish_daily_metrics(spark, events, table)
    on_time_files = files(f"{table}/event_date=2024-01-01")
    changed_rows = mart.restate_daily_metrics(spark, events, table).collect()
    assert changed_rows == [(date(2024, 1, 15), "search / paid", 1, 0, 1, 2, 0, 2)]
    assert on_time_files and files(f"{table}/event_date=2024-01-01") == on_time_files
    assert sorted(row.records for row in spark.read.parquet(table).collect()) == [1, 2]
    restated_files = files(f"{table}/event_date=2024-01-15")
    assert mart.restate_daily_metrics(spark, events, table).isEmpty()
    assert files(f"{table}/event_date=2024-01-15") == restated_files


def test_restating_new_late_event_does_not_read_or_rewrite_other_partitions(
    spark, tmp_path
):
    events = str(tmp_path / "events")
    table = str(tmp_path / "daily")
    new_year = datetime(2024, 1, 1)
    seed_rows = [
        event(1, event_ts=new_year),
        event(2, source_medium="SEARCH / PAID", ingested_at=datetime(2024, 1, 17)),
    ]
    feed = write_rows(
        tmp_path / "feed.parquet",
        [make_feed_line(1, 1, event(3, event_ts=new_year))],
        FEED_SCHEMA,
    )
    load_batches(
        spark,
        feed,
        events,
        write_rows(tmp_path / "seed.parquet", seed_rows),
        through_batch=0,
    )
    mart.publish_daily_metrics(spark, events, table)
    mart.restate_daily_metrics(spark, events, table)
    other_day_files = files(f"{table}/event_date=2024-01-15")
    load_batches(spark, feed, events)
    corrupt_parquet_files(f"{events}/commit=0/event_date=2024-01-15")
    changed_rows = mart.restate_daily_metrics(spark, events, table).collect()
    assert changed_rows == [(new_year.date(), "SEARCH / PAID", 1, 0, 1, 2, 0, 1)]
    assert files(f"{table}/event_date=2024-01-15") == other_day_files


def test_dashboard_model_links_events_checks_and_calendar(spark, awkward_dir, tmp_path):
    model = build_model(
        spark, events_path(awkward_dir), history_path(awkward_dir), str(tmp_path), AS_OF
    )
    assert_matches_reference_sql(model.links, "event_violations", awkward_dir)
    days = sorted(row.calendar_date for row in model.calendar.collect())
    assert days == [days[0] + timedelta(days=offset) for offset in range(len(days))]
    fact_dates_df = model.events.select("event_date").union(
        model.audit.select("calendar_date")
    )
    assert {day for (day,) in fact_dates_df.collect()} <= set(days)


def test_incremental_audit_reads_only_new_events_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "audit")
    first_run_at = datetime(2024, 1, 16)
    early_path = write_rows(
        tmp_path / "early.parquet",
        [event(1, event_ts=datetime(2024, 1, 20), ingested_at=NOON)],
    )
    later_path = write_rows(
        tmp_path / "later.parquet", [event(2, event_id="E-1", ingested_at=first_run_at)]
    )
    update_audit(spark, early_path, table, first_run_at)
    runs_df = update_audit(spark, later_path, table, AS_OF)
    assert sorted(runs_df.filter("status = 'FAIL'").collect()) == [
        (first_run_at, "FUTURE_events", 1, 1, "FAIL"),
        (AS_OF, "DUP_event_id", 1, 1, "FAIL"),
    ]
    files_before = files(table)
    update_audit(spark, later_path, table, AS_OF)
    assert files(table) == files_before


def test_incremental_run_skips_only_fully_processed_commits(spark, tmp_path):
    events = tmp_path / "events"
    table = str(tmp_path / "audit")
    commits = [
        [event(5)],
        [event(6), event(7, ingested_at=datetime(2024, 1, 20))],
        [event(8)],
    ]
    for commit_id, rows in enumerate(commits):
        write_rows(events / f"commit={commit_id}" / "rows.parquet", rows)
    update_audit(spark, str(events), table, datetime(2024, 1, 16))
    (events / "commit=0" / "rows.parquet").write_bytes(b"made unreadable for the test")
    write_rows(
        events / "commit=3" / "rows.parquet",
        [event(1, ingested_at=datetime(2024, 1, 21))],
    )
    runs_df = (
        update_audit(spark, str(events), table, AS_OF)
        .select("run_at", "new_records")
        .distinct()
    )
    assert sorted(runs_df.collect()) == [(datetime(2024, 1, 16), 3), (AS_OF, 2)]


def test_incremental_mart_matches_full_rebuild_after_every_run(
    spark, awkward_dir, tmp_path
):
    for run_at in (datetime(2024, 1, 8), datetime(2024, 1, 9), datetime(2024, 1, 9)):
        mart_df = update_mart(
            spark,
            events_path(awkward_dir),
            str(tmp_path / "state"),
            str(tmp_path / "mart"),
            run_at,
        )
        ingested_df = web_events(spark, awkward_dir).filter(
            f"ingested_at < TIMESTAMP_NTZ '{run_at}'"
        )
        metrics_df = mart_df.drop("updated_at")
        assert_same_rows(
            metrics_df, channel_summary(ingested_df, run_at).select(*metrics_df.columns)
        )


def test_incremental_updates_match_full_rebuild_after_load_merge_and_compaction(
    spark, tmp_path
):
    events, compacted, history, state, table = (
        str(tmp_path / name) for name in "ecasm"
    )
    seed_rows = [
        event(1),
        event(2, source_medium="mistyped", currency=None),
        event(3, event_name="page_view"),
    ]
    lines = [
        make_feed_line(1, 1, event(1, session_id=7)),
        make_feed_line(2, 1, event(2, source_medium="mail")),
    ]
    feed = write_rows(tmp_path / "feed.parquet", lines, FEED_SCHEMA)

    def update_and_verify(source, day_offset):
        run_at = AS_OF + timedelta(days=day_offset)
        events_df = read_events(spark, source)
        run_df = update_audit(spark, source, history, run_at).filter(
            f"run_at = TIMESTAMP_NTZ '{run_at}'"
        )
        counts_df = run_df.select("check_name", "violations")
        assert_same_rows(
            counts_df, check_verdicts(events_df, run_at).select(*counts_df.columns)
        )
        metrics_df = update_mart(spark, source, state, table, run_at).drop("updated_at")
        assert_same_rows(
            metrics_df, channel_summary(events_df, run_at).select(*metrics_df.columns)
        )
        return run_df.first().new_records

    load_batches(
        spark,
        feed,
        events,
        write_rows(tmp_path / "seed.parquet", seed_rows),
        through_batch=0,
    )
    assert update_and_verify(events, 0) == 3
    # This line is loaded after the previous run, but its ingestion time predates that run by days.
    load_batches(spark, feed, events, through_batch=1)
    assert update_and_verify(events, 1) == 1
    merge_batches(spark, feed, events)
    assert update_and_verify(events, 2) == 0
    compact_events(spark, events, compacted)
    assert update_and_verify(compacted, 3) == 0


def test_mart_update_rewrites_only_changed_buckets_even_after_crash(
    spark, tmp_path, monkeypatch
):
    events = tmp_path / "events"
    table = tmp_path / "mart"
    paths = str(events), str(tmp_path / "state"), str(table)
    write_rows(
        events / "first.parquet",
        [event(n, source_medium=f"channel {n}") for n in range(20)],
    )
    update_mart(spark, *paths, AS_OF)
    files_before = files(table)
    update_mart(spark, *paths, AS_OF)
    assert files(table) == files_before

    write_rows(events / "second.parquet", [event(20, source_medium="channel 3")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("clicksieve.sources.tables.staged_rows", lambda *_: 1 / 0)
        update_mart(spark, *paths, AS_OF + timedelta(days=1))
    mart_rows = update_mart(spark, *paths, AS_OF + timedelta(days=2)).collect()
    assert [
        (row[0], row.all_records_by_source)
        for row in mart_rows
        if row.updated_at > AS_OF
    ] == [("channel 3", 2)]
    assert (
        len(mart_rows) == 20 and len(files_before.items() - files(table).items()) == 1
    )
