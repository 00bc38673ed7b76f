"""Test that incremental audit and mart updates after loads and merges match a full rebuild."""

from datetime import datetime

from clicksieve.jobs.incremental import update_audit, update_metrics
from clicksieve.jobs.load import merge_batches
from clicksieve.plans.inputs import AS_OF
from clicksieve.plans.loading import queries
from clicksieve.schemas import FEED_SCHEMA, MART_SCHEMA
from clicksieve.session import session_settings
from clicksieve.sources.event_table import EventTable
from tests.compare import run_reference_sql
from tests.effort import measuring
from tests.rows import (
    collect_dicts,
    event,
    make_feed_line,
    files,
    corrupt_parquet_files,
    read_rows,
    write_rows,
    write_tables,
)

MART_COUNT_COLUMNS = [
    field.name for field in MART_SCHEMA if field.dataType.typeName() == "long"
]


def recompute_with_duckdb(directory, events):
    """Recompute the audit and mart counts for these events from scratch with DuckDB."""
    data_dir = write_tables(
        directory,
        web_events=events,
        event_feed=[],
        audit_history=[],
        audit_export_lines=[],
    )
    check_results, mart = (
        run_reference_sql(name, data_dir).to_pylist()
        for name in ("check_verdicts", "channel_mart_refresh")
    )
    audit = [
        ("audit", row["check_name"], "violations", row["violations"])
        for row in check_results
    ]
    return sorted(
        audit
        + [
            ("mart", row["source_medium"], name, row[name])
            for row in mart
            for name in MART_COUNT_COLUMNS
        ]
    )


def test_each_scenario_matches_full_rebuild(spark, awkward_dir, tmp_path):
    metrics = queries.change_driven_refresh(spark, awkward_dir).collect()
    for scenario, job in {
        "stored": None,
        "loaded": "load_event_batches",
        "merged": "merge_feed_events",
    }.items():
        versions = read_rows(awkward_dir) + (
            run_reference_sql(job, awkward_dir).to_pylist() if job else []
        )
        expected = recompute_with_duckdb(
            tmp_path / scenario, list({row["id"]: row for row in versions}.values())
        )
        assert (
            sorted(row[1:] for row in metrics if row.scenario == scenario) == expected
        )


def test_corrections_retract_old_counts_without_rereading_processed_rows(
    spark, tmp_path
):
    table = EventTable(spark, str(tmp_path / "events"))
    metrics_dir = str(tmp_path / "figures")
    seed_events = [
        event(1),
        event(2, source_medium="SEARCH / PAID"),
        event(3, source_medium="mistyped", currency=None),
        event(4, session_id=4, event_ts=datetime(2024, 3, 1)),
        event(5, event_id="E-4"),
    ]
    table.create(write_rows(tmp_path / "seed.parquet", seed_events))
    update_metrics(spark, table.path, metrics_dir, AS_OF)

    # The second merge supersedes versions of events 3 and 6 that no incremental update has processed.
    batches = [
        [
            event(2, event_name="page_view"),
            event(3, source_medium="still mistyped"),
            event(6, items=0),
        ],
        [event(3, source_medium="mail"), event(4), event(6)],
    ]
    for batch_id, batch_events in enumerate(batches, 1):
        lines = [
            make_feed_line(batch_id, line_no, row)
            for line_no, row in enumerate(batch_events, 1)
        ]
        merge_batches(
            spark,
            write_rows(tmp_path / f"feed-{batch_id}.parquet", lines, FEED_SCHEMA),
            table.path,
        )
    expected = recompute_with_duckdb(tmp_path / "whole", collect_dicts(table.read()))
    corrupt_parquet_files(f"{table.path}/commit=0")

    assert (
        sorted(update_metrics(spark, table.path, metrics_dir, AS_OF).collect())
        == expected
    )
    assert {subject for dataset, subject, *_ in expected if dataset == "mart"} == {
        "mail",
        "search / paid",
    }
    files_before_rerun = files(metrics_dir)
    assert (
        sorted(update_metrics(spark, table.path, metrics_dir, AS_OF).collect())
        == expected
    )
    assert files(metrics_dir) == files_before_rerun


def test_incremental_update_does_not_shuffle_state_for_unchanged_keys(spark, tmp_path):
    events_dir = tmp_path / "events"
    audit_dir = str(tmp_path / "audit")
    write_rows(
        events_dir / "commit=0" / "a.parquet",
        [event(row_id) for row_id in range(1, 5001)],
    )
    update_audit(spark, str(events_dir), audit_dir, AS_OF)
    write_rows(
        events_dir / "commit=1" / "a.parquet",
        [event(5001, event_id="e-1"), event(5002)],
    )

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measuring(spark) as job_metrics:
        audit_df = update_audit(spark, str(events_dir), audit_dir, AS_OF)
    assert 0 < job_metrics.shuffled_rows < 500
    assert [
        (row.new_records, row.violations)
        for row in audit_df.collect()
        if row.violations
    ] == [(2, 1)]
