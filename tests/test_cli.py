"""End-to-end CLI tests, from synthetic event generation to CSV export."""

import pytest

from clicksieve import cli
from clicksieve.operators.audit import check_verdicts
from clicksieve.operators.gate import apply_quality_gate
from clicksieve.plans.inputs import AS_OF
from clicksieve.schemas import (
    AUDIT_SCHEMA,
    CHECK_RULES_SCHEMA,
    EXPORT_LINES_SCHEMA,
    FEED_SCHEMA,
)
from clicksieve.sources.csv_files import read_csv
from clicksieve.sources.synthetic import generate_events
from tests.compare import assert_matches_reference_sql
from tests.rows import event, make_feed_line, rule, write_rows


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)


def test_synthetic_events_pass_checks_and_quality_gate(spark):
    events = generate_events(spark, 2_000, AS_OF)
    assert {row.status for row in check_verdicts(events, AS_OF).collect()} == {"PASS"}
    assert apply_quality_gate(events, AS_OF).count() == 2_000


def test_commands_run_end_to_end(spark, tmp_path, capsys):
    names = "events", "history", "mart", "exports"
    events_arg, history_arg, mart_arg, exports_arg = (
        f"--{name}={tmp_path / name}" for name in names
    )
    as_of_arg = "--as-of=2024-01-30T21:00:00-03:00"
    cli.main(["generate", events_arg, as_of_arg, "--rows=300", "--defects=50"])
    cli.main(["audit", events_arg, history_arg, as_of_arg])
    cli.main(["mart", events_arg, mart_arg])
    cli.main(["export", history_arg, mart_arg, exports_arg])
    capsys.readouterr()
    cli.main(["report", history_arg])
    stdout = capsys.readouterr().out
    assert "FUTURE_events" in stdout and "total_violations" in stdout
    exported_rows = read_csv(
        spark, str(tmp_path / "exports" / "audit"), AUDIT_SCHEMA
    ).collect()
    assert [row.run_at for row in exported_rows] == [AS_OF] * 11
    assert 0 < sum(row.violations for row in exported_rows) <= 50


def test_audit_applies_rules_from_table(spark, tmp_path):
    events_path = write_rows(tmp_path / "events.parquet", [event(1, items=None)])
    rules_path = write_rows(
        tmp_path / "rules.parquet", [rule(1, "not_null", "items")], CHECK_RULES_SCHEMA
    )
    cli.main(
        [
            "audit",
            f"--events={events_path}",
            f"--rules={rules_path}",
            f"--history={tmp_path / 'history'}",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "history")).select(
        "violations", "status"
    ).collect() == [(1, "FAIL")]


def test_audit_report_flag_prints_report(tmp_path, capsys):
    events_path = write_rows(tmp_path / "events.parquet", [event(1)])
    cli.main(
        [
            "audit",
            f"--events={events_path}",
            f"--history={tmp_path / 'history'}",
            "--report",
        ]
    )
    stdout = capsys.readouterr().out
    assert (stdout.count("detail"), stdout.count("summary")) == (11, 3)


def test_query_command_writes_result(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "record_totals",
            f"--data={sample_dir}",
            f"--output={tmp_path / 'result'}",
        ]
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "result")), "record_totals", sample_dir
    )


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("load --feed @feed --events @out --event-seed @events", "out", 3),
        ("merge --feed @feed --events @out", "out", 1),
        ("compact --events @events --to @out", "out", 2),
        ("refresh --feed @feed --root @out", "out/audit", 11),
        ("update --events @events --root @out", "out/mart", 1),
        ("restore --lines @lines --history @out --quarantine @aside", "out", 1),
        ("deduplicate --events @events --to @out --quarantine @aside", "out", 1),
        ("repair --events @events --to @out", "out", 2),
        ("stream ingest --inbox @feed --root @out", "out/table", 1),
        ("stream mart --inbox @events --root @out", "out/table", 1),
    ],
)
def test_command_writes_expected_row_count(spark, tmp_path, command, table, rows):
    write_rows(tmp_path / "events" / "a.parquet", [event(1), event(2, event_id="e-1")])
    write_rows(tmp_path / "feed" / "a.parquet", [make_feed_line(1, 1)], FEED_SCHEMA)
    line = {
        "export_id": 1,
        "line_no": 1,
        "line_text": "1,2024-01-01 00:00:00,name,text,LOW,0,0,PASS,NULL",
    }
    write_rows(tmp_path / "lines" / "a.parquet", [line], EXPORT_LINES_SCHEMA)
    cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
    assert spark.read.parquet(str(tmp_path / table)).count() == rows
