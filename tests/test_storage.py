"""Tests for atomic publishing, scratch space and CSV I/O."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import LongType, StringType, StructType

from clicksieve.sources.csv_files import read_csv, write_csv
from clicksieve.sources.storage import (
    exists,
    materialize,
    publishing,
    create_scratch_folder,
    scratch_scope,
)
from clicksieve.sources.tables import append_commit, get_latest_commit, replace_table
from tests.awkward import EDGE_CASE_VALUES
from tests.compare import assert_same_rows
from tests.rows import files, make_df

NOTES_SCHEMA = (
    StructType()
    .add("text", StringType())
    .add("id", LongType(), nullable=False)
    .add("more", StringType())
)


def test_failed_publish_leaves_no_files(spark, tmp_path):
    with pytest.raises(RuntimeError), publishing(
        spark, str(tmp_path / "table")
    ) as staging_dir:
        spark.range(3).write.mode("append").parquet(staging_dir)
        raise RuntimeError("stopped")
    assert not files(tmp_path)


def test_concurrent_write_to_same_commit_is_rejected(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path / "commit=0")):
        append_commit(spark.range(3), str(tmp_path), 0)
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_append_commit_is_idempotent(spark, tmp_path):
    for commit_id in (9, 10, 10):
        append_commit(spark.range(3), str(tmp_path), commit_id)
    assert (
        spark.read.parquet(str(tmp_path)).count(),
        get_latest_commit(spark, str(tmp_path)),
    ) == (6, 10)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "test")
        assert exists(spark, scoped_dir)
    assert exists(spark, outer_dir) and not exists(spark, scoped_dir)


@pytest.mark.parametrize("replace", [replace_table, write_csv])
@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_overwrite_refuses_to_delete_unrelated_files(spark, tmp_path, replace, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        replace(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"),
            str(tmp_path),
        )
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )


def test_csv_round_trips_edge_case_text_with_spark_and_stdlib_readers(spark, tmp_path):
    texts = [
        text
        for text in EDGE_CASE_VALUES["user_agent"] + EDGE_CASE_VALUES["source_medium"]
        if text != "NULL"
    ]
    texts += ["x" * 20_000, "null", "NULL "]
    texts += map("".join, product('"\\,\n\r\t\0 #a\N{BYTE ORDER MARK}', repeat=3))
    notes = make_df(
        spark,
        [
            {"text": text, "id": row_id, "more": text}
            for row_id, text in enumerate(texts)
        ],
        NOTES_SCHEMA,
    )
    write_csv(notes, str(tmp_path / "notes"))
    assert_same_rows(read_csv(spark, str(tmp_path / "notes"), NOTES_SCHEMA), notes)

    parsed_by_id = {}
    for path in Path(tmp_path, "notes").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            parsed_by_id.update(
                {
                    int(row["id"]): row["more"]
                    for row in csv.DictReader(csv_file, strict=True)
                }
            )
    assert parsed_by_id == {
        row_id: "NULL" if text is None else text for row_id, text in enumerate(texts)
    }


# These CSV inputs are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        "text,id,more\na,one,b\n",
        "text,id,more\na,NULL,b\n",
        "text,id,more\na,1\n",
        "text,id,more\na,1,b,c\n",
    ]
    + ["more,id,text\na,1,b\n"],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "notes.csv").write_text(content)
    with pytest.raises(Exception, match="does not fit|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()
