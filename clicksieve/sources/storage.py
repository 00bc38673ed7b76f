"""Hadoop file system utilities for atomic directory publishing and shared scratch space.

This module only deletes the randomly named temporary directories that it has just created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from clicksieve.session import is_local

# Events are mostly ids and URLs, which compress poorly with Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of all paths that match the glob pattern."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if ``target`` already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(
            f"{target} exists already; is another job writing to the same table?"
        )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists and is not Spark output, so a mistyped path cannot cause data loss."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) or exists(spark, f"{path}/_SUCCESS"):
        return
    is_output = (
        name.startswith(("part-", "_", ".")) or "=" in name
        for name in list_names(spark, f"{path}/*")
    )
    if not (fs.getFileStatus(hadoop_path).isDirectory() and all(is_output)):
        raise FileExistsError(
            f"{path} is not an earlier output, and so is not replaced"
        )


def _create_temp_folder(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Create a uniquely named directory and return its path and a cleanup callback."""
    path = prefix + uuid.uuid4().hex
    make_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return path, lambda: fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` if the block succeeds.

    Publishing is atomic provided that the file system supports atomic directory renames.
    The staging directory is deleted if the block fails.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_dir, cleanup = _create_temp_folder(
        spark, f"{fs.makeQualified(hadoop_path).getParent().toString()}/_staging/"
    )
    try:
        yield staging_dir
        move(spark, staging_dir, path)
    except Exception:
        cleanup()
        raise


@contextmanager
def staged_rows(
    spark: SparkSession, prefix: str, rows: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Yield a durable staged copy of the rows, for a step that overwrites or deletes their source data.

    If the block fails, the copy is retained, and a retry with the same prefix reuses it instead of recomputing.
    """
    fs, glob_path = _resolve_hadoop_path(spark, f"{prefix}*/_complete")
    if completion_markers := list(fs.globStatus(glob_path) or []):
        yield spark.read.parquet(
            f"{completion_markers[0].getPath().getParent().toString()}/rows"
        )
        return
    staging_dir, cleanup = _create_temp_folder(spark, prefix)
    df = rows()
    df.write.parquet(f"{staging_dir}/rows", compression=HIGH_COMPRESSION_CODEC)
    make_folder(spark, f"{staging_dir}/_complete")
    yield spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")
    cleanup()


def has_staged_rows(spark: SparkSession, prefix: str) -> bool:
    """Return whether a failed :func:`staged_rows` block left a staged copy under ``prefix``."""
    return bool(list_names(spark, f"{prefix}*/_complete"))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    fs, hadoop_path = _resolve_hadoop_path(
        spark, temp_dir := tempfile.mkdtemp(prefix="clicksieve-")
    )
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends or, outside one, until the application does.
    """
    path, cleanup = _create_temp_folder(
        spark, f"{_get_checkpoint_dir(spark)}/clicksieve-{label}-"
    )
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(cleanup)
    else:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's or function's scratch directories on exit. Nothing that outlives the scope may read them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so the rows are computed only once.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning, and Spark has accurate size statistics when choosing join strategies.
    """
    return materialize_result(rows.sparkSession, lambda: rows, label, codec)


def materialize_result(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    label: str,
    codec: str | None = None,
) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate scratch directories it created."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope():
        rows = build()
        rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)
