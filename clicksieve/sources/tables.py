"""Parquet table I/O: reads with an explicit schema, overwrites, and atomic append commits.

Append-only tables have one ``commit=N`` directory per commit. ``commit`` is an ordinary partition
column, so any Parquet reader can read the table. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, floor, lit, xxhash64
from pyspark.sql.types import StructType

from clicksieve.schemas import EVENTS_SCHEMA
from clicksieve.session import session_settings
from clicksieve.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    exists,
    list_names,
    make_folder,
    materialize,
    publishing,
    require_replaceable,
    scratch_scope,
    staged_rows,
    get_size_bytes,
)

# A stretch is a chunk of STRETCH_ROWS consecutive rows in a file. Its rows for one partition form a run
# if there are at least MIN_RUN_ROWS of them, enough for their own output file.
STRETCH_ROWS, MIN_RUN_ROWS = 1 << 20, 1 << 14

# Caps the number of runs to broadcast. Rows in any remaining runs are shuffled.
MAX_RUNS = 200_000

# Below this input size, shuffling is faster than detecting runs.
MIN_BYTES_WITH_RUNS = 8 << 20


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, selecting the schema's columns in order."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in schema.names))
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table, regardless of its partitioning."""
    return read_table(spark, path, EVENTS_SCHEMA)


def single_row(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a single-row DataFrame of constants in the JVM, avoiding Python worker startup."""
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in values.items())
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return single_row(
        spark, **{field.name: lit(None).cast(field.dataType) for field in schema}
    ).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job-owned table, or return an empty DataFrame if the job has not created it yet."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def highest_id(rows: DataFrame) -> int:
    """Return the maximum id, used as the offset for new ids, or 0 for an empty table."""
    return rows.agg(F.max("id")).first()[0] or 0


def create_partitioned_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Create a writer that produces well-sized files per partition, splitting skewed partitions across tasks."""
    if not partition_by:
        return rows.drop("_stretch").write.option("compression", HIGH_COMPRESSION_CODEC)
    return (
        _cluster_by_partition(rows, partition_by)
        .write.option("compression", HIGH_COMPRESSION_CODEC)
        .partitionBy(*partition_by)
    )


@contextmanager
def as_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Tag rows read directly from Parquet files with their source chunk.

    Within this context, :func:`create_partitioned_writer` can skip the shuffle for already clustered runs.
    Each write task sorts its input, so the files are read in small splits.
    """
    spark = rows.sparkSession
    cumulative_sizes = accumulate(
        get_size_bytes(spark, unquote(path)) for path in rows.inputFiles()
    )
    if all(size < MIN_BYTES_WITH_RUNS for size in cumulative_sizes):
        yield rows
        return
    chunk_id = xxhash64(
        "_metadata.file_path", floor(col("_metadata.row_index") / STRETCH_ROWS)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "24m"}):
        yield rows.withColumn("_stretch", chunk_id)


def _cluster_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns, shuffling only those outside a known run."""
    if "_stretch" not in rows.columns:
        return rows.hint("rebalance", *partition_by)
    rows = rows.withColumn("_stretch", xxhash64("_stretch", *partition_by))
    runs = rows.groupBy("_stretch").count().filter(col("count") >= MIN_RUN_ROWS)
    longest_runs = runs.orderBy(desc("count")).limit(MAX_RUNS).select("_stretch")
    runs = broadcast(
        rows.sparkSession.createDataFrame(longest_runs.toArrow(), longest_runs.schema)
    )
    columns = rows.drop("_stretch").columns
    clustered, unclustered = (
        rows.join(runs, "_stretch", how).select(*columns)
        for how in ("left_semi", "left_anti")
    )
    return clustered.union(unclustered.hint("rebalance", *partition_by))


def create_table_if_not_exists(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Atomically write the rows to ``path``, unless it already exists."""
    if not exists(rows.sparkSession, path):
        with publishing(rows.sparkSession, path) as staging_path:
            create_partitioned_writer(rows, *partition_by).mode("append").parquet(
                staging_path
            )


def overwrite(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a job-owned working table whose existing data is no longer needed, and read it back."""
    require_replaceable(rows.sparkSession, path)
    create_partitioned_writer(rows, *partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


@scratch_scope()
def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Replace the whole table with the given rows, and read it back.

    New rows are materialized before an existing table is overwritten, so a failed query leaves it intact.
    """
    require_replaceable(rows.sparkSession, path)
    if list_names(rows.sparkSession, f"{path}/*"):
        rows = materialize(rows, "replacement")
    return overwrite(rows, path, *partition_by)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    create_partitioned_writer(rows, *partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: Iterable
) -> DataFrame:
    """Read the partitions with the given column values, without listing files in other partitions."""
    partition_names = {f"{column}={value}" for value in values}
    partition_paths = [
        f"{path}/{name}"
        for name in list_names(spark, f"{path}/{column}=*")
        if name in partition_names
    ]
    if not partition_paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .select(*schema.names)
    )


def rewrite_partitions(
    partitions: DataFrame, rows: Callable[[], DataFrame], path: str, journal_path: str
) -> None:
    """Rewrite the given partitions exactly once. The new rows may be derived from the existing ones.

    Rows are staged under ``journal_path`` before any partition changes, so the call is safe to retry
    after a failure at any point and is a no-op once it has succeeded.
    """
    spark = partitions.sparkSession
    partition_columns = partitions.columns
    if is_rewritten(spark, journal_path):
        return
    with staged_rows(spark, f"{journal_path}-rows-", rows) as staged:
        with as_stored(staged) as new_rows:
            replace_partitions(new_rows, path, *partition_columns)
        for empty_partition in partitions.subtract(
            staged.select(partition_columns).distinct()
        ).toLocalIterator():
            overwrite(
                staged.drop(*partition_columns).limit(0),
                _partition_path(path, partition_columns, empty_partition),
            )
        make_folder(spark, f"{journal_path}-finished")


def is_rewritten(spark: SparkSession, journal_path: str) -> bool:
    """Return whether :func:`rewrite_partitions` has completed for this journal."""
    return exists(spark, f"{journal_path}-finished")


def _partition_path(path: str, columns: Sequence[str], values: Sequence) -> str:
    return "/".join(
        [path, *(f"{column}={value}" for column, value in zip(columns, values))]
    )


def commit_path(table_path: str, commit_id: int) -> str:
    """Return the directory path of a commit."""
    return f"{table_path}/commit={commit_id}"


def get_latest_commit(spark: SparkSession, table_path: str) -> int:
    """Return the table's latest commit id, or -1 if it has no commits."""
    return max(
        (
            int(name.partition("=")[2])
            for name in list_names(spark, f"{table_path}/commit=*")
        ),
        default=-1,
    )


def append_commit(
    rows: DataFrame, table_path: str, commit_id: int, *partition_by: str
) -> None:
    """Append the rows as the given commit. Idempotent: repeating a commit is a no-op."""
    create_table_if_not_exists(rows, commit_path(table_path, commit_id), *partition_by)
