"""Helpers to read a directory as a stream, run a streaming job, and replay a stored table through a job.

The jobs in this package return a ``DataStreamWriter``, so callers choose the trigger and checkpoint location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clicksieve.functions.times import to_timestamp_column
from clicksieve.session import session_settings, get_shuffle_partitions
from clicksieve.sources.storage import make_folder, move

StreamingJob = Callable[[DataFrame], DataStreamWriter]

_ROWS_PER_PARTITION = 250_000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet files from ``path`` and its subdirectories as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def run_stream(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None = None
) -> None:
    """Resume from the checkpoint and process available data, then stop unless ``trigger_interval`` is set."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    ).start().awaitTermination()


def replay(
    df: DataFrame,
    arrival_column: str,
    job: StreamingJob,
    work_dir: str,
    increments: int = 3,
) -> str:
    """Replay a stored table through a job in ``arrival_column`` order, and return the checkpoint path.

    The table's time range is split into ``increments`` equal intervals. The job stops after each one
    and restarts from its checkpoint.
    """
    spark = df.sparkSession
    staging_path, input_path, checkpoint_path = (
        f"{work_dir}/{name}" for name in ("staged", "inbox", "checkpoint")
    )
    min_ts, max_ts, row_count = df.agg(
        F.min(arrival_column), F.max(arrival_column), count("*")
    ).first()
    bounds = (
        [
            min_ts + (max_ts - min_ts) * step / increments
            for step in range(1, increments)
        ]
        if min_ts
        else []
    )
    batch_index = sum(
        (
            (col(arrival_column) >= to_timestamp_column(bound)).cast("int")
            for bound in bounds
        ),
        lit(0),
    )
    df.withColumn("increment", batch_index).write.partitionBy("increment").parquet(
        staging_path
    )

    make_folder(spark, input_path)
    writer = job(read_parquet_stream(spark, input_path, df.schema))
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                _choose_partition_count(spark, row_count)
            )
        },
    ):
        for index in range(len(bounds) + 1):
            make_folder(spark, f"{staging_path}/increment={index}")
            move(spark, f"{staging_path}/increment={index}", f"{input_path}/{index}")
            run_stream(writer, checkpoint_path)
    return checkpoint_path


def _choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Limit the shuffle partition count for small tables, since Spark cannot coalesce state store partitions."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_PARTITION
    )
    return min(target_partitions, get_shuffle_partitions(spark))
