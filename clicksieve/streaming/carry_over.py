"""State persisted between micro-batches."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clicksieve.functions.times import EPOCH, to_timestamp_column, time_bucket
from clicksieve.sources.tables import (
    empty_table,
    overwrite,
    read_partitions,
    read_table,
    rewrite_partitions,
    create_partitioned_writer,
)

_SLOTS_PER_RETENTION = 8

# Large enough that a steady stream only reuses a slot after all its rows have expired.
_RING_SIZE = 2 * _SLOTS_PER_RETENTION


@dataclass(frozen=True)
class TableStateStore:
    """Table-backed state for jobs in which a single key may have too many rows for one task.

    Batches alternate between two directories. Spark only ever retries the latest batch, so a retry
    always finds the previous batch's state intact.
    """

    path: str
    schema: StructType

    def left_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the state saved by ``batch_id``. The state is empty before the first batch."""
        if batch_id < 0:
            return empty_table(spark, self.schema)
        return read_table(spark, self._folder(batch_id), self.schema)

    def hand_on(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Save the rows as the complete state for the next batch, and read them back."""
        return overwrite(rows.select(*self.schema.names), self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{('even', 'odd')[batch_id % 2]}"


@dataclass(frozen=True)
class RecentRowsBuffer:
    """Ring buffer of rows ingested within the retention period (``memory``), partitioned by time slot.

    Each batch appends only its own rows. Expired rows are evicted one slot at a time, when that slot
    is reused. A retried batch appends its rows again, so readers must tolerate duplicates.
    """

    path: str
    schema: StructType
    memory: timedelta

    def left_by(
        self, spark: SparkSession, batch_id: int, as_of: datetime | None
    ) -> DataFrame:
        """Read the rows added up to and including ``batch_id`` that are within retention at ``as_of``."""
        if as_of is None:
            return empty_table(spark, self.schema)
        rows = self._read(spark, self._folders(as_of - self.memory, as_of))
        return rows.filter((col("batch") <= batch_id) & self._is_alive(as_of)).select(
            *self.schema.names
        )

    def add(
        self, rows: DataFrame, batch_id: int, read_at: datetime, as_of: datetime
    ) -> None:
        """Append a batch's rows, retaining the state it read as of ``read_at`` in case it is retried."""
        spark = rows.sparkSession
        existing_rows = self._read(
            spark, self._folders(max(read_at, as_of - self.memory), as_of)
        )
        if stale_slots := [
            row.slot
            for row in existing_rows.filter(~self._is_alive(read_at))
            .select("slot")
            .distinct()
            .collect()
        ]:
            partitions = spark.range(1).select(explode(lit(stale_slots)).alias("slot"))
            unexpired_rows = self._read(spark, stale_slots).filter(
                self._is_alive(read_at)
            )
            rewrite_partitions(
                partitions,
                lambda: unexpired_rows,
                self.path,
                f"{self.path}/_journal/{batch_id}",
            )
        slot = pmod(time_bucket(col("ingested_at"), self._slot_length), lit(_RING_SIZE))
        new_rows = rows.select(
            *self.schema.names,
            lit(batch_id).cast("long").alias("batch"),
            slot.alias("slot"),
        )
        create_partitioned_writer(new_rows.filter(self._is_alive(as_of)), "slot").mode(
            "append"
        ).parquet(self.path)

    @property
    def _slot_length(self) -> timedelta:
        return timedelta(
            seconds=math.ceil(self.memory.total_seconds() / _SLOTS_PER_RETENTION) or 1
        )

    def _is_alive(self, as_of: datetime) -> Column:
        return col("ingested_at") >= to_timestamp_column(as_of - self.memory)

    def _folders(self, start: datetime, end: datetime) -> list[int]:
        first_bucket, last_bucket = (
            (timestamp - EPOCH) // self._slot_length for timestamp in (start, end)
        )
        return [bucket % _RING_SIZE for bucket in range(first_bucket, last_bucket + 1)]

    def _read(self, spark: SparkSession, slots: list[int]) -> DataFrame:
        storage_schema = StructType(
            [
                *self.schema,
                StructField("batch", LongType()),
                StructField("slot", IntegerType()),
            ]
        )
        return read_partitions(spark, self.path, storage_schema, "slot", slots)
