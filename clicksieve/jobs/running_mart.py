"""A persisted channel mart that supports incremental upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from clicksieve.operators.conversion import COUNTS, RECORD_COUNTS, build_running_mart
from clicksieve.sources.tables import (
    empty_table,
    is_rewritten,
    read_partitions,
    rewrite_partitions,
)

NUM_BUCKETS = 16


def _bucket() -> Column:
    return pmod(F.hash("channel_key"), lit(NUM_BUCKETS)).alias("bucket")


@dataclass(frozen=True)
class RunningMart:
    """A mart hash-partitioned by channel key into ``bucket=N`` directories. ``schema`` describes the running counts."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all channels. The result is empty before the first update."""
        return self._stored(range(NUM_BUCKETS)).drop("channel_key")

    def counts(self, like: DataFrame | None = None) -> DataFrame:
        """Return the running counts, optionally limited to the buckets containing the channels in ``like``."""
        buckets = range(NUM_BUCKETS)
        if like is not None:
            buckets = [
                row.bucket for row in like.select(_bucket()).distinct().collect()
            ]
        stored = self._stored(buckets).withColumnsRenamed(
            {f"{name}_by_source": name for name in RECORD_COUNTS}
        )
        return stored.select(*self.schema.names)

    def upsert(
        self,
        commit_id: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected buckets by applying ``merge_fn`` to their counts. Idempotent per ``commit_id``."""
        journal_path = f"{self.path}/_journal/{commit_id}"
        if not is_rewritten(self.spark, journal_path) and not changes.isEmpty():

            def build_merged_rows() -> DataFrame:
                return self._as_mart(merge_fn(self.counts(like=changes))).select(
                    "*", _bucket()
                )

            rewrite_partitions(
                changes.select(_bucket()), build_merged_rows, self.path, journal_path
            )

    def _stored(self, buckets: range | list[int]) -> DataFrame:
        schema = self._as_mart(empty_table(self.spark, self.schema)).schema
        return read_partitions(self.spark, self.path, schema, "bucket", buckets)

    def _as_mart(self, counts: DataFrame) -> DataFrame:
        metadata_cols = [
            name
            for name in self.schema.names
            if name not in ("channel_key", "source_medium", *COUNTS)
        ]
        mart = build_running_mart(counts)
        return mart.select(*mart.drop(*metadata_cols).columns, *metadata_cols)
