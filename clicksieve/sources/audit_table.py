"""Storage for the audit history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicksieve.functions.times import run_date
from clicksieve.schemas import AUDIT_SCHEMA
from clicksieve.sources.storage import exists
from clicksieve.sources.tables import (
    create_table_if_not_exists,
    read_or_empty,
    read_table,
    replace_partitions,
    create_partitioned_writer,
)


@dataclass(frozen=True)
class AuditTable:
    """Audit table partitioned by ``run_date``. Each run writes a single file, so it appears atomically."""

    spark: SparkSession
    path: str

    def create(self, seed_path: str | None) -> None:
        """Create the table from the audit rows at ``seed_path`` if it does not exist."""
        if seed_path and not exists(self.spark, self.path):
            create_table_if_not_exists(
                read_table(self.spark, seed_path, AUDIT_SCHEMA).select("*", run_date()),
                self.path,
                "run_date",
            )

    def read(self, schema: StructType = AUDIT_SCHEMA) -> DataFrame:
        """Return the full audit history, or an empty DataFrame if the table does not exist."""
        return read_or_empty(self.spark, self.path, schema)

    def append(self, rows: DataFrame) -> None:
        """Append audit rows to the existing history."""
        create_partitioned_writer(rows.select("*", run_date()), "run_date").mode(
            "append"
        ).parquet(self.path)

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the ``run_date`` partitions covered by ``rows``."""
        replace_partitions(rows.select("*", run_date()), self.path, "run_date")
