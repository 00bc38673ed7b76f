"""Streaming ingestion of feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StructType

from clicksieve.operators import feed
from clicksieve.operators.skew import anti_join_seen
from clicksieve.schemas import EVENTS_SCHEMA, FEED_SCHEMA
from clicksieve.sources.storage import materialize, scratch_scope
from clicksieve.sources.tables import (
    append_commit,
    read_partitions,
    create_partitioned_writer,
)

_LINE_KEY_SCHEMA = StructType([FEED_SCHEMA[name] for name in feed.LINE_KEY])
INGESTED_LINE_SCHEMA = StructType(
    [*_LINE_KEY_SCHEMA, *(field for field in EVENTS_SCHEMA if field.name != "id")]
)

# The ledger is partitioned by batch id range. Ranges wrap around and share partitions after _RANGES.
_BATCHES_PER_RANGE, _RANGES = 1024, 16_384
_LEDGER_SCHEMA = (
    StructType(list(_LINE_KEY_SCHEMA))
    .add("commit", LongType())
    .add("batch_range", IntegerType())
)


def ingest_feed(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataStreamWriter:
    """Ingest each line exactly once: append valid lines parsed, and quarantine the rest raw with their violations.

    A line may be redelivered at any time, so a ledger inside the table records every line key for
    deduplication. Each micro-batch reads only the ledger partitions for the feed batch ids it contains.
    """
    ledger_path = f"{table_path}/_log/lines"
    batch_range = expr(
        f"int(pmod(batch_id div {_BATCHES_PER_RANGE}, {_RANGES})) AS batch_range"
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_ranges = [
            row.batch_range for row in batch_df.select(batch_range).distinct().collect()
        ]
        # On a retry, the ledger may already contain this micro-batch's own keys.
        seen_keys = read_partitions(
            batch_df.sparkSession,
            ledger_path,
            _LEDGER_SCHEMA,
            "batch_range",
            batch_ranges,
        )
        new_lines = anti_join_seen(
            batch_df.distinct(),
            seen_keys.filter(col("commit") < batch_id),
            feed.LINE_KEY,
        )
        parsed = feed.parse_feed_lines(
            new_lines, *feed.LINE_KEY, struct(*FEED_SCHEMA.names).alias("delivered")
        )
        is_valid = col("breaches").isNull()
        parsed = materialize(
            parsed.withColumn("delivered", when(~is_valid, col("delivered"))), "lines"
        )

        append_commit(
            parsed.filter(is_valid).select(*INGESTED_LINE_SCHEMA.names),
            table_path,
            batch_id,
            "event_date",
        )
        append_commit(
            parsed.filter(~is_valid).select("delivered.*", "breaches"),
            quarantine_path,
            batch_id,
        )
        new_keys = parsed.select(
            *feed.LINE_KEY, lit(batch_id).cast("long").alias("commit"), batch_range
        )
        create_partitioned_writer(new_keys, "batch_range").mode("append").parquet(
            ledger_path
        )

    return lines.writeStream.foreachBatch(process_batch)
