"""Publish cleansed copies of the events and quarantine rejected rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicksieve.operators import feed
from clicksieve.operators.duplicates import mark_duplicates
from clicksieve.operators.repair import repair_events
from clicksieve.schemas import FEED_SCHEMA
from clicksieve.sources.storage import materialize, scratch_scope
from clicksieve.sources.tables import read_events, read_table, replace_table


@scratch_scope()
def publish_deduplicated(
    spark: SparkSession, events_path: str, kept_path: str, quarantine_path: str
) -> DataFrame:
    """Deduplicate by event id, keeping the lowest ``id``, and quarantine duplicates with the retained row's id."""
    marked = materialize(mark_duplicates(read_events(spark, events_path)), "copies")
    is_retained = col("id") == col("kept_id")
    replace_table(marked.filter(~is_retained).drop("copies"), quarantine_path)
    return replace_table(
        marked.filter(is_retained).drop("kept_id"), kept_path, "event_date"
    )


@scratch_scope()
def publish_repaired(
    spark: SparkSession, events_path: str, repaired_path: str
) -> DataFrame:
    """Write the events with missing sessions and channels filled in, flagging the filled fields."""
    return replace_table(
        repair_events(read_events(spark, events_path)), repaired_path, "event_date"
    )


@scratch_scope()
def publish_audited_batches(
    spark: SparkSession, feed_path: str, output_path: str, as_of: datetime
) -> DataFrame:
    """Publish loadable batches that pass every high-severity check, and quarantine failing batches in full.

    Writes the ``published``, ``held`` and ``decisions`` tables under ``output_path``, and returns ``decisions``.
    """
    lines = materialize(
        feed.deduplicate_lines(read_table(spark, feed_path, FEED_SCHEMA)), "lines"
    )
    decisions = replace_table(
        feed.audit_batches(feed.accepted_lines(lines), as_of),
        f"{output_path}/decisions",
    )

    def filter_by_decision(decision: str) -> DataFrame:
        batches = decisions.filter(col("decision") == decision)
        return feed.filter_lines_by_batch(
            lines.select(*feed.TYPED_LINE_COLUMNS), batches, "left_semi"
        )

    replace_table(
        filter_by_decision("PUBLISH"), f"{output_path}/published", "event_date"
    )
    replace_table(filter_by_decision("HOLD"), f"{output_path}/held")
    return decisions
