"""Repeated keys: resent events, shared event ids and orders that were counted again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct
from pyspark.sql.types import StringType

from clicksieve.functions.events import event_key, is_event
from clicksieve.functions.text import fold, is_filled
from clicksieve.operators.skew import with_group_aggregates
from clicksieve.schemas import PAYLOAD_FIELDS


def duplicate_keys(rows: DataFrame, column: str) -> DataFrame:
    """The non-null values on more than one row, with their ``count``; text in its smallest spelling."""
    key = (
        fold(column)
        if isinstance(rows.schema[column].dataType, StringType)
        else col(column)
    )
    return (
        rows.filter(col(column).isNotNull())
        .groupBy(key.alias("_key"))
        .agg(F.min(column).alias(column), count("*").alias("count"))
        .filter(col("count") > 1)
        .drop("_key")
    )


def top_duplicate_keys(rows: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` most repeated values."""
    return duplicate_keys(rows, column).orderBy(desc("count"), column).limit(k)


def with_first_copy(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the lowest id (``first_id``) and the number of ``copies`` to rows whose key repeats."""
    return with_group_aggregates(
        rows,
        keys,
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        having=col("copies") > 1,
    )


def mark_copies(events: DataFrame) -> DataFrame:
    """Add the id of the row that stands for each event (``kept_id``) and how many ``copies`` it has."""
    marked = with_first_copy(events.select("*", event_key()), ["event_key"])
    return marked.select(
        *events.columns,
        coalesce("first_id", "id").alias("kept_id"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Every repeated event id. One variant means plain resends; more mean events that share an id."""
    variants = (
        with_first_copy(events.select("*", event_key()), ["event_key"])
        .filter(col("first_id").isNotNull())
        .groupBy("first_id", *PAYLOAD_FIELDS)
        .agg(
            F.min("event_id").alias("event_id"),
            count("*").alias("copies"),
            F.max("id").alias("last_id"),
        )
    )
    ids = variants.groupBy("first_id").agg(
        F.min("event_id").alias("event_id"),
        F.sum("copies").alias("occurrences"),
        F.max("last_id").alias("last_id"),
        count("*").alias("variants"),
    )
    surplus = (col("occurrences") - 1).alias("surplus")
    return ids.select(
        "event_id", "occurrences", surplus, "first_id", "last_id", "variants"
    )


def repeated_transactions(events: DataFrame) -> DataFrame:
    """Purchases that repeat the order id of an earlier one, and how they compare with that original."""
    purchases = events.filter(
        is_event("purchase") & is_filled("transaction_id")
    ).select(
        "id",
        "transaction_id",
        "currency",
        "value",
        event_key(),
        fold("transaction_id").alias("order_key"),
        fold("currency").alias("currency_key"),
    )
    orders = with_group_aggregates(
        purchases,
        ["order_key"],
        F.min(struct("id", "event_key", "value", "currency_key")).alias("original"),
        count("*").alias("copies"),
        having=col("copies") > 1,
    )
    return orders.filter("id > original.id").selectExpr(
        "id",
        "transaction_id",
        "currency",
        "value",
        "original.id AS original_id",
        "coalesce(event_key = original.event_key, false) AS same_event_id",
        "value <=> original.value AND currency_key <=> original.currency_key AS same_amount",
    )
