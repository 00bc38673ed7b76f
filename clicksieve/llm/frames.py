"""Helpers for adding result columns to document DataFrames with arbitrary schemas and ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    md5,
    struct,
    unhex,
    xxhash64,
)

from clicksieve.session import session_settings
from clicksieve.sources.storage import materialize_result


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> Column:
    """Hash id and text into a 16-byte key that distinguishes rows with null or duplicate ids, or duplicate texts."""
    return unhex(md5(concat_ws(":", xxhash64(id_col), col(text_col))))


def with_struct_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    The struct goes through ``explode``, which stops the optimizer from inlining it into each later use.
    """
    struct_col = unique_column_name(docs, "fields")
    return _flatten_struct(
        docs.withColumn(struct_col, explode(array(fields))), struct_col
    )


def join_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    fields_fn: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results`` on the key and add the fields of ``fields_fn(row)``; the row is null if unmatched."""
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "result")
    result_structs = results.select(
        col("key").alias(key_col), struct("*").alias(result_col)
    )
    joined = docs.withColumn(key_col, key).join(result_structs, key_col, "left")
    return with_struct_fields(joined, fields_fn(col(result_col))).drop(
        key_col, result_col
    )


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def run_steps(
    spark: SparkSession, steps: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Run a job with several materialized steps and keep only its final result in the shared scratch directory.

    A step's shuffle files are cleaned up as soon as its table is written, because recovery from a lost
    executor reads that table and never the upstream shuffles.
    """
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return materialize_result(spark, steps, purpose)
