"""Helpers for building small document tables. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "result",
    "fields",
    "id",
    "row",
    "node",
    "draw",
    "prediction",
    "identity",
    "cut",
    "_salt",
    "a.b",
)


def generate_text(
    seed: object,
    n_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu we xa yo zi bé",
) -> str:
    """Generate random words of two to four syllables. The output is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, a duplicate row and a duplicate id."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "12 34",
        "😀 \x00 漢字 Ünï",
        generate_text("long", 30_000),
    ]
    rows = [(first_id + i, text, "en", "src0") for i, text in enumerate(texts)]
    dup_row = (first_id + 20, generate_text("twice", 80), "de", "src1")
    dup_id_rows = [
        (first_id + 21, generate_text(seed, 70), "en", None)
        for seed in ("this", "that")
    ]
    return [
        *rows,
        dup_row,
        dup_row,
        *dup_id_rows,
        (None, generate_text("no id", 60), None, "src1"),
        (None, None, None, None),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each name in CONFLICTING_COLUMNS, with the name as its literal value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_jvm_only(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "InArrow", "ExistingRDD")
    )
