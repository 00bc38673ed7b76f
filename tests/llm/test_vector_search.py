import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clicksieve.llm.queries import nearest_vectors
from clicksieve.llm.statements import NEAREST_VECTORS
from clicksieve.llm.vector_search import (
    Page,
    quantise_vectors,
    build_index,
    search,
    to_fixed_point,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows, element_type=pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scored = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(("bits", "component"), [(1, pa.int64()), (8, pa.float64())])
def test_search_across_pages_and_blocks_matches_brute_force_with_ties_and_duplicates(
    spark, bits, component
):
    vectors = (
        np.random.default_rng(bits).integers(-3, 4, (400, 6)).tolist()
        + [[3] * 6] * 200
        + [[0] * 6]
    )
    rows = list(enumerate(vectors))
    index = build_index(make_vectors_df(spark, rows, component), bits, page_rows=100)
    neighbours = search(
        index,
        make_vectors_df(spark, rows[::20], component),
        7,
        exclude_own_id=True,
        block_rows=8,
    )
    assert index.n_pages == 7 and sorted(neighbours.collect()) == list(
        brute_force_top_k(rows, rows[::20], 7)
    )


def test_score_bounds_prune_most_exact_vector_reads(monkeypatch):
    vectors = np.random.default_rng(0).integers(-128, 128, (5000, 64))
    page = Page(np.arange(5000), vectors, *quantise_vectors(vectors, 6))
    rows_read = []
    monkeypatch.setattr(
        page,
        "read",
        lambda rows, query: rows_read.extend(rows) or vectors[rows] @ query,
    )
    lower_bounds, upper_bounds = page.bounds(vectors[0])
    scores = vectors @ vectors[0]
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
    assert (
        page.top(vectors[0], lower_bounds, upper_bounds, 5, np.arange(5000))[1].tolist()
        == sorted(scores)[:-6:-1]
    )
    assert len(rows_read) < 100


def test_invalid_and_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 0.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.3]),
        (0, [1.0, -0.3]),
        (5, []),
        (6, [0.9]),
        (7, [0.5, 0.5, 8.0]),
        (8, [3e38, 0.0]),
    ]
    vectors = make_vectors_df(spark, invalid_rows + valid_rows, pa.float32())
    vectors = with_conflicting_columns(
        vectors.withColumn("embedding", to_fixed_point(col("embedding"), 2))
    )
    neighbours = search(
        build_index(vectors), vectors.filter("vec_id < 5"), 9, exclude_own_id=True
    )
    assert neighbours.collect() == [
        (0, 1, 8, 2**63 - 1),
        (0, 2, 6, 2),
        (0, 3, 7, 1),
        (0, 4, 5, 0),
    ]


def test_empty_tables(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [2])])
    assert (
        search(build_index(empty_df), single_row_df, 3).collect()
        == search(build_index(single_row_df), empty_df, 3).collect()
        == []
    )
    assert search(build_index(single_row_df), single_row_df, 3).collect() == [
        (1, 1, 1, 4)
    ]


def test_sample_table(spark, large_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_dir}/embeddings.parquet").create_view("embeddings")
    assert_same_rows(
        nearest_vectors(spark, large_dir),
        connection.sql(NEAREST_VECTORS).to_arrow_table(),
    )
