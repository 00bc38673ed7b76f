"""Exact top-k search by inner product, with vector-approximation files (Weber, Schek and Blott, 1998).

The index quantises each dimension into equal-frequency cells and stores every vector's cell indices
alongside the vector. A search first scans the cells to get a lower and an upper bound on each score.
It then computes exact scores in descending order of upper bound, and stops early once the k-th best
score exceeds the next bound.

Vectors are partitioned into pages of bounded size, each quantised separately, and queries into blocks of
bounded size. A task searches one (page, block) pair, so neither side is ever collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from clicksieve.sources.storage import materialize

_QUERY_BATCH_SIZE = 64

# Relative padding added to each cell, so that rounding errors cannot make a bound too tight.
_EPSILON = 1e-9


@dataclass(frozen=True)
class ApproximationFile:
    """A materialized index with one row per page, holding its ids, vectors, cell indices and cell edges."""

    pages: DataFrame
    n_pages: int
    component_type: str


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component to floor(scale * x), so scores are exact integers. Non-finite values become null."""
    return transform(
        vector.cast("array<double>"), lambda x: when(_is_finite(x), floor(x * scale))
    )


def build_index(
    vectors: DataFrame,
    bits: int = 6,
    page_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ApproximationFile:
    """Index every valid row, with ``2 ** bits`` cells per dimension. Ids must be integers.

    A row is dropped if its id or vector is null, or if a component is null or not finite. Shorter
    vectors are zero-padded. Rows are not deduplicated, so each duplicate is a separate candidate.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has 1 to 8 bits")
    component_type = "long" if _has_integers(vectors, vector_col) else "double"
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col, component_type)
    n_pages = valid_df.count() // page_rows + 1

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield _index_page(pa.concat_batches(batches), bits)

    # Round-robin partitioning keeps the pages balanced, even with many duplicate rows.
    paged_df = valid_df.repartition(n_pages).withColumn("page", spark_partition_id())
    schema = "page int, dimensions int, ids binary, vectors binary, cells binary, edges binary"
    return ApproximationFile(
        materialize(paged_df.mapInArrow(index_partition, schema), "vector-pages"),
        n_pages,
        component_type,
    )


def search(
    index: ApproximationFile,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to k highest-scoring matches per query, as ``query_id``, ``rank``, the id column and ``score``.

    Ranks start at 1 and ties are broken by ascending id. Scores of integer vectors are exact, and are
    clamped to the range of a long. Queries are validated like indexed vectors: invalid ones are dropped,
    and the rest are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if index.component_type == "long" and not _has_integers(queries, vector_col):
        raise TypeError("an index of integer vectors takes integer queries")
    valid_queries = materialize(
        _filter_valid_vectors(
            queries, id_col, vector_col, index.component_type
        ).distinct(),
        "queries",
    )
    n_blocks = valid_queries.count() // block_rows + 1
    blocks = (
        valid_queries.withColumn("query", xxhash64("id", "vector"))
        .withColumn("block", pmod("query", lit(n_blocks)).cast("int"))
        .withColumn("page", explode(sequence(lit(0), lit(index.n_pages - 1))))
    )
    pages = index.pages.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )

    def search_page(page: pa.Table, block: pa.Table) -> pa.Table:
        return _search_page(page, block, k, exclude_own_id)

    cogrouped = pages.groupBy("page", "block").cogroup(blocks.groupBy("page", "block"))
    matches = cogrouped.applyInArrow(
        search_page, f"query_id long, query long, id long, score {index.component_type}"
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(desc("score"), "id")
    ranked = matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", col("id").alias(id_col), "score")


class Page:
    """Vectors and their approximations: ``cells`` holds cell indices, and ``edges`` has one column per dimension."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, edges: np.ndarray
    ) -> None:
        self.ids, self.vectors = ids, vectors
        dimensions = np.arange(cells.shape[1])
        low = edges[:-1][cells, dimensions]
        high = edges[1:][cells, dimensions]
        self.centres = (low + high) / 2
        self.radii = (high - low) / 2 + _EPSILON * (np.abs(low) + np.abs(high))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each (query, vector) pair, using only the cells."""
        queries = queries.astype(np.float64)
        approx_scores = queries @ self.centres.T
        max_error = np.abs(queries) @ self.radii.T
        lower_bounds = approx_scores - max_error
        upper_bounds = approx_scores + max_error
        if self.vectors.dtype == np.int64:
            return np.minimum(lower_bounds, 2.0**63), np.maximum(
                upper_bounds, -(2.0**63)
            )
        return lower_bounds, upper_bounds

    def top(
        self,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
        rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top k among the given rows."""
        if len(rows) > k:
            rows = rows[upper_bounds[rows] >= np.partition(lower_bounds[rows], -k)[-k]]
        pending = rows[np.argsort(-upper_bounds[rows], kind="stable")]
        top_rows = pending[:0]
        scores = np.zeros(0, self.vectors.dtype)
        batch_size = k
        while len(pending) and (
            len(top_rows) < k or upper_bounds[pending[0]] >= scores[-1]
        ):
            top_rows = np.append(top_rows, pending[:batch_size])
            scores = np.append(scores, self.read(pending[:batch_size], query))
            order = np.lexsort((~self.ids[top_rows], scores))[::-1][:k]
            top_rows = top_rows[order]
            scores = scores[order]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
        return top_rows, scores

    def read(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute the exact scores of the given rows."""
        vectors = self.vectors[rows]
        scores = (vectors * query).sum(axis=1)
        if vectors.dtype == np.int64:
            for row in np.flatnonzero(
                np.abs(vectors.astype(np.float64)) @ np.abs(query.astype(np.float64))
                > 2.0**62
            ):
                scores[row] = min(
                    max(vectors[row].astype(object) @ query.astype(object), -(2**63)),
                    2**63 - 1,
                )
        return scores


def quantise_vectors(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index of each component and the cell edges of each dimension."""
    values = vectors.astype(np.float64)
    edges = np.sort(values, axis=0)[
        np.linspace(0, len(values) - 1, 2**bits + 1).astype(int)
    ]
    cells = np.empty(values.shape, np.uint8)
    for dimension in range(values.shape[1]):
        cells[:, dimension] = np.searchsorted(
            edges[1:-1, dimension], values[:, dimension]
        )
    return cells, edges


def _is_finite(value: Column) -> Column:
    return coalesce(F.abs(value.cast("double")) < float("inf"), lit(False))


def _has_integers(df: DataFrame, vector_col: str) -> bool:
    return isinstance(df.schema[vector_col].dataType.elementType, IntegralType)


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, component_type: str
) -> DataFrame:
    renamed_df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    valid_df = renamed_df.where(col("id").isNotNull() & forall("vector", _is_finite))
    return valid_df.withColumn("vector", col("vector").cast(f"array<{component_type}>"))


def _to_matrix(vectors: pa.ListArray, dimensions: int | None = None) -> np.ndarray:
    """Stack the vectors as rows, zero-padded or truncated to ``dimensions`` (default: the longest length)."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=1), dimensions or 1)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _index_page(batch: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    vectors = _to_matrix(batch["vector"])
    cells, edges = quantise_vectors(vectors, bits)
    arrays = {
        "ids": batch["id"].to_numpy(),
        "vectors": vectors,
        "cells": cells,
        "edges": edges,
    }
    metadata = {
        "page": batch["page"][:1],
        "dimensions": pa.array([vectors.shape[1]], pa.int32()),
    }
    return pa.record_batch(
        metadata | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _search_page(
    page_table: pa.Table, block: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    score_type = block.schema.field("vector").type.value_type
    query_indices, ids, scores = [], [], []
    for row in page_table.to_pylist():
        dtypes = {
            "vectors": score_type.to_pandas_dtype(),
            "cells": np.uint8,
            "edges": np.float64,
        }
        matrices = {
            name: np.frombuffer(row[name], dtypes[name]).reshape(-1, row["dimensions"])
            for name in dtypes
        }
        page = Page(np.frombuffer(row["ids"], np.int64), **matrices)
        queries = _to_matrix(block["vector"].combine_chunks(), row["dimensions"])
        query_ids = block["id"].to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            for query_idx, (lower_bounds, upper_bounds) in enumerate(
                zip(*page.bounds(queries[start : start + _QUERY_BATCH_SIZE])), start
            ):
                candidates = np.flatnonzero(
                    (page.ids != query_ids[query_idx]) | (not exclude_own_id)
                )
                top_rows, top_scores = page.top(
                    queries[query_idx], lower_bounds, upper_bounds, k, candidates
                )
                query_indices += [query_idx] * len(top_rows)
                ids += page.ids[top_rows].tolist()
                scores += top_scores.tolist()
    query_keys = block.select(["id", "query"]).take(pa.array(query_indices, pa.int64()))
    matches = {"id": pa.array(ids, pa.int64()), "score": pa.array(scores, score_type)}
    return pa.table(
        {"query_id": query_keys["id"], "query": query_keys["query"]} | matches
    )
