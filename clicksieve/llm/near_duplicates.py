"""Group near-duplicate documents using similarity sketches, LSH banding and exact verification.

Exact duplicates are first collapsed into one node. Nodes that share a band bucket are candidates, but a
bucket's pairs are never enumerated, since one bucket may hold a third of the corpus:

1. Compare each member with its bucket's smallest node, the *pivot*. This is linear and already connects
   nearly all of a large cluster of near-duplicates.
2. Prune large groups that remain disconnected, such as pages sharing boilerplate, with an exact upper
   bound on similarity: a member with too many shingles exclusive to it cannot match any other member.
3. Compare only the members outside a pivot's largest component with all of the pivot's members. Members
   of the same component need no additional edge, so no candidate match is lost.

For comparison, members are split into blocks of bounded size. Each task takes a pair of blocks (a *tile*),
compares full shingle sets, and returns only the edges needed to connect the matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from clicksieve.llm.arrays import hash_words, iter_chunks, mix64
from clicksieve.llm.expressions import record, text_or_empty
from clicksieve.llm.frames import row_key, run_steps, unique_column_name, join_results
from clicksieve.llm.similarity_sketch import Banding, sketch_sets
from clicksieve.operators.identity import connected_components
from clicksieve.operators.skew import salted_join, collect_salts, with_group_aggregates
from clicksieve.sources.storage import materialize

BLOCK_BYTES = 1 << 18

# Per-row overhead added to each text's size, which limits the number of short texts in a block.
_ROW_BYTES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate recall settings for near-duplicate detection.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text's shingle set contains its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two texts match
    if their Jaccard similarity is at least ``threshold``. Candidate generation misses a pair exactly at the
    threshold with probability at most about ``max_miss``; matches are never false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 256
    max_miss: float = 1e-5
    seed: int = 0

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as (numerator, denominator), for comparison in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def shingles(self, text: bytes) -> Iterable[tuple[bytes, ...]]:
        """Return the text's shingles in order, including duplicates."""
        words = text.lower().split()
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of the text's shingles."""
        word_hashes = hash_words(text.lower().split())
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * 0x9E3779B97F4A7C15 + word_hashes[offset:]
        hashes = np.sort(mix64(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` (true for rows with that id).

    Texts that are null or contain no words have no shingles and match nothing; long texts are not truncated.
    ``component_id`` is null only if all ids in the component are null. Rows that share an id are each matched
    on their own text, so duplicate rows get identical results. Empty input returns no rows, and input columns
    with the same names as the added columns are overwritten.
    """

    def build_fields(result: Column) -> Column:
        is_representative = result.first.id.eqNullSafe(col(id_col))
        return record(
            n_shingles=result.n_shingles,
            component_id=result.first.id,
            kept=is_representative,
        )

    groups = _compute_groups(docs, similarity, block_bytes, id_col, text_col)
    return join_results(docs, row_key(id_col, text_col), groups, build_fields)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`near_duplicate_groups` group, even if rows repeat."""
    key_col = unique_column_name(docs, "key")
    groups = _compute_groups(docs, similarity, block_bytes, id_col, text_col)
    representatives = groups.filter("key = first.key").select(col("key").alias(key_col))
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    return (
        keyed_docs.join(representatives, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _compute_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row key with its ``n_shingles`` and the id and key of its group's representative (``first``)."""
    text = text_or_empty(text_col).cast("binary")
    rows = docs.select(
        row_key(id_col, text_col).alias("key"),
        col(id_col).alias("id"),
        text.alias("text"),
    )

    def build_groups() -> DataFrame:
        content_hash = unhex(sha2("text", 256)).alias("content")
        sketches = rows.select(
            "key", "id", content_hash, _sketch(similarity).alias("sketch")
        )
        sketches = materialize(
            sketches.select("key", "id", "content", "sketch.*"), "sketches"
        )
        distinct_texts = (
            sketches.filter("n_shingles > 0")
            .groupBy("content")
            .agg(
                F.min("key").alias("key"),
                first("buckets").alias("buckets"),
                collect_salts("key"),
            )
        )
        nodes = materialize(
            distinct_texts.withColumn("node", monotonically_increasing_id()), "texts"
        )
        components = _with_component(
            nodes, _find_roots(rows, nodes, similarity, block_bytes)
        ).drop("key", "buckets")
        members = salted_join(
            sketches.drop("buckets").distinct(), components, ["content"], "key", "left"
        )
        members = materialize(
            members.select("key", "id", "n_shingles", "component"), "members"
        )
        sort_key = record(unnamed=col("id").isNull(), id=col("id"), key=col("key"))
        grouped = with_group_aggregates(
            members, ["component"], F.min(sort_key).alias("first"), spread_by="key"
        )
        return grouped.select(
            "key", "n_shingles", coalesce("first", sort_key).alias("first")
        )

    return run_steps(docs.sparkSession, build_groups, "near-duplicates")


def _sketch(similarity: SimilarityConfig) -> Column:
    banding = Banding.for_threshold(
        similarity.threshold, similarity.coordinates, similarity.max_miss
    )

    @arrow_udf("struct<n_shingles:long,buckets:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes = np.zeros(len(texts), np.int64)
        buckets = np.zeros((len(texts), banding.bands), np.int64)
        for chunk in iter_chunks(texts, portion_bytes=1 << 18):
            sets = [
                similarity.shingle_hashes(text) for text in texts[chunk].to_pylist()
            ]
            sizes[chunk] = list(map(len, sets))
            sketches = sketch_sets(
                np.concatenate(sets),
                sizes[chunk],
                banding.bands * banding.rows,
                similarity.seed,
            )
            buckets[chunk] = banding.buckets(sketches)
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * banding.bands, buckets.ravel()
        )
        return pa.StructArray.from_arrays(
            [sizes, bucket_lists], ["n_shingles", "buckets"]
        )

    return sketch("text")


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots.toDF("node", "root"), "node", "left").withColumn(
        "component", coalesce("root", "node")
    )


def _find_roots(
    rows: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component."""
    bucketed = with_group_aggregates(
        nodes.select("node", explode("buckets").alias("bucket")),
        ["bucket"],
        F.min("node").alias("pivot"),
        F.count("*").alias("size"),
        having=col("size") > 1,
        spread_by="node",
    )
    # Each pivot is included in its own members.
    members = materialize(
        bucketed.dropna(subset="pivot").select("pivot", "node").distinct(), "candidates"
    )
    candidate_keys = nodes.join(members, "node", "left_semi").select("key", "node")
    texts = (
        rows.join(candidate_keys, "key").dropDuplicates(["key"]).select("node", "text")
    )
    texts = materialize(
        texts.withColumn("weight", length("text") + _ROW_BYTES), "candidate-texts"
    )
    members = members.join(texts.select("node", "weight"), "node")

    def verify_candidates(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(texts, "node").withColumn("tile", explode("tiles"))
        return (
            tiles.select("pivot", "tile.*", "node", "component", "text")
            .groupBy("pivot", "left_block", "right_block")
            .applyInArrow(
                lambda tile: _find_spanning_edges(tile, similarity),
                "high long, low long",
            )
        )

    roots = connected_components(
        verify_candidates(_pair_with_pivots(members, block_bytes))
    )
    unresolved = _filter_unresolved_members(
        _with_component(members.filter("node <> pivot"), roots)
    )
    if not (oversized := unresolved.filter(col("load") > block_bytes)).isEmpty():
        pruned = _prune_candidates(oversized, texts, similarity).unionByName(
            unresolved.filter(col("load") <= block_bytes)
        )
        unresolved = materialize(pruned, "linkable")
    extra_edges = materialize(
        verify_candidates(_against_each_other(unresolved, block_bytes)), "further-links"
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.unionByName(extra_edges))
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep the members of pivot groups that span multiple components, adding the group's total size as ``load``."""
    load = F.sum("weight").alias("load")
    is_split = (F.min("component") < F.max("component")).alias("is_split")
    flagged = with_group_aggregates(
        members, ["pivot"], load, is_split, having=col("is_split"), spread_by="node"
    )
    return materialize(
        flagged.filter("is_split").select(
            "pivot", "node", "component", "weight", "load"
        ),
        "unsettled",
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could reach the similarity threshold with another member of their pivot group.

    A shingle exclusive to one text is in none of its intersections and all of its unions, which gives an
    upper bound on Jaccard similarity. Hash collisions can only loosen the bound.
    """

    @arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        hashes = [
            similarity.shingle_hashes(text.as_py()).view(np.int64) for text in batch
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    exclusive_counts = (
        texts.join(members, "node", "left_semi")
        .select("node", hash_shingles("text").alias("hashes"))
        .select(
            "node",
            size("hashes").cast("long").alias("size"),
            explode_outer("hashes").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("node", "size")
        .agg(F.count("*").alias("own"))
    )
    with_counts = materialize(
        members.join(exclusive_counts, "node", "left").fillna({"own": 0}),
        "own-shingles",
    )
    numerator, denominator = similarity.ratio()
    can_match = expr(
        f"own = 0 OR (size - own) * {denominator} >= (size + fewest_own) * {numerator}"
    )
    with_min_count = with_group_aggregates(
        with_counts, ["pivot"], F.min("own").alias("fewest_own"), spread_by="node"
    )
    return with_min_count.filter(can_match).select(*members.columns)


def _tile(block: Column, other_block: Column) -> Column:
    """Build a struct identifying a block pair and which side of the comparison ``block`` is on."""
    block_pair = {
        "left_block": least(block, other_block),
        "right_block": greatest(block, other_block),
    }
    return record(
        **block_pair, on_left=block <= other_block, on_right=block >= other_block
    )


def _pair_with_pivots(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign tiles that pair each pivot, as block -1, with every block of its members."""
    n_blocks = ceil(F.sum("weight") / block_bytes).alias("blocks")
    pivot_tiles = transform(
        sequence(lit(0), col("blocks") - 1), lambda block: _tile(lit(-1), block)
    )
    member_tiles = array(_tile(pmod(xxhash64("node"), "blocks"), lit(-1)))
    tiles = when(col("node") == col("pivot"), pivot_tiles).otherwise(member_tiles)
    with_counts = with_group_aggregates(members, ["pivot"], n_blocks, spread_by="node")
    return with_counts.select(
        "pivot", "node", col("node").alias("component"), tiles.alias("tiles")
    )


def _against_each_other(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign tiles that pair the blocks outside a pivot's largest component with each other and with those inside."""
    block_counts = (
        members.groupBy("pivot", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "component")).component.alias("main"),
            ceil(F.max("weight") / block_bytes).alias("inner"),
            ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("outer"),
        )
        .filter(col("outer") > 0)
        .join(members.groupBy("pivot").agg(collect_salts("node")), "pivot")
    )
    in_main = col("component") == col("main")
    n_inner = col("inner")
    n_outer = col("outer")
    node_hash = xxhash64("node")
    block = when(in_main, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_main, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tiles = transform(paired_blocks, lambda other_block: _tile(block, other_block))
    return salted_join(members, block_counts, ["pivot"], "node").select(
        "pivot", "node", "component", tiles.alias("tiles")
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's left and right texts, and return edges that merge the components of matching texts."""
    tile = tile.sort_by("node")
    shingle_ids = defaultdict(count().__next__)
    shingle_sets = (set(similarity.shingles(text)) for text in tile["text"].to_pylist())
    encoded_sets = [
        np.fromiter(map(shingle_ids.__getitem__, shingles), np.intp)
        for shingles in shingle_sets
    ]
    sizes = np.array(list(map(len, encoded_sets)))
    components = tile["component"].to_numpy().copy()
    left = np.flatnonzero(tile["on_left"].to_numpy())
    right = np.flatnonzero(tile["on_right"].to_numpy())
    edges = []
    if len(right):
        numerator, denominator = similarity.ratio()
        right_shingles = np.concatenate([encoded_sets[row] for row in right])
        right_offsets = np.cumsum(sizes[right]) - sizes[right]
        for row in left:
            if not (is_disconnected := components[right] != components[row]).any():
                continue
            has_shingle = np.zeros(len(shingle_ids), bool)
            has_shingle[encoded_sets[row]] = True
            overlap = np.add.reduceat(has_shingle[right_shingles], right_offsets)
            is_similar = overlap * denominator >= numerator * (
                sizes[row] + sizes[right] - overlap
            )
            if len(
                matched_components := components[right[is_disconnected & is_similar]]
            ):
                root, *to_merge = np.union1d(
                    matched_components, components[row]
                ).tolist()
                edges += [(component, root) for component in to_merge]
                components[np.isin(components, to_merge)] = root
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["high", "low"])
