"""Run batched top-k neighbour search for seed documents across the shards of a persisted BM25 index.

Documents are numbered consecutively across shards. A *hit* packs a score and a document number into one
64-bit integer that sorts by score, with ties ranking the lowest document number highest. Zero means no hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicksieve.llm.arrays import split_rows
from clicksieve.llm.bm25 import QUERY_BATCH_SIZE, TermFrequencyLists, Queries
from clicksieve.session import session_settings
from clicksieve.sources.storage import create_scratch_folder, scratch_scope

_DOC_NUMBER_BITS = 32
_MAX_DOC_NUMBER = (1 << _DOC_NUMBER_BITS) - 1

# A full shard exceeds this limit, so it gets its own Arrow batch regardless of how many shards a task searches.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}

# Compact the index once the documents still needed account for less than this fraction of its tokens.
_SHRINK_THRESHOLD = 0.6


class ShrinkingIndex:
    """A persisted index that is compacted as documents are no longer needed, so later searches read less data.

    A document can be dropped once a search uses it as neither a candidate nor a seed. The rest keep their numbers
    and weights, so scores are unchanged. ``build`` returns the shards; ``lengths`` holds per-document token counts.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[[], DataFrame], lengths: np.ndarray
    ) -> None:
        folder = create_scratch_folder(spark, "index")
        self.spark = spark
        self.paths = cycle([f"{folder}/even", f"{folder}/odd"])
        self.lengths = lengths
        self.held = np.ones(len(lengths), bool)
        with scratch_scope():
            self.shards = self._stored(build())

    def search(
        self, seeds: list[int], is_candidate: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Return the top ``depth`` candidates that share a term with each seed document, by descending score."""
        is_seed = np.zeros(len(is_candidate), bool)
        is_seed[seeds] = True
        needed = is_candidate | is_seed
        if not self.held[needed].all():
            raise ValueError("a document that was used up cannot be searched again")
        with session_settings(self.spark, _SMALL_BATCH_SETTINGS):
            if self.lengths.sum(where=needed) < _SHRINK_THRESHOLD * self.lengths.sum(
                where=self.held
            ):
                self.shards = self._stored(
                    _map_shards(
                        self.shards, needed, _shrink_shard, self.shards.schema.toDDL()
                    )
                )
                self.held = needed
            seed_terms = _map_shards(
                self.shards, is_seed, _get_seed_terms, "document long, terms binary"
            ).toArrow()
        terms_by_seed = dict(
            zip(seed_terms["document"].to_pylist(), seed_terms["terms"])
        )
        queries = [
            np.frombuffer(terms_by_seed[seed].as_buffer(), np.int64) for seed in seeds
        ]
        return find_top_neighbours(self.shards, queries, is_candidate, depth)

    def _stored(self, shards: DataFrame) -> DataFrame:
        """Write and reload the shards, one per file, since Parquet buffers many rows of a file in memory at once."""
        shards.write.option("maxRecordsPerFile", 1).parquet(
            path := next(self.paths), mode="overwrite"
        )
        return self.spark.read.schema(shards.schema).parquet(path)


def _map_shards(
    index: DataFrame,
    doc_mask: np.ndarray,
    func: Callable[[dict, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``func`` on each shard that contains selected documents, passing the shard's slice of ``doc_mask``."""
    packed_mask = np.packbits(doc_mask)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(shard, shard_mask)
            for shard, shard_mask in _iter_marked_shards(batches, packed_mask)
        )

    return index.coalesce(
        index.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(map_partition, schema)


def _iter_marked_shards(
    batches: Iterable[pa.RecordBatch], packed_mask: np.ndarray
) -> Iterator[tuple[dict, np.ndarray]]:
    doc_mask = np.unpackbits(packed_mask).view(bool)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        shard_mask = doc_mask[shard["first"] : shard["first"] + shard["size"]]
        if shard_mask.any():
            yield shard, shard_mask


def _shrink_shard(shard: dict, needed: np.ndarray) -> pa.RecordBatch:
    pruned = (postings := TermFrequencyLists.from_bytes(shard["lists"])).only(needed)
    idf = np.frombuffer(shard["rarity"], np.float32)[
        np.searchsorted(postings.terms, pruned.terms)
    ]
    return pa.RecordBatch.from_pylist(
        [shard | {"lists": pruned.to_bytes(), "rarity": idf.tobytes()}]
    )


def _get_seed_terms(shard: dict, is_seed: np.ndarray) -> pa.RecordBatch:
    terms = split_rows(*TermFrequencyLists.from_bytes(shard["lists"]).terms_of(is_seed))
    return pa.record_batch(
        {"document": shard["first"] + np.flatnonzero(is_seed), "terms": terms}
    )


class _TopKHits:
    """Running top-k hits per seed. Scores below a seed's threshold in ``floors`` can no longer enter its top k."""

    def __init__(self, n_seeds: int, depth: int) -> None:
        self.depth = depth
        self.kept = defaultdict(bytearray)
        self.floors = np.ones(n_seeds, np.uint32)

    def add_scores(
        self, first_seed: int, scores: np.ndarray, earliness: np.ndarray
    ) -> None:
        """Add a score matrix with one row per consecutive seed, starting at ``first_seed``."""
        bits = scores.view(np.uint32)
        thresholds = self.floors[first_seed : first_seed + len(scores), None]
        mask = bits >= thresholds
        # Raising the thresholds to this batch's k-th best scores is cheaper than building hits only to drop them.
        if np.count_nonzero(mask) > len(scores) * self.depth:
            mask = bits >= np.maximum(
                thresholds,
                np.partition(bits, -self.depth)[:, [-self.depth]],
                out=thresholds,
            )
        flat_indices = np.flatnonzero(mask)
        row_starts = np.arange(len(scores) + 1) * len(earliness)
        offsets = np.searchsorted(flat_indices, row_starts)
        columns = flat_indices - np.repeat(row_starts[:-1], np.diff(offsets))
        hits = memoryview(
            bits.take(flat_indices).astype(np.uint64) << _DOC_NUMBER_BITS
            | earliness.take(columns)
        )
        for seed, (start, end) in enumerate(pairwise(offsets.tolist()), first_seed):
            self.add(seed, hits[start:end])

    def add(self, seed: int, hits: bytes | memoryview) -> None:
        """Buffer hits for a seed, pruning to the top ``depth`` once the buffer exceeds twice that many."""
        self.kept[seed] += hits
        if len(self.kept[seed]) // 8 > 2 * self.depth:
            top_hits = self.of(seed)
            self.kept[seed], self.floors[seed] = (
                bytearray(top_hits.data),
                top_hits.min() >> _DOC_NUMBER_BITS,
            )

    def of(self, seed: int) -> np.ndarray:
        """Return the seed's top ``depth`` hits, unsorted."""
        hits = np.frombuffer(self.kept[seed], np.uint64)
        return (
            hits
            if len(hits) <= self.depth
            else np.partition(hits, -self.depth)[-self.depth :]
        )

    def batches(
        self, serialize: Callable[[np.ndarray], bytes]
    ) -> Iterator[pa.RecordBatch]:
        seeds = list(self.kept)
        for seed_batch in (
            seeds[start : start + QUERY_BATCH_SIZE]
            for start in range(0, len(seeds), QUERY_BATCH_SIZE)
        ):
            yield pa.record_batch(
                {
                    "seed": seed_batch,
                    "hits": [serialize(self.of(seed)) for seed in seed_batch],
                }
            )


def find_top_neighbours(
    index: DataFrame,
    seed_terms: Sequence[np.ndarray],
    is_candidate: np.ndarray,
    depth: int,
) -> list[np.ndarray]:
    """Return the top ``depth`` candidates that share a term with each seed, by descending score.

    Each row of ``index`` is a shard with its ``first`` document number, its ``size``, its posting lists with
    term frequencies (``lists``) and the IDF of each term as 32-bit floats (``rarity``).
    """
    if len(is_candidate) > _MAX_DOC_NUMBER:
        raise ValueError(f"an index holds at most {_MAX_DOC_NUMBER} documents")
    sc = index.sparkSession.sparkContext
    n_seeds = len(seed_terms)
    # Broadcast plain arrays, since broadcast variables do not ship class definitions.
    broadcast = sc.broadcast((tuple(Queries.of(seed_terms)), np.packbits(is_candidate)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(*broadcast.value[0])
        top_hits = _TopKHits(n_seeds, depth)
        for shard, shard_mask in _iter_marked_shards(batches, broadcast.value[1]):
            tie_breakers = (
                _MAX_DOC_NUMBER - shard["first"] - np.flatnonzero(shard_mask)
            ).astype(np.uint64)
            postings = TermFrequencyLists.from_bytes(shard["lists"]).weighted(
                np.frombuffer(shard["rarity"], np.float32)
            )
            for batch_index, scores in enumerate(postings.scores(queries, shard_mask)):
                top_hits.add_scores(
                    batch_index * QUERY_BATCH_SIZE, scores, tie_breakers
                )
        yield from top_hits.batches(np.ndarray.tobytes)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = _TopKHits(n_seeds, depth)
        for row in (row for batch in batches for row in batch.to_pylist()):
            top_hits.add(row["seed"], row["hits"])
        yield from top_hits.batches(_rank_documents)

    schema = "seed long, hits binary"
    n_tasks = sc.defaultParallelism
    with session_settings(index.sparkSession, _SMALL_BATCH_SETTINGS):
        results = (
            index.coalesce(n_tasks)
            .mapInArrow(search, schema)
            .repartition("seed")
            .mapInArrow(merge, schema)
            .toArrow()
        )
    broadcast.destroy()
    return [
        np.frombuffer(results["hits"][row].as_py(), np.uint32)
        for row in np.argsort(results["seed"].to_numpy())
    ]


def _rank_documents(hits: np.ndarray) -> bytes:
    """Serialize the hits' document numbers by descending score. Scores are not collected to the driver."""
    return (
        (_MAX_DOC_NUMBER - (np.sort(hits)[::-1] & _MAX_DOC_NUMBER))
        .astype(np.uint32)
        .tobytes()
    )
