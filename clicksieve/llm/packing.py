"""Pack documents into training sequences so that each sequence contains related documents.

This is retrieval-based packing (Zhao et al., "Analysing the Impact of Sequence Composition on
Language Model Pre-Training", 2024). The first document in a window is its *seed*. A BM25 index
returns the seed's unused neighbours by descending score until the window is full. The document that
overflows continues in the next window and becomes its seed.

Every seed queries the whole corpus with all its terms, so the cost is quadratic in the number of
documents. The index is range-partitioned into equal-sized shards by *topic*, the MinHash of a text's
terms, so texts in a shard share much of their vocabulary. Multiple *lanes* (streams of windows) are filled
concurrently, and their seeds are sent to all shards as one batch. The driver assigns documents to lanes
and holds only a few numbers per document. A single-shard corpus is packed as one lane in one task.

Token ids and postings together are over three times the size of the compressed text, so only the text is
stored and shuffled, and each step recomputes what it needs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from clicksieve.llm.arrays import iter_chunks, concat_rows, split_rows
from clicksieve.llm.bm25 import (
    CorpusStatistics,
    TermFrequencyLists,
    Index,
    hash_terms,
    build_postings,
    get_posting_terms,
)
from clicksieve.llm.expressions import text_or_empty
from clicksieve.llm.frames import run_steps
from clicksieve.llm.lanes import fill_lanes
from clicksieve.llm.neighbours import ShrinkingIndex
from clicksieve.llm.tokens import Encoder
from clicksieve.session import session_settings
from clicksieve.sources.storage import materialize, scratch_scope

_NUM_TOPICS = 1 << 16
_SEQUENCE_BITS = 32

# More lanes mean fewer searches. Use one lane per _LANE_SIZE bytes of a shard, up to _SEEDS_PER_SEARCH seeds per search.
_LANE_SIZE, _SEEDS_PER_SEARCH = 1 << 16, 2048

# Sort order that defines document indices.
_SORT_KEYS = [(name, "ascending") for name in ("place", "content", "row")]

# Chunk sizes in bytes of text. Term extraction is fastest within the CPU cache; the encoder benefits from large batches.
_AT_ONCE, _ENCODED_AT_ONCE = 1 << 18, 8 << 20

# Per-document overhead in bytes, which bounds the number of short documents in a shard.
_ROW_SIZE = 512

_STEP_SETTINGS = {
    # Texts and posting lists are much larger with the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # Each batch is held off-heap in both the JVM and Python, and neither releases that memory promptly.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_ENCODED_AT_ONCE * 3 // 4),
}

# Maps texts to their packed token ids (including the end id) and token counts.
_Encode = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequence length, end-of-document token id and shard size in bytes.

    Each search fetches ``hits_at_once`` neighbours per seed. A seed that needs more is queried again.
    """

    window: int = 1024
    end_id: int = 0
    shard_size: int = 8 << 20
    hits_at_once: int = 1024

    def __post_init__(self) -> None:
        if self.hits_at_once < 1:
            raise ValueError("a search must fetch at least one hit")


def pack(
    docs: DataFrame,
    tokenizer: str,
    packing: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    ``tokenizer`` is the JSON definition of a ``tokenizers`` tokenizer.

    The output columns are the id, ``start`` and ``length`` within the document's ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` as little-endian 32-bit integers. Every token belongs to
    exactly one piece. Sequences are full, except that each shard's remainder is split into power-of-two
    lengths, which can be batched without padding. Sequence ids are not contiguous.

    A null or empty text is encoded as just the end id, and a long text spans as many sequences as needed. Null
    ids and duplicate rows are packed normally, but duplicates of a text are not selected as a seed's neighbours.
    Other columns are ignored, and empty input returns no rows. Unless there are duplicate rows, the result is
    independent of the input partitioning.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        col(id_col).alias("id"), make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    encode = _make_task_encoder(spark, tokenizer, packing.end_id)
    with session_settings(spark, _STEP_SETTINGS):
        mean_length, topic_sizes = _gather_statistics(texts_df)
        n_shards = int(topic_sizes.sum()) // packing.shard_size + 1
        sharded_df = _assign_shards(texts_df, encode, topic_sizes, packing)
        lanes_df = run_steps(
            spark,
            lambda: _with_lane_positions(sharded_df, mean_length, n_shards, packing),
            "packing",
        )

    def tokenize_and_split(lanes: pa.Table) -> pa.Table:
        texts = lanes["text"].combine_chunks()
        tokens = pa.chunked_array(
            encode(texts[chunk])[0] for chunk in iter_chunks(texts, _ENCODED_AT_ONCE)
        )
        return _split_lanes_into_pieces(
            lanes.drop_columns("text").append_column("tokens", tokens), packing.window
        )

    schema = f"{_id_column_ddl(texts_df)}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    by_shard = _group_by_shard(
        lanes_df.withColumn("shard", col("lane") % n_shards), n_shards
    )
    return by_shard.applyInArrow(tokenize_and_split, schema).withColumnRenamed(
        "id", id_col
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the piece ``lengths`` for an attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, piece: concat(acc, piece))
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def compute_packing_order(
    index: Index,
    lengths: np.ndarray,
    content_hashes: np.ndarray,
    packing: PackingConfig,
) -> list[int]:
    """Return the order in which the indexed documents fill one lane. Equal ``content_hashes`` mark duplicates.

    Ties are broken by lowest index. If a seed has no neighbours left, the first unused document becomes the seed.
    """
    used_mask = np.zeros(index.size)
    order, offset, scores = [], 0, used_mask.copy()
    for _ in range(index.size):
        order.append(selected := int(scores.argmax()))
        becomes_seed = (
            not offset
            or offset + lengths[selected] >= packing.window
            or scores[selected] <= 0
        )
        used_mask[selected] = scores[selected] = -np.inf
        if becomes_seed:
            scores = used_mask + index.scores_for(selected)
        np.minimum(
            scores, -1.0, out=scores, where=content_hashes == content_hashes[selected]
        )
        offset = (offset + lengths[selected]) % packing.window
    return order


def _make_task_encoder(spark: SparkSession, tokenizer: str, end_id: int) -> _Encode:
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["tokenizer"]
            )
        encoder = broadcast_state.value["encoder"]
        end_bytes = np.array(end_id, encoder.id_type).tobytes()
        tokens = pc.binary_join_element_wise(encoder.encode(texts), end_bytes, b"")
        return tokens, pc.binary_length(tokens).to_numpy().astype(np.int64) // len(
            end_bytes
        )

    return encode


def _with_lane_positions(
    sharded_df: DataFrame, mean_length: float, n_shards: int, packing: PackingConfig
) -> DataFrame:
    """Return each document's ``id``, ``text``, ``length``, assigned ``lane`` and position in that lane (``turn``)."""
    doc_cols = ["id", "text", "length"]

    def assign_single_lane(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_SORT_KEYS)
        postings, offsets = _build_postings_in_chunks(shard["text"].combine_chunks())
        terms, frequencies = np.unique(get_posting_terms(postings), return_counts=True)
        index = Index(
            postings,
            offsets,
            CorpusStatistics(len(shard), mean_length, terms, frequencies),
        )
        order = compute_packing_order(
            index, shard["length"].to_numpy(), shard["content"].to_numpy(), packing
        )
        return (
            shard.select(doc_cols)
            .append_column("lane", shard["shard"])
            .append_column("turn", [np.argsort(order)])
        )

    if n_shards == 1:
        schema = f"{_id_column_ddl(sharded_df)}, text string, length long, lane int, turn long"
        return _group_by_shard(sharded_df, 1).applyInArrow(assign_single_lane, schema)
    prepared = materialize(sharded_df, "prepared")
    return prepared.join(
        _assign_lanes(prepared, mean_length, n_shards, packing), "row"
    ).select(*doc_cols, "lane", "turn")


def _id_column_ddl(df: DataFrame) -> str:
    return f"id {df.schema['id'].dataType.simpleString()}"


def _group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    return df.repartitionById(n_shards, "shard").groupBy("shard")


def _build_postings_in_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    postings, offsets = zip(
        *(build_postings(texts[chunk]) for chunk in iter_chunks(texts, _AT_ONCE))
    )
    return np.concatenate(postings), np.cumsum(
        np.concatenate([[0], *map(np.diff, offsets)])
    )


def _compute_idf(
    postings_df: DataFrame, mean_length: float, doc_counts: np.ndarray
) -> DataFrame:
    """Compute the corpus-wide IDF (``rarity``) of the terms in each ``shard``. Shards without terms are omitted."""

    def explode_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, serialized in (
            row for batch in batches for row in zip(batch["shard"], batch["lists"])
        ):
            terms, doc_frequencies, *_ = TermFrequencyLists.from_bytes(
                serialized.as_py()
            )
            yield pa.record_batch(
                {
                    "shard": pa.repeat(shard, len(terms)),
                    "term": terms,
                    "holding": doc_frequencies,
                }
            )

    def compute_shard_idf(shard_terms: pa.Table) -> pa.Table:
        shard_terms = shard_terms.sort_by("term")
        corpus = CorpusStatistics(
            doc_counts.sum(),
            mean_length,
            shard_terms["term"].to_numpy(),
            shard_terms["frequency"].to_numpy(),
        )
        idf = corpus.rarity(corpus.terms).astype(np.float32)
        return pa.table({"shard": shard_terms["shard"][:1], "rarity": [idf.tobytes()]})

    terms_df = postings_df.mapInArrow(
        explode_terms, "shard int, term long, holding int"
    )
    frequencies_df = terms_df.drop("holding").join(
        terms_df.groupBy("term").agg(F.sum("holding").alias("frequency")), "term"
    )
    return _group_by_shard(frequencies_df, len(doc_counts)).applyInArrow(
        compute_shard_idf, "shard int, rarity binary"
    )


def _build_index(
    prepared: DataFrame, mean_length: float, doc_counts: np.ndarray
) -> DataFrame:
    """Build one row of posting lists per shard, each in its own partition, given each shard's document count."""
    shard_starts = np.cumsum(doc_counts) - doc_counts

    def build_shard_postings(shard: pa.Table) -> pa.Table:
        postings = TermFrequencyLists.of(
            *_build_postings_in_chunks(
                shard.sort_by(_SORT_KEYS)["text"].combine_chunks()
            ),
            mean_length,
        )
        shard_id = shard["shard"][:1]
        return pa.table(
            {
                "shard": shard_id,
                "first": shard_starts[shard_id],
                "size": [len(shard)],
                "lists": [postings.to_bytes()],
            }
        )

    by_shard = _group_by_shard(prepared.drop("id", "length"), len(doc_counts))
    postings_df = materialize(
        by_shard.applyInArrow(
            build_shard_postings, "shard int, first long, size long, lists binary"
        ),
        "lists",
    )
    idf_df = materialize(_compute_idf(postings_df, mean_length, doc_counts), "rarities")
    postings_df, idf_df = (
        df.repartitionById(len(doc_counts), "shard") for df in (postings_df, idf_df)
    )
    idf = coalesce("rarity", lit(b"")).alias("rarity")
    return postings_df.join(idf_df, "shard", "left").select(
        "first", "size", "lists", idf
    )


@scratch_scope()
def _assign_lanes(
    prepared: DataFrame, mean_length: float, n_shards: int, packing: PackingConfig
) -> DataFrame:
    """Assign each ``row`` a ``lane`` and a position in that lane (``turn``)."""
    metadata = (
        prepared.select("shard", "place", "content", "row", "length")
        .toArrow()
        .sort_by(_SORT_KEYS)
    )
    shard_ids, row_ids, lengths, content_hashes = (
        metadata[name].to_numpy() for name in ("shard", "row", "length", "content")
    )
    spark = prepared.sparkSession
    index = ShrinkingIndex(
        spark,
        lambda: _build_index(prepared, mean_length, np.bincount(shard_ids)),
        lengths,
    )
    n_lanes = n_shards * max(
        min(packing.shard_size // _LANE_SIZE, _SEEDS_PER_SEARCH // n_shards), 1
    )
    lanes, positions = fill_lanes(
        index.search,
        lengths,
        content_hashes,
        n_lanes,
        packing.window,
        packing.hits_at_once,
    )
    return spark.createDataFrame(
        pa.table({"row": row_ids, "lane": lanes, "turn": positions})
    )


def _compute_topics(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's topic: its minimum term hash modulo the topic count, or 0 if it has no terms."""
    min_hashes = np.minimum.reduceat(
        np.append(hashes, np.iinfo(np.int64).max), offsets[:-1]
    )
    return min_hashes % _NUM_TOPICS * (np.diff(offsets) > 0)


def _gather_statistics(df: DataFrame) -> tuple[float, np.ndarray]:
    """Return the mean document length in terms and the size of each topic, aggregated as a single count vector."""
    section_ends = np.cumsum([_NUM_TOPICS, 2])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(section_ends[-1], np.int64)
        topic_sizes, totals = np.split(counts, section_ends[:-1])
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"], _AT_ONCE)
        ):
            hashes, offsets = hash_terms(texts)
            np.add.at(
                topic_sizes,
                _compute_topics(hashes, offsets),
                pc.binary_length(texts).to_numpy() + _ROW_SIZE,
            )
            totals += (len(texts), len(hashes))
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "amount": counts[slots]})

    slot_totals = (
        df.select("text")
        .mapInArrow(count_partition, "slot long, amount long")
        .groupBy("slot")
        .sum("amount")
        .toArrow()
    )
    counts = np.zeros(section_ends[-1], np.int64)
    counts[slot_totals[0].to_numpy()] = slot_totals[1].to_numpy()
    topic_sizes, (n_docs, n_terms) = np.split(counts, section_ends[:-1])
    return n_terms / max(n_docs, 1), topic_sizes


def _assign_shards(
    df: DataFrame, encode: _Encode, topic_sizes: np.ndarray, packing: PackingConfig
) -> DataFrame:
    """Add each document's ``shard``, ``length`` in tokens and sort key columns."""
    schema = f"{_id_column_ddl(df)}, shard int, place double, content long, length long, text string"
    hashed_df = df.withColumns(
        {"draw": xxhash64("id", "text"), "content": xxhash64("text")}
    )
    sharded_df = hashed_df.mapInArrow(
        lambda batches: _prepare_batches(batches, encode, topic_sizes, packing), schema
    )
    return sharded_df.withColumn("row", monotonically_increasing_id())


def _prepare_batches(
    batches: Iterable[pa.RecordBatch],
    encode: _Encode,
    topic_sizes: np.ndarray,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    """Compute each document's token count, shard and position (``place``) within its topic's range of the corpus."""
    topic_starts = np.cumsum(topic_sizes) - topic_sizes
    seen_counts = Counter()
    partition_id = TaskContext.get().partitionId()

    def hash_to_fraction(row_hash: int) -> float:
        """Map a row hash to the unit interval, salting duplicate rows to avoid shard skew."""
        salt = (partition_id, seen_counts[row_hash]) if seen_counts[row_hash] else ()
        seen_counts[row_hash] += 1
        return xxh3_64_intdigest(f"{row_hash}{salt}".encode()) / 2**64

    for rows in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_chunks(batch["text"], _ENCODED_AT_ONCE)
    ):
        _, lengths = encode(rows["text"])
        for chunk in iter_chunks(rows["text"], _AT_ONCE):
            topics = _compute_topics(*hash_terms(rows["text"][chunk]))
            fractions = list(map(hash_to_fraction, rows["draw"][chunk].to_pylist()))
            positions = topic_starts[topics] + topic_sizes[topics] * fractions
            columns = {
                "id": rows["id"][chunk],
                "shard": (positions // packing.shard_size).astype(np.int32),
            }
            columns |= {
                "place": positions,
                "content": rows["content"][chunk],
                "length": lengths[chunk],
            }
            yield pa.record_batch(columns | {"text": rows["text"][chunk]})


def _split_lanes_into_pieces(shard: pa.Table, window: int) -> pa.Table:
    """Split lanes into document pieces: full windows first, then the lanes' concatenated remainders."""
    shard = shard.sort_by([("lane", "ascending"), ("turn", "ascending")])
    data, doc_offsets = concat_rows(shard["tokens"].combine_chunks())
    token_type = np.dtype(f"<u{doc_offsets[1] // shard['length'][0].as_py()}")
    tokens = np.frombuffer(data, token_type)
    doc_offsets = doc_offsets // token_type.itemsize
    lane_offsets = doc_offsets[
        np.flatnonzero(np.diff(shard["lane"].to_numpy(), prepend=-1, append=-1))
    ]
    remainder_starts = lane_offsets[1:] - np.diff(lane_offsets) % window

    # A segment is a whole document, or the part of one on either side of the start of its lane's remainder.
    segment_offsets = np.union1d(doc_offsets, remainder_starts)
    in_remainder = (
        segment_offsets[:-1]
        >= remainder_starts[_find_interval_indices(lane_offsets, segment_offsets[:-1])]
    )
    order = np.argsort(in_remainder, kind="stable")
    source_starts = segment_offsets[order]
    sizes = np.diff(segment_offsets)[order]
    stream = np.concatenate(
        [tokens[start : start + size] for start, size in zip(source_starts, sizes)]
    ).astype("<u4")

    segment_starts = np.cumsum(sizes) - sizes
    sequence_starts = _sequence_starts(len(stream), window)
    piece_starts = np.union1d(segment_starts, sequence_starts)
    segment_idx = _find_interval_indices(segment_starts, piece_starts)
    sequence_idx = _find_interval_indices(sequence_starts, piece_starts)
    piece_source_starts = (
        source_starts[segment_idx] + piece_starts - segment_starts[segment_idx]
    )
    doc_idx = _find_interval_indices(doc_offsets, piece_source_starts)
    return pa.table(
        {
            "id": shard["id"].take(doc_idx),
            "start": piece_source_starts - doc_offsets[doc_idx],
            "length": np.diff(piece_starts, append=len(stream)),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": (shard["shard"][0].as_py() << _SEQUENCE_BITS) + sequence_idx,
            "offset": piece_starts - sequence_starts[sequence_idx],
            "ids": split_rows(stream, np.append(piece_starts, len(stream))),
        }
    )


def _find_interval_indices(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the interval containing each position, given the sorted interval starts."""
    return np.searchsorted(starts, positions, side="right") - 1


def _sequence_starts(n_tokens: int, window: int) -> np.ndarray:
    """Return sequence start offsets: full windows first, then the remainder split into powers of two."""
    n_full, remainder = divmod(n_tokens, window)
    sizes = np.array(
        [window] * n_full
        + [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
    )
    return np.cumsum(sizes) - sizes
