"""Exact substring deduplication of a corpus using a distributed sparse suffix array.

A *window* is a substring of ``min_length`` bytes. Sorting the suffix at every byte offset would shuffle
hundreds of times the corpus size, so each window is represented by its *anchor*: the position of its
minimizer, the 8-gram with the smallest hash. Equal windows have their anchor at the same offset, and
adjacent windows usually share one. Two windows are equal if and only if they match both from the
anchor to the window's end and from the anchor back to its start.

1. Suffixes whose prefix occurs at no other anchor cannot match, and are filtered out before text is shuffled.
2. The remaining suffixes are range-partitioned into buckets using sampled splitters. A tiebreaker prevents
   skew: a passage that appears in a third of all documents is spread over a third of the buckets.
3. Each bucket sorts its suffixes, and the reversed bytes before them, with multikey quicksort. The two
   longest common prefix (LCP) arrays identify the duplicate windows in the bucket.
4. A window can have a duplicate in another bucket only if its bytes from the anchor on are a prefix of the
   bucket's first or last suffix. One representative of each such window is compared across buckets: steps 2
   and 3 are repeated on the reversed text, and the few windows that lie on a boundary in both passes
   are grouped by content.

Hashes are only used to select anchors and prune suffixes; every match is verified on the raw bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
)
from xxhash import xxh3_64_intdigest

from clicksieve.llm.arrays import byte_ngrams, iter_chunks
from clicksieve.llm.expressions import bind, record, text_or_empty
from clicksieve.llm.frames import row_key, run_steps, join_results
from clicksieve.llm.suffix_sort import SuffixArray
from clicksieve.operators.skew import with_group_aggregates
from clicksieve.session import session_settings
from clicksieve.sources.storage import materialize
from clicksieve.sources.tables import union_by_name

# These limit the sample size for range partitioning. If that leaves a partition too large for one
# bucket, it is sorted externally and each of its Arrow batches is treated as a bucket.
MAX_SPLITTERS = 8192
_SMALL_SAMPLE_SETTINGS = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "16"
}

_NGRAM_BYTES = 8
_POSITION_BITS = 24
_WINDOW_BATCH_SIZE = 1 << 18

# A block covers the windows from ``start`` to ``end`` that share an anchor. A null anchor marks known duplicates.
_BLOCKS_SCHEMA = "key binary, start int, end int, anchor int, fingerprint long"

# The window that includes d bytes of ``before`` starts at document offset origin + step * d.
_SUFFIX_COLUMNS = ["key", "origin", "step", "before", "suffix"]
_FINDINGS_SCHEMA = (
    "key binary, start int, end int, origin int, step int, before binary, suffix binary"
)


@dataclass(frozen=True)
class _WindowConfig:
    """The window length in bytes and the sizes derived from it."""

    length: int

    @property
    def lead(self) -> int:
        """The minimum number of bytes from a window's anchor to its end."""
        return max(_NGRAM_BYTES, self.length // 5)

    @property
    def reach(self) -> int:
        """The maximum number of bytes in a window before its anchor."""
        return self.length - self.lead


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    bucket_bytes: int = 12 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the columns ``removed``, the maximal (start, end) spans of repeated bytes, and ``kept``, the remaining bytes.

    A byte of the UTF-8 encoded text is removed if it is part of a ``min_length``-byte substring that also
    occurs elsewhere, in the same row or another. All occurrences are removed, including the first. ``kept``
    is binary because a span can split a multi-byte character. ``bucket_bytes`` is the approximate amount
    of data sorted per task.

    Null text is treated as empty, and long text is not truncated. Duplicate rows count as repeats. IDs
    are only used to distribute work and may be null. Empty input returns no rows, and existing columns
    with the same names as the output columns are overwritten.
    """
    if not _NGRAM_BYTES <= min_length <= _WINDOW_BATCH_SIZE:
        raise ValueError(
            f"min_length must be from {_NGRAM_BYTES} to {_WINDOW_BATCH_SIZE}"
        )
    key = row_key(id_col, text_col)
    data = text_or_empty(text_col).cast("binary")
    texts = docs.select(key.alias("key"), data.alias("data"))
    spans = run_steps(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts, _WindowConfig(min_length), bucket_bytes),
        "repeats",
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "struct<removed:array<struct<start:int,end:int>>,kept:binary>"
    )
    return join_results(
        docs, key, spans, lambda result: remove_spans_udf(data, result.spans)
    )


def _find_repeated_spans(
    texts: DataFrame, config: _WindowConfig, bucket_bytes: int
) -> DataFrame:
    """Return the spans of repeated windows for each key. Spans may overlap."""
    blocks = materialize(
        texts.mapInArrow(lambda batches: _find_blocks(batches, config), _BLOCKS_SCHEMA),
        "anchors",
    )
    span_dfs = [blocks.filter("anchor IS NULL")]
    suffixes = _suffixes_with_shared_prefix(texts, blocks.filter("anchor IS NOT NULL"))
    for _ in ("forwards", "backwards"):
        findings = _compare_in_buckets(suffixes, config, bucket_bytes)
        span_dfs.append(findings.filter("start IS NOT NULL"))
        suffixes = findings.filter("start IS NULL").select(_SUFFIX_COLUMNS)
    span_dfs.append(_compare_whole_windows(suffixes, config))
    spans = union_by_name(df.select("key", "start", "end") for df in span_dfs)
    return spans.groupBy("key").agg(collect_set(array("start", "end")).alias("spans"))


def _iter_anchored_blocks(
    data: bytes, config: _WindowConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, anchor) for each run of consecutive windows that share an anchor."""
    for offset in range(0, len(data) - config.length + 1, _WINDOW_BATCH_SIZE):
        num_windows = min(_WINDOW_BATCH_SIZE, len(data) - config.length + 1 - offset)
        hashes = (
            byte_ngrams(data, _NGRAM_BYTES)[
                offset : offset + num_windows + config.reach
            ]
            * 0x9E3779B97F4A7C15
        )
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered <= config.reach:
            shift = min(covered, config.reach + 1 - covered)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            covered += shift
        starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        ends = np.append(starts[1:], num_windows) + config.length - 1
        anchors = minimizers[starts] % (1 << _POSITION_BITS)
        yield from zip(
            (starts + offset).tolist(),
            (ends + offset).tolist(),
            (anchors + offset).tolist(),
        )


def _find_blocks(
    batches: Iterable[pa.RecordBatch], config: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's anchored blocks with their fingerprints.

    Periodic text has an anchor in every period, so only the first two copies of a block are emitted for
    comparison. Later copies are merged into spans with a null anchor.
    """
    fields = {
        "key": pa.binary(),
        **dict.fromkeys(("start", "end", "anchor"), pa.int32()),
        "fingerprint": pa.int64(),
    }

    def iter_document_blocks(key: bytes, data: bytes) -> Iterator[tuple]:
        block_counts, repeated_spans = Counter(), []
        for start, end, anchor in _iter_anchored_blocks(data, config):
            block_counts[block := data[start:end]] += 1
            if block_counts[block] <= 2:
                yield key, start, end, anchor, xxh3_64_intdigest(
                    data[anchor : anchor + config.lead]
                ) >> 1
            else:
                _merge_span(repeated_spans, start, end)
        yield from ((key, start, end, None, None) for start, end in repeated_spans)

    for batch in batches:
        for chunk in iter_chunks(batch["data"]):
            rows = zip(
                batch["key"][chunk].to_pylist(), batch["data"][chunk].to_pylist()
            )
            blocks = [
                block for key, data in rows for block in iter_document_blocks(key, data)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(blocks, pa.struct(fields)))


def _suffixes_with_shared_prefix(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    copy_count = count("*").alias("copies")
    counted = with_group_aggregates(
        blocks, ["fingerprint"], copy_count, having=col("copies") > 1, spread_by="key"
    )
    block_offsets = collect_set(struct("start", "end", "anchor"))
    candidates = (
        counted.dropna(subset="copies")
        .groupBy("key")
        .agg(block_offsets.alias("blocks"))
    )

    def extract_suffix(data: Column, block: Column) -> Column:
        before = substring(data, block.start + 1, block.anchor - block.start)
        after = substring(data, block.anchor + 1, block.end - block.anchor)
        return record(origin=block.anchor, step=lit(-1), before=before, suffix=after)

    suffixes = bind(
        col("data"),
        lambda data: transform("blocks", lambda block: extract_suffix(data, block)),
    )
    return texts.join(candidates, "key").select("key", inline(suffixes))


def _compare_in_buckets(
    suffixes: DataFrame, config: _WindowConfig, bucket_bytes: int
) -> DataFrame:
    """Range-partition the suffixes, compare them within each bucket and materialize the results.

    The suffixes are also materialized because sampling the partition bounds requires an extra scan.
    """
    spark = suffixes.sparkSession
    rows_per_bucket = bucket_bytes // (2 * config.length) + 1
    materialized = materialize(
        suffixes.withColumn("tie", monotonically_increasing_id()), "suffixes"
    )
    num_buckets = max(
        materialized.count() // rows_per_bucket + 1,
        spark.sparkContext.defaultParallelism,
    )
    partitioned = materialized.repartitionByRange(
        min(num_buckets, MAX_SPLITTERS), "suffix", "tie"
    )
    if split_partitions := num_buckets > MAX_SPLITTERS:
        partitioned = partitioned.sortWithinPartitions("suffix", "tie")

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = ([batch] for batch in batches) if split_partitions else [list(batches)]
        for bucket in map(pa.Table.from_batches, filter(None, groups)):
            yield from _compare_bucket(bucket, config).to_batches()

    with session_settings(spark, _SMALL_SAMPLE_SETTINGS):
        return materialize(
            partitioned.mapInArrow(compare_partition, _FINDINGS_SCHEMA), "findings"
        )


def _compare_bucket(bucket: pa.Table, config: _WindowConfig) -> pa.Table:
    """Return the spans repeated within a bucket, plus reversed suffixes for windows that may match in other buckets."""
    left_contexts = bucket["before"].to_pylist()
    suffixes = bucket["suffix"].to_pylist()
    forward_index = SuffixArray(suffixes, config.length)
    backward_index = SuffixArray(
        [before[::-1] for before in left_contexts], config.reach
    )
    min_offsets = config.length - np.array(list(map(len, suffixes)))
    max_offsets = np.array(list(map(len, left_contexts)))

    # Both masks have one row per suffix and one column per anchor offset (window bytes before the anchor).
    is_repeated, at_boundary = np.zeros((2, len(bucket), config.reach + 1), bool)
    for offset in range(min_offsets.min(), max_offsets.max() + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        suffix_ranks = forward_index.prefix_classes(config.length - offset)
        window_keys = (
            suffix_ranks[rows] * len(bucket)
            + backward_index.prefix_classes(offset)[rows]
        )
        _, first, inverse, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_repeated[rows, offset] = counts[inverse] > 1
        distinct = rows[first]
        at_boundary[distinct, offset] = (suffix_ranks[distinct] == 0) | (
            suffix_ranks[distinct] == suffix_ranks.max()
        )

    findings = [
        _as_spans(bucket, is_repeated, config),
        _as_reversed_suffixes(bucket, at_boundary, config),
    ]
    return pa.concat_tables(findings, promote_options="default")


def _as_spans(bucket: pa.Table, mask: np.ndarray, config: _WindowConfig) -> pa.Table:
    rows, boundaries = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    runs = bucket.select(["key", "origin", "step"]).take(rows[::2])
    outer_starts = runs["origin"].to_numpy() + runs["step"].to_numpy() * np.array(
        [boundaries[::2], boundaries[1::2] - 1]
    )
    start = outer_starts.min(axis=0)
    end = outer_starts.max(axis=0) + config.length
    return pa.table(
        {
            "key": runs["key"],
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
        }
    )


def _as_reversed_suffixes(
    bucket: pa.Table, mask: np.ndarray, config: _WindowConfig
) -> pa.Table:
    """Convert the windows selected by ``mask`` to suffixes of the reversed text.

    Each suffix is read backwards from ``lead`` bytes past the anchor, so anchor offset d becomes reach - d.
    """
    rows = np.flatnonzero(mask.any(axis=1))
    selected = bucket.take(rows)
    min_offsets = mask[rows].argmax(axis=1)
    max_offsets = config.reach - mask[rows, ::-1].argmax(axis=1)
    left_contexts, suffixes = [], []
    for before, suffix, low, high in zip(
        selected["before"].to_pylist(),
        selected["suffix"].to_pylist(),
        min_offsets,
        max_offsets,
    ):
        left_contexts.append(suffix[config.lead : config.length - low][::-1])
        suffixes.append((before[len(before) - high :] + suffix[: config.lead])[::-1])
    step = selected["step"].to_numpy()
    columns = [
        selected["key"],
        selected["origin"].to_numpy() + step * config.reach,
        -step,
    ]
    return pa.table(
        [
            *columns,
            pa.array(left_contexts, pa.binary()),
            pa.array(suffixes, pa.binary()),
        ],
        _SUFFIX_COLUMNS,
    )


def _compare_whole_windows(suffixes: DataFrame, config: _WindowConfig) -> DataFrame:
    anchor_offset = explode(
        sequence(config.length - F.length("suffix"), F.length("before"))
    )
    windows = suffixes.withColumn("taken", anchor_offset).selectExpr(
        "key",
        "origin + step * taken AS start",
        f"substring(concat(before, suffix), length(before) - taken + 1, {config.length}) AS content",
    )
    counted = with_group_aggregates(
        windows, ["content"], count("*").alias("copies"), spread_by="key"
    )
    return counted.filter("copies > 1").withColumn("end", col("start") + config.length)


def _merge_span(runs: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span to ``runs``, merging it with the last if they overlap or touch. Spans must arrive sorted by start."""
    if runs and start <= runs[-1][1]:
        runs[-1] = (runs[-1][0], max(runs[-1][1], end))
    else:
        runs.append((start, end))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(
        data: bytes, text_spans: list[list[int]] | None
    ) -> tuple[list[tuple[int, int]], bytes]:
        runs = []
        for start, end in sorted(text_spans or []):
            _merge_span(runs, start, end)
        boundaries = [0, *(offset for run in runs for offset in run), len(data)]
        return runs, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    result_type = pa.struct(
        {
            "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
            "kept": pa.binary(),
        }
    )
    return pa.array(
        [
            remove_from_text(data.as_py(), text_spans)
            for data, text_spans in zip(texts, spans.to_pylist())
        ],
        result_type,
    )
