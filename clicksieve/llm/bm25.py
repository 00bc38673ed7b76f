"""A single shard of a BM25 inverted index, scored with corpus-wide statistics."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicksieve.llm.arrays import byte_ngrams, hash_words, concat_rows, ranges, mix64

# A term's 64-bit hash and its frequency in a text.
POSTING = np.dtype([("term", "<i8"), ("count", "<u4")])

# Interleave document ids and weights so that scoring fetches both in one memory access.
_ENTRY = np.dtype([("document", "<i4"), ("weight", "<f4")])

QUERY_BATCH_SIZE = 128

# Each matrix multiplication copies the whole matrix, so amortise it over several query batches.
_MATMUL_BATCH_SIZE = 3 * QUERY_BATCH_SIZE

# Gathering and summing posting lists is fastest when they fit in the CPU cache.
_ENTRY_BATCH_SIZE = 1 << 15

# A term is scored by dense matrix multiplication if it matches more than these fractions of query-document
# pairs and of documents, respectively. All other terms are scored from their posting lists.
_DENSE_PAIRS, _DENSE_DOCUMENTS = 1 / 512, 1 / 64

_SATURATION, _LENGTH_EFFECT = 1.2, 0.75
_TERM_BYTES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise the texts and return the term hashes in order, with per-text offsets.

    ASCII case and punctuation are ignored. Terms of up to 16 bytes use a vectorised hash of their prefix and suffix.
    """
    data, text_offsets = concat_rows(pc.binary_replace_slice(texts, 0, 0, " "))
    data = data.translate(_TERM_BYTES) + b" " * 8
    starts, ends = (
        (np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != ord(" "))) + 1)
        .reshape(-1, 2)
        .T
    )
    lengths = (ends - starts).view(np.uint64)
    ngrams = byte_ngrams(data, 8)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    prefixes = ngrams[starts] << excess_bits
    suffixes = ngrams[np.maximum(starts, ends - 8)] << excess_bits
    hashes = mix64(mix64(prefixes + lengths) + suffixes)
    is_long = lengths > 16
    hashes[is_long] = hash_words(
        [data[start:end] for start, end in zip(starts[is_long], ends[is_long])]
    )
    return hashes.view(np.int64), np.searchsorted(starts, text_offsets)


def build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms and their frequencies, sorted by hash, with per-text offsets."""
    hashes, offsets = hash_terms(texts)
    terms, keys = np.unique(hashes, return_inverse=True)

    doc_prefixes = np.arange(len(offsets)) << 32
    keys |= np.repeat(doc_prefixes[:-1], np.diff(offsets))
    unique_keys, counts = np.unique(keys, return_counts=True)
    postings = np.empty(len(unique_keys), POSTING)
    postings["term"], postings["count"] = terms[unique_keys & 0xFFFFFFFF], counts
    return postings, np.searchsorted(unique_keys, doc_prefixes)


def get_posting_terms(postings: np.ndarray) -> np.ndarray:
    """Return the term hash of each posting."""
    return postings["term"]


def get_posting_counts(postings: np.ndarray) -> np.ndarray:
    """Return the term frequency of each posting."""
    return postings["count"]


@dataclass(frozen=True)
class CorpusStatistics:
    """The document count, mean document length in terms, and document frequencies of the sorted ``terms``."""

    documents: int
    mean_length: float
    terms: np.ndarray
    frequencies: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), using the variant that is always positive."""
        doc_freqs = self.frequencies[np.searchsorted(self.terms, terms)]
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Queries(NamedTuple):
    """Queries in CSR layout: ``members`` indexes into the distinct ``terms``, and ``edges`` holds per-query offsets.

    ``asking`` is the number of queries containing each term.
    """

    terms: np.ndarray
    members: np.ndarray
    edges: np.ndarray
    asking: np.ndarray

    @classmethod
    def of(cls, queries: Sequence[np.ndarray]) -> Queries:
        terms, query_counts = np.unique(
            all_terms := np.concatenate(queries), return_counts=True
        )
        # Arrow's default memory pool would retain this memory after the search.
        term_indices = pc.index_in(
            all_terms, pa.array(terms), memory_pool=pa.system_memory_pool()
        ).to_numpy()
        return cls(
            terms,
            term_indices,
            np.cumsum([0, *map(len, queries)]),
            query_counts.astype(np.int32),
        )


class PostingLists(NamedTuple):
    """A shard's sorted ``terms``, their posting list ``sizes``, and the postings' ``documents`` and ``weights``."""

    terms: np.ndarray
    sizes: np.ndarray
    documents: np.ndarray
    weights: np.ndarray

    def scores(self, queries: Queries, doc_mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a score matrix per query batch, with one row per query and one column per document in ``doc_mask``."""
        n_queries = len(queries.edges) - 1
        n_documents = int(doc_mask.sum())
        posting_indices = np.flatnonzero(doc_mask.take(self.documents))
        entries = np.empty(len(posting_indices), _ENTRY)
        entries["document"] = (np.cumsum(doc_mask) - 1).take(
            self.documents.take(posting_indices)
        )
        entries["weight"] = self.weights.take(posting_indices)
        offsets = np.searchsorted(posting_indices, np.append(0, np.cumsum(self.sizes)))
        list_indices = np.searchsorted(self.terms, queries.terms)
        starts = offsets[list_indices]
        is_indexed = np.append(self.terms, 0)[list_indices] == queries.terms
        sizes = np.diff(offsets, append=len(posting_indices))[list_indices] * is_indexed

        pair_counts = sizes * queries.asking
        is_dense = (pair_counts > _DENSE_PAIRS * n_queries * n_documents) & (
            sizes > _DENSE_DOCUMENTS * n_documents
        )
        term_to_row = np.cumsum(is_dense) - 1
        dense_entries = entries.take(ranges(starts[is_dense], sizes[is_dense]))
        weight_matrix = np.zeros((is_dense.sum(), n_documents), np.float32)
        weight_matrix.put(
            np.repeat(term_to_row[is_dense] * n_documents, sizes[is_dense])
            + dense_entries["document"],
            dense_entries["weight"],
        )
        is_sparse = ~is_dense & (sizes > 0)

        for batch_start in range(0, n_queries, _MATMUL_BATCH_SIZE):
            batch_offsets = queries.edges[
                batch_start : batch_start + _MATMUL_BATCH_SIZE + 1
            ]
            term_indices, batch_offsets = (
                queries.members[batch_offsets[0] : batch_offsets[-1]].astype(np.intp),
                batch_offsets - batch_offsets[0],
            )
            dense_indices, sparse_indices = (
                np.flatnonzero(mask.take(term_indices))
                for mask in (is_dense, is_sparse)
            )
            query_matrix = np.zeros(
                (len(batch_offsets) - 1, len(weight_matrix)), np.float32
            )
            row_starts = np.repeat(
                np.arange(len(query_matrix)) * len(weight_matrix),
                np.diff(np.searchsorted(dense_indices, batch_offsets)),
            )
            query_matrix.put(
                row_starts + term_to_row.take(term_indices.take(dense_indices)), 1
            )
            scores = query_matrix @ weight_matrix
            sparse_terms = term_indices.take(sparse_indices)
            _accumulate_scores(
                scores,
                entries,
                starts.take(sparse_terms),
                sizes.take(sparse_terms),
                np.searchsorted(sparse_indices, batch_offsets),
            )
            yield from np.split(
                scores, range(QUERY_BATCH_SIZE, len(scores), QUERY_BATCH_SIZE)
            )


def _accumulate_scores(
    scores: np.ndarray,
    entries: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    edges: np.ndarray,
) -> None:
    """Add posting weights to ``scores`` in place, in batches of rows. ``edges`` delimits each row's posting lists."""
    row_offsets = np.append(0, np.cumsum(sizes))[edges]
    batch_starts = np.flatnonzero(
        np.diff(row_offsets[:-1] // _ENTRY_BATCH_SIZE, prepend=-1)
    ).tolist()
    for batch_start, batch_end in pairwise([*batch_starts, len(scores)]):
        list_slice = slice(edges[batch_start], edges[batch_end])
        batch_offsets = (
            row_offsets[batch_start : batch_end + 1] - row_offsets[batch_start]
        )
        batch_entries = entries.take(ranges(starts[list_slice], sizes[list_slice]))
        doc_ids = batch_entries["document"].astype(np.intp)
        weights = batch_entries["weight"].astype(float)
        for row, (start, end) in zip(
            scores[batch_start:batch_end], pairwise(batch_offsets.tolist())
        ):
            row += np.bincount(doc_ids[start:end], weights[start:end], len(row)).astype(
                np.float32
            )


class TermFrequencyLists(NamedTuple):
    """Posting list storage format. Term ``counts`` and document length norms (``damping``) are far more compact than weights."""

    terms: np.ndarray
    sizes: np.ndarray
    documents: np.ndarray
    counts: np.ndarray
    damping: np.ndarray

    @classmethod
    def of(
        cls, postings: np.ndarray, edges: np.ndarray, mean_length: float
    ) -> TermFrequencyLists:
        n_documents = len(edges) - 1
        term_freqs = get_posting_counts(postings)
        doc_ids = np.repeat(
            np.arange(n_documents, dtype=np.min_scalar_type(n_documents)),
            np.diff(edges),
        )
        relative_lengths = np.bincount(doc_ids, term_freqs, n_documents) / max(
            mean_length, 1
        )
        length_norms = (
            _SATURATION * (1 - _LENGTH_EFFECT + _LENGTH_EFFECT * relative_lengths)
        ).astype(np.float32)

        terms, term_indices, sizes = np.unique(
            get_posting_terms(postings), return_inverse=True, return_counts=True
        )
        sort_order = np.sort(term_indices << 32 | np.arange(len(postings))) & 0xFFFFFFFF
        term_freqs = term_freqs.astype(np.min_scalar_type(term_freqs.max(initial=0)))
        return cls(
            terms,
            sizes.astype(np.int32),
            doc_ids[sort_order],
            term_freqs[sort_order],
            length_norms,
        )

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> TermFrequencyLists:
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def only(self, doc_mask: np.ndarray) -> TermFrequencyLists:
        """Filter to the documents in ``doc_mask``, preserving document ids and dropping terms with no postings left."""
        posting_indices = np.flatnonzero(doc_mask.take(self.documents))
        term_indices, sizes = np.unique(
            np.searchsorted(np.cumsum(self.sizes), posting_indices, side="right"),
            return_counts=True,
        )
        doc_ids = self.documents[posting_indices]
        term_freqs = self.counts[posting_indices]
        return TermFrequencyLists(
            self.terms[term_indices],
            sizes.astype(np.int32),
            doc_ids,
            term_freqs,
            self.damping,
        )

    def terms_of(self, doc_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted terms of each document in ``doc_mask``, with per-document offsets."""
        filtered = self.only(doc_mask)
        terms = np.repeat(filtered.terms, filtered.sizes)[
            np.argsort(filtered.documents, kind="stable")
        ]
        return terms, np.append(
            0,
            np.cumsum(
                np.bincount(filtered.documents, minlength=len(doc_mask))[doc_mask]
            ),
        )

    def weighted(self, idf: np.ndarray) -> PostingLists:
        """Return the posting lists with BM25 weights, given each term's IDF."""
        term_freqs = self.counts.astype(np.float32)
        idf = np.repeat(idf.astype(np.float32), self.sizes)
        weights = (
            idf
            * term_freqs
            * (_SATURATION + 1)
            / (term_freqs + self.damping.take(self.documents))
        )
        return PostingLists(self.terms, self.sizes, self.documents, weights)


class Index:
    """An inverted index over a shard's documents, which have zero-based ids and also serve as the queries."""

    def __init__(
        self, postings: np.ndarray, edges: np.ndarray, corpus_stats: CorpusStatistics
    ) -> None:
        self.size = len(edges) - 1
        self.edges = edges
        self.terms = get_posting_terms(postings)
        tf_lists = TermFrequencyLists.of(postings, edges, corpus_stats.mean_length)
        self.lists = tf_lists.weighted(corpus_stats.rarity(tf_lists.terms))
        self.list_starts = np.cumsum(tf_lists.sizes) - tf_lists.sizes

    def scores_for(self, doc_id: int) -> np.ndarray:
        """Return the BM25 score of every document, using the terms of ``doc_id`` as the query."""
        term_indices = np.searchsorted(
            self.lists.terms, self.terms[self.edges[doc_id] : self.edges[doc_id + 1]]
        )
        posting_indices = ranges(
            self.list_starts[term_indices], self.lists.sizes[term_indices]
        )
        return np.bincount(
            self.lists.documents[posting_indices],
            self.lists.weights[posting_indices],
            self.size,
        )
