"""NumPy helpers for code that runs on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def byte_ngrams(data: bytes, width: int) -> np.ndarray:
    """Return a zero-copy integer view of the ``width`` bytes (4 or 8) at each offset in ``data``."""
    return np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=1)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def concat_rows(array: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the row offsets into them."""
    _, offset_buffer, data = (array := array.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_rows(values: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into a binary array without copying the data."""
    byte_offsets = (offsets * memoryview(values).itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def iter_chunks(
    texts: pa.Array, portion_bytes: int = 1 << 20, row_overhead_bytes: int = 512
) -> Iterator[slice]:
    """Split a batch into slices of roughly ``portion_bytes``, so that working memory is independent of batch size."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + row_overhead_bytes
    )
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // portion_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
