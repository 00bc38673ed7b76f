"""Encode text as token IDs using a tokenizer file, caching results so each distinct word is tokenized once."""

from __future__ import annotations

import codecs
import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clicksieve.llm.arrays import concat_rows, split_rows

_MAX_KNOWN_WORDS = 1_000_000
_MAX_CACHE_BYTES = 32 << 20
_PLAIN_WORDS_JOINED, _PIECES_AT_ONCE = 32, 16

# A space followed by letters from long-stable Unicode blocks. These words can skip pre-tokenization (half
# of the tokenizer's runtime): it never splits them, and no token spans a last letter and the next word's space.
_PLAIN_WORD = r"^ [^\P{L}\x{0500}-\x{10FFFF}]+$"

# Byte-level vocabularies map visible bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Matches a space preceded by anything other than a space, tab, line break or no-break space.
_SPACE_WITHIN_TOKEN = re.compile("[^ĠĉĊč](?<!Âł)Ġ")

_SPACE, _STOP = 1, 2
_WORD_BOUNDARY_FLAGS = bytes(
    _SPACE * (byte in b" \n") + _STOP * (byte in b".,") for byte in range(256)
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition from a ``tokenizers`` JSON file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Encodes text as token IDs packed as ``id_type``, matching the tokenizer's output with no special tokens added.

    Words are cached only for plain byte-level BPE, where a word's tokens are guaranteed not to depend on
    context. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges_only = Tokenizer(self.tokenizer.model)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if len(self.token_bytes) <= 1 << 16 else "<u4")
        self.by_word = _splits_at_spaces(json.loads(definition))
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text."""
        if not self.by_word:
            encodings = (
                self.tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            return pa.array(
                [
                    np.array(encoding.ids, self.id_type).tobytes()
                    for encoding in encodings
                ],
                pa.binary(),
            )
        # Evict the newer half of the cache, since the words seen first are the most frequent.
        while (
            len(self.known_words) > _MAX_KNOWN_WORDS
            or self.known_words.nbytes > _MAX_CACHE_BYTES
        ):
            half = len(self.known_words) // 2
            self.known_words, self.known_ids = (
                self.known_words[:half],
                self.known_ids[:half],
            )

        data, text_offsets = concat_rows(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = split_rows(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids, id_offsets = concat_rows(
            self.known_ids.take(cache_indices).take(words.indices)
        )
        return split_rows(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any that are missing."""
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(self.known_words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(self.known_words))
        )
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_plain = np.array(
            pc.match_substring_regex(
                words.take(cache_misses).cast(pa.string()), _PLAIN_WORD
            ),
            bool,
        )
        for word_indices, plain in (
            (cache_misses[is_plain], True),
            (cache_misses[~is_plain], False),
        ):
            cache_indices[word_indices] = len(self.known_words) + np.arange(
                len(word_indices)
            )
            self.known_ids = pa.concat_arrays(
                [self.known_ids, self._encode_words(words.take(word_indices), plain)]
            )
            self.known_words = pa.concat_arrays(
                [self.known_words, words.take(word_indices)]
            )
        return cache_indices[:-1]

    def _encode_words(self, words: pa.Array, plain: bool) -> pa.Array:
        """Encode words in batches, then split the IDs by word using cumulative token byte lengths."""
        data, word_offsets = concat_rows(words)
        if plain:
            byte_level_text, _ = codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)
            piece_offsets = [*word_offsets[:-1:_PLAIN_WORDS_JOINED].tolist(), len(data)]
            tokenizer = self.merges_only
            pieces = [
                byte_level_text[start:end] for start, end in pairwise(piece_offsets)
            ]
        else:
            tokenizer = self.tokenizer
            pieces = words.cast(pa.string()).to_pylist()
        ids = [np.zeros(0, self.id_type)]
        for batch_start in range(0, len(pieces), _PIECES_AT_ONCE):
            sequence = pieces[batch_start : batch_start + _PIECES_AT_ONCE]
            (encoding,) = tokenizer.encode_batch_fast(
                [sequence], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.id_type))
        ids = np.concatenate(ids)
        return split_rows(
            ids,
            np.searchsorted(
                np.cumsum(self.token_bytes[ids]), word_offsets, side="right"
            ),
        )


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of word boundaries that byte-level BPE never merges across.

    Word boundaries fall between a visible character and whitespace, or between a letter and a period or comma.
    """
    byte_values = np.frombuffer(data, np.uint8)
    flags = np.frombuffer(data.translate(_WORD_BOUNDARY_FLAGS), np.uint8)
    positions = np.flatnonzero(flags[2:] > 0) + 2
    prev_byte = byte_values[positions - 1]
    lead_byte = byte_values[positions - 2]
    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte > 0xC2) & (
        lead_byte < 0xE0
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        flags[positions] == _SPACE, after_visible, after_letter
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens_are_plain = all(
        not (
            re.search(r"[\s.,]", token["content"]) or token["lstrip"] or token["rstrip"]
        )
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(map(_SPACE_WITHIN_TOKEN.search, model["vocab"]))
        and added_tokens_are_plain
    )
