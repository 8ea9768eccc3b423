"""Shared tokenization utilities: tokenizer loading, token id packing, and a per-word encoding cache."""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelflens.sources.storage import read_bytes

# Packed ids are contiguous little-endian unsigned 32-bit integers.
PACKED_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 150
_MAY_START_WORD = np.isin(np.arange(256), list(b" \n,."))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_BEFORE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_PROBE_TEXT = "It's  a probe,\n\n with 12 345 naïve\u00a0 words ... \t and 日本語 too.\nAn example.com,no\nless "


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. A bare file name is resolved against TOKENIZER_DIR."""
    if "/" not in path:
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    tokenizer = (
        Tokenizer.from_str(read_bytes(spark, path).decode())
        if "://" in path
        else Tokenizer.from_file(path)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_at_words(tokenizer: Tokenizer) -> bool:
    """Check whether encoding a probe text word by word, keeping leading whitespace, matches encoding it whole."""
    probe = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    words, _ = _pretokenize(pa.array([probe], pa.large_string()))
    text_ids, *ids_per_word = (
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [probe, *words.to_pylist()], add_special_tokens=False
        )
    )
    return text_ids == [token_id for ids in ids_per_word for token_id in ids]


class WordCache:
    """Encodes texts word by word, calling `encode` only for cache misses.

    `encode` returns the packed ids of each string in a list. `memory` holds the cache state; it starts empty and may
    outlive the task.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], by_word: bool, memory: dict
    ):
        self.encode = encode
        self.by_word = by_word
        self.memory = memory

    def packed_ids(self, texts: pa.Array) -> pa.LargeBinaryArray:
        texts = texts.cast(pa.large_string())
        if not self.by_word:
            return pa.array(self.encode(texts.to_pylist()), pa.large_binary())
        words, word_offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(words.indices)
        byte_offsets, data = _to_buffers(ids)
        return _from_buffers(pa.large_binary(), byte_offsets[word_offsets], data)

    def _look_up(self, words: list[str]) -> pa.LargeBinaryArray:
        if self.memory.get("room", 0) <= 0:
            self.memory.update(known={}, room=_MAX_CACHE_BYTES)
        cache = self.memory["known"]
        misses = [word for word in words if word not in cache]
        ids = self.encode(misses)
        cache.update(zip(misses, ids))
        self.memory["room"] -= (
            _BYTES_PER_ENTRY * len(misses) + sum(map(len, misses)) + sum(map(len, ids))
        )
        return pa.array([cache[word] for word in words], pa.large_binary())


def unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    """Convert packed ids to integer lists without copying the values."""
    offsets, data = _to_buffers(packed.cast(pa.large_binary()))
    return pa.ListArray.from_arrays(
        (offsets // PACKED_DTYPE.itemsize).astype(np.int32), data.view("<i4")
    )


def pack_token_ids(token_lists: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids into a binary value."""
    offsets = (token_lists.offsets.to_numpy() - token_lists.offsets[0].as_py()).astype(
        np.int64
    ) * PACKED_DTYPE.itemsize
    return _from_buffers(
        pa.large_binary(),
        offsets,
        token_lists.flatten().to_numpy().astype(PACKED_DTYPE),
    ).cast(pa.binary())


def _pretokenize(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts where a whitespace run unambiguously starts, and between a letter and a comma or period.

    Return the words and an offsets array: the index of each text's first word, followed by the total word count.
    """
    offsets, data = _to_buffers(texts)
    candidates = np.flatnonzero(_MAY_START_WORD[data[1:]]) + 1
    prev_byte = data[candidates - 1]
    second_prev_byte = data[candidates - 2]
    after_word = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_BEFORE_WIDE_SPACE[second_prev_byte]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[
            np.where(data[candidates] <= ord(" "), after_word, _IS_LETTER[prev_byte])
        ]
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _from_buffers(pa.large_string(), boundaries, data), np.searchsorted(
        boundaries, offsets
    )


def _to_buffers(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's offsets, rebased to 0, and its data bytes."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_buffers(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
