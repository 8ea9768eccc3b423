"""Encode text to BPE token ids and decode it back.

Token ids are computed by `prefix_bpe`. The tokenizer file supplies the vocabulary and merges. Its normalizer and
pre-tokenizer split text into words, so that Unicode handling matches what the vocabulary was trained with.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from shelflens.llm.prefix_bpe import VectorizedEncoder, PrefixEncoder, compile_merges
from shelflens.llm.slices import split_batches_by_size
from shelflens.llm.text import text_or_empty
from shelflens.llm.token_ids import (
    WordCache,
    unpack_token_ids,
    load_tokenizer,
    pack_token_ids,
    splits_at_words,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_MAX_TOKENS = 2**20
_WORD_CACHE_SIZE = 2**16
_MAX_CACHED_WORD_LENGTH = 64
# One vectorized step costs as much as hundreds of single-word steps, so the rare longer words are encoded separately.
_MAX_VECTORIZED_WORD_LENGTH = 96


def encode_documents(
    docs_df: DataFrame, tokenizer_path: str, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize each row's full text into `doc_id`, `n_tokens` and `token_ids`, without adding special tokens.

    `token_ids` is an array or, if `packed` is set, a binary value of little-endian uint32s. If `decode` is set,
    a `decoded` column holds the same result as `decode_documents`, computed in the same pass.

    Null and empty texts produce no tokens. A special token's string in the text is encoded as that token. Null and
    duplicate document ids pass through, extra columns are ignored, and empty input returns no rows.
    """
    broadcast = _broadcast_codec(docs_df.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(broadcast.value)
        for batch in split_batches_by_size(batches, "text"):
            packed_ids = codec.words.packed_ids(batch["text"])
            id_lists = unpack_token_ids(packed_ids)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
            }
            columns["token_ids"] = packed_ids.cast(pa.binary()) if packed else id_lists
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(id_lists)} if decode else {})
            )

    doc_id_type = docs_df.schema["doc_id"].dataType.simpleString()
    token_ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id {doc_id_type}, n_tokens long, token_ids {token_ids_type}" + (
        ", decoded string" if decode else ""
    )
    return docs_df.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each `token_ids` array, including special tokens, and return `doc_id` and the `decoded` text.

    If the tokenizer has no decoder, tokens are joined with spaces. A null array decodes to an empty string, and
    null or out-of-vocabulary ids are dropped.
    """
    broadcast = _broadcast_codec(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["known"])}
            )

    known_ids = f"filter(coalesce(token_ids, array()), id -> id >= 0 AND id < {len(broadcast.value['strings'])}) AS known"
    schema = (
        f"doc_id {encoded_df.schema['doc_id'].dataType.simpleString()}, decoded string"
    )
    return encoded_df.selectExpr("doc_id", known_ids).mapInArrow(decode_batches, schema)


def _broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Compile and broadcast the tokenizer. The broadcast size depends only on the vocabulary."""
    tokenizer = load_tokenizer(spark, tokenizer_path)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if (
        model["type"] != "BPE"
        or unsupported
        or tokenizer.get_vocab_size() > _MAX_TOKENS
    ):
        raise ValueError(
            f"{tokenizer_path} is no plain BPE of up to {_MAX_TOKENS} tokens: {model['type']} {unsupported}"
        )

    vocabulary = model["vocab"]
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in model["merges"]
    ]
    symbols = set(vocabulary.values()) - {merged for *_, merged in merges}
    codec = {
        "tables": compile_merges(sorted(symbols), merges),
        "symbols": {
            token: token_id
            for token, token_id in vocabulary.items()
            if token_id in symbols
        },
        "unknown": vocabulary.get(model["unk_token"]),
        "word_end": model["end_of_word_suffix"] or "",
        "special": {token["content"]: token["id"] for token in added_tokens},
        "strings": [
            tokenizer.id_to_token(token_id)
            for token_id in range(tokenizer.get_vocab_size())
        ],
        "steps": (tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.decoder),
        "by_word": splits_at_words(tokenizer),
        "memory": {},
    }
    return spark.sparkContext.broadcast(codec)


class _Codec:
    """Per-task encoder and decoder built from a compiled tokenizer."""

    def __init__(self, codec: dict):
        self.symbols = codec["symbols"]
        self.unknown = codec["unknown"]
        self.word_end = codec["word_end"]
        self.normalizer, self.pre_tokenizer, self.decoder = codec["steps"]
        self.special = codec["special"]
        self.strings = pa.array(codec["strings"], pa.string())
        special_pattern = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self.split_at_specials = re.compile(f"({special_pattern or '(?!)'})").split
        self.encoder = PrefixEncoder(codec["tables"])
        self.remembered = lru_cache(_WORD_CACHE_SIZE)(self._encode_word)
        if "lockstep" not in codec:
            codec["lockstep"] = VectorizedEncoder(codec["tables"])
        self.lockstep = codec["lockstep"]
        self.words = WordCache(self._encode_texts, codec["by_word"], codec["memory"])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        token_lists = pa.ListArray.from_arrays(
            offsets, self.strings.take(id_lists.flatten())
        )
        if self.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self.decoder.decode(tokens.as_py()) for tokens in token_lists], pa.string()
        )

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        """Encode each text to packed ids. Texts with a special token or a very long word are encoded individually."""
        words = []
        text_offsets = [0]
        fallback_indices = []
        for idx, text in enumerate(texts):
            text_words = self._words_of(text)
            if (
                len(self.split_at_specials(text)) > 1
                or max(map(len, text_words), default=0) > _MAX_VECTORIZED_WORD_LENGTH
            ):
                fallback_indices.append(idx)
            else:
                words += text_words
            text_offsets.append(len(words))
        tokens, word_offsets = self.lockstep.encode(*self._symbols_of(words))
        packed_ids = pack_token_ids(
            pa.ListArray.from_arrays(
                word_offsets[text_offsets].astype(np.int32), tokens
            )
        )
        packed_ids = packed_ids.to_numpy(zero_copy_only=False).tolist()
        for idx in fallback_indices:
            packed_ids[idx] = self._encode_text(texts[idx])
        return packed_ids

    def _symbols_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged symbols of all `words` as a flat array, along with the word offsets into it."""
        offsets = np.cumsum([0, *map(len, words)])
        # Encode each character as twice its code point, plus one if it ends a word.
        char_codes = 2 * np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        char_codes[offsets[1:] - 1] += 1
        encoded = pa.array(char_codes).dictionary_encode()
        tokens = (
            chr(code // 2) + self.word_end * (code % 2)
            for code in encoded.dictionary.to_pylist()
        )
        symbols = pa.array(
            [self.symbols.get(token, self.unknown) for token in tokens], pa.int32()
        ).take(encoded.indices)
        dropped = np.flatnonzero(symbols.is_null().to_numpy(zero_copy_only=False))
        return symbols.drop_null().to_numpy(), offsets - np.searchsorted(
            dropped, offsets
        )

    def _words_of(self, text: str) -> list[str]:
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        pre_tokens = (
            [(text, None)]
            if self.pre_tokenizer is None
            else self.pre_tokenizer.pre_tokenize_str(text)
        )
        return [word for word, _ in pre_tokens if word]

    def _encode_text(self, text: str) -> bytes:
        ids = []
        for part in self.split_at_specials(text):
            if part in self.special:
                ids.append(pack("<I", self.special[part]))
                continue
            for word in self._words_of(part):
                ids.append(
                    self.remembered(word)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                    else self._encode_word(word)
                )
        return b"".join(ids)

    def _encode_word(self, word: str) -> bytes:
        chars = [*word[:-1], word[-1] + self.word_end] if word else []
        symbols = [
            symbol
            for char in chars
            if (symbol := self.symbols.get(char, self.unknown)) is not None
        ]
        tokens = self.encoder.encode(symbols)
        return pack(f"<{len(tokens)}I", *tokens)
