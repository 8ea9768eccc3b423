import hashlib
import os
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflens.llm.bpe import decode_documents, encode_documents
from shelflens.llm.prefix_bpe import VectorizedEncoder, PrefixEncoder, compile_merges
from shelflens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, encode_and_decode
from tests.llm.conftest import documents
from tests.support.checks import assert_dataframe_rows, collect_rows


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_tokenize(tokenizer_name: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = load_tokenizer(tokenizer_name)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in rows
    ]
    return [
        (doc_id, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]


def generate_random_texts() -> list[tuple]:
    """Generate (doc_id, text) rows of random whitespace, punctuation and Unicode characters."""
    rng = np.random.default_rng(0)
    fragments = [
        *"      \n\t\r\x1c\x85\xa0   　aeS'sé́‍1!<|",
        "<|endoftext|>",
        "'ll",
    ] * 20
    fragments += [
        chr(code)
        for code in rng.integers(1, 0x1FFFF, 300)
        if not 0xD800 <= code <= 0xDFFF
    ]
    return [
        (doc_id, "".join(fragments[i] for i in rng.integers(len(fragments), size=40)))
        for doc_id in range(1000)
    ]


def test_encode_and_decode_matches_tokenizers_library(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            n_tokens,
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, n_tokens, ids, text in reference_tokenize(
            WORD_TOKENIZER, sample_rows
        )
    ]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    assert_dataframe_rows(encode_and_decode(spark, sample_dir), schema, expected)


def test_edge_case_rows_match_tokenizers_library(table):
    rows, docs_df = table
    assert_dataframe_rows(
        encode_documents(docs_df, WORD_TOKENIZER, decode=True),
        None,
        reference_tokenize(WORD_TOKENIZER, rows),
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_random_texts_and_full_vocabulary_match_tokenizers_library(spark, name):
    tokenizer = load_tokenizer(name)
    words = [
        tokenizer.decode([token]).replace("</w>", " ")
        for token in range(tokenizer.get_vocab_size())
    ]
    rows = [*generate_random_texts(), (-1, " ".join(words)), (-2, "".join(words))]
    assert_dataframe_rows(
        encode_documents(documents(spark, rows), name, decode=True),
        None,
        reference_tokenize(name, rows),
    )


def test_byte_level_encoding_round_trips(table):
    rows, docs_df = table
    decoded_df = decode_documents(
        encode_documents(docs_df, BYTE_TOKENIZER), BYTE_TOKENIZER
    )
    assert_dataframe_rows(
        decoded_df, None, [(doc_id, text or "") for doc_id, text, _ in rows]
    )


def test_decoding_skips_null_and_invalid_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [0, None, -1, 10**6, 1])], "doc_id long, token_ids array<int>"
    )
    assert collect_rows(decode_documents(encoded_df, WORD_TOKENIZER)) == [
        (1, ""),
        (2, '! "'),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.lists(st.integers(0, 1)),
)
def test_prefix_encoder_matches_naive_bpe(raw_pairs, symbols):
    merges = {}
    for left, right in raw_pairs:
        merges.setdefault(
            (left % (len(merges) + 2), right % (len(merges) + 2)), len(merges) + 2
        )
    tokens = list(symbols)
    while candidates := [
        (merges[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in merges
    ]:
        token, i = min(candidates)
        tokens[i : i + 2] = [token]
    tables = compile_merges([0, 1], [(*pair, token) for pair, token in merges.items()])
    assert PrefixEncoder(tables).encode(symbols) == tokens


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.lists(st.lists(st.integers(0, 1))),
)
def test_vectorized_encoder_matches_prefix_encoder(raw_pairs, words):
    merges = {}
    for left, right in raw_pairs:
        merges.setdefault(
            (left % (len(merges) + 2), right % (len(merges) + 2)), len(merges) + 2
        )
    tables = compile_merges([0, 1], [(*pair, token) for pair, token in merges.items()])
    symbols = np.array([symbol for word in words for symbol in word], np.int32)
    tokens, offsets = VectorizedEncoder(tables).encode(
        symbols, np.cumsum([0, *map(len, words)])
    )
    expected = list(map(PrefixEncoder(tables).encode, words))
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == expected
