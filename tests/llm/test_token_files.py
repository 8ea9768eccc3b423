import pickle
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from shelflens.llm import token_files
from shelflens.llm.queries import BYTE_TOKENIZER, export_token_files
from shelflens.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.conftest import documents
from tests.llm.test_bpe import generate_random_texts, reference_tokenize
from tests.support.checks import assert_dataframe_rows, assert_rows_equal, settings

SMALL_LAYOUT = TokenFileLayout(sequence_length=8, sequences_per_batch=32)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_export_token_files_round_trips_documents_in_order(
    spark, sample_dir, sample_rows
):
    encoded = sorted(reference_tokenize(BYTE_TOKENIZER, sample_rows))
    offsets = accumulate((n_tokens + 1 for _, n_tokens, *_ in encoded), initial=0)
    expected = [
        (doc_id, offset, n_tokens + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        for (doc_id, n_tokens, ids, _), offset in zip(encoded, offsets)
    ]
    with settings(spark, NO_COALESCE_CONF):
        result_df = export_token_files(spark, sample_dir)
    assert_dataframe_rows(
        result_df, "doc_id long, start long, n_tokens long, ids_crc32 long", expected
    )


def test_edge_case_rows_round_trip_in_order(spark, table, tmp_path):
    rows, docs_df = table
    with settings(spark, NO_COALESCE_CONF):
        write_token_files(docs_df, str(tmp_path), BYTE_TOKENIZER, SMALL_LAYOUT)
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (doc_id, (*ids, 0))
        for doc_id, _, ids, _ in reference_tokenize(BYTE_TOKENIZER, rows)
    ]
    assert_rows_equal(
        [(row.doc_id, tuple(row.token_ids)) for row in stored_rows], expected
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, *_ in rows),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(row.n_tokens for row in stored_rows)
    )


def test_token_file_supports_zero_copy_random_access(spark, tmp_path):
    rows = generate_random_texts()
    (entry,) = write_token_files(
        documents(spark, rows), str(tmp_path), BYTE_TOKENIZER, SMALL_LAYOUT
    ).collect()
    token_stream = [
        token
        for _, _, ids, _ in reference_tokenize(BYTE_TOKENIZER, rows)
        for token in [*ids, 0]
    ]
    token_file = TokenFile(entry.file)
    baseline_bytes = pa.total_allocated_bytes()
    assert len(token_file) == entry.n_sequences == -(-len(token_stream) // 8)
    for seq_index in range(len(token_file))[::-1]:
        (ids, mask), expected = (
            token_file[seq_index],
            token_stream[8 * seq_index : 8 * seq_index + 8],
        )
        assert ids.tolist() == (expected + [0] * 8)[:8] and mask.to_pylist() == [
            i < len(expected) for i in range(8)
        ]
        assert not ids.flags.owndata and pa.total_allocated_bytes() <= baseline_bytes
    with pytest.raises(IndexError):
        token_file[len(token_file)]


@pytest.mark.parametrize("n_docs", [0, 40])
def test_sequences_are_indexed_across_files(spark, tmp_path, n_docs):
    rows = generate_random_texts()[:n_docs]
    with settings(spark, NO_COALESCE_CONF):
        index_df = write_token_files(
            documents(spark, rows), str(tmp_path), BYTE_TOKENIZER, SMALL_LAYOUT
        )
    sequences = pickle.loads(pickle.dumps(TokenSequences(index_df)))
    assert index_df.count() != 1 and len(sequences) == sum(
        entry.n_sequences for entry in index_df.collect()
    )
    unpadded = [
        token for ids, mask in sequences for token in ids[: mask.true_count].tolist()
    ]
    assert unpadded == [
        token
        for _, _, ids, _ in reference_tokenize(BYTE_TOKENIZER, rows)
        for token in [*ids, 0]
    ]


def test_ignores_files_from_failed_task_attempts_and_previous_runs(
    spark, tmp_path, monkeypatch
):
    original_pack = token_files._pack

    def pack_and_fail_once(*args):
        yield from original_pack(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost for the test")

    write_token_files(documents(spark, [(1, "old")]), str(tmp_path), BYTE_TOKENIZER)
    monkeypatch.setattr(token_files, "_pack", pack_and_fail_once)
    write_token_files(documents(spark, [(2, "new")]), str(tmp_path), BYTE_TOKENIZER)
    assert len(list(tmp_path.rglob("*.arrow"))) == 3
    assert [
        (row.doc_id, row.start)
        for row in read_token_files(spark, str(tmp_path)).collect()
    ] == [(2, 0)]
