"""Tests for the corpus pipeline. The credential in the test data is fake."""

from collections import Counter

import corpus_pipeline
from shelflens.llm.queries import WORD_TOKENIZER
from tests.llm.conftest import documents, prose
from tests.llm.test_bpe import reference_tokenize


def test_pipeline_applies_every_stage(spark, tmp_path):
    long_text = prose(1, 3000)
    clean_rows = [(1, long_text, "a"), (2, f"{prose(2)} [REDACTED]", "a")]
    clean_rows += [(doc_id, prose(doc_id, 100), "b") for doc_id in range(10, 60)]
    rows = [clean_rows[0], (2, f"{prose(2)} token=made-up", "a"), *clean_rows[2:]]
    rows += [
        (3, long_text.upper() + " more", "a"),
        (4, long_text, "b"),
        (5, "too short", "a"),
        (6, "spam " * 50, "a"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = {row[0]: row for row in reference_tokenize(WORD_TOKENIZER, clean_rows)}
    assert all(tuple(row) == expected[row.doc_id] for row in result)
    copies = Counter(row.doc_id for row in result)
    assert copies.keys() == expected.keys() and copies[1] == copies[2] == 2
    assert abs(100 * (copies.total() - 4) - (1.5 * 8061 - 2 * 3061)) <= 100


def test_each_stage_handles_edge_case_rows_independently(spark, table):
    rows, docs_df = table
    for stage_number, (_, run_stage) in enumerate(corpus_pipeline.STAGES, 1):
        result_df = run_stage(spark, docs_df, "unused")
        assert bool(result_df.count()) == bool(rows)
        assert (
            stage_number == len(corpus_pipeline.STAGES)
            or result_df.dtypes == docs_df.dtypes[:5]
        )
