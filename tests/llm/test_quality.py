import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from shelflens.llm import quality
from shelflens.llm.queries import QUALITY_MEASUREMENTS_SQL, evaluate_quality
from tests.llm.conftest import documents, prose
from tests.support.checks import assert_dataframe_rows, get_executed_plan, collect_rows


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(table):
    rows, docs_df = table
    ledger_df = quality.build_ledger(docs_df)
    assert_dataframe_rows(
        ledger_df.select(ledger_df.columns[:6]),
        None,
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows],
    )


def test_evaluate_quality_matches_sql_and_quality_labels(spark, sample_dir):
    result_df = evaluate_quality(spark, sample_dir)
    connection = duckdb.connect().register(
        "documents", pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert_dataframe_rows(
        result_df.drop("kept", "failed_rules"),
        None,
        connection.sql(QUALITY_MEASUREMENTS_SQL).fetchall(),
    )
    labeled_rows = result_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labeled_rows
    )


def test_each_rule_sets_its_own_bit(spark):
    lines = [prose(seed, 6) for seed in range(10)]
    texts_by_rule = {
        "too_short": prose(0, 19),
        "repeated_passages": f"{prose(0, 10)} {prose(1, 20)} {prose(0, 10)}",
        "many_symbols": prose(0).replace("a", "#"),
        "repeated_lines": "".join(f"{line}\nyes\nno\nwell\n" for line in lines),
        "odd_word_length": prose(0, 200).replace(" ", "", 150),
        "few_letters": " ".join(map(str, range(100, 130))),
        "stuttering": " ".join(f"{word} {word}" for word in prose(0).split()),
        "broken_encoding": prose(0).replace("e", "�"),
        "shouting": prose(0).upper(),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "trailing_off": "\n".join(f"{line}.." for line in lines),
    }
    assert list(texts_by_rule) == [rule.name for rule in quality.RULES]
    ledger_df = quality.build_ledger(
        documents(spark, list(enumerate([*texts_by_rule.values(), prose(0, 20)])))
    )
    assert_dataframe_rows(
        ledger_df.select("doc_id", "failed_rules"),
        None,
        enumerate([*map(quality.mask_of, texts_by_rule), 0]),
    )


def test_policies_and_ablations_use_rule_bitmask_without_text(spark):
    short_mask, symbols_mask, uppercase_mask, bullets_mask = map(
        quality.mask_of, ["too_short", "many_symbols", "shouting", "bullet_list"]
    )
    masks = [
        0,
        short_mask,
        short_mask | symbols_mask,
        symbols_mask,
        uppercase_mask,
        uppercase_mask | bullets_mask,
    ]
    ledger_df = spark.createDataFrame(
        [(mask, 10**i) for i, mask in enumerate(masks)], ["failed_rules", "n_words"]
    )
    for version, expected in [(1, [1, 0, 0, 1, 1, 1]), (2, [1, 0, 0, 0, 1, 0])]:
        assert [
            row.kept
            for row in quality.apply_policy(
                ledger_df, quality.POLICIES[version]
            ).collect()
        ] == expected
    stats_by_rule = {
        rule: stats
        for rule, *stats in collect_rows(quality.ablations(ledger_df))
        if stats[0]
    }
    assert stats_by_rule == {
        "too_short": [2, 1, 10, 0, symbols_mask],
        "many_symbols": [2, 1, 1000, 0, short_mask],
        "shouting": [2, 1, 100_000, 0, bullets_mask],
        "bullet_list": [1, 1, 100_000, uppercase_mask, uppercase_mask],
    }


def test_filter_preserves_schema_and_tokenizes_each_text_once(table):
    _, docs_df = table
    filtered_df = quality.keep_passing(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected_df = quality.apply_policy(quality.build_ledger(docs_df)).filter("kept")
    assert_dataframe_rows(
        filtered_df.select("doc_id"), None, collect_rows(expected_df.select("doc_id"))
    )
    assert get_executed_plan(filtered_df).count(r"[^\x20\x09-\x0D]+, 0") == 1
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(filtered_df))
