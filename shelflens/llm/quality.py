"""Document quality rules, with results stored as bitmasks in a ledger table.

The text is scanned once. The ledger stores each document's metrics and one bit for every rule it fails.
Policies and ablations use only the bitmask, so evaluating another policy never rescans the text. The rules follow
Rae et al., "Scaling Language Models" (2021), appendix A, with thresholds relaxed to support multiple languages.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.text import WORD_PATTERN, let, text_or_empty, split_words
from shelflens.sources.storage import get_current_release, new_release, escape_glob

_WINDOW_WORDS = 8


class Rule(NamedTuple):
    """A quality rule. `bit` is persisted in ledgers and must never be reused; `fails` is the SQL failure predicate."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 12 * n_words"),
    Rule(5, "few_letters", "100 * n_letter_words < 60 * n_words"),
    Rule(6, "stuttering", "100 * n_echo_words > 30 * n_words"),
    Rule(7, "broken_encoding", "100 * n_broken_chars > word_chars"),
    Rule(8, "shouting", "2 * n_capital_words > n_words"),
    Rule(9, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(10, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
)


def mask_of(*names: str) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in RULES}
    return sum(1 << bit_by_name[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any rule in the `fatal` mask, or more than `tolerated` in the `minor` mask."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failed_rules: Column) -> Column:
        return (failed_rules.bitwiseAND(self.fatal) == 0) & (
            F.bit_count(failed_rules.bitwiseAND(self.minor)) <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=mask_of("too_short", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=BASE_POLICY.fatal
    | mask_of(
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "stuttering",
        "broken_encoding",
    ),
    minor=mask_of("shouting", "bullet_list", "trailing_off"),
    tolerated=1,
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, CURRENT_POLICY)}


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the quality metrics of `text` and the `failed_rules` bitmask for each row of `docs`.

    Null text is treated as empty: all its metrics are 0 and it fails `too_short`. Null and duplicate ids are
    preserved, other columns are ignored, and empty input returns an empty ledger.
    """
    return _with_ledger_columns(docs, F.col("doc_id"))


def save_ledger(ledger: DataFrame, folder: str) -> DataFrame:
    """Write `ledger` and its rule definitions as the latest release in `folder`, then read it back."""
    spark = ledger.sparkSession
    with new_release(
        spark, folder, rules=[rule._asdict() for rule in RULES]
    ) as release_path:
        ledger.write.parquet(release_path)
    return spark.read.parquet(escape_glob(get_current_release(spark, folder)))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failed_rules")),
            "policy_version": F.lit(policy.version),
        }
    )


def ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each rule, count the failing documents and the documents and words recovered by dropping it from `policy`.

    `always_with` and `ever_with` are bitmasks of the other rules failed by all and by any of the failing documents,
    respectively. An empty ledger returns no rows.
    """
    mask_counts = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(rule.name).alias("rule"), _rule_mask(rule).alias("bit"))
        for rule in RULES
    ]
    failed_rules = F.col("failed_rules")
    fails_rule = failed_rules.bitwiseAND(F.col("bit")) != 0
    other_failures = failed_rules.bitwiseAND(F.bitwise_not("bit"))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failed_rules)
    return (
        mask_counts.select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(F.when(is_recovered, F.col("docs")).otherwise(0)).alias(
                "regained_docs"
            ),
            F.sum(F.when(is_recovered, F.col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            F.coalesce(F.bit_and(F.when(fails_rule, other_failures)), F.lit(0)).alias(
                "always_with"
            ),
            F.coalesce(F.bit_or(F.when(fails_rule, other_failures)), F.lit(0)).alias(
                "ever_with"
            ),
        )
    )


def keep_passing(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows of `docs` that pass `policy`, unchanged. Rules are evaluated per row, so no text is shuffled."""
    ledger = _with_ledger_columns(docs, F.struct("*").alias("row"))
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def _with_ledger_columns(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so the metrics are computed once no matter how many rules use them.
    metrics_df = docs.select(
        passthrough_col, F.inline(F.array(_quality_metrics(text_or_empty())))
    )
    failed_rules = sum(
        F.when(F.expr(rule.fails), _rule_mask(rule)).otherwise(0) for rule in RULES
    )
    return metrics_df.withColumn("failed_rules", failed_rules)


def _rule_mask(rule: Rule) -> Column:
    return F.lit(1 << rule.bit).cast("long")


def _quality_metrics(text: Column) -> Column:
    def count_matches(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    def compute_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_window_words(words),
            "n_lines": F.size(lines),
            "n_letter_words": count_matches(words, r"\p{L}"),
            "n_capital_words": count_matches(words, r"^\p{Lu}{2}\P{Ll}*$"),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_broken_chars": F.regexp_count(text, F.lit("\ufffd")),
            "n_bullet_lines": count_matches(lines, r"^\s*[-*•‣◦] "),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: compute_metrics(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    A cheap hash check rules out duplicates for most texts. For the rest, sorting makes duplicate n-grams adjacent.
    """
    ngram_count = F.size(words) - (_WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == F.get(sorted_ngrams, i - 1).text) | (
                ngram.text == F.get(sorted_ngrams, i + 1).text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    return (
        F.when(ngram_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == ngram_count, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
