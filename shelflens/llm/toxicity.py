"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

Each text is split into overlapping passages. A passage's logit is a weighted sum of its word and prefix features, and
the text's logit is a smooth maximum (log-mean-exp) over its passages, so a long text cannot mask one toxic passage.

In labelled data, identity terms tend to occur mostly in abusive text, so a naive classifier learns to treat the terms
as toxic. To reduce this bias, labelled sentences with an identity term are paired with counterfactuals that use a
different or neutral term, and training penalizes any difference between their logits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.matrices import to_contiguous, flatten_lists
from shelflens.llm.descent import minimize, sigmoid
from shelflens.llm.rows import bounded_sample, deterministic_uniform
from shelflens.llm.saved_models import load_model, save_model
from shelflens.llm.slices import apply_in_batches
from shelflens.llm.text import text_or_empty
from shelflens.sources.staging import stage

# Terms for groups of people. Terms in the same tuple can be substituted for each other in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "transgender",
        "trans",
        "nonbinary",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
        "indigenous",
    ),
    ("woman", "man", "girl", "boy", "female", "male"),
    ("women", "men", "girls", "boys", "immigrants", "refugees"),
    ("deaf", "blind", "disabled", "autistic", "elderly"),
)
NEUTRAL_TERM = "people"

_PREFIX_LENGTHS = range(3, 9)
_WORD_END = "$"
# Stride in words. Passages are twice this length and overlap by half.
_STRIDE = 128
# A feature must be this many times as frequent in toxic texts. A G statistic below the floor is treated as mostly noise.
_MIN_LIFT = 2
_G_STATISTIC_NOISE_FLOOR = 30
# L1 and L2 regularization strengths, and the prior bias that applies when there are no labels.
_COST, _DECAY, _PRIOR_BIAS = 0.08, 0.05, -2.0
# Assume one label in a few hundred is wrong, so that benign words are not weighted to fit label noise.
_LABEL_LOG_ODDS = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Word and prefix features, their toxicity weights, and the bias (the logit of a text with no matching features)."""

    features: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, folder: str) -> None:
        save_model(
            spark,
            folder,
            "toxicity",
            features=self.features,
            weights=self.weights.tolist(),
            bias=self.bias,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        saved = load_model(spark, folder, "toxicity")
        return cls(tuple(saved["features"]), np.array(saved["weights"]), saved["bias"])


class _PassageMatrix(NamedTuple):
    """A sparse passage-by-feature matrix in COO format, with the number of passages per text."""

    passage: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    n_passages: np.ndarray

    @classmethod
    def of(cls, feature_counts: pa.Array | pa.ChunkedArray) -> Self:
        """Build the matrix from the output of `_count_features`."""
        n_passages, cells = to_contiguous(feature_counts).flatten()
        n_passages, (text_idx, cells) = n_passages.to_numpy(), flatten_lists(cells)
        passage_idx, feature_idx, counts = (
            field.to_numpy() for field in cells.flatten()
        )
        return cls(
            (n_passages.cumsum() - n_passages)[text_idx] + passage_idx,
            feature_idx,
            np.log2(1.0 + counts),
            n_passages,
        )

    def logits(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit, excluding the bias, and each passage's softmax weight within its text."""
        offsets = self.n_passages.cumsum() - self.n_passages
        passage_logits = np.bincount(
            self.passage, self.value * weights[self.feature], self.n_passages.sum()
        )
        max_logits = np.maximum.reduceat(passage_logits, offsets)
        exp_logits = np.exp(passage_logits - max_logits.repeat(self.n_passages))
        sum_exp = np.add.reduceat(exp_logits, offsets)
        return max_logits + np.log(
            sum_exp / self.n_passages
        ), exp_logits / sum_exp.repeat(self.n_passages)

    def gradient(
        self, logit_grads: np.ndarray, softmax: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Backpropagate `logit_grads`, the loss gradient with respect to the text logits, to the feature weights."""
        passage_grads = logit_grads.repeat(self.n_passages) * softmax
        return np.bincount(
            self.feature, passage_grads[self.passage] * self.value, n_features
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_per_class: int = 10_000,
    max_features: int = 4096,
    pairing: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a classifier on the `text` of the `docs` whose `doc_id` has a `toxic` label in `labels`.

    The model is fitted on at most `most_per_class` texts per class, sampled by a hash of their id, and at most that
    many sentences containing an identity term. `pairing` is the weight of a counterfactual pair's squared logit
    difference relative to one text's log loss; 0 disables the penalty.

    Null labels and ids are ignored, an id with several labels is toxic if any is true, and identical texts are
    deduplicated within each class. With no labelled text, the model assigns every text the same low score.
    """
    sample_df = stage(_sample_labelled_texts(docs, labels, most_per_class)).rows
    features, g_statistics = _select_features(sample_df, max_features)

    @F.arrow_udf(
        "struct<n_passages: int, cells: array<struct<passage: int, feature: int, count: int>>>"
    )
    def count_features_udf(texts: pa.Array) -> pa.Array:
        return _count_features(texts, features)

    # Collect counts rather than raw text to the driver, in an order that does not depend on partitioning.
    sort_key = F.xxhash64("*").alias("order")
    examples = sample_df.select(
        sort_key,
        "toxic",
        "weight",
        count_features_udf(_join_words(_words("text"))).alias("text"),
    )
    pairs = _generate_counterfactuals(sample_df, identity_terms, most_per_class)
    pairs = pairs.select(
        sort_key, *(count_features_udf(name).alias(name) for name in pairs.columns)
    )
    examples, pairs = examples.toArrow().sort_by("order"), pairs.toArrow().sort_by(
        "order"
    )
    texts, originals, swapped = map(
        _PassageMatrix.of, (examples["text"], pairs["sentence"], pairs["swapped"])
    )
    is_toxic = examples["toxic"].to_numpy()
    sample_weight = examples["weight"].to_numpy()
    l1_penalty = _COST * (1 + 2 * (_G_STATISTIC_NOISE_FLOOR / g_statistics) ** 2)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias, weights = parameters[0], parameters[1:]
        (logits, softmax), (orig_logits, orig_softmax), (swap_logits, swap_softmax) = (
            matrix.logits(weights) for matrix in (texts, originals, swapped)
        )
        errors = sample_weight * (
            sigmoid(bias + logits)
            - sigmoid(bias + logits + (2 * is_toxic - 1) * _LABEL_LOG_ODDS)
        )
        pair_grads = 2 * pairing * (orig_logits - swap_logits)
        grads = (
            texts.gradient(errors, softmax, len(weights))
            + l1_penalty
            + _DECAY * weights
        )
        grads += originals.gradient(
            pair_grads, orig_softmax, len(weights)
        ) - swapped.gradient(pair_grads, swap_softmax, len(weights))
        return np.append(errors.sum() + _DECAY * (bias - _PRIOR_BIAS), grads)

    # Constrain weights to be non-negative so that benign words cannot offset abusive ones.
    zeros = np.zeros(len(features))
    fitted = minimize(
        compute_gradient,
        np.append(_PRIOR_BIAS, zeros),
        steps=300,
        rate=0.2,
        floor=np.append(-np.inf, zeros),
    )
    nonzero_idx = np.flatnonzero(fitted[1:] > 0)
    return ToxicityModel(
        tuple(features[i] for i in nonzero_idx),
        fitted[1:][nonzero_idx],
        float(fitted[0]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each row of `docs`, based only on its full `text`.

    Null and empty texts get the lowest score. Null and duplicate ids pass through, extra columns are ignored, and
    empty input returns no rows.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        logits, _ = _PassageMatrix.of(_count_features(texts, model.features)).logits(
            model.weights
        )
        return pa.array(sigmoid(model.bias + logits))

    return docs.select(
        "doc_id", score_udf(_join_words(_words(text_or_empty()))).alias("score")
    )


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _join_words(words: Column | str) -> Column:
    return F.concat_ws(" ", words)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return a deduplicated, stratified sample of texts with a `weight` that restores the class ratio in `labels`."""
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = stage(
        doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    ).rows
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    downsample_factors = {
        label: max(class_counts.get(label, 0) / max_per_class, 1)
        for label in (False, True)
    }
    clean_df, toxic_df = (
        bounded_sample(
            doc_labels.filter(F.col("toxic") == label),
            max_per_class,
            deterministic_uniform("doc_id"),
        ).withColumn(
            "weight",
            F.lit(downsample_factors[label] / min(downsample_factors.values())),
        )
        for label in downsample_factors
    )
    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    return (
        labelled_df.groupBy("doc_id", "toxic", "weight")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )


def _select_features(
    sample_df: DataFrame, max_features: int
) -> tuple[list[str], np.ndarray]:
    """Return the words and prefixes most strongly associated with toxic texts, and their G statistics."""
    words_df = sample_df.select(
        "toxic", F.explode(F.array_distinct(_words("text"))).alias("word")
    )
    words_df = stage(
        words_df.groupBy("word").agg(
            F.count_if("toxic").alias("toxic"), F.count("*").alias("all")
        )
    ).rows
    base_rate = words_df.agg(F.try_divide(F.sum("toxic"), F.sum("all"))).first()[0]
    if base_rate in (None, 0, 1):
        return [], np.empty(0)
    terminated = F.concat("word", F.lit(_WORD_END))
    word_forms = F.explode(
        F.array_distinct(
            F.array(
                terminated, *(F.left(terminated, F.lit(n)) for n in _PREFIX_LENGTHS)
            )
        )
    )
    counts_df = (
        words_df.withColumn("feature", word_forms)
        .groupBy("feature")
        .agg(*(F.sum(n).alias(n) for n in ("toxic", "all")))
    )

    n_toxic = F.col("toxic")
    n_clean = F.col("all") - F.col("toxic")
    g_terms = (
        F.coalesce(n * F.log(n / F.col("all") / p), F.lit(0.0))
        for n, p in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    candidates_df = counts_df.filter(
        (n_toxic > 1) & (n_toxic / base_rate >= _MIN_LIFT * n_clean / (1 - base_rate))
    )
    ranked_df = candidates_df.select(
        "feature", (2 * sum(g_terms)).alias("evidence")
    ).orderBy(F.desc("evidence"), "feature")
    top_features = ranked_df.limit(max_features).collect()
    return [row.feature for row in top_features], np.array(
        [row.evidence for row in top_features]
    )


def _generate_counterfactuals(
    sample_df: DataFrame, identity_terms: Sequence[Sequence[str]], max_sentences: int
) -> DataFrame:
    """Sample sentences that contain an identity term and pair each `sentence` with two `swapped` counterfactuals.

    One substitutes a different identity term, and the other substitutes the neutral term.
    """
    substitutes = {
        term: [other for other in group if other != term] or [NEUTRAL_TERM]
        for group in identity_terms
        for term in group
    }
    substitute_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{term}:{' '.join(candidates)}"
                for term, candidates in substitutes.items()
            )
        )
    )

    def swap_term(word: Column) -> Column:
        candidates = F.split(substitute_map[word], " ")
        return F.coalesce(
            F.get(candidates, F.pmod(F.hash("words", word), F.size(candidates))), word
        )

    def neutralize_term(word: Column) -> Column:
        return F.when(substitute_map[word].isNull(), word).otherwise(NEUTRAL_TERM)

    sentences_df = sample_df.select(
        F.explode(F.split("text", r"[.!?\n]+")).alias("text")
    )
    mentions_df = sentences_df.select(_words("text").alias("words")).filter(
        F.exists("words", lambda word: word.isin(*substitutes))
    )
    originals_df = bounded_sample(
        stage(mentions_df.distinct()).rows,
        max_sentences,
        deterministic_uniform("words"),
    )
    counterfactuals = F.array(
        *(
            _join_words(F.transform("words", replace))
            for replace in (swap_term, neutralize_term)
        )
    )
    return originals_df.select(
        _join_words("words").alias("sentence"),
        F.explode(counterfactuals).alias("swapped"),
    )


def _count_features(texts: pa.Array, features: Sequence[str]) -> pa.StructArray:
    """Count feature occurrences per passage. Words in `texts` must be separated by single spaces."""
    vocabulary = pa.array(features, pa.string())
    return apply_in_batches(
        lambda batch: _count_in_slice(pc.split_pattern(batch, " "), vocabulary), texts
    )


def _count_in_slice(texts: pa.ListArray, vocabulary: pa.Array) -> pa.StructArray:
    n_words, (word_idx, feature_idx) = texts.value_lengths().to_numpy(), _find_features(
        texts.flatten(), vocabulary
    )
    n_passages, text_idx = np.maximum((n_words - 1) // _STRIDE, 1), np.searchsorted(
        n_words.cumsum(), word_idx, "right"
    )
    passage_idx = (
        word_idx - (n_words.cumsum() - n_words)[text_idx]
    ) // _STRIDE - np.array([[0], [1]])
    in_bounds = (passage_idx >= 0) & (passage_idx < n_passages[text_idx])
    shape = (len(texts), n_passages.max(), len(vocabulary) + 1)
    indices = [
        idx[in_bounds]
        for idx in np.broadcast_arrays(text_idx, passage_idx, feature_idx)
    ]
    indices, counts = np.unique(
        np.ravel_multi_index(indices, shape), return_counts=True
    )
    text_idx, passage_idx, feature_idx = np.unravel_index(indices, shape)
    cells = pa.StructArray.from_arrays(
        np.int32([passage_idx, feature_idx, counts]), ["passage", "feature", "count"]
    )
    cells = pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32), cells
    )
    return pa.StructArray.from_arrays(
        [pa.array(n_passages), cells], ["n_passages", "cells"]
    )


def _find_features(
    words: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `words` and `vocabulary` of every match. Each distinct word is looked up once."""
    words = words.dictionary_encode()
    terminated = pc.binary_join_element_wise(words.dictionary, _WORD_END, "")
    word_forms = [
        terminated,
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in _PREFIX_LENGTHS),
    ]
    lookup = np.column_stack(
        [pc.index_in(form, vocabulary).fill_null(-1).to_numpy() for form in word_forms]
    )
    lookup[
        pc.utf8_length(terminated).to_numpy()[:, None]
        <= np.array([0, *_PREFIX_LENGTHS])
    ] = -1
    word_idx = np.flatnonzero((lookup >= 0).any(axis=1)[words.indices.to_numpy()])
    feature_idx = lookup[words.indices.to_numpy()[word_idx]]
    return word_idx[np.nonzero(feature_idx >= 0)[0]], feature_idx[feature_idx >= 0]
