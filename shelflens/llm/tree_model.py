"""A conditional random field over page trees that classifies each node as content or non-content.

A node's features define three potentials: the node is content, both it and its parent are content, and its parent is
content. On a tree, one upward and one downward pass of sum-product message passing give the exact marginals. All pages
in a batch form one forest, and each pass is vectorized over one level at a time.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np

from shelflens.llm.descent import minimize, sigmoid
from shelflens.llm.page_tree import (
    BOILERPLATE,
    CONTENT,
    PLAIN,
    ROLE_BY_TAG,
    TEXT_TAG,
    Node,
)

_VALUES_PER_FEATURE = 32
_SENTENCE_ENDS = tuple('.!?…。"”’)')


class Forest:
    """Trees represented by per-node `parent` and `depth` arrays. A root is its own parent."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent, self.depth = parent, depth
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.bincount(depth).cumsum()
        )[1:-1]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        sums = values.astype(np.float64)
        for level in self.levels[::-1]:
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def nearest_above(self, values: np.ndarray) -> np.ndarray:
        """Return the first nonzero value on the path from each node to its root, starting at the node itself."""
        nearest = values.copy()
        for level in self.levels:
            nearest[level] = np.where(
                nearest[level], nearest[level], nearest[self.parent[level]]
            )
        return nearest

    def marginals(self, potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that each node is content, and the joint probability that it and its parent are."""
        log_odds = potentials[0].copy()
        pairwise = potentials[1]
        parent_potential = potentials[2]
        for level in self.levels[::-1]:
            message = (
                parent_potential[level]
                + np.logaddexp(0, log_odds[level] + pairwise[level])
                - np.logaddexp(0, log_odds[level])
            )
            np.add.at(log_odds, self.parent[level], message)
        probs = sigmoid(log_odds)
        joint_probs = np.zeros(len(log_odds))
        for level in self.levels:
            parent_probs = probs[self.parent[level]]
            joint_probs[level] = parent_probs * sigmoid(
                log_odds[level] + pairwise[level]
            )
            probs[level] = joint_probs[level] + (1 - parent_probs) * probs[level]
        return probs, joint_probs


class PageForest(Forest):
    """A batch of parsed pages represented as one forest."""

    def __init__(self, pages: Sequence[list[Node]]):
        sizes = np.array([len(page) for page in pages])
        parent, depth, tags, hints, self.texts, link_chars = zip(
            *chain.from_iterable(pages)
        )
        self.page = np.arange(len(pages)).repeat(sizes)
        self.root = (sizes.cumsum() - sizes).repeat(sizes)
        super().__init__(self.root + np.maximum(parent, 0), np.array(depth))
        self.tags, self.own_chars = np.array(tags, object), np.array(
            [len(text) for text in self.texts]
        )
        self.is_text = self.tags == TEXT_TAG
        self.own_link_chars = np.array(link_chars)
        self.chars = self.sum_below(self.own_chars)
        self.hints = self._trusted(np.array(hints))
        self.in_boilerplate = self.nearest_above(self.hints == BOILERPLATE)

    def join_blocks(self, mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by `mask`, joined with newlines."""
        blocks = [[] for _ in range(self.page[-1] + 1)]
        for node in np.flatnonzero(mask & self.is_text).tolist():
            blocks[self.page[node]].append(self.texts[node])
        return list(map("\n".join, blocks))

    def features(self) -> np.ndarray:
        """Return a matrix of weight indices with one row per feature and one column per node."""
        role = np.array([ROLE_BY_TAG.get(tag, 0) for tag in self.tags])
        role = np.where(self.is_text, role[self.parent], role)
        prose_chars = self.sum_below(
            np.where(self.in_boilerplate, 0, self.own_chars - self.own_link_chars)
        )
        prose_ratio_bin = np.digitize(
            prose_chars / np.maximum(prose_chars[self.root], 1),
            [0.02, 0.1, 0.3, 0.5, 0.8, 0.98],
        )
        in_article = self.nearest_above(self.tags == "article") & ~self.in_boilerplate
        in_content = (self.nearest_above(self.hints) == CONTENT) & ~self.in_boilerplate
        is_title = (self.tags == "h1") & ~self.in_boilerplate
        contains_title = self.sum_below(is_title) > 0
        titles_before = is_title.cumsum()
        block = np.where(self.is_text, self.parent, np.arange(len(role)))

        def encode_region(in_region: np.ndarray) -> np.ndarray:
            """Encode each node as in boilerplate (3), in the region (2), outside it (1), or on a page without it (0)."""
            return np.where(
                self.in_boilerplate,
                3,
                np.where(in_region, 2, self.sum_below(in_region)[self.root] > 0),
            )

        values = [
            role,
            self.hints,
            encode_region(in_content),
            encode_region(in_article),
            encode_region(titles_before > titles_before[self.root]),
            self._place_beside_densest(
                np.where(self.is_text, prose_chars, 0), self.parent[block]
            ),
            contains_title + 2 * contains_title[self.parent[block]],
            np.digitize(self.chars, [10, 25, 50, 100, 200, 500, 1500]),
            np.digitize(
                self.sum_below(self.own_link_chars) / np.maximum(self.chars, 1),
                [0.01, 0.3, 0.6, 0.9],
            ),
            np.array(
                [
                    text.endswith(_SENTENCE_ENDS) + 2 * ("©" in text)
                    for text in self.texts
                ]
            ),
            prose_ratio_bin,
            prose_ratio_bin[self.parent[block]],
        ]
        return (
            _VALUES_PER_FEATURE * np.arange(len(values))[:, None]
            + 2 * np.array(values)
            + self.is_text
        )

    def _place_beside_densest(
        self, prose_chars: np.ndarray, container: np.ndarray
    ) -> np.ndarray:
        """Encode whether each node is inside, encloses, precedes or follows its page's densest element.

        The densest element has the most prose in its direct blocks, with those one level deeper counted at half weight.
        """
        scores = np.bincount(container, prose_chars, len(prose_chars))
        scores += (
            np.bincount(self.parent, scores * (self.depth > 0), len(prose_chars)) / 2
        )
        densest = np.lexsort((-scores, self.page))[self.root]
        is_densest = np.arange(len(prose_chars)) == densest
        is_after = np.arange(len(prose_chars)) > densest
        in_parent_subtree = self.nearest_above(
            np.arange(len(prose_chars)) == self.parent[densest]
        )
        conditions = [
            self.in_boilerplate,
            self.nearest_above(is_densest),
            self.sum_below(is_densest) > 0,
        ]
        return np.select(conditions, [4, 5, 6], is_after + 2 * in_parent_subtree)

    def _trusted(self, hints: np.ndarray) -> np.ndarray:
        """Clear boilerplate hints on article headers and on wrappers whose removal would leave the page untitled."""
        is_main = (self.tags == "h1") | (self.tags == "main")
        is_boilerplate = hints == BOILERPLATE
        is_article_header = (self.tags == "header") & self.nearest_above(
            (self.tags == "article") | (self.tags == "main")
        )
        is_untitled = (
            self.sum_below(
                (self.tags == "h1")
                & ~self.nearest_above(is_boilerplate & ~is_article_header)
            )[self.root]
            == 0
        )
        is_wrapper = (
            is_untitled
            & (2 * self.chars > self.chars[self.root])
            & (self.sum_below(self.tags == "p") > 1)
        )
        return np.where(
            is_boilerplate
            & (self.sum_below(is_main) > 0)
            & (is_article_header | is_wrapper),
            PLAIN,
            hints,
        )


def predict_content_probabilities(
    forest: Forest, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return forest.marginals(_potentials(features, weights))[0]


def fit_weights(
    forest: Forest,
    features: np.ndarray,
    is_content: np.ndarray,
    l2_penalty: float = 0.3,
) -> np.ndarray:
    """Fit weights that maximize the log-likelihood of `is_content`, with L2 regularization of strength `l2_penalty`."""
    has_parent = forest.depth > 0
    observed = np.array(
        [is_content, is_content & is_content[forest.parent], is_content[forest.parent]]
    )
    # Many nodes share a feature vector, so compute potentials and gradients once per distinct vector.
    unique_vectors, inverse_idx = np.unique(features, axis=1, return_inverse=True)
    n_weights = _VALUES_PER_FEATURE * len(features)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        probs, joint_probs = forest.marginals(
            _potentials(unique_vectors, weights)[:, inverse_idx]
        )
        errors = np.array([probs, joint_probs, probs[forest.parent]]) - observed
        errors[1:] *= has_parent
        errors_by_vector = (
            np.tile(np.bincount(inverse_idx, error), len(unique_vectors))
            for error in errors
        )
        return (
            np.array(
                [
                    np.bincount(unique_vectors.ravel(), error, n_weights)
                    for error in errors_by_vector
                ]
            )
            + l2_penalty * weights
        )

    return minimize(compute_gradient, np.zeros((3, n_weights)), steps=200, rate=0.2)


def _potentials(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.array([weight_row[features].sum(axis=0) for weight_row in weights])
