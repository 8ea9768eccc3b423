"""Cosine similarity scoring within a single tile.

Candidate pairs are selected with float32 matrix products, using a margin that covers the worst-case rounding
error. Only the candidates are rescored in float64, which gives exact results at twice the speed.
"""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np

from shelflens.functions.matrices import index_within_run, chunk_slices
from shelflens.functions.vectors import SCORE_DECIMALS

SCORE_STEP = 10.0**-SCORE_DECIMALS

# Query row indices, corpus row indices and scores, as three arrays of equal length.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Takes a slice of query rows and a slice of corpus rows, and returns a mask of the pairs to exclude.
ExclusionMaskFn = Callable[[slice, slice], np.ndarray]

_SLAB_ROWS, _SLAB_COLUMNS = 512, 2048
_PAIR_BATCH_SIZE = 256
_LARGE_GROUP_THRESHOLD = 32
# Sketch widths are fractions of the vector dimension. A sketch is used only if it prunes enough pairs in a sample.
_SKETCH_WIDTHS = (1 / 8, 1 / 4, 1 / 2)
_TRIAL_STEP = 12
_MOST_LEFT = 1 / 128


class UnitVectors:
    """L2-normalized vectors for one side of a tile, taken from the given `rows` of `matrix` (all by default).

    Normalized vectors are stored in float32 only. Their float64 values are computed on demand.
    """

    def __init__(self, matrix: np.ndarray, rows: np.ndarray | None = None):
        self.matrix = matrix
        self.rows = np.arange(len(matrix)) if rows is None else rows
        self.rough = np.empty((len(self), matrix.shape[1]), np.float32)
        self.lengths = np.empty(len(self))
        for chunk in chunk_slices(len(self)):
            vectors = matrix[self.rows[chunk]].astype(np.float64)
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            self.lengths[chunk] = np.where(norms > 0, norms, 1)
            self.rough[chunk] = vectors / self.lengths[chunk, None]
        # Upper bound on the difference between an approximate score and the rounded exact score.
        self.margin = (matrix.shape[1] + 4) * 2.0**-24 + SCORE_STEP

    def __len__(self) -> int:
        return len(self.rows)

    def exact(self, rows: slice | np.ndarray) -> np.ndarray:
        return self.matrix[self.rows[rows]] / self.lengths[rows, None]


def round_scores(cosines: np.ndarray) -> np.ndarray:
    """Round scores to the reported precision, half away from zero, and normalize negative zero."""
    scale = 10.0**SCORE_DECIMALS
    return np.trunc(cosines * scale + np.copysign(0.5, cosines)) / scale + 0.0


def pairs_above(
    queries: UnitVectors, corpus: UnitVectors, threshold: float
) -> Iterator[Pairs]:
    """Yield all pairs that score at least `threshold`, in batches of bounded size."""
    cutoffs = np.full(len(queries), threshold - corpus.margin, np.float32)
    for rows in chunk_slices(len(queries), _SLAB_ROWS):
        for columns in chunk_slices(len(corpus), _SLAB_COLUMNS):
            active_rows, candidate_mask = _threshold_scores(
                queries.rough[rows] @ corpus.rough[columns].T, cutoffs[rows]
            )
            row, column, score = _rescore(
                queries, rows, corpus, columns, active_rows, candidate_mask
            )
            keep = score >= threshold
            if keep.any():
                yield row[keep] + rows.start, column[keep] + columns.start, score[keep]


def count_higher_ranked(
    queries: UnitVectors,
    corpus: UnitVectors,
    score: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
) -> np.ndarray:
    """Count, per query, the corpus rows up to `before` scoring >= `score` and those from `after` scoring > `score`."""
    low = np.float32(score - corpus.margin)
    high = np.float32(score + corpus.margin)
    counts = np.zeros(len(queries), np.int64)
    for rows, columns in product(
        chunk_slices(len(queries), _SLAB_ROWS), chunk_slices(len(corpus), _SLAB_COLUMNS)
    ):
        approx_scores = queries.rough[rows] @ corpus.rough[columns].T
        above = approx_scores > high[rows, None]
        counts[rows] += np.bitwise_count(np.packbits(above, axis=1)).sum(
            axis=1, dtype=np.uint16
        )
        borderline = (approx_scores >= low[rows, None]) ^ above
        row, column, exact_scores = _rescore(
            queries, rows, corpus, columns, np.arange(len(approx_scores)), borderline
        )
        row = row + rows.start
        column = column + columns.start
        earlier = (column < before[row]) & (exact_scores >= score[row] - SCORE_STEP / 2)
        later = (column >= after[row]) & (exact_scores >= score[row] + SCORE_STEP / 2)
        np.add.at(counts, row[earlier | later], 1)
    return counts


def top_k_pairs(
    queries: UnitVectors,
    corpus: UnitVectors,
    k: np.ndarray,
    owner: np.ndarray,
    exclusion_mask_fn: ExclusionMaskFn | None = None,
    min_scores: np.ndarray | None = None,
) -> Pairs:
    """Return the top `k[row]` pairs for each query row, ordered by row, descending score and corpus position.

    `owner` holds the group id of each corpus row, in ascending order. Only the best row of each group is
    considered. Pairs that score below `min_scores[row]` may be omitted.
    """
    min_scores = np.full(len(k), -1.0) if min_scores is None else min_scores
    results = []
    for rows in chunk_slices(len(k), _SLAB_ROWS):
        acc = _TopKAccumulator(queries, rows, corpus, k[rows], owner, min_scores[rows])
        for columns in chunk_slices(len(corpus), _SLAB_COLUMNS):
            approx_scores = queries.rough[rows] @ corpus.rough[columns].T
            if exclusion_mask_fn:
                approx_scores[exclusion_mask_fn(rows, columns)] = -np.inf
            acc.offer(approx_scores, columns)
        results.append(acc.pairs())
    return _concat_pairs(results)


def bidirectional_top_k_pairs(
    left: UnitVectors,
    right: UnitVectors,
    k: int,
    min_scores: list[np.ndarray] | None = None,
    positions: list[np.ndarray] | None = None,
) -> list[Pairs]:
    """Compute `top_k_pairs` of `left` against `right` and, unless they are the same object, the reverse.

    Both directions share each matrix product. Each side may have `min_scores` and `positions`, a permutation used
    to break ties and to identify its rows in the results. Sketches prune most pairs when the minimum scores are
    high and similar rows are adjacent.
    """
    sides = [left] if right is left else [left, right]
    min_scores = min_scores or [np.full(len(side), -1.0) for side in sides]

    def build_accumulators(side: int) -> list[_TopKAccumulator]:
        queries = sides[side]
        corpus = sides[side - 1]
        corpus_positions = positions and positions[side - 1]
        k_per_query = np.full(len(queries), k)
        owner = np.arange(len(corpus))
        return [
            _TopKAccumulator(
                queries,
                rows,
                corpus,
                k_per_query[rows],
                owner,
                min_scores[side][rows],
                corpus_positions,
            )
            for rows in chunk_slices(len(queries))
        ]

    accumulators = [build_accumulators(side) for side in range(len(sides))]
    sketches = _build_sketches(sides)
    for left_acc, right_acc in (
        combinations_with_replacement(*accumulators, 2)
        if right is left
        else product(*accumulators)
    ):
        if left_acc is not right_acc and (
            pairs := _candidate_pairs(sketches, left_acc, right_acc)
        ):
            row, column = pairs
            approx_scores = _dot_products(
                left.rough[left_acc.rows], right.rough[right_acc.rows], row, column
            )
            left_acc.offer_pairs(row, column, approx_scores, right_acc.rows)
            right_acc.offer_pairs(column, row, approx_scores, left_acc.rows)
            continue
        approx_scores = left.rough[left_acc.rows] @ right.rough[right_acc.rows].T
        left_acc.offer(approx_scores, right_acc.rows)
        if left_acc is not right_acc:
            right_acc.offer(approx_scores.T, left_acc.rows)
    return [_concat_pairs([acc.pairs() for acc in side]) for side in accumulators]


class _TopKAccumulator:
    """Tracks the running top-k pairs for a block of queries, with a per-row cutoff for pruning approximate scores."""

    def __init__(
        self,
        queries: UnitVectors,
        rows: slice,
        corpus: UnitVectors,
        k: np.ndarray,
        owner: np.ndarray,
        min_scores: np.ndarray,
        positions: np.ndarray | None = None,
    ):
        self.queries = queries
        self.rows = rows
        self.corpus = corpus
        self.k = k
        self.owner = owner
        self.place = positions
        self.found = []
        self.unmerged = 0
        self.floor = np.float32(min_scores - corpus.margin)

    def offer(self, approx_scores: np.ndarray, columns: slice) -> None:
        """Add candidates from a matrix of approximate scores against the corpus rows in `columns`."""
        k, margin = self.k, self.corpus.margin
        active_rows, candidate_mask = _threshold_scores(approx_scores, self.floor)
        if np.count_nonzero(candidate_mask) > 4 * k.sum():
            # On the first block, or in a large cluster of near-duplicates, the cutoff is too low to prune well.
            group_starts = np.flatnonzero(np.diff(self.owner[columns], prepend=-1))
            _prune_large_groups(approx_scores, group_starts, 2 * margin)
            self.floor = np.maximum(
                self.floor,
                _kth_score_lower_bound(k, approx_scores, group_starts) - 2 * margin,
            )
            active_rows, candidate_mask = _threshold_scores(approx_scores, self.floor)
        row, column, score = _rescore(
            self.queries, self.rows, self.corpus, columns, active_rows, candidate_mask
        )
        self._add(row, column + columns.start, score)

    def offer_pairs(
        self,
        row: np.ndarray,
        column: np.ndarray,
        approx_scores: np.ndarray,
        columns: slice,
    ) -> None:
        """Add candidates from the approximate scores of individual pairs with the corpus rows in `columns`."""
        candidate_mask = approx_scores >= self.floor[row]
        row = row[candidate_mask]
        column = column[candidate_mask] + columns.start
        self._add(
            row,
            column,
            _exact_scores(self.queries, row + self.rows.start, self.corpus, column),
        )

    def pairs(self) -> Pairs:
        row, column, score = (
            _keep_top_k(self.found, self.k, self.owner)
            if self.unmerged
            else _concat_pairs(self.found)
        )
        return row + self.rows.start, column, score

    def _add(self, row: np.ndarray, column: np.ndarray, score: np.ndarray) -> None:
        self.found.append(
            (row, column if self.place is None else self.place[column], score)
        )
        self.unmerged += len(row)
        if self.unmerged > self.k.sum():
            row, column, score = _keep_top_k(self.found, self.k, self.owner)
            self.found, self.unmerged = [(row, column, score)], 0
            is_kth = index_within_run(row) == self.k[row] - 1
            self.floor[row[is_kth]] = score[is_kth] - self.corpus.margin


def _build_sketches(sides: list[UnitVectors]) -> list[list[np.ndarray]]:
    """Build low-dimensional sketches of each side's vectors, narrowest first.

    A sketch holds the leading principal components and the norm of the residual. The dot product of two sketches
    is an upper bound on that of their vectors, regardless of which axes are chosen.
    """
    sample = np.vstack([side.rough[::_TRIAL_STEP] for side in sides]).astype(np.float64)
    widths = [int(fraction * sample.shape[1]) or 1 for fraction in _SKETCH_WIDTHS]
    axes = (
        np.linalg.eigh(sample.T @ sample).eigenvectors[:, ::-1][:, : widths[-1]].copy()
    )
    sketches = [
        [np.empty((len(side), width), np.float32) for side in sides] for width in widths
    ]
    for side_idx, side in enumerate(sides):
        for rows in chunk_slices(len(side)):
            unit_vectors = side.exact(rows)
            projected = unit_vectors @ axes
            squared_norms = np.einsum("ij,ij->i", unit_vectors, unit_vectors)
            for sketch in (side_sketches[side_idx][rows] for side_sketches in sketches):
                sketch[:, :-1] = components = projected[:, : sketch.shape[1] - 1]
                sketch[:, -1] = np.sqrt(
                    np.maximum(
                        squared_norms - np.einsum("ij,ij->i", components, components), 0
                    )
                )
    return sketches


def _candidate_pairs(
    sketches: list[list[np.ndarray]],
    left_acc: _TopKAccumulator,
    right_acc: _TopKAccumulator,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the pairs between two blocks whose sketch upper bound meets either row's cutoff.

    Return None if too many pairs remain for pruning to be worthwhile.
    """

    def compute_candidate_mask(
        side_sketches: list[np.ndarray], step: int
    ) -> np.ndarray:
        upper_bounds = (
            side_sketches[0][left_acc.rows][::step]
            @ side_sketches[-1][right_acc.rows][::step].T
        )
        return (upper_bounds >= left_acc.floor[::step, None]) | (
            upper_bounds >= right_acc.floor[::step]
        )

    for side_sketches in sketches:
        if (
            np.count_nonzero(
                sample := compute_candidate_mask(side_sketches, _TRIAL_STEP)
            )
            <= _MOST_LEFT * sample.size
        ):
            pairs = np.flatnonzero(
                candidate_mask := compute_candidate_mask(side_sketches, 1)
            )
            if len(pairs) <= 2 * _MOST_LEFT * candidate_mask.size:
                return np.divmod(pairs, candidate_mask.shape[1])
    return None


def _dot_products(
    left: np.ndarray, right: np.ndarray, row: np.ndarray, column: np.ndarray
) -> np.ndarray:
    products = np.empty(len(row), left.dtype)
    for chunk in chunk_slices(len(row), _PAIR_BATCH_SIZE):
        products[chunk] = np.vecdot(
            left.take(row[chunk], axis=0), right.take(column[chunk], axis=0)
        )
    return products


def _threshold_scores(
    scores: np.ndarray, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows with any score at or above their cutoff, and a mask of the qualifying scores in those rows."""
    active_rows = np.flatnonzero(scores.max(axis=1) >= cutoffs)
    return (
        active_rows,
        (scores if len(active_rows) == len(scores) else scores[active_rows])
        >= cutoffs[active_rows, None],
    )


def _prune_large_groups(
    approx_scores: np.ndarray, group_starts: np.ndarray, tolerance: float
) -> None:
    """Mask, in place, scores that cannot be a large group's maximum. `group_starts` holds each group's first column."""
    sizes = np.diff(group_starts, append=approx_scores.shape[1])
    for start, size in zip(
        group_starts[sizes > _LARGE_GROUP_THRESHOLD],
        sizes[sizes > _LARGE_GROUP_THRESHOLD],
    ):
        group_scores = approx_scores[:, start : start + size]
        group_scores[
            group_scores < group_scores.max(axis=1, keepdims=True) - tolerance
        ] = -np.inf


def _kth_score_lower_bound(
    k: np.ndarray, approx_scores: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each row's k-th best group score: the k-th largest maximum over runs of whole groups."""
    group_starts = group_starts[:: max(1, len(group_starts) // (4 * int(k.max())))]
    maxima = np.sort(np.maximum.reduceat(approx_scores, group_starts, axis=1), axis=1)
    return np.where(
        k <= len(group_starts),
        maxima[np.arange(len(k)), -np.minimum(k, len(group_starts))],
        -np.inf,
    )


def _rescore(
    queries: UnitVectors,
    rows: slice,
    corpus: UnitVectors,
    columns: slice,
    active_rows: np.ndarray,
    mask: np.ndarray,
) -> Pairs:
    """Compute exact scores for the candidates that `_threshold_scores` selected within `rows` and `columns`."""
    row, column = np.divmod(np.flatnonzero(mask), mask.shape[1])
    row = active_rows[row]
    if len(row) > (rows.stop - rows.start) * mask.shape[1] // 32:
        return (
            row,
            column,
            round_scores((queries.exact(rows) @ corpus.exact(columns).T)[row, column]),
        )
    return (
        row,
        column,
        _exact_scores(queries, row + rows.start, corpus, column + columns.start),
    )


def _exact_scores(
    queries: UnitVectors,
    query_idx: np.ndarray,
    corpus: UnitVectors,
    corpus_idx: np.ndarray,
) -> np.ndarray:
    products = np.empty(len(query_idx))
    for chunk in chunk_slices(len(query_idx), _PAIR_BATCH_SIZE):
        left = queries.matrix[queries.rows[query_idx[chunk]]]
        right = corpus.matrix[corpus.rows[corpus_idx[chunk]]]
        products[chunk] = np.einsum(
            "ij,ij->i", left.astype(np.float64), right.astype(np.float64)
        )
    return round_scores(
        products / queries.lengths[query_idx] / corpus.lengths[corpus_idx]
    )


def _keep_top_k(batches: list[Pairs], k: np.ndarray, owner: np.ndarray) -> Pairs:
    row, column, score = _concat_pairs(batches)
    order = np.lexsort((column, -score, row))
    order = order[
        np.sort(
            np.unique(
                (row * (owner[-1] + 1) + owner[column])[order], return_index=True
            )[1]
        )
    ]
    order = order[index_within_run(row[order]) < k[row[order]]]
    return row[order], column[order], score[order]


def _concat_pairs(batches: list[Pairs]) -> Pairs:
    return tuple(map(np.concatenate, zip(*batches)))
