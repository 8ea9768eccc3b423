"""Exact cosine similarity search: the top k corpus rows per query, and the overall rank of a target row."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelflens.functions.matrices import (
    flatten_lists,
    index_within_run,
    positions_by_value,
    factorize_rows,
    chunk_slices,
    to_matrix,
    normalize_rows,
    factorize_values,
)
from shelflens.functions.scoring import (
    SCORE_STEP,
    UnitVectors,
    top_k_pairs,
    bidirectional_top_k_pairs,
    count_higher_ranked,
)
from shelflens.functions.vectors import fingerprint
from shelflens.operators.pruning import (
    SCORE_LOWER_BOUND,
    prune_search_space,
    with_knn_lower_bounds,
)
from shelflens.operators.skew import skew_aware_join
from shelflens.operators.tiles import (
    GROUPS,
    BlockPair,
    compare_blocks,
    self_compare_tiles,
)
from shelflens.sources.staging import Staged, as_dataframe, stage

DEFAULT_K = 3

_VECTOR = "embedding"
_K = "_k"
_AVOID = "_avoid"
_SAME = "_same_search"
# The columns that define a search. All others are passed through to the hits.
_SEARCH_COLUMNS = (_VECTOR, _K, _AVOID, GROUPS)
_EXCLUDED_HIT_COLUMNS = (_VECTOR, _AVOID, GROUPS, SCORE_LOWER_BOUND)
_MAX_SCORES_PER_BATCH = 2**22
_HITS_AT_ONCE = 2**17
_LEAST_QUERIES_AT_ONCE = 4096
_NO_LIMIT = 2**31 - 1


def nearest(
    queries: DataFrame | Staged,
    corpus: DataFrame | Staged,
    k: int | Column = DEFAULT_K,
    *,
    query_key: str | list[str] = "query_id",
    corpus_key: str = "path",
    within: str | None = None,
    per: str | None = None,
    one_per: str | None = None,
    unlike: tuple[str, float] | None = None,
    decode: Callable[[pa.ChunkedArray], np.ndarray] = to_matrix,
    itself: bool = False,
    repeats: bool = True,
) -> DataFrame:
    """Return the top `k` corpus rows by cosine similarity for each query, breaking ties by ascending `corpus_key`.

    Both sides must have finite vectors of the same dimension in `embedding`. Each hit has all other columns of its
    query and corpus row, a `score`, and a 1-based `rank`. Duplicate corpus rows count once. Stage the corpus
    beforehand if it is more likely than the queries to be small enough to broadcast.

    :param k: a number, or an expression over the query's columns. A query with k below 1 has no hits.
    :param query_key: the columns that identify a query.
    :param within: a scalar or array column on both sides. Only rows that share a value are compared.
    :param per: a corpus column to group by. Returns the top k hits for each of its values.
    :param one_per: a corpus column to deduplicate by. Keeps the best row per value, and ties go to the lower value.
    :param unlike: a query column with a non-empty list of vectors, and a similarity threshold. Corpus rows that
        reach the threshold with any of those vectors are excluded.
    :param decode: converts the corpus's `embedding` column to a matrix, for vectors that are stored compressed.
    :param itself: whether this is a self-join, so each pair is scored only once. Both sides must hold the same
        distinct keys and vectors and no other columns.
    :param repeats: whether many queries may be duplicates. If not, a `within` search skips the deduplication shuffle.
    """
    queries = queries.transform(
        lambda df: df.withColumn(_K, F.lit(k).cast("bigint")).filter(f"{_K} > 0")
    )
    if unlike:
        queries = queries.transform(lambda df: df.withColumnRenamed(unlike[0], _AVOID))
    if within:
        queries, corpus = (
            side.transform(lambda df: _with_groups(df, within))
            for side in (queries, corpus)
        )
    keys = [query_key] if isinstance(query_key, str) else query_key
    max_k = k if isinstance(k, int) else _NO_LIMIT
    search = _TopKSearch(
        keys,
        corpus_key,
        max_k,
        one_per or corpus_key,
        per,
        unlike and unlike[1],
        decode,
    )

    if isinstance(corpus, Staged) and corpus.fits_broadcast:
        return search.run(queries, corpus)
    if isinstance(k, int):
        staged_queries = stage(queries)
    else:
        staged_queries = stage(
            as_dataframe(queries).observe(
                observation := Observation(), F.max(_K).alias("k")
            )
        )
        search = replace(search, deepest=observation.get["k"] or 0)
    if staged_queries.fits_broadcast or (within and not repeats):
        return search.run(staged_queries, corpus)

    # For large query sets it is cheaper to deduplicate, search once per distinct query, and join the hits back.
    search_cols = [
        name for name in staged_queries.rows.columns if name in _SEARCH_COLUMNS
    ]
    fingerprinted = staged_queries.rows.withColumn(_SAME, fingerprint(*search_cols))
    distinct_queries = stage(
        fingerprinted.select(_SAME, *search_cols).dropDuplicates([_SAME])
    )
    distinct_search = replace(search, query_keys=[_SAME])
    # Pruning requires uncompressed vectors and a single ranking of the whole corpus per query.
    if decode is to_matrix and not (within or per or distinct_queries.fits_broadcast):
        distinct_queries, corpus = prune_search_space(
            distinct_queries, stage(corpus), distinct_search.with_floor
        )
        if itself and GROUPS not in corpus.rows.columns:
            return search.run_on_itself(staged_queries)
    return skew_aware_join(
        fingerprinted.drop(*search_cols),
        {_SAME: distinct_search.run(distinct_queries, corpus)},
        "inner",
    ).drop(_SAME)


def knn_self_join(
    items: DataFrame | Staged,
    k: int,
    key_col: str,
    neighbour_col: str,
    search_fn: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Find the `k` nearest neighbours of each distinct (`key_col`, embedding) row, excluding self-matches.

    Returns `key_col`, rank, `neighbour_col` and score.
    """
    vectors = stage(items)
    neighbours = vectors.transform(
        lambda df: df.withColumnRenamed(key_col, neighbour_col)
    )
    hits = (search_fn or partial(nearest, itself=True))(
        vectors, neighbours, k + 1, query_key=key_col, corpus_key=neighbour_col
    )
    rank = F.row_number().over(Window.partitionBy(key_col).orderBy("rank"))
    ranked = hits.filter(F.col(key_col) != F.col(neighbour_col)).select(
        key_col, rank.alias("rank"), neighbour_col, "score"
    )
    return ranked.filter(F.col("rank") <= k)


def compute_target_rank(
    queries: DataFrame, corpus: Staged, corpus_key: str = "path"
) -> DataFrame:
    """Compute the `rank` of each query's target over the whole corpus, with no top-k cutoff.

    Each query has a corpus key in `target` and that row's score in `target_score`. Its other columns
    identify it and are preserved. Corpus rows must be distinct.
    """
    key_schema = queries.drop(_VECTOR, "target", "target_score").schema

    def count_rows_above_target(
        block: pa.Table, block_pairs: Iterator[BlockPair]
    ) -> Iterator[pa.Table]:
        num_higher = np.zeros(len(block), np.int64)
        for positions, query_block, corpus_block, _ in block_pairs:
            corpus_block = corpus_block.sort_by(corpus_key)
            keys = corpus_block[corpus_key].to_numpy()
            targets = query_block["target"].to_numpy()
            left = np.searchsorted(keys, targets, "left")
            right = np.searchsorted(keys, targets, "right")
            unit_vectors = (
                UnitVectors(to_matrix(side[_VECTOR]))
                for side in (query_block, corpus_block)
            )
            num_higher[positions] += count_higher_ranked(
                *unit_vectors, query_block["target_score"].to_numpy(), left, right
            )
        yield block.select(key_schema.names).append_column(
            "ahead", pa.array(num_higher)
        )

    def with_lower_bound(staged_queries: Staged, _corpus: Staged) -> DataFrame:
        return staged_queries.rows.withColumn(SCORE_LOWER_BOUND, F.col("target_score"))

    schema = StructType(list(key_schema)).add("ahead", "long")
    counts = compare_blocks(
        *prune_search_space(stage(queries), corpus, with_lower_bound),
        count_rows_above_target,
        schema,
    ).rows
    return counts.groupBy(*key_schema.names).agg((F.sum("ahead") + 1).alias("rank"))


def _with_groups(df: DataFrame, within: str) -> DataFrame:
    is_array = isinstance(df.schema[within].dataType, ArrayType)
    return df.withColumn(
        GROUPS, F.array_compact(within if is_array else F.array(within))
    ).drop(within)


@dataclass(frozen=True)
class _TopKSearch:
    """Finds the top-k hits in each tile and merges the results across tiles."""

    query_keys: list[str]
    corpus_key: str
    # A constant upper bound on k, which lets Spark limit each task's hits before the shuffle.
    deepest: int
    owner: str
    per: str | None
    alike_from: float | None
    decode: Callable[[pa.ChunkedArray], np.ndarray]

    def run(self, queries: DataFrame | Staged, corpus: DataFrame | Staged) -> DataFrame:
        fields = [*as_dataframe(queries).schema, *as_dataframe(corpus).schema]
        schema = StructType(
            [field for field in fields if field.name not in _EXCLUDED_HIT_COLUMNS]
        )
        schema.add("score", "double").add("rank", "integer")
        batch_size = max(_LEAST_QUERIES_AT_ONCE, _HITS_AT_ONCE // max(1, self.deepest))
        hits, is_complete = compare_blocks(
            queries, corpus, self._search_block, schema, batch_size
        )
        return (hits if is_complete else self._merge(hits)).drop(_K)

    def run_on_itself(self, items: Staged) -> DataFrame:
        (key_col,), keys = self.query_keys, items.rows.select(*self.query_keys)
        schema = (
            keys.withColumn(self.corpus_key, F.col(key_col))
            .schema.add(_K, "long")
            .add("score", "double")
        )
        hits = self_compare_tiles(
            with_knn_lower_bounds(items, self.deepest), self._search_both_ways, schema
        )
        return self._merge(hits).drop(_K)

    def with_floor(self, queries: Staged, corpus: Staged) -> DataFrame:
        """Add each query's k-th best score within its own groups, a lower bound on its k-th best score overall."""
        hits_by_query = self.run(queries, corpus).groupBy(*self.query_keys)
        hit_stats = hits_by_query.agg(
            F.count("*").alias("_hits"), F.min("score").alias(SCORE_LOWER_BOUND)
        )
        lower_bound = F.when(
            F.col("_hits") == F.col(_K), F.col(SCORE_LOWER_BOUND)
        ).otherwise(-1.0)
        return (
            queries.rows.join(hit_stats, self.query_keys, "left")
            .withColumn(SCORE_LOWER_BOUND, lower_bound)
            .drop("_hits")
        )

    def _merge(self, hits: DataFrame) -> DataFrame:
        partition_cols = self.query_keys + ([self.per] if self.per else [])
        if self.owner != self.corpus_key:
            dedup_window = Window.partitionBy(*partition_cols, self.owner).orderBy(
                F.desc("score"), self.corpus_key
            )
            hits = (
                hits.repartition(*partition_cols)
                .withColumn("rank", F.row_number().over(dedup_window))
                .filter("rank = 1")
            )
        # Duplicate corpus rows may come from different tiles. They share a dense rank.
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), self.owner
        )
        ranked = hits.withColumns(
            {
                "rank": F.dense_rank().over(rank_window),
                "_copy": F.row_number().over(rank_window) - F.rank().over(rank_window),
            }
        )
        return ranked.filter(
            f"rank <= {min(self.deepest, _NO_LIMIT)} AND rank <= {_K} AND _copy = 0"
        ).drop("_copy")

    def _search_block(
        self, block: pa.Table, block_pairs: Iterator[BlockPair]
    ) -> Iterator[pa.Table]:
        """Yield each query's top hits across all block pairs, merging incrementally to bound memory use."""
        lower_bounds = (
            block[SCORE_LOWER_BOUND].to_numpy().copy()
            if SCORE_LOWER_BOUND in block.column_names
            else np.full(len(block), -1.0)
        )
        k = block[_K].to_numpy()
        buffer = []
        remaining_capacity = len(block)
        for positions, query_block, corpus_block, _ in block_pairs:
            for query_idx, hits in self._search_tile(
                query_block, corpus_block, lower_bounds[positions]
            ):
                if self.per:
                    yield hits
                    continue
                buffer.append((positions[query_idx], hits))
                remaining_capacity -= len(hits)
                if remaining_capacity < 0:
                    buffer = [self._best_of(buffer, k)]
                    remaining_capacity = max(len(block), len(buffer[0][0]) // 2)
                row_idx, hits = buffer[-1]
                is_kth = hits["rank"].to_numpy() == k[row_idx]
                lower_bounds[row_idx[is_kth]] = np.maximum(
                    lower_bounds[row_idx[is_kth]], hits["score"].to_numpy()[is_kth]
                )
        if buffer:
            row_idx, hits = self._best_of(buffer, k)
            yield hits.filter(
                hits["score"].to_numpy() >= lower_bounds[row_idx] - SCORE_STEP
            )

    def _best_of(
        self, results: list[tuple[np.ndarray, pa.Table]], k: np.ndarray
    ) -> tuple[np.ndarray, pa.Table]:
        """Merge `_search_tile` results into a single top-k result in the same format."""
        if len(results) == 1:
            return results[0]
        row_idx = np.concatenate([row_idx for row_idx, _ in results])
        hits = pa.concat_tables([hits for _, hits in results])
        sort_keys = {
            "row": row_idx,
            "loss": pc.negate(hits["score"]),
            "owner": hits[self.owner],
            "key": hits[self.corpus_key],
        }
        order = (
            pc.sort_indices(
                pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
            )
            .to_numpy()
            .astype(np.int64)
        )
        dedup_keys = row_idx * len(hits) + factorize_values(hits[self.owner])
        order = order[np.sort(np.unique(dedup_keys[order], return_index=True)[1])]
        rank = index_within_run(row_idx[order])
        in_top_k = rank < k[row_idx[order]]
        top_hits = hits.drop_columns("rank").take(order[in_top_k])
        return row_idx[order[in_top_k]], top_hits.append_column(
            "rank", pa.array(rank[in_top_k] + 1, pa.int32())
        )

    def _search_tile(
        self, query_block: pa.Table, corpus_block: pa.Table, lower_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Table]]:
        """Yield (query indices, hits) pairs. Hits scoring below a query's lower bound may be omitted."""
        corpus_block = corpus_block.sort_by(
            [(self.owner, "ascending"), (self.corpus_key, "ascending")]
        )
        corpus_groups = (
            map(corpus_block.take, positions_by_value(corpus_block[self.per]).values())
            if self.per
            else [corpus_block]
        )

        # Search duplicate queries once, using the largest k among them.
        matrix = to_matrix(query_block[_VECTOR])
        k = query_block[_K].to_numpy()
        vector_ids = (
            np.arange(len(k)) if self.alike_from is not None else factorize_rows(matrix)
        )
        query_vectors = UnitVectors(matrix, np.unique(vector_ids, return_index=True)[1])
        max_k = np.zeros(len(query_vectors), np.int64)
        np.maximum.at(max_k, vector_ids, k)
        min_scores = np.ones(len(query_vectors))
        np.minimum.at(min_scores, vector_ids, lower_bounds)
        passthrough = query_block.select(
            [
                name
                for name in query_block.column_names
                if name not in _EXCLUDED_HIT_COLUMNS
            ]
        )

        for group in corpus_groups:
            vectors = self.decode(group[_VECTOR])
            owner_ids = factorize_values(group[self.owner])
            candidate_idx = _prune_duplicate_vectors(
                factorize_rows(vectors), owner_ids, max_k.max()
            )
            candidates = UnitVectors(vectors, candidate_idx)
            exclude_fn = self._veto(query_block, candidates)
            row_idx, col_idx, scores = top_k_pairs(
                query_vectors,
                candidates,
                max_k,
                owner_ids[candidate_idx],
                exclude_fn,
                min_scores,
            )

            counts = np.bincount(row_idx, minlength=len(query_vectors))
            query_idx = np.repeat(np.arange(len(k)), np.minimum(k, counts[vector_ids]))
            rank = index_within_run(query_idx)
            hit_idx = (counts.cumsum() - counts)[vector_ids[query_idx]] + rank
            sides = passthrough.take(query_idx), group.drop_columns(_VECTOR).take(
                candidate_idx[col_idx[hit_idx]]
            )
            columns = {name: side[name] for side in sides for name in side.column_names}
            yield query_idx, pa.table(
                columns
                | {"score": scores[hit_idx], "rank": (rank + 1).astype(np.int32)}
            )

    def _search_both_ways(self, blocks: list[pa.Table]) -> Iterator[pa.Table]:
        """Yield hits within one block, or in both directions between two. Hits below a lower bound may be omitted."""
        (key_col,), k = self.query_keys, self.deepest
        orders = [
            pc.sort_indices(block[key_col]).to_numpy().astype(np.int64)
            for block in blocks
        ]
        vectors = [to_matrix(block[_VECTOR]) for block in blocks]
        block_vector_ids = [
            factorize_rows(matrix)[order] for matrix, order in zip(vectors, orders)
        ]
        candidate_idx = [
            _prune_duplicate_vectors(ids, np.arange(len(ids)), k)
            for ids in block_vector_ids
        ]
        # Compare rows in storage order, which keeps similar vectors adjacent, but break ties by key order.
        key_ranks = [
            np.argsort(order[rows]) for order, rows in zip(orders, candidate_idx)
        ]
        storage_idx = [
            order[rows[ranks]]
            for order, rows, ranks in zip(orders, candidate_idx, key_ranks)
        ]
        unit_vectors = [
            UnitVectors(matrix, rows) for matrix, rows in zip(vectors, storage_idx)
        ]
        lower_bounds = [
            block[SCORE_LOWER_BOUND].to_numpy()[rows]
            for block, rows in zip(blocks, storage_idx)
        ]
        for side, (row_idx, col_idx, scores) in enumerate(
            bidirectional_top_k_pairs(
                unit_vectors[0], unit_vectors[-1], k, lower_bounds, key_ranks
            )
        ):
            # Duplicate vectors reuse the hits of their first occurrence.
            vector_ids = block_vector_ids[side]
            counts = np.bincount(row_idx, minlength=len(unit_vectors[side]))
            first_idx = np.searchsorted(
                candidate_idx[side], np.unique(vector_ids, return_index=True)[1]
            )
            canonical_idx = np.argsort(key_ranks[side])[first_idx][vector_ids]
            offsets = counts.cumsum() - counts
            for rows in chunk_slices(len(vector_ids)):
                query_idx = np.repeat(
                    np.arange(rows.start, rows.stop), counts[canonical_idx[rows]]
                )
                hit_idx = offsets[canonical_idx[query_idx]] + index_within_run(
                    query_idx
                )
                query_rows = (
                    blocks[side].select([key_col, _K]).take(orders[side][query_idx])
                )
                neighbour_keys = blocks[side - 1][key_col].take(
                    orders[side - 1][candidate_idx[side - 1][col_idx[hit_idx]]]
                )
                yield pa.table(
                    {
                        key_col: query_rows[key_col],
                        self.corpus_key: neighbour_keys,
                        _K: query_rows[_K],
                        "score": scores[hit_idx],
                    }
                )

    def _veto(
        self, query_block: pa.Table, candidates: UnitVectors
    ) -> Callable[[slice, slice], np.ndarray] | None:
        if self.alike_from is None:
            return None
        # The lowest cosine whose rounded score reaches the similarity threshold.
        min_cosine = (
            math.ceil(round(self.alike_from / SCORE_STEP, 3)) - 0.5
        ) * SCORE_STEP

        def build_exclusion_mask(rows: slice, columns: slice) -> np.ndarray:
            query_idx, excluded_vectors = flatten_lists(query_block[_AVOID][rows])
            is_similar = (
                normalize_rows(to_matrix(excluded_vectors))
                @ candidates.exact(columns).T
                >= min_cosine
            )
            positions = index_within_run(query_idx)
            mask = is_similar[positions == 0]
            for position in range(1, positions.max() + 1):
                mask[query_idx[positions == position]] |= is_similar[
                    positions == position
                ]
            return mask

        return build_exclusion_mask


def _prune_duplicate_vectors(
    vector_ids: np.ndarray, owner_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return candidate row indices. Duplicate vectors tie for every query, so only their first k owners can be hits."""
    order = np.argsort(vector_ids, kind="stable")
    order = order[
        (np.diff(vector_ids[order], prepend=-1) != 0)
        | (np.diff(owner_ids[order], prepend=-1) != 0)
    ]
    return np.sort(order[index_within_run(vector_ids[order]) < k])
