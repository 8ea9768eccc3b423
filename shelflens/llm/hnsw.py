"""Hierarchical navigable small world (HNSW) graph for a single shard (Malkov and Yashunin, TPAMI 2020).

Inserts and searches are batched so that NumPy can vectorize them. Each beam entry is packed into one integer: the
distance in the high bits, then the node id, then an expanded flag. Sorting a beam therefore orders it nearest first.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from shelflens.functions.matrices import index_within_run, chunk_slices

_NO_NODE = -1
_EMPTY = np.iinfo(np.int64).max
_QUERY_BATCH_SIZE = 256
_ELEMENTS_PER_BATCH = 2**22


class HnswGraph(NamedTuple):
    """Unit vectors and one adjacency table per layer, bottom layer first. Each layer holds a prefix of the nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 16, beam: int = 48) -> Self:
        """Build the graph by inserting `vectors` in batches. The vectors must be in random order.

        Each layer has 1/`degree` as many nodes as the layer below.
        """
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(-(-sizes[-1] // degree))
        widths = [2 * degree] + [degree] * len(sizes)
        graph = cls(
            vectors.astype(np.float32),
            [np.full(shape, _NO_NODE, np.int32) for shape in zip(sizes, widths)],
        )
        start = 1
        while start < len(vectors):
            end = min(
                2 * start,
                start + _QUERY_BATCH_SIZE,
                *(size for size in sizes if size > start)
            )
            graph._insert(np.arange(start, end), degree, beam)
            start = end
        return graph

    def within(
        self, queries: np.ndarray, radius: float, beam: int, is_self_join: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run an approximate range search, yielding distinct (query, node) pairs within cosine distance `radius`.

        Beam search finds seed nodes and a flood fill expands from them, so the number of results is unbounded.
        A beam at least as wide as the graph falls back to brute force. Set `is_self_join` if the queries are the
        graph's own vectors, so that each query's own node is also used as a seed.
        """
        queries = queries.astype(np.float32)
        for chunk in chunk_slices(len(queries), _QUERY_BATCH_SIZE):
            if beam >= len(self.vectors):
                matches = [np.nonzero(1 - queries[chunk] @ self.vectors.T <= radius)]
            else:
                nearest = self._entries(queries[chunk])
                for layer in self.layers[::-1]:
                    nearest = self._walk(
                        queries[chunk],
                        nearest,
                        layer,
                        beam if layer is self.layers[0] else 1,
                    )
                seeds = _unpack_nodes(nearest)
                if is_self_join:
                    query_nodes = np.arange(chunk.start, chunk.stop)[:, None]
                    seeds = np.hstack(
                        [query_nodes, np.where(seeds == query_nodes, _NO_NODE, seeds)]
                    )
                matches = self._flood(queries[chunk], seeds, radius)
            for rows, nodes in matches:
                yield chunk.start + rows, nodes

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        batch_entries = _pack_entries(
            1 - queries @ queries.T,
            np.where(new_nodes[:, None] == new_nodes, _NO_NODE, new_nodes),
        )
        nearest = self._entries(queries)
        for layer in self.layers[::-1]:
            in_layer = new_nodes[0] < len(layer)
            nearest = self._walk(queries, nearest, layer, beam if in_layer else 1)
            if in_layer:
                neighbours = self._diverse(
                    np.sort(np.hstack([nearest, batch_entries]))[:, :beam], degree
                )
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add the reverse of each new edge, pruning adjacency lists that overflow to a diverse subset."""
        sources = new_nodes.repeat(neighbours.shape[1])
        targets = neighbours.ravel()
        max_degree = layer.shape[1]
        missing = np.flatnonzero(
            (targets != _NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        )
        missing = missing[np.argsort(targets[missing], kind="stable")]
        affected_nodes, row = np.unique(targets[missing], return_inverse=True)
        column = (layer[affected_nodes] != _NO_NODE).sum(axis=1)[
            row
        ] + index_within_run(row)
        adjacency = np.full(
            (len(affected_nodes), max(max_degree, column.max(initial=0)) + 1),
            _NO_NODE,
            np.int32,
        )
        adjacency[:, :max_degree] = layer[affected_nodes]
        adjacency[row, column] = sources[missing]
        layer[affected_nodes] = adjacency[:, :max_degree]
        overflow_rows = np.flatnonzero(adjacency[:, max_degree] != _NO_NODE)
        for batch in (
            overflow_rows[chunk]
            for chunk in chunk_slices(len(overflow_rows), _QUERY_BATCH_SIZE)
        ):
            candidates = np.sort(
                self._measure(self.vectors[affected_nodes[batch]], adjacency[batch])
            )
            layer[affected_nodes[batch]] = self._diverse(candidates, max_degree)

    def _diverse(self, candidates: np.ndarray, max_degree: int) -> np.ndarray:
        """Select up to `max_degree` neighbours from sorted candidates using the HNSW diversity heuristic.

        Candidates that are closer to the base node than to any already selected neighbour take priority.
        """
        nodes = _unpack_nodes(candidates)
        vectors = self.vectors[nodes]
        dominates = np.triu(
            1 - vectors @ vectors.transpose(0, 2, 1)
            < _unpack_distances(candidates)[:, None, :],
            1,
        )
        pruned = nodes == _NO_NODE
        for rank in range(nodes.shape[1]):
            pruned |= dominates[:, rank] & ~pruned[:, rank, None]
        return np.take_along_axis(
            nodes, np.argsort(pruned, axis=1, kind="stable")[:, :max_degree], axis=1
        )

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        return self._measure(queries, np.zeros((len(queries), 1), np.int32))

    def _measure(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _pack_entries(
            1 - np.matvec(self.vectors.take(nodes, axis=0), queries), nodes
        )

    def _walk(
        self, queries: np.ndarray, entries: np.ndarray, layer: np.ndarray, width: int
    ) -> np.ndarray:
        """Beam search one layer, expanding each query's nearest unexpanded node until its top `width` are expanded."""
        entries = np.where(entries == _EMPTY, _EMPTY, entries & ~1)[:, :width]
        beams = np.pad(
            entries, [(0, 0), (0, width - entries.shape[1])], constant_values=_EMPTY
        )
        active = np.arange(len(queries))
        visited = _init_visited_mask(_unpack_nodes(entries), len(layer))
        while True:
            is_unexpanded = beams[active] & 1 == 0
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            nearest_idx = is_unexpanded[has_unexpanded].argmax(axis=1)
            if not len(active):
                return beams
            neighbours = layer[_unpack_nodes(beams[active, nearest_idx])]
            beams[active, nearest_idx] |= 1
            neighbours[visited[active[:, None], neighbours]] = _NO_NODE
            visited[active[:, None], neighbours] = True
            beams[active] = np.sort(
                np.hstack([beams[active], self._measure(queries[active], neighbours)])
            )[:, :width]

    def _flood(
        self, queries: np.ndarray, seeds: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Flood fill from `seeds`, yielding the (query, node) pairs within `radius`.

        Nodes within twice the radius are traversed to bridge gaps in a neighbourhood.
        """
        layer = self.layers[0]
        visited = _init_visited_mask(seeds, len(layer))
        batch_size = _ELEMENTS_PER_BATCH // max(queries.shape[1], layer.shape[1])
        stack = [(np.nonzero(seeds != _NO_NODE)[0], seeds[seeds != _NO_NODE])]
        while stack:
            all_rows, all_nodes = stack.pop()
            for rows, nodes in (
                (all_rows[chunk], all_nodes[chunk])
                for chunk in chunk_slices(len(all_rows), batch_size)
            ):
                distances = 1 - np.vecdot(queries[rows], self.vectors[nodes])
                yield rows[distances <= radius], nodes[distances <= radius]
                rows = rows[distances <= 2 * radius, None]
                neighbours = layer[nodes[distances <= 2 * radius]]
                unvisited = np.sort(
                    (rows * len(layer) + neighbours)[~visited[rows, neighbours]]
                )
                stack.append(
                    np.divmod(unvisited[np.diff(unvisited, prepend=-1) > 0], len(layer))
                )
                visited[stack[-1]] = True


def _init_visited_mask(nodes: np.ndarray, n_nodes: int) -> np.ndarray:
    """Create a (query, node) visited mask with `nodes` set. An extra last column marks `_NO_NODE` as visited."""
    visited = np.zeros((len(nodes), n_nodes + 1), bool)
    visited[np.arange(len(nodes))[:, None], nodes] = visited[:, _NO_NODE] = True
    return visited


def _pack_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    distance_bits = np.abs(distances).view(np.int32).astype(np.int64) << 32
    return np.where(nodes == _NO_NODE, _EMPTY, distance_bits | nodes << 1)


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _unpack_distances(entries: np.ndarray) -> np.ndarray:
    return (entries >> 32).astype(np.int32).view(np.float32)
