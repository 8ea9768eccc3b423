"""Test that the saved graph index is well formed and achieves high recall while visiting few nodes."""

import heapq
from collections import defaultdict

import numpy as np

from shelflens.plans.approximate import navigable_graph_index
from shelflens.sources.saved import SavedTable
from shelflens.sources.storage import get_current_release
from tests.support.checks import collect_rows
from tests.support.plain import Space, score, l2_normalize


def build(spark, shop, folder):
    """Build the index and return each path's node and level, neighbour scores by layer and node, and the entry node."""
    links_df = navigable_graph_index(spark, shop.folder, out_dir=str(folder))
    layers = defaultdict(dict)
    schema = "layer int, path string, neighbours array<string>, scores array<double>"
    for layer, path, neighbours, scores in collect_rows(links_df, schema):
        assert path not in layers[layer] and len(set(neighbours)) == len(scores)
        layers[layer][path] = dict(zip(neighbours, scores))
    release = get_current_release(spark, f"{folder}/graph_index")
    nodes, entry_rows = (
        collect_rows(SavedTable(spark, f"{release}/{table}").read())
        for table in ("nodes", "entry")
    )
    return (
        {path: (node, level) for path, node, level, _ in nodes},
        layers,
        entry_rows[0][0] if entry_rows else None,
    )


def search_graph(layers, entry_node, unit_vectors, query, beam_width=24):
    """Run a best-first search from the top layer down and return the cosine similarity of each visited node."""
    visited = {entry_node: unit_vectors[entry_node] @ query}
    for _, links in sorted(layers.items(), reverse=True):
        expanded = set()
        while node := next(
            (
                n
                for n in heapq.nlargest(beam_width, visited, visited.get)
                if n not in expanded
            ),
            None,
        ):
            expanded.add(node)
            visited |= {
                neighbour: unit_vectors[neighbour] @ query
                for neighbour in links[node].keys() - visited.keys()
            }
    return visited


def measure_recall_and_visits(shop, nodes, layers, entry_node):
    unit_vectors = {
        node: l2_normalize(shop.saved.vectors[node]) for node, _ in nodes.values()
    }
    exact_index = Space(unit_vectors)
    in_top_k = []
    visited_fractions = []
    for query in list(shop.queries.values())[:300]:
        visited, exact_hits = search_graph(
            layers, entry_node, unit_vectors, l2_normalize(query)
        ), exact_index.ranking(query, 3)
        in_top_k += [
            cosine >= exact_hits[-1][2] - 1e-6
            for cosine in heapq.nlargest(3, visited.values())
        ]
        visited_fractions.append(len(visited) / len(unit_vectors))
    return np.mean(in_top_k), np.mean(visited_fractions)


def test_layers_are_nested_degree_is_bounded_and_duplicates_share_a_node(
    spark, shop, tmp_path
):
    nodes, layers, entry_node = build(spark, shop, tmp_path)
    vectors = shop.saved.vectors
    first_path_by_vector = {}
    expected = {
        path: first_path_by_vector.setdefault(tuple(vectors[path]), path)
        for path in shop.saved.names
    }
    assert {path: node for path, (node, _) in nodes.items()} == expected

    for layer, links in layers.items():
        assert links.keys() == {
            node for node, level in nodes.values() if level >= layer
        }
        for node, scores in links.items():
            assert 1 <= len(scores) <= 32 and scores.keys() <= links.keys() - {node}
            assert list(scores) == sorted(
                scores, key=lambda neighbour: (-scores[neighbour], neighbour)
            )
            assert all(
                value == score(vectors[node], vectors[neighbour])
                for neighbour, value in scores.items()
            )
    if len(first_path_by_vector) > 1:
        assert measure_recall_and_visits(shop, nodes, layers, entry_node)[0] >= 0.95


def test_graph_built_by_approximate_joins_is_navigable(spark, open_shop, tmp_path):
    shop = open_shop("sf0.1")
    recall, visited_fraction = measure_recall_and_visits(
        shop, *build(spark, shop, tmp_path)
    )
    assert recall >= 0.95 and visited_fraction <= 0.15
