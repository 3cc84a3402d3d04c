from itertools import product
from random import Random

import pytest

from quaywatch.operators.graphs import (
    DAMPING,
    label_connected_cells,
    connected_components,
    page_rank,
)
from tests import brute_force
from tests.support import assert_same_rows, create_df


def test_cells_connect_by_sides_and_corners_across_tiles(spark):
    cells = set(Random(6).sample(list(product(range(-12, 12), repeat=2)), 190)) | {
        (40 + i, -i) for i in range(30)
    }
    adjacent_pairs = [
        (a, b)
        for a in cells
        for b in cells
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 1
    ]
    actual = label_connected_cells(
        create_df(spark, "cell_y INT, cell_x INT", cells), tile_bits=2
    )
    assert_same_rows(
        actual,
        [
            (*cell, *root)
            for cell, root in brute_force.components(adjacent_pairs).items()
        ],
    )


def test_long_shuffled_chain_forms_one_component(spark):
    chain = Random(7).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)]
    roots = connected_components(create_df(spark, "node INT, other INT", edges))
    assert_same_rows(roots, [*((node, 0) for node in range(1, 300)), (501, 500)])


def test_page_rank_matches_power_iteration(spark):
    nodes = "abcde"
    edges = [
        ("a", "b", 1),
        ("a", "c", 200),
        ("b", "a", 1),
        ("b", "c", 50),
        ("b", "d", 50),
    ]

    def transition_probability(source, target):
        weights = {dst: weight for src, dst, weight in edges if src == source}
        return (
            weights.get(target, 0) / sum(weights.values())
            if weights
            else 1 / len(nodes)
        )

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        incoming_scores = {
            node: sum(
                score * transition_probability(source, node)
                for source, score in scores.items()
            )
            for node in nodes
        }
        scores = {
            node: (1 - DAMPING) / len(nodes) + DAMPING * incoming_scores[node]
            for node in nodes
        }

    edges_df = create_df(spark, "source STRING, target STRING, weight BIGINT", edges)
    assert_same_rows(
        page_rank(create_df(spark, "node STRING", nodes), edges_df), scores.items()
    )


def test_page_rank_raises_when_not_converged(spark):
    edges_df = create_df(
        spark,
        "source STRING, target STRING, weight BIGINT",
        [("a", "b", 1), ("b", "a", 1), ("c", "a", 1)],
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        page_rank(create_df(spark, "node STRING", "abc"), edges_df, max_steps=10)
