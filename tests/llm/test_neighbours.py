from itertools import product

import numpy as np
import pytest

from quaywatch.llm.hilbert import hilbert_keys
from quaywatch.llm.neighbours import build_index, search
from quaywatch.llm.reranking import SCORE_BATCH_SIZE, build_shortlists
from tests.llm.made_up import table, add_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_grid_point_in_unit_steps(axes, bits):
    points = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clustered", [True, False])
def test_maintains_recall_beyond_sample_and_scans_less_when_clustered(spark, clustered):
    rng = np.random.default_rng(14)
    vectors = rng.standard_normal((8000, 48)) * rng.uniform(0.8, 1.2, (8000, 1))
    if clustered:
        vectors += 10 * rng.standard_normal((200, 48))[rng.integers(200, size=8000)]
    vectors = vectors.astype(np.float32)
    df = table(spark, SCHEMA, enumerate(vectors))
    index = build_index(df, sample_size=2000)
    results = search(
        index, df.filter("vec_id % 20 = 0"), 10, sample_size=100, tile_rows=150
    ).collect()

    scores = vectors[::20].astype(float) @ vectors.astype(float).T
    scores[np.arange(400), np.arange(400) * 20] = -np.inf
    exact_pairs = {
        (20 * i, vec_id)
        for i, query_scores in enumerate(scores)
        for vec_id in np.argsort(-query_scores)[:10]
    }
    assert len(results) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.9 * len(exact_pairs)
    assert [row.score for row in results] == pytest.approx(
        [scores[row.query_id // 20, row.vec_id] for row in results], 1e-12
    )
    assert results[0].visited_share < (0.05 if clustered else 0.75)
    assert (results[0].visited_share < 0.05) == clustered


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
        (4, [9.0, 0.0, 5.0]),
    ]
    df = add_conflicting_columns(
        table(
            spark,
            SCHEMA,
            [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
        ),
        "cells score rank",
    )
    results = (
        search(build_index(df), df.filter("vec_id = 0 OR vec_id >= 10"), 20)
        .orderBy("rank")
        .collect()
    )
    assert [row[:4] for row in results] == [
        (0, 1, 4, 9.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 1, -1.0),
    ]


def test_ranks_duplicate_vectors_by_id_across_tiles(spark):
    df = table(
        spark, SCHEMA, enumerate([np.linspace(0.1, 0.7, 64, dtype=np.float32)] * 900)
    )
    result_df = search(
        build_index(df), df.filter("vec_id IN (1, 500)"), 3, tile_rows=100
    ).orderBy("query_id", "rank")
    assert [row.vec_id for row in result_df.collect()] == [0, 2, 3, 0, 1, 2]


def test_results_are_independent_of_tile_size(spark):
    vectors = np.random.default_rng(3).standard_normal((1500, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = table(spark, SCHEMA, enumerate(vectors))
    index = build_index(df)
    queries_df = df.filter("vec_id % 10 = 0")
    baseline, tiled = (
        sorted(search(index, queries_df, 5, tile_rows=size).collect())
        for size in (None, 40)
    )
    assert baseline == tiled and len(baseline) == 150 * 5


def test_returns_k_neighbours_per_query_when_k_spans_many_windows(spark):
    df = table(
        spark,
        SCHEMA,
        enumerate(
            np.random.default_rng(4).standard_normal((600, 8)).astype(np.float32)
        ),
    )
    result_df = search(
        build_index(df), df.filter("vec_id < 40"), 150, target_recall=0.01
    )
    assert [count for _, count in result_df.groupBy("query_id").count().collect()] == [
        150
    ] * 40


def test_ranks_many_tied_scores_in_multiple_batches():
    vectors = np.column_stack((np.zeros(2000), np.arange(1.0, 2001)))
    queries = np.tile([1.0, 0.0], (3 * SCORE_BATCH_SIZE // 2000, 1))
    indices = np.arange(len(queries))
    batches = list(
        build_shortlists(
            indices + 5000, queries, np.arange(2000), vectors, [(indices, 0, 2000)], 2
        )
    )
    assert len(batches) > 1
    assert [ids for _, shortlists, _ in batches for ids in shortlists.to_pylist()] == [
        [0, 1]
    ] * len(queries)


def test_empty_input_returns_no_rows(spark):
    df = table(spark, SCHEMA, [])
    assert search(build_index(df), df, 5).collect() == []
