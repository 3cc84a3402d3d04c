"""Executor-side reranking for nearest-neighbour search: exact inner products and top-k selection per query."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from quaywatch.llm.arrays import expand_ranges, find_run_bounds, to_list_array
from quaywatch.llm.batches import Columns

SHORTLIST_SCHEMA = "query_id BIGINT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"

# Soft limit on the number of entries in a score matrix or in the candidate buffer.
SCORE_BATCH_SIZE = 1 << 20

# Query indices, and the start and end of the range of vectors to score them against.
ScoringBlock = tuple[np.ndarray, int, int]


def build_shortlists(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    blocks: Iterable[ScoringBlock],
    k: int,
) -> Iterator[Columns]:
    """Yield shortlists that contain each query's top ``k`` vectors from its scoring blocks, excluding its own id.

    Floating-point rounding in a matrix product varies by position, so it is only used to select candidates.
    These are rescored one dimension at a time so that a pair gets the same score in every block.
    """
    query_dims = queries.T.copy()
    vector_dims = vectors.T.copy()
    for rows, columns in _find_top_k_candidates(queries, vectors, blocks, k + 1):
        scores = np.zeros(len(rows))
        for query_dim, vector_dim in zip(query_dims, vector_dims):
            scores += query_dim[rows] * vector_dim[columns]
        not_self = query_ids[rows] != vector_ids[columns]
        top_query_ids, top_vector_ids, scores = select_top_k_pairs(
            query_ids[rows[not_self]],
            vector_ids[columns[not_self]],
            scores[not_self],
            k,
        )
        offsets = find_run_bounds(top_query_ids)
        yield top_query_ids[offsets[:-1]], to_list_array(
            top_vector_ids, offsets
        ), to_list_array(scores, offsets)


def select_top_k_pairs(
    query_ids: np.ndarray, vector_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` distinct pairs per query by descending score, breaking ties by smallest vector id."""
    order = np.lexsort((vector_ids, -scores, query_ids))
    order = order[find_run_bounds(query_ids[order], vector_ids[order])[:-1]]
    order = order[_first_n_per_run(find_run_bounds(query_ids[order]), k)]
    return query_ids[order], vector_ids[order], scores[order]


def limit_duplicate_vectors(
    windows: np.ndarray, vector_ids: np.ndarray, vectors: np.ndarray, limit: int
) -> np.ndarray:
    """Return row indices sorted by window, keeping the ``limit`` smallest ids (which win ties) per window and vector."""
    contiguous = np.ascontiguousarray(vectors)
    vector_codes = np.unique(
        contiguous.view(f"V{contiguous[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((vector_ids, vector_codes, windows))
    return order[
        _first_n_per_run(find_run_bounds(windows[order], vector_codes[order]), limit)
    ]


def _find_top_k_candidates(
    queries: np.ndarray, vectors: np.ndarray, blocks: Iterable[ScoringBlock], k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (query, vector) index pairs in each query's running top ``k``, within floating-point tolerance."""
    tolerances = (
        1e-12 * np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(queries, axis=1)
    )
    top_scores = np.full((len(queries), k), -np.inf)

    def prune_candidates(
        buffer: list[tuple[np.ndarray, ...]],
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, columns, scores = map(np.concatenate, zip(*buffer))
        in_top_k = scores >= (top_scores[:, 0] - tolerances)[rows]
        return rows[in_top_k], columns[in_top_k]

    buffer, n_buffered = [], 0
    for query_idx, start, end in blocks:
        batch_size = max(1, SCORE_BATCH_SIZE // (end - start + k))
        for batch_start in range(0, len(query_idx), batch_size):
            batch = query_idx[batch_start : batch_start + batch_size]
            scores = queries[batch] @ vectors[start:end].T
            top_scores[batch] = np.partition(
                np.hstack((top_scores[batch], scores)), -k, axis=1
            )[:, -k:]
            rows, columns = np.nonzero(
                scores >= (top_scores[batch, 0] - tolerances[batch])[:, None]
            )
            buffer.append((batch[rows], start + columns, scores[rows, columns]))
            if (n_buffered := n_buffered + len(rows)) >= SCORE_BATCH_SIZE:
                yield prune_candidates(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield prune_candidates(buffer)


def _first_n_per_run(bounds: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first ``n`` elements of each run."""
    return expand_ranges(bounds[:-1], np.minimum(np.diff(bounds), n))[1]
