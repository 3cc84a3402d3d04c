"""Approximate maximum inner product search using shifted Hilbert curves.

Each curve orders all vectors. Its keys are split into small *windows*, and consecutive windows form the
key *ranges* that Spark partitions the work by. On every curve, a query probes the windows around its own
key. The top candidates from each range, scored by exact inner product, are then merged and ranked.

A curve can also separate near neighbours, so a query may probe additional windows, prioritised by their
centroids. The number of probes depends on the data and is calibrated: an exact search runs on a bounded
sample of the queries, and just enough windows are probed to reach the target recall on that sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, desc, expr, lit

from quaywatch.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    find_run_bounds,
    to_list_array,
)
from quaywatch.llm.batches import Columns, map_batches, map_groups
from quaywatch.llm.corpus import bounded_sample, deduplicate_by_key
from quaywatch.llm.hilbert import HilbertCurves, WindowDirectory
from quaywatch.llm.reranking import (
    SCORE_BATCH_SIZE,
    SHORTLIST_SCHEMA,
    select_top_k_pairs,
    limit_duplicate_vectors,
    build_shortlists,
)
from quaywatch.llm.scratch import stored

CURVES = 3
TARGET_RECALL = 0.95

# Maximum sample sizes for fitting the curves (vectors) and calibrating the probe count (queries).
SAMPLE_VECTORS = 16_384
SAMPLE_QUERIES = 256

# Maximum windows per curve. With the curve count, this bounds the directory that is collected and broadcast.
MAX_WINDOWS = 4096
MIN_WINDOW_ROWS = 16

# A range's vectors and queries are hash-partitioned into tiles of about this many components each.
TILE_VALUES = 1 << 21


@dataclass(frozen=True)
class CurveIndex:
    """The materialised ``vectors`` (``vec_id``, ``embedding``, ``windows``) and their window ``directory``."""

    vectors: DataFrame
    directory: WindowDirectory


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return (``vec_id``, ``embedding``) rows whose vector is non-null, non-empty, non-zero and entirely finite.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest vector.
    """
    is_valid = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    return deduplicate_by_key(
        df.select(col("vec_id").cast("bigint"), "embedding"), "vec_id", "embedding"
    ).filter(is_valid)


def build_index(
    df: DataFrame,
    n_curves: int = CURVES,
    sample_size: int = SAMPLE_VECTORS,
    seed: int = 0,
) -> CurveIndex:
    """Index all vectors that pass :func:`filter_valid_vectors` on the curves. Shorter vectors are treated as zero-padded."""
    vectors = filter_valid_vectors(df)
    count, dimensions = vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    if count:
        sample_table = bounded_sample(vectors, "vec_id", sample_size).toArrow()
        sample = _to_matrix(sample_table["embedding"].combine_chunks(), dimensions)
    else:
        sample = np.ones((1, 1))
    curves = HilbertCurves.fit(
        sample,
        n_curves,
        max(1, min(MAX_WINDOWS, 8 * math.isqrt(count), count // MIN_WINDOW_ROWS)),
        seed,
    )

    def assign_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
        windows = curves.windows(_to_matrix(batch["embedding"], dimensions))
        yield *batch.columns, to_list_array(
            windows.ravel(), np.arange(len(windows) + 1) * n_curves
        )

    indexed_vectors = stored(
        map_batches(
            vectors, assign_windows, f"{_vector_schema(vectors)}, windows ARRAY<INT>"
        )
    )
    return CurveIndex(indexed_vectors, _build_window_directory(indexed_vectors, curves))


def search(
    index: CurveIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_QUERIES,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return the approximate top ``k`` vectors (or all, if fewer) for each query that passes :func:`filter_valid_vectors`.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product. Ties are broken
    by ascending id. A vector with the same id as the query is excluded. An empty index or query set returns no rows.

    Also adds two metrics measured on the sample: ``sample_recall`` and ``visited_share``, the mean number of vectors
    scanned per query divided by the index size. ``tile_rows`` controls task size and never affects the result.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k must be positive, and target_recall above 0 and at most 1")
    dimensions = index.directory.curves.dimensions
    tile_rows = tile_rows or max(1, TILE_VALUES // dimensions)
    valid_queries = filter_valid_vectors(queries)
    sample = bounded_sample(valid_queries, "vec_id", sample_size).toArrow()
    n_probes, recall, visited_share = _calibrate_probes(index, sample, k, target_recall)

    range_bounds = index.directory.range_bounds(tile_rows)
    routed_queries = stored(
        _route_queries(valid_queries, index.directory, range_bounds, k, n_probes)
    )
    tiles = _build_tiles(index, routed_queries, range_bounds, tile_rows)
    rank_tiles = partial(_rank_tiles, k=k, dimensions=dimensions)
    top_k = _merge_top_k(
        map_groups(tiles, ["key_range", "part", "lane"], rank_tiles, SHORTLIST_SCHEMA),
        k,
    )
    return top_k.withColumns(
        {"visited_share": lit(visited_share), "sample_recall": lit(recall)}
    )


def _build_window_directory(
    indexed_vectors: DataFrame, curves: HilbertCurves
) -> WindowDirectory:
    sums = ", ".join(
        f"sum(get(embedding, {axis}))" for axis in range(curves.dimensions)
    )
    window_stats = (
        indexed_vectors.selectExpr("explode(windows) AS window", "embedding")
        .groupBy("window")
        .agg(F.count("*").alias("vectors"), expr(f"array({sums}) AS sums"))
        .selectExpr(
            "window",
            "vectors",
            "transform(sums, total -> coalesce(total, 0) / vectors) AS centre",
        )
        .toArrow()
    )
    windows = window_stats["window"].to_numpy()
    n_windows = math.prod(curves.shape)
    counts = np.zeros(n_windows, np.int64)
    centroids = np.zeros((n_windows, curves.dimensions))
    counts[windows] = window_stats["vectors"].to_numpy()
    centroids[windows] = _to_matrix(
        window_stats["centre"].combine_chunks(), curves.dimensions
    )
    return WindowDirectory(curves, counts, centroids)


def _calibrate_probes(
    index: CurveIndex, sample: pa.Table, k: int, target_recall: float
) -> tuple[int, float, float]:
    """Return the minimum probe count that meets the target on the sample, its recall and the fraction of vectors scanned."""
    directory = index.directory
    query_ids = sample["vec_id"].to_numpy()
    queries = _to_matrix(
        sample["embedding"].combine_chunks(), directory.curves.dimensions
    )
    ground_truth = broadcast(_exact_search(index.vectors, query_ids, queries, k))
    neighbours = (
        index.vectors.join(ground_truth, "vec_id")
        .select("query_id", "windows")
        .collect()
    )
    if not neighbours:
        return 1, 1.0, 1.0
    priorities = dict(zip(query_ids.tolist(), directory.promise(queries, k)))
    required_probes = np.array(
        [
            1 + (priorities[query] > priorities[query][windows].max()).sum()
            for query, windows in neighbours
        ]
    )
    n_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    scanned_counts = directory.visited(queries, k, n_probes) @ directory.counts
    return (
        n_probes,
        float(np.mean(required_probes <= n_probes)),
        float(scanned_counts.mean() / directory.size),
    )


def _exact_search(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Run a brute-force search for a bounded set of queries against all vectors, block by block."""

    def rank_block(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids = batch["vec_id"].to_numpy()
        block = _to_matrix(batch["embedding"], queries.shape[1])
        return build_shortlists(
            query_ids, queries, ids, block, [(np.arange(len(queries)), 0, len(ids))], k
        )

    return _merge_top_k(
        map_batches(vectors.drop("windows"), rank_block, SHORTLIST_SCHEMA), k
    )


def _route_queries(
    queries: DataFrame,
    directory: WindowDirectory,
    range_bounds: np.ndarray,
    k: int,
    n_probes: int,
) -> DataFrame:
    """Emit one row per query and probed ``key_range``, with a ``wanted`` bitmask of the windows to probe in that range."""
    chunk_size = max(1, SCORE_BATCH_SIZE // len(directory.counts))
    dimensions = directory.curves.dimensions

    def route_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in (
            batch.slice(start, chunk_size)
            for start in range(0, batch.num_rows, chunk_size)
        ):
            visited = directory.visited(
                _to_matrix(chunk["embedding"], dimensions), k, n_probes
            )
            for range_index in np.flatnonzero(
                np.logical_or.reduceat(visited.any(axis=0), range_bounds[:-1])
            ):
                first, end = range_bounds[range_index : range_index + 2]
                rows = np.flatnonzero(visited[:, first:end].any(axis=1))
                probe_masks = [
                    bits.tobytes()
                    for bits in np.packbits(
                        visited[rows, first:end], axis=1, bitorder="little"
                    )
                ]
                yield *chunk.take(rows).columns, np.full(len(rows), first), probe_masks

    return map_batches(
        queries,
        route_batch,
        f"{_vector_schema(queries)}, key_range BIGINT, wanted BINARY",
    )


def _build_tiles(
    index: CurveIndex,
    routed_queries: DataFrame,
    range_bounds: np.ndarray,
    tile_rows: int,
) -> DataFrame:
    """Assign vectors and queries to tiles. Within a range, vectors are hashed to a ``part`` and queries to a ``lane``.

    A range is identified by its first window. Ranges that no query probes are not shuffled.
    """
    starts = range_bounds[:-1]
    widths = np.diff(range_bounds)
    query_counts = dict(routed_queries.groupBy("key_range").count().collect())
    query_buckets = np.array(
        [-(-query_counts.get(start, 0) // tile_rows) for start in starts.tolist()]
    )
    vector_buckets = np.maximum(
        np.rint(np.add.reduceat(index.directory.counts, starts) / tile_rows), 1
    ).astype(np.int64)
    layout_columns = [
        np.arange(range_bounds[-1]),
        *(
            np.repeat(column, widths)
            for column in (starts, vector_buckets, query_buckets)
        ),
    ]
    layout = routed_queries.sparkSession.createDataFrame(
        pa.table(layout_columns, ["window", "key_range", "parts", "lanes"])
    )

    def assign_tiles(df: DataFrame, hash_col: str, replicate_col: str) -> DataFrame:
        return df.join(broadcast(layout.filter("lanes > 0")), "window").selectExpr(
            *df.columns,
            "key_range",
            f"pmod(xxhash64(vec_id), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {replicate_col}s - 1)) AS {replicate_col}",
        )

    vectors = index.vectors.selectExpr(
        "vec_id", "embedding", "explode(windows) AS window"
    )
    queries = routed_queries.withColumnRenamed("key_range", "window")
    return assign_tiles(vectors, "part", "lane").unionByName(
        assign_tiles(queries, "lane", "part"), allowMissingColumns=True
    )


def _rank_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, k: int, dimensions: int
) -> Iterator[Columns]:
    for tile in (batch.slice(start, end - start) for start, end in pairwise(bounds)):
        query_batch = tile.filter(tile["wanted"].is_valid())
        vector_batch = tile.filter(tile["wanted"].is_null())
        if query_batch.num_rows and vector_batch.num_rows:
            yield from _rank_tile(query_batch, vector_batch, k, dimensions)


def _rank_tile(
    query_batch: pa.RecordBatch, vector_batch: pa.RecordBatch, k: int, dimensions: int
) -> Iterator[Columns]:
    ids = vector_batch["vec_id"].to_numpy()
    vectors = _to_matrix(vector_batch["embedding"], dimensions)
    windows = vector_batch["window"].to_numpy() - vector_batch["key_range"].to_numpy()
    order = limit_duplicate_vectors(windows, ids, vectors, k + 1)
    windows, probe_masks = windows[order], flatten_bytes(query_batch["wanted"])[
        0
    ].reshape(query_batch.num_rows, -1)
    window_probes = (
        (
            np.flatnonzero(
                probe_masks[:, windows[start] // 8] >> windows[start] % 8 & 1
            ),
            start,
            end,
        )
        for start, end in pairwise(find_run_bounds(windows))
    )
    queries = _to_matrix(query_batch["embedding"], dimensions)
    return build_shortlists(
        query_batch["vec_id"].to_numpy(),
        queries,
        ids[order],
        vectors[order],
        window_probes,
        k,
    )


def _merge_top_k(shortlists: DataFrame, k: int) -> DataFrame:
    """Merge each query's shortlists batch by batch, then rank the few remaining rows."""

    def merge_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        (ids, offsets), (scores, _) = flatten_lists(batch["ids"]), flatten_lists(
            batch["scores"]
        )
        yield select_top_k_pairs(
            np.repeat(batch["query_id"].to_numpy(), np.diff(offsets)), ids, scores, k
        )

    partitioned = shortlists.repartition("query_id").sortWithinPartitions("query_id")
    merged = map_batches(
        partitioned, merge_batch, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        merged.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _vector_schema(vectors: DataFrame) -> str:
    return f"vec_id BIGINT, embedding {vectors.schema['embedding'].dataType.simpleString()}"


def _to_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each row to ``dimensions``."""
    values, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]
