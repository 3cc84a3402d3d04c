"""Connected-component labelling of grid cells, and PageRank on a weighted graph."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lit, shiftright

from quaywatch.operators.joins import skew_join
from quaywatch.session import checkpointed, pickle_module_by_value

# A tile is 2^TILE_BITS cells wide and high, and is labelled within a single task.
TILE_BITS = 8

DAMPING = 0.85
SCORE_TOLERANCE = 1e-12

# Any graph converges within MAX_ITERATIONS, since each iteration shrinks the error by the damping factor.
MAX_ITERATIONS = 200
CHECKPOINT_INTERVAL = 10

# Offsets of the neighbours that follow a cell in (cell_y, cell_x) order.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

pickle_module_by_value(__name__)


def label_connected_cells(cells: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Label distinct cells (``cell_y``, ``cell_x``) with the smallest cell in their 8-connected component.

    Components are first labelled locally within square tiles. The distributed step then only processes
    the much smaller graph of local components that are adjacent across tile boundaries.
    """
    tile_keys = [shiftright("cell_y", tile_bits), shiftright("cell_x", tile_bits)]
    local_components = checkpointed(
        cells.select("cell_y", "cell_x")
        .groupBy(tile_keys)
        .applyInPandas(_label_tile, "cell_y INT, cell_x INT, area_y INT, area_x INT")
        .selectExpr("cell_y", "cell_x", "struct(area_y, area_x) AS node")
    )
    neighbours_sql = ", ".join(
        f"cell_y + {dy}, cell_x + {dx}" for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    )
    component_edges = (
        local_components.selectExpr(
            "node AS other",
            f"stack({len(_FORWARD_NEIGHBOUR_OFFSETS)}, {neighbours_sql}) AS (cell_y, cell_x)",
        )
        .join(local_components, ["cell_y", "cell_x"])
        .select("node", "other")
    )
    labelled = skew_join(
        local_components, connected_components(component_edges), "node"
    )
    return labelled.withColumn("area", coalesce("root", "node")).select(
        "cell_y", "cell_x", "area.*"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no output row. Uses the large-star/small-star algorithm (Kiveris et al., 2014), whose
    iteration count is logarithmic in path length. It needs only each node's minimum neighbour.
    """
    links = checkpointed(_orient_edges(edges, "node", "other"))
    while not _is_star_forest(links):
        symmetric_links = links.union(links.selectExpr("root AS node", "node AS root"))
        large_star = _orient_edges(
            _with_min_neighbour(symmetric_links).where("root > node"), "root", "least"
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "explode(array(node, root)) AS node", "least"
        )
        links = checkpointed(_orient_edges(small_star, "node", "least"))
    return links


def page_rank(
    nodes: DataFrame, edges: DataFrame, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges (``source``, ``target``, ``weight``).

    The scores of dangling nodes are not propagated, and all scores are normalised at the end, which is equivalent
    to uniform redistribution. Raises ``RuntimeError`` if the scores do not converge within ``max_steps``.
    """
    adjacency = (
        edges.groupBy(col("source").alias("node"))
        .agg(
            expr("collect_list(struct(target, weight)) AS edges"),
            F.sum("weight").alias("total"),
        )
        .selectExpr(
            "node",
            "transform(edges, edge -> struct(edge.target, edge.weight / total AS share)) AS links",
        )
    )
    scores = (
        nodes.select("node")
        .join(adjacency, "node", "left")
        .withColumn("score", lit(1.0))
    )
    for _ in range(max_steps // CHECKPOINT_INTERVAL):
        for _ in range(CHECKPOINT_INTERVAL):
            scores = _propagate_scores(scores)
        scores = checkpointed(scores)
        delta, total = scores.selectExpr(
            "coalesce(sum(abs(score - before)), 0)", "coalesce(sum(score), 1)"
        ).first()
        if delta < SCORE_TOLERANCE * total:
            return scores.select("node", (col("score") / total).alias("score"))
    raise RuntimeError(f"the scores did not converge in {max_steps} steps")


def _label_tile(cells: pd.DataFrame) -> pd.DataFrame:
    """Flood-fill one tile, seeding each component from its smallest cell."""
    unlabelled = set(zip(cells["cell_y"].tolist(), cells["cell_x"].tolist()))
    labelled = []
    for seed in sorted(unlabelled):
        frontier = {seed} & unlabelled
        while frontier:
            unlabelled -= frontier
            labelled.extend((*cell, *seed) for cell in frontier)
            frontier = {
                (y + dy, x + dx)
                for y, x in frontier
                for dy in (-1, 0, 1)
                for dx in (-1, 0, 1)
            } & unlabelled
    return pd.DataFrame(
        labelled, columns=["cell_y", "cell_x", "area_y", "area_x"], dtype="int32"
    )


def _orient_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Orient each edge from its larger endpoint to its smaller one, dropping self-loops and duplicates."""
    return (
        edges.where(f"{a} != {b}")
        .selectExpr(f"greatest({a}, {b}) AS node", f"least({a}, {b}) AS root")
        .distinct()
    )


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(expr("least(node, min(root)) AS least"))
    return skew_join(links, min_neighbours, "node", "inner")


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node points to exactly one root and no root has an outgoing edge."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def _propagate_scores(scores: DataFrame) -> DataFrame:
    """Run one PageRank iteration in a single shuffle.

    Each node sends contributions to its targets, and its adjacency list and previous score to itself.
    """
    self_message_sql = "struct(node, 0D AS received, score AS before, links)"
    contribution_sql = "struct(link.target AS node, score * link.share AS received, 0D AS before, NULL AS links)"
    return (
        scores.selectExpr(
            f"inline(array({self_message_sql}) || coalesce(transform(links, link -> {contribution_sql}), array()))"
        )
        .groupBy("node")
        .agg(
            expr(f"{1 - DAMPING}D + {DAMPING}D * sum(received) AS score"),
            F.sum("before").alias("before"),
            first("links", ignorenulls=True).alias("links"),
        )
    )
