"""Rank terminals by their centrality in the network of vessel moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from quaywatch.operators.calls import get_terminal_moves, filter_terminal_calls
from quaywatch.operators.graphs import page_rank
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import CALLS


def terminal_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's in/out move counts and PageRank. Congestion at high-ranking terminals spreads furthest."""
    calls = read_table(spark, data_dir, CALLS)
    edges = checkpointed(
        get_terminal_moves(calls)
        .filter("from_zone_code != to_zone_code")
        .groupBy(expr("from_zone_code AS source"), expr("to_zone_code AS target"))
        .agg(count("*").alias("weight"))
    )
    terminals = checkpointed(
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, moves_in, moves_out)"
        )
        .union(filter_terminal_calls(calls).selectExpr("zone_code", "0L", "0L"))
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    scored_terminals = terminals.join(page_rank(terminals, edges), "node")
    return scored_terminals.selectExpr(
        "node AS zone_code", "moves_in", "moves_out", "score AS hub_score"
    )
