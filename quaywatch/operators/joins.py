"""Join and comparison helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

MAX_BROADCAST_BYTES = 64 * 1024**2


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its estimated size is at most ``max_bytes``.

    Spark only knows the size of an aggregate after it has started shuffling the other side of the
    join. Estimating the size first avoids shuffling the large table. DataFrames above the limit
    use a regular shuffle join.
    """
    (size_bytes,) = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return broadcast(df) if size_bytes <= max_bytes else df


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a table with few rows per key.

    Adaptive query execution splits skewed partitions only if no other operator reuses the join's shuffles.
    A later window by vessel and day could reuse a shuffle by vessel, leaving all of a vessel's rows in one task.
    Adding the key's hash as a join key leaves the result unchanged but prevents reuse of the partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.selectExpr("*", f"hash({', '.join(keys)}) AS _key_hash")
        for side in (df, other)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` marking rows with a match in ``other``, which must be unique on ``keys``."""
    return skew_join(df, other.selectExpr(*keys, f"true AS {output_col}"), keys).fillna(
        {output_col: False}
    )


def with_vessel_name(df: DataFrame, vessels: DataFrame, how: str = "left") -> DataFrame:
    """Add ``vessel_name`` from the vessel dimension."""
    return df.join(vessels.select("vessel_id", "vessel_name"), "vessel_id", how)


def with_terminal_name(
    df: DataFrame, terminals: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``terminal``, the display name of the row's zone."""
    return df.join(
        terminals.selectExpr("zone_code", "description AS terminal"), "zone_code", how
    )


def with_city(df: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add ``city``, the port that the row's zone belongs to."""
    return df.join(terminals.select("zone_code", "city"), "zone_code", "left")


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per 'added', 'removed' or 'changed' key, with its values in ``old`` and ``new`` structs."""
    values = struct(*(column for column in old.columns if column not in keys))
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    )
    return joined.filter("old IS DISTINCT FROM new").withColumn(
        "change_type", change_type
    )
