"""Uniqueness and not-null checks on table keys, since Parquet does not enforce these constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from quaywatch.operators.calls import CALL_KEY
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import CALLS, PINGS, TERMINALS, VESSELS

WAREHOUSE_KEYS = (
    (VESSELS, ["vessel_id"]),
    (TERMINALS, ["zone_code"]),
    (CALLS, ["call_id"]),
    (CALLS, CALL_KEY),
)

# Staging contains duplicates until it is cleaned.
STAGING_KEY = (PINGS, ["vessel_id", "event_time"])


def count_rows_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each distinct key, with ``has_null`` set if any key column is null."""
    has_null = expr(" OR ".join(f"{column} IS NULL" for column in key_columns))
    return (
        df.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .withColumn("has_null", has_null)
    )


def key_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-key rows, duplicated key values and surplus duplicate rows for each table and key."""
    summaries = (
        count_rows_by_key(read_table(spark, data_dir, spec), key_columns).selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{', '.join(key_columns)}' AS key_columns",
            "coalesce(sum(row_count), 0) AS rows_checked",
            "coalesce(sum(row_count) FILTER (WHERE has_null), 0) AS null_key_rows",
            "count_if(row_count > 1 AND NOT has_null) AS repeated_keys",
            "coalesce(sum(row_count - 1) FILTER (WHERE NOT has_null), 0) AS surplus_rows",
        )
        for spec, key_columns in (*WAREHOUSE_KEYS, STAGING_KEY)
    )
    return reduce(DataFrame.union, summaries)
