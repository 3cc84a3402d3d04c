"""Validate the unique key, foreign key and interval constraints that Parquet does not enforce."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, lit

from quaywatch.functions.zones import in_open_sea
from quaywatch.operators.joins import skew_join
from quaywatch.reports.keys import WAREHOUSE_KEYS, count_rows_by_key
from quaywatch.session import run_in_parallel
from quaywatch.sources.inputs import read_table, read_tables
from quaywatch.sources.schemas import CALLS, TERMINALS, VESSELS, TableSpec
from quaywatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CALL_FINDINGS = TableSpec(
    "call_findings", "check_name STRING, call_id BIGINT, vessel_id STRING"
)
KEY_FINDINGS = TableSpec(
    "key_findings", "table_name STRING, key STRING, problem STRING, row_count BIGINT"
)


def find_failing_calls(
    calls: DataFrame, vessels: DataFrame, terminals: DataFrame
) -> dict[str, DataFrame]:
    """Return the failing calls by check name. The last two checks indicate missed departures."""
    last_arrivals = calls.groupBy("vessel_id").agg(
        F.max("arrival").alias("last_arrival")
    )
    open_calls = skew_join(
        calls.filter("departure IS NULL"), last_arrivals, "vessel_id", "inner"
    )
    duplicate_departures = (
        calls.groupBy("vessel_id", "departure").count().filter("count > 1")
    )
    return {
        "unknown_vessel": calls.join(vessels, "vessel_id", "left_anti"),
        "unknown_terminal": calls.join(terminals, "zone_code", "left_anti"),
        "bad_interval": calls.filter("departure <= arrival"),
        "open_sea_call": calls.filter(in_open_sea()),
        "superseded_open_call": open_calls.filter("arrival < last_arrival"),
        "shared_departure": skew_join(
            calls, duplicate_departures, ["vessel_id", "departure"], "left_semi"
        ),
    }


def find_key_violations(
    table_name: str, rows: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the key values that are duplicated or contain a null, serialised as JSON."""
    return (
        count_rows_by_key(rows, key_cols)
        .filter("row_count > 1 OR has_null")
        .selectExpr(
            f"'{table_name}' AS table_name",
            f"to_json(struct({', '.join(key_cols)}), map('ignoreNullFields', 'false')) AS key",
            "if(has_null, 'null', 'repeated') AS problem",
            "row_count",
        )
    )


def audit(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Publish the failing calls and key violations in ``data_dir``, and return one summary row per call check."""
    spark = warehouse.spark
    calls, vessels, terminals = read_tables(spark, data_dir, CALLS, VESSELS, TERMINALS)
    checks = find_failing_calls(calls, vessels, terminals)
    call_violations = [
        rows.select(lit(name).alias("check_name"), "call_id", "vessel_id")
        for name, rows in checks.items()
    ]
    key_violations = [
        find_key_violations(spec.name, read_table(spark, data_dir, spec), key_cols)
        for spec, key_cols in WAREHOUSE_KEYS
    ]
    call_findings = warehouse.table(CALL_FINDINGS)
    key_findings = warehouse.table(KEY_FINDINGS)
    run_in_parallel(
        spark,
        partial(call_findings.publish, reduce(DataFrame.union, call_violations)),
        partial(key_findings.publish, reduce(DataFrame.union, key_violations)),
    )
    if not key_findings.read().isEmpty():
        log.warning(
            "%s has null or repeated keys; see %s in %s",
            data_dir,
            KEY_FINDINGS.name,
            warehouse.location,
        )

    violation_counts = (
        call_findings.read()
        .groupBy("check_name")
        .agg(
            count("*").alias("violations"),
            count_distinct("vessel_id").alias("vessel_count"),
        )
    )
    check_totals = calls.agg(count("*").alias("calls_checked")).withColumn(
        "check_name", explode(lit(list(checks)))
    )
    return (
        check_totals.join(violation_counts, "check_name", "left")
        .fillna(0)
        .select(*violation_counts.columns, "calls_checked")
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a data directory, storing the findings in a scratch warehouse."""
    return audit(Warehouse.scratch(spark), data_dir)
