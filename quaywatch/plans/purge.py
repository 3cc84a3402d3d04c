"""Purge vessels on the exclusion list from the warehouse."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quaywatch.plans.corrections import CORRECTED_VISITS
from quaywatch.plans.delivery import create_scratch_warehouse
from quaywatch.plans.visits import RETRACTED_VISITS, VISITS
from quaywatch.session import run_in_parallel
from quaywatch.sources.inputs import read_table
from quaywatch.sources.merging import delete_matching
from quaywatch.sources.schemas import SERVICE_VESSELS
from quaywatch.sources.tables import Snapshot, Table
from quaywatch.sources.warehouse import (
    CALL_FACTS,
    STAGING,
    VESSEL_DAYS,
    VESSEL_DIMENSION,
    Warehouse,
)


def purge_vessels(warehouse: Warehouse, excluded_vessels: DataFrame) -> DataFrame:
    """Delete the excluded vessels' pings, calls and dimension rows, and return the counts per table.

    Tracks are deleted first, then calls, then vessels. An interrupted purge therefore leaves no
    orphaned calls, and no tracks from which a refresh would recreate the deleted calls.
    """

    def purge_table(table: Table) -> None:
        delete_matching(table.current(), excluded_vessels.select("vessel_id"))

    snapshots_before = [
        table.current()
        for table in (warehouse.staging, warehouse.calls, warehouse.vessels)
    ]
    run_in_parallel(
        warehouse.spark,
        partial(purge_table, warehouse.staging),
        partial(purge_table, warehouse.zone_pieces),
    )
    derived_specs = (
        CALL_FACTS,
        VESSEL_DAYS,
        VISITS,
        RETRACTED_VISITS,
        CORRECTED_VISITS,
    )
    run_in_parallel(
        warehouse.spark,
        *(partial(purge_table, warehouse.table(spec)) for spec in derived_specs),
    )
    purge_table(warehouse.vessels)
    return reduce(
        DataFrame.union, (_count_removed(snapshot) for snapshot in snapshots_before)
    )


def purge_service_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the listed service vessels from a scratch warehouse."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STAGING, CALL_FACTS, VESSEL_DIMENSION
    )
    return purge_vessels(warehouse, read_table(spark, data_dir, SERVICE_VESSELS))


def _count_removed(snapshot: Snapshot) -> DataFrame:
    """Count the rows and vessels removed between ``snapshot`` and the table's latest version."""
    before_df = snapshot.read().selectExpr("vessel_id", "true AS is_old")
    after_df = snapshot.table.read().selectExpr("vessel_id", "false AS is_old")
    return (
        before_df.union(after_df)
        .groupBy("vessel_id")
        .agg(
            expr("count_if(is_old) AS old_rows"),
            expr("count_if(NOT is_old) AS new_rows"),
        )
        .selectExpr(
            f"'{snapshot.table.spec.name}' AS table_name",
            "sum(old_rows) AS rows_before",
            "sum(old_rows - new_rows) AS rows_removed",
            "sum(new_rows) AS rows_after",
            "count_if(new_rows = 0) AS vessels_removed",
        )
        .fillna(0)
    )
