"""Publish precomputed tables so that dashboards do not run joins at query time."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaywatch.reports.dashboard import compute_dashboard_metrics
from quaywatch.reports.stays import call_stays
from quaywatch.reports.terminals import terminal_comparison, compute_terminal_metrics
from quaywatch.session import run_in_parallel
from quaywatch.sources.inputs import CALLS_AS_OF
from quaywatch.sources.schemas import TableSpec
from quaywatch.sources.tables import CommitMetadata
from quaywatch.sources.warehouse import CALL_FACTS, Warehouse

CALL_STAYS = TableSpec(
    "call_stays",
    "call_id BIGINT, vessel_id STRING, vessel_name STRING, terminal STRING, arrival TIMESTAMP_NTZ,"
    " departure TIMESTAMP_NTZ, stay_hours DOUBLE, overstay BOOLEAN, status STRING",
    CALL_FACTS.partitions,
)
TERMINAL_COMPARISON = TableSpec(
    "terminal_comparison",
    "zone_code STRING, vessel_count BIGINT, mean_stay_hours DOUBLE",
)
TERMINAL_FIGURES = TableSpec(
    "terminal_figures",
    "zone_code STRING, total_calls BIGINT, open_calls BIGINT, closed_vessels BIGINT, mean_stay_hours DOUBLE",
)
DASHBOARD = TableSpec(
    "dashboard",
    "zone_code STRING, description STRING, pings_24h BIGINT, vessels_on_map BIGINT, total_calls BIGINT,"
    " completed_calls BIGINT, open_calls BIGINT, arrivals_24h BIGINT, mean_stay_hours DOUBLE, occupancy_pct DOUBLE",
)


def as_of_metadata(as_of: datetime) -> CommitMetadata:
    """Return the commit metadata that records the freshness of a published version."""
    return {"as_of": as_of.isoformat()}


def publish_kpis(warehouse: Warehouse, data_dir: str, as_of: datetime) -> None:
    """Recompute and publish the call stays and terminal comparison from all calls in ``data_dir``."""
    spark = warehouse.spark
    run_in_parallel(
        spark,
        partial(
            _publish, warehouse, CALL_STAYS, call_stays(spark, data_dir, as_of), as_of
        ),
        partial(
            _publish,
            warehouse,
            TERMINAL_COMPARISON,
            terminal_comparison(spark, data_dir),
            as_of,
        ),
    )


def publish_terminal_figures(
    warehouse: Warehouse, data_dir: str, as_of: datetime
) -> None:
    """Recompute and publish the call counts and mean stay duration per terminal."""
    _publish(
        warehouse,
        TERMINAL_FIGURES,
        compute_terminal_metrics(warehouse.spark, data_dir),
        as_of,
    )


def publish_dashboard(warehouse: Warehouse, data_dir: str, as_of: datetime) -> None:
    """Recompute and publish the dashboard metrics."""
    _publish(
        warehouse,
        DASHBOARD,
        compute_dashboard_metrics(warehouse.spark, data_dir, as_of),
        as_of,
    )


def kpi_snapshot_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Publish both KPI tables to a scratch warehouse and return the published call stays."""
    warehouse = Warehouse.scratch(spark)
    publish_kpis(warehouse, data_dir, as_of)
    return warehouse.table(CALL_STAYS).read()


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Publish the dashboard metrics to a scratch warehouse and return the published table."""
    warehouse = Warehouse.scratch(spark)
    publish_dashboard(warehouse, data_dir, as_of)
    return warehouse.table(DASHBOARD).read()


def _publish(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, as_of: datetime
) -> None:
    """Publish ``rows`` with the source calls version set to 0, since they may come from outside this warehouse."""
    warehouse.table(spec).publish(rows, {**as_of_metadata(as_of), CALL_FACTS.name: 0})
