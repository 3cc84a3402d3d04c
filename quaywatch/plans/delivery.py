"""Load a delivery of Parquet tables into a warehouse."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import SparkSession

from quaywatch.session import run_in_parallel
from quaywatch.sources.inputs import get_delivery_path, read_table
from quaywatch.sources.schemas import TERMINALS, TableSpec
from quaywatch.sources.warehouse import CALL_FACTS, STAGING, VESSEL_DIMENSION, Warehouse

log = logging.getLogger(__name__)

BASE_TABLES = (STAGING, VESSEL_DIMENSION, TERMINALS, CALL_FACTS)


def load_delivery(warehouse: Warehouse, data_dir: str, *tables: TableSpec) -> None:
    """Copy the given tables from ``data_dir`` into the warehouse, skipping any that already exist."""

    def load_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if table.exists():
            log.warning(
                "%s exists already and is not loaded from %s", spec.name, data_dir
            )
        else:
            table.create(read_table(warehouse.spark, data_dir, spec))

    run_in_parallel(warehouse.spark, *(partial(load_table, spec) for spec in tables))


def create_missing_tables(warehouse: Warehouse) -> None:
    """Create empty staging, vessel, terminal and call tables if they do not exist."""
    for spec in BASE_TABLES:
        warehouse.table(spec).create()


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Warehouse:
    """Create a scratch warehouse backed by the delivered tables, so a job can run without modifying them.

    Tables are copy-on-write: nothing is copied until the job modifies one.
    """
    warehouse = Warehouse.scratch(spark)
    for spec in tables or BASE_TABLES:
        warehouse.table(spec).attach(get_delivery_path(data_dir, spec))
    return warehouse
