"""Keep the vessel and terminal dimensions in sync with the pings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from quaywatch.functions.times import timestamp_literal
from quaywatch.functions.zones import at_terminal
from quaywatch.operators.pings import (
    clean_pings,
    first_per_group,
    filter_located_pings,
    get_latest_ping_per_vessel,
)
from quaywatch.plans.delivery import create_scratch_warehouse
from quaywatch.rules import UNKNOWN_CITY
from quaywatch.sources.inputs import PINGS_AS_OF, read_table
from quaywatch.sources.merging import insert_missing
from quaywatch.sources.partitions import DEFAULT_PARTITION_PATH
from quaywatch.sources.schemas import PINGS, TERMINALS, VESSELS
from quaywatch.sources.tables import CommitMetadata, Snapshot
from quaywatch.sources.warehouse import VESSEL_DIMENSION, Warehouse


def upsert_vessels(
    warehouse: Warehouse,
    pings: DataFrame,
    as_of: datetime,
    metadata: CommitMetadata | None = None,
) -> None:
    """Register new vessels at ``as_of`` and set each vessel's name from its latest ping.

    The dimension tracks the source ping of each name, so ``pings`` can be an incremental batch.
    """
    snapshot = warehouse.vessels.current()
    incoming_name_sql = _versioned_name_sql(
        "event_time",
        "from_feed" if "from_feed" in pings.columns else "false",
        "ingest_seq",
    )
    incoming = get_latest_ping_per_vessel(filter_located_pings(pings)).selectExpr(
        "vessel_id", f"{incoming_name_sql} AS heard"
    )
    existing_name_sql = _versioned_name_sql("named_at", "named_from_feed", "named_seq")
    existing = snapshot.read().selectExpr(
        "vessel_id", "registered_at", f"{existing_name_sql} AS known"
    )
    registered_at = when(isnull("known"), timestamp_literal(as_of)).otherwise(
        col("registered_at")
    )
    merged = (
        existing.join(incoming, "vessel_id", "full")
        .withColumn("newest", greatest("known", "heard"))
        .select("vessel_id", "newest.*", registered_at.alias("registered_at"))
    )
    warehouse.vessels.swap(snapshot, merged, metadata)


def register_new_vessels(
    warehouse: Warehouse, pings: DataFrame, as_of: datetime
) -> None:
    """Insert new vessels with their first reported name, leaving existing vessels unchanged."""
    pings_with_id = pings.filter("vessel_id IS NOT NULL")
    first_pings = first_per_group(
        pings_with_id, ["vessel_id"], asc_nulls_last("event_time"), asc("ingest_seq")
    )
    vessels = first_pings.selectExpr(
        "vessel_id",
        "vessel_name",
        *(f"NULL AS named_{suffix}" for suffix in ("at", "from_feed", "seq")),
    )
    insert_missing(
        warehouse.vessels.current(),
        vessels.withColumn("registered_at", timestamp_literal(as_of)),
        ["vessel_id"],
    )


def build_placeholder_terminals(zones: DataFrame) -> DataFrame:
    """Build a placeholder terminal row per distinct zone code. The description and city are set manually later."""
    zone_codes = zones.select("zone_code").distinct()
    return zone_codes.withColumns(
        {"description": col("zone_code"), "city": lit(UNKNOWN_CITY)}
    )


def register_new_terminals(
    warehouse: Warehouse, zones: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Insert missing terminal codes from ``zones`` into the dimension, before any call references them."""
    terminals = build_placeholder_terminals(zones.filter(at_terminal()))
    insert_missing(warehouse.terminals.current(), terminals, ["zone_code"], metadata)


def sync_vessels(warehouse: Warehouse, staged: Snapshot, as_of: datetime) -> None:
    """Upsert vessels from the staged pings not yet processed into the dimension."""
    unprocessed = staged.unseen_by(warehouse.vessels.current())
    if unprocessed.writes:
        upsert_vessels(warehouse, unprocessed.read(), as_of, staged.mark)


def sync_terminals(warehouse: Warehouse, staged: Snapshot, pieces: Snapshot) -> None:
    """Register the terminal codes left after cleaning, taken from zone segments and pings with a null event time."""
    snapshot = warehouse.terminals.current()
    unprocessed = staged.unseen_by(snapshot)
    if unprocessed.writes:
        null_time_pings = filter_located_pings(
            unprocessed.only({DEFAULT_PARTITION_PATH}).read()
        ).filter("event_time IS NULL")
        zones = (
            pieces.unseen_by(snapshot)
            .read()
            .select("zone_code")
            .union(null_time_pings.select("zone_code"))
        )
        register_new_terminals(warehouse, zones, {**staged.mark, **pieces.mark})


def vessel_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = PINGS_AS_OF
) -> DataFrame:
    """Upsert vessels from pings in a scratch warehouse and label each as inserted, updated or unchanged."""
    warehouse = create_scratch_warehouse(spark, data_dir, VESSEL_DIMENSION)
    before = warehouse.vessels.read().selectExpr(
        "vessel_id", "struct(vessel_name) AS old"
    )
    upsert_vessels(warehouse, read_table(spark, data_dir, PINGS), as_of)
    outcome = expr(
        "CASE WHEN old IS NULL THEN 'inserted' WHEN old.vessel_name <=> vessel_name THEN 'unchanged' ELSE 'updated' END"
    )
    joined = warehouse.vessels.read().join(before, "vessel_id", "left")
    return joined.select(
        "vessel_id", "vessel_name", "registered_at", outcome.alias("outcome")
    )


def vessel_insert_first_seen(
    spark: SparkSession, data_dir: str, as_of: datetime = PINGS_AS_OF
) -> DataFrame:
    """Insert new vessels into a scratch warehouse and return all vessels with an ``is_new`` flag."""
    warehouse = create_scratch_warehouse(spark, data_dir, VESSEL_DIMENSION)
    before = warehouse.vessels.read()
    register_new_vessels(warehouse, read_table(spark, data_dir, PINGS), as_of)
    return _with_is_new_flag(
        read_table(spark, warehouse.location, VESSELS), before, "vessel_id"
    )


def terminal_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new terminal codes into a scratch warehouse and return all terminals with an ``is_new`` flag."""
    warehouse = create_scratch_warehouse(spark, data_dir, TERMINALS)
    before = warehouse.terminals.read()
    register_new_terminals(warehouse, clean_pings(read_table(spark, data_dir, PINGS)))
    return _with_is_new_flag(warehouse.terminals.read(), before, "zone_code")


def _versioned_name_sql(time_col: str, from_feed_expr: str, seq_col: str) -> str:
    """Build a SQL struct of a vessel name and its source ping that sorts by recency, lowest if there is no ping."""
    return (
        f"struct({seq_col} IS NOT NULL AS from_ping, {time_col} IS NULL AS timeless,"
        f" {time_col} AS named_at, {from_feed_expr} IS TRUE AS named_from_feed, {seq_col} AS named_seq, vessel_name)"
    )


def _with_is_new_flag(after: DataFrame, before: DataFrame, join_key: str) -> DataFrame:
    return after.join(
        before.selectExpr(join_key, "false AS is_new"), join_key, "left"
    ).fillna({"is_new": True})
