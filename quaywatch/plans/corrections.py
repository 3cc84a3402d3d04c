"""Late-data corrections, with a full change log, for visits derived from pings stored outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quaywatch.functions.times import longer_than
from quaywatch.operators.calls import CALL_KEY
from quaywatch.operators.joins import skew_join, broadcast_if_small, diff_by_key
from quaywatch.operators.pings import filter_complete_pings, build_tracks
from quaywatch.operators.visits import visits, zone_pieces
from quaywatch.plans.incremental import apply_changes
from quaywatch.rules import LATENESS_THRESHOLD
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import read_table
from quaywatch.sources.partitions import month_of
from quaywatch.sources.schemas import PINGS, TableSpec
from quaywatch.sources.tables import Batch
from quaywatch.sources.warehouse import Warehouse

_VALUES_SCHEMA = "zone_code STRING, departure TIMESTAMP_NTZ"

CORRECTED_VISITS = TableSpec(
    "corrected_visits",
    f"vessel_id STRING, arrival TIMESTAMP_NTZ, {_VALUES_SCHEMA}",
    {"arrival_month": month_of("arrival")},
)
VISIT_CHANGES = TableSpec(
    "visit_changes",
    "correction_no INT, vessel_id STRING, arrival TIMESTAMP_NTZ, change_type STRING,"
    f" old STRUCT<{_VALUES_SCHEMA}>, new STRUCT<{_VALUES_SCHEMA}>",
)


def store_visits(warehouse: Warehouse, pings: DataFrame) -> None:
    """Publish visits derived from externally stored pings, for :func:`correct_visits` to maintain."""
    warehouse.table(CORRECTED_VISITS).publish(visits(zone_pieces(build_tracks(pings))))


def correct_visits(
    warehouse: Warehouse, pings: DataFrame, late_pings: DataFrame, correction_no: int
) -> DataFrame:
    """Recompute visits from ``pings`` for the vessels in ``late_pings`` and return the changes.

    ``pings`` must include ``late_pings``. Changes are logged before they are applied. ``correction_no``
    must increase with each new correction; reruns are idempotent and return the same changes.
    """
    batch = Batch("correction", correction_no)
    snapshot = warehouse.table(CORRECTED_VISITS).current()
    change_log = warehouse.table(VISIT_CHANGES)
    if not batch.is_in(change_log.current()):
        affected_vessels = broadcast_if_small(
            checkpointed(
                filter_complete_pings(late_pings).select("vessel_id").distinct()
            )
        )
        old_visits = skew_join(
            snapshot.read(), affected_vessels, "vessel_id", "left_semi"
        )
        new_visits = visits(
            zone_pieces(
                build_tracks(
                    skew_join(pings, affected_vessels, "vessel_id", "left_semi")
                )
            )
        )
        diff = diff_by_key(old_visits, new_visits, CALL_KEY)
        change_log.append_once(
            diff.withColumn("correction_no", lit(correction_no)), batch
        )
    changes = change_log.read().filter(col("correction_no") == correction_no)
    if not batch.is_in(snapshot):
        apply_changes(snapshot, changes, CALL_KEY, batch.mark)
    return changes.selectExpr(
        *CALL_KEY,
        "change_type",
        "old.zone_code AS old_zone_code",
        "new.zone_code AS new_zone_code",
        "old.departure AS old_departure",
        "new.departure AS new_departure",
    )


def late_ping_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store visits from on-time pings, apply the late-arriving pings and return the corrections."""
    pings = read_table(spark, data_dir, PINGS)
    is_late = longer_than("event_time", "landed_at", LATENESS_THRESHOLD)
    warehouse = Warehouse.scratch(spark)
    store_visits(warehouse, pings.filter(~is_late))
    return correct_visits(warehouse, pings, pings.filter(is_late), correction_no=1)
