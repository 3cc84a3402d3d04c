"""Apply revised terminal geofences to staging and restate the existing calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from quaywatch.functions.times import as_utc, timestamp_literal
from quaywatch.operators.calls import CALL_KEY
from quaywatch.operators.visits import derive_calls_by_voyage
from quaywatch.plans.calls import CallRun
from quaywatch.plans.delivery import create_scratch_warehouse
from quaywatch.plans.indicators import update_indicators
from quaywatch.plans.refresh import update_dimensions
from quaywatch.plans.relabel import has_boxes, relabel_staging
from quaywatch.rules import REVISED_FENCES
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import PINGS_AS_OF, read_table
from quaywatch.sources.schemas import GEOFENCES
from quaywatch.sources.warehouse import OPEN_CALLS, Warehouse, closed_call_partitions

DEFAULT_VALID_FROM = datetime(2026, 1, 26)


def adopt_geofences(
    warehouse: Warehouse,
    geofences: DataFrame,
    fence_set: str,
    valid_from: datetime,
    as_of: datetime,
) -> None:
    """Relabel staging with ``fence_set``, restate the calls from ``valid_from`` onwards and republish the KPIs.

    An empty fence set is rejected before any table changes. Idempotent, so it is safe to rerun after a failure.
    """
    relabel_staging(warehouse, geofences, fence_set)
    update_dimensions(warehouse, as_of)
    restate_calls(warehouse, valid_from, as_of)
    update_indicators(warehouse, as_of)


def restate_calls(warehouse: Warehouse, valid_from: datetime, as_of: datetime) -> None:
    """Rebuild calls arriving at or after ``valid_from`` from the zone segments. Matched calls keep their IDs."""
    segments = warehouse.zone_pieces.current()
    run = CallRun(warehouse.calls.current())
    (first_month,) = closed_call_partitions([f"{as_utc(valid_from):%Y-%m}"])
    to_rewrite = run.stored.only(
        {
            OPEN_CALLS,
            *(month for month in run.stored.partitions if month >= first_month),
        }
    )
    calls = to_rewrite.read()
    in_scope = col("arrival") >= timestamp_literal(valid_from)

    derived_calls = checkpointed(
        derive_calls_by_voyage(segments.read()).filter(in_scope)
    )
    matched_calls = derived_calls.join(
        calls.withColumnRenamed("departure", "stored").drop("zone_code"), CALL_KEY
    )
    new_calls, metadata = run.number(
        derived_calls.join(calls, CALL_KEY, "left_anti"), segments, as_of
    )
    closed_in_run = f"CASE WHEN departure = stored THEN closed_in_run WHEN departure IS NOT NULL THEN {run.run_no} END"
    restated = matched_calls.unionByName(
        new_calls, allowMissingColumns=True
    ).withColumn("closed_in_run", expr(closed_in_run))
    warehouse.calls.swap(
        to_rewrite,
        calls.filter(~in_scope).unionByName(restated.drop("stored")),
        metadata,
    )


def adopt_revised_geofences(
    spark: SparkSession,
    data_dir: str,
    fence_set: str = REVISED_FENCES,
    valid_from: datetime = DEFAULT_VALID_FROM,
    as_of: datetime = PINGS_AS_OF,
) -> DataFrame:
    """Apply the geofences, if any, in a scratch warehouse and return every old or new call with its ``outcome``."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    geofences = read_table(spark, data_dir, GEOFENCES)
    before_df = warehouse.calls.read().selectExpr(
        *CALL_KEY, "struct(zone_code, departure) AS old"
    )
    if has_boxes(geofences, fence_set):
        adopt_geofences(warehouse, geofences, fence_set, valid_from, as_of)
    after_df = warehouse.calls.read().selectExpr(
        *CALL_KEY, "struct(zone_code, departure) AS new"
    )
    outcome_expr = "if(old IS NULL, 'added', if(new IS NULL, 'removed', if(old = new, 'kept', 'changed')))"
    joined_df = before_df.join(after_df, CALL_KEY, "full").withColumn(
        "newest", coalesce("new", "old")
    )
    return joined_df.selectExpr(*CALL_KEY, "newest.*", f"{outcome_expr} AS outcome")
