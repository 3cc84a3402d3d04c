"""Maintain the visits table from staging. Unlike calls, visits are corrected or retracted by late-arriving pings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, struct

from quaywatch.operators.calls import CALL_KEY
from quaywatch.operators.joins import skew_join, diff_by_key
from quaywatch.operators.visits import build_numbered_visits
from quaywatch.plans.incremental import (
    HistoryTails,
    apply_changes,
    get_source_segments,
    read_signed_changes,
)
from quaywatch.plans.staging import condense_staging, split_by_ingest_time
from quaywatch.session import checkpointed, run_in_parallel
from quaywatch.sources.inputs import read_table
from quaywatch.sources.partitions import by_month_and_day
from quaywatch.sources.schemas import PINGS, TableSpec
from quaywatch.sources.tables import Batch, CommitMetadata, Snapshot
from quaywatch.sources.warehouse import Warehouse

DEFAULT_CUTOFFS = (
    datetime(2026, 3, 3, 12),
    datetime(2026, 3, 7, 12),
    datetime(2026, 3, 21, 12),
)

# ``first_run`` is the 1-based run number since which the visit has been continuously present.
VISITS = TableSpec(
    "visits",
    "vessel_id STRING, arrival TIMESTAMP_NTZ, zone_code STRING, visit_no BIGINT, last_seen TIMESTAMP_NTZ,"
    " departure TIMESTAMP_NTZ, pings BIGINT, stay_hours DOUBLE, first_run INT",
    by_month_and_day("arrival"),
)

# Each retracted visit as of ``last_run``, before late-arriving pings invalidated its arrival.
RETRACTED_VISITS = TableSpec(
    "retracted_visits",
    f"{VISITS.schema}, last_run INT",
    {"retracted_in": "last_run + 1"},
)

# Per-vessel counts, used to number new visits without scanning the earlier ones.
VISIT_COUNTS = TableSpec("visit_counts", "vessel_id STRING, visits BIGINT")


def update_visits(
    warehouse: Warehouse,
    metadata: CommitMetadata | None = None,
    staging_snapshot: Snapshot | None = None,
) -> None:
    """Incrementally update the visits from staging, recomputing only the recent history of vessels with new pings.

    The resulting visits do not depend on run frequency, and a run with nothing new is a no-op.
    Pass an already segmented ``staging_snapshot`` to process up to that version instead of the latest.
    """
    if staging_snapshot is None:
        condense_staging(warehouse, warehouse.staging.current())
    target = warehouse.table(VISITS).current()
    metadata = metadata or {}
    vessel_days = (
        warehouse.vessel_days.current()
        if staging_snapshot is None
        else _find_vessel_days_snapshot(warehouse, staging_snapshot, target)
    )
    segments = get_source_segments(warehouse, vessel_days)
    if target.has_marks({**segments.mark, **metadata}):
        return
    run_no = target.marks.get("run", 0) + 1
    tails = HistoryTails.changed_after(
        warehouse, segments.version_seen_by(target), vessel_days=vessel_days
    )
    derived_visits = build_numbered_visits(tails.history())
    commit_metadata = {**tails.pieces.mark, **metadata, "run": run_no}
    if target.writes:
        old_visits = checkpointed(tails.read(target, "arrival"))
        visit_offsets = _sum_visit_counts(
            _update_visit_counts(warehouse, target).union(
                old_visits.selectExpr("vessel_id", "-1")
            )
        )
        new_visits = (
            skew_join(derived_visits, visit_offsets, "vessel_id")
            .join(old_visits.select(*CALL_KEY, "first_run"), CALL_KEY, "left")
            .fillna({"visits": 0, "first_run": run_no})
            .withColumn("visit_no", expr("visits + visit_no"))
        )
        changes = checkpointed(diff_by_key(old_visits, new_visits, CALL_KEY))
        # Write the retractions first, overwriting any left by a failed attempt at this run.
        retractions_table = warehouse.table(RETRACTED_VISITS)
        retracted = changes.filter("change_type = 'removed'").selectExpr(
            *CALL_KEY, "old.*", f"{run_no - 1} AS last_run"
        )
        retractions_table.swap(
            retractions_table.current().only({f"retracted_in={run_no}"}), retracted
        )
        apply_changes(target, changes, CALL_KEY, commit_metadata)
    else:
        target.table.swap(
            target, derived_visits.withColumn("first_run", lit(run_no)), commit_metadata
        )
    _update_visit_counts(warehouse, target.table.current())


def replay_visits(
    warehouse: Warehouse, pings: DataFrame, cutoffs: Sequence[datetime]
) -> None:
    """Stage historical pings and update the visits in resumable batches: one per ingest-time cutoff, then the rest.

    No single step saturates the cores, so batches are pipelined: visits are updated for batch N while N+1 is
    segmented and N+2 is staged. Each step reads its own batch's snapshots, so it never sees later pings.
    """
    source = f"visits replayed at {', '.join(map(str, sorted(cutoffs)))}"
    pings_by_batch = {
        Batch(source, run_no): df
        for run_no, df in enumerate(split_by_ingest_time(pings, cutoffs), start=1)
    }
    pending_batches = [
        batch
        for batch in pings_by_batch
        if not batch.is_in(warehouse.table(VISITS).current())
    ]
    steps = (
        lambda batch: warehouse.staging.append_once(pings_by_batch[batch], batch),
        lambda batch: condense_staging(
            warehouse, _find_staging_snapshot(warehouse, batch)
        ),
        lambda batch: update_visits(
            warehouse, batch.mark, _find_staging_snapshot(warehouse, batch)
        ),
    )
    tasks_by_slot = defaultdict(list)
    for first_slot, batch in enumerate(pending_batches):
        for slot, step in enumerate(steps, start=first_slot):
            tasks_by_slot[slot].append(partial(step, batch))
    for tasks in tasks_by_slot.values():
        run_in_parallel(warehouse.spark, *tasks)


def read_visit_history(warehouse: Warehouse) -> DataFrame:
    """Return every visit ever stored, with its latest values, first and last run, and a ``retracted`` flag."""
    snapshot = warehouse.table(VISITS).current()
    run_no = snapshot.marks.get("run", 0)
    value_cols = [
        column for column in VISITS.columns if column not in (*CALL_KEY, "first_run")
    ]
    return (
        snapshot.read()
        .withColumn("last_run", lit(run_no))
        .union(warehouse.table(RETRACTED_VISITS).read())
        .groupBy(CALL_KEY)
        .agg(
            max_by(struct(*value_cols), "last_run").alias("latest"),
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
        )
        .selectExpr(
            *CALL_KEY,
            "latest.*",
            "first_run",
            "last_run",
            f"last_run < {run_no} AS retracted",
        )
    )


def refresh_visits(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Replay the input pings into a scratch warehouse in batches and return the visit history."""
    warehouse = Warehouse.scratch(spark)
    replay_visits(warehouse, read_table(spark, data_dir, PINGS), cutoffs)
    return read_visit_history(warehouse)


def _find_staging_snapshot(warehouse: Warehouse, batch: Batch) -> Snapshot:
    """Return the staging snapshot in which ``batch`` was committed."""
    snapshot = warehouse.staging.current()
    while batch.is_in(previous := warehouse.staging.at(snapshot.version - 1)):
        snapshot = previous
    return snapshot


def _find_vessel_days_snapshot(
    warehouse: Warehouse, staging_snapshot: Snapshot, visits: Snapshot
) -> Snapshot:
    """Return the earliest vessel-days snapshot covering ``staging_snapshot``, no older than the one ``visits`` used."""
    vessel_days = warehouse.vessel_days.current()
    while (
        staging_snapshot.version_seen_by(get_source_segments(warehouse, vessel_days))
        > staging_snapshot.version
    ):
        previous = vessel_days.table.at(vessel_days.version - 1)
        segments = get_source_segments(warehouse, previous)
        if staging_snapshot.unseen_by(
            segments
        ).writes or segments.version < segments.version_seen_by(visits):
            break
        vessel_days = previous
    return vessel_days


def _update_visit_counts(warehouse: Warehouse, visits: Snapshot) -> DataFrame:
    """Incrementally update the per-vessel counts to match the ``visits`` snapshot and return them."""
    counts = warehouse.table(VISIT_COUNTS).current()
    if not counts.has_marks(visits.mark):
        changes = read_signed_changes(visits, counts).select("vessel_id", "sign")
        counts.table.swap(
            counts, _sum_visit_counts(counts.read().union(changes)), visits.mark
        )
    return counts.table.read()


def _sum_visit_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("vessel_id")
        .agg(F.sum("visits").alias("visits"))
        .filter("visits != 0")
    )
