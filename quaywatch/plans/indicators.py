"""Incrementally update a warehouse's published tables from changes to its calls.

The results match a full recompute by :mod:`quaywatch.plans.publishing`, but closed calls are read
only once: when they are added to the totals, the arrivals trend and the stays.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from quaywatch.functions.times import (
    as_utc,
    hour_start,
    seconds_to_hours,
    seconds_between,
)
from quaywatch.operators.calls import filter_terminal_calls
from quaywatch.operators.joins import diff_by_key
from quaywatch.plans.incremental import read_signed_changes
from quaywatch.plans.publishing import (
    CALL_STAYS,
    DASHBOARD,
    TERMINAL_COMPARISON,
    as_of_metadata,
)
from quaywatch.plans.views import refresh_views
from quaywatch.reports.dashboard import assemble_dashboard
from quaywatch.reports.presence import latest_positions
from quaywatch.reports.stays import enrich_calls_with_stays
from quaywatch.rules import RECENT_WINDOW
from quaywatch.session import checkpointed, run_in_parallel
from quaywatch.sources.housekeeping import MAX_WRITES_PER_PARTITION, compact
from quaywatch.sources.merging import prune_to_matching_partitions
from quaywatch.sources.partitions import by_month, month_of
from quaywatch.sources.schemas import TableSpec
from quaywatch.sources.tables import Snapshot
from quaywatch.sources.warehouse import OPEN_CALLS, Warehouse, closed_call_partitions

VESSEL_MAP = TableSpec(
    "vessel_map",
    "vessel_id STRING, vessel_name STRING, zone_code STRING, terminal STRING, lat DECIMAL(9,6), lon DECIMAL(9,6),"
    " event_time TIMESTAMP_NTZ",
)
ARRIVALS_TREND = TableSpec(
    "arrivals_trend",
    "zone_code STRING, hour_start TIMESTAMP_NTZ, arrivals BIGINT",
    by_month("hour_start"),
)

# Rows are additive per zone and vessel. ``months`` lists the arrival months that may contain their closed calls.
CALL_TOTALS = TableSpec(
    "call_totals",
    "zone_code STRING, vessel_id STRING, calls BIGINT, completed BIGINT, stay_seconds DECIMAL(28,6),"
    " months ARRAY<STRING>",
)


def update_indicators(
    warehouse: Warehouse, as_of: datetime, renames: bool = True
) -> None:
    """Publish the stays, terminal comparison, arrivals trend and vessel map, then refresh the views.

    If ``renames`` is False, name updates to closed stays are deferred until the next run that enables it.
    """
    calls = warehouse.calls.current()

    def publish_terminal_comparison() -> None:
        metrics = filter_terminal_calls(
            _aggregate_by_zone(_update_totals(warehouse, calls))
        ).filter("completed_calls > 0")
        warehouse.table(TERMINAL_COMPARISON).publish(metrics, as_of_metadata(as_of))

    def publish_vessel_map() -> None:
        positions = latest_positions(warehouse.spark, warehouse.location, as_of)
        warehouse.table(VESSEL_MAP).publish(positions, as_of_metadata(as_of))

    run_in_parallel(
        warehouse.spark,
        partial(
            _update_stays,
            warehouse,
            calls,
            warehouse.table(CALL_TOTALS).current(),
            as_of,
            renames,
        ),
        partial(_update_trend, warehouse.table(ARRIVALS_TREND).current(), calls, as_of),
        publish_terminal_comparison,
        publish_vessel_map,
    )
    refresh_views(warehouse, as_of)


def update_dashboard(warehouse: Warehouse, as_of: datetime) -> None:
    """Publish dashboard metrics from the totals, the last day's pings and the calls in the months that day spans."""
    calls = warehouse.calls.current()
    recent_partitions = closed_call_partitions(
        f"{as_utc(timestamp):%Y-%m}" for timestamp in (as_of - RECENT_WINDOW, as_of)
    )
    totals = _aggregate_by_zone(_update_totals(warehouse, calls))
    recent_calls = calls.only({OPEN_CALLS, *recent_partitions}).read()
    metrics = assemble_dashboard(
        warehouse.spark, warehouse.location, as_of, totals, recent_calls
    )
    warehouse.table(DASHBOARD).publish(metrics, as_of_metadata(as_of))


def _update_totals(warehouse: Warehouse, calls: Snapshot) -> DataFrame:
    """Append deltas to the totals, periodically compacting them into one row per zone and vessel."""
    snapshot = warehouse.table(CALL_TOTALS).current()
    if not snapshot.has_marks(calls.mark):
        if len(snapshot.writes) < MAX_WRITES_PER_PARTITION:
            snapshot.table.append(
                _aggregate_totals(_compute_totals_delta(calls, snapshot)),
                calls.mark,
                snapshot,
            )
        else:
            snapshot.table.swap(
                snapshot,
                _aggregate_totals(
                    snapshot.read().union(_compute_totals_delta(calls, snapshot))
                ),
                calls.mark,
            )
    return snapshot.table.read()


def _compute_totals_delta(calls: Snapshot, totals: Snapshot) -> DataFrame:
    return read_signed_changes(calls, totals).select(
        "zone_code",
        "vessel_id",
        expr("sign AS calls"),
        expr("if(departure IS NULL, 0, sign) AS completed"),
        (col("sign") * coalesce(seconds_between("arrival", "departure"), lit(0))).alias(
            "stay_seconds"
        ),
        expr(f"if(departure IS NULL, array(), array({month_of('arrival')})) AS months"),
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("calls", "completed", "stay_seconds")
    )
    return (
        totals.groupBy("zone_code", "vessel_id")
        .agg(*sum_exprs, expr("array_distinct(flatten(collect_set(months))) AS months"))
        .filter("calls != 0 OR completed != 0 OR stay_seconds != 0 OR size(months) > 0")
    )


def _aggregate_by_zone(totals: DataFrame) -> DataFrame:
    return (
        _aggregate_totals(totals)
        .groupBy("zone_code")
        .agg(
            F.sum("calls").alias("total_calls"),
            F.sum("completed").alias("completed_calls"),
            expr("count_if(completed > 0) AS vessel_count"),
            seconds_to_hours(
                expr("try_divide(double(sum(stay_seconds)), sum(completed))")
            ).alias("mean_stay_hours"),
        )
    )


def _update_trend(stored: Snapshot, calls: Snapshot, as_of: datetime) -> None:
    def sum_arrivals(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("zone_code", "hour_start")
            .agg(F.sum("arrivals").alias("arrivals"))
            .filter("arrivals != 0")
        )

    changed_calls = filter_terminal_calls(read_signed_changes(calls, stored))
    deltas = changed_calls.select(
        "zone_code",
        hour_start("arrival").alias("hour_start"),
        col("sign").alias("arrivals"),
    )
    if stored.writes:
        deltas = checkpointed(sum_arrivals(deltas))
    pruned_target = prune_to_matching_partitions(stored, deltas)
    stored.table.swap(
        pruned_target,
        sum_arrivals(pruned_target.read().union(deltas)),
        {**calls.mark, **as_of_metadata(as_of)},
    )


def _update_stays(
    warehouse: Warehouse,
    calls: Snapshot,
    totals: Snapshot,
    as_of: datetime,
    renames: bool,
) -> None:
    """Recompute open stays and append newly closed ones. Rewrite a month only if a call or name in it changed."""
    target = warehouse.table(CALL_STAYS).current()
    vessels = warehouse.vessels.current()
    terminals = warehouse.terminals.current()
    last_processed = calls.table.at(calls.version_seen_by(target))
    stale_partitions = target.partitions
    stale_name_partitions = set(target.marks.get("renames_due", ()))
    if last_processed.version and calls.is_split:
        current_totals = totals.read().union(_compute_totals_delta(calls, totals))
        stale_name_partitions |= _find_stale_name_partitions(
            current_totals, vessels, target, "vessel_id", "vessel_name"
        )
        stale_name_partitions |= _find_stale_name_partitions(
            current_totals, terminals, target, "zone_code", "description"
        )
        stale_partitions = {
            OPEN_CALLS,
            *last_processed.without(calls).partitions,
            *(stale_name_partitions if renames else ()),
        }
    calls_to_reprocess = calls.only(stale_partitions)
    rows = calls_to_reprocess.read().union(
        calls.without(last_processed).without(calls_to_reprocess).read()
    )
    metadata = {**calls.mark, **vessels.mark, **terminals.mark, **as_of_metadata(as_of)}
    metadata["renames_due"] = sorted(stale_name_partitions - stale_partitions)
    target.table.swap(
        target.only(stale_partitions),
        enrich_calls_with_stays(rows, vessels.read(), terminals.read(), as_of),
        metadata,
    )
    compact(target.table)


def _find_stale_name_partitions(
    totals: DataFrame,
    dimension: Snapshot,
    stays: Snapshot,
    join_key: str,
    name_col: str,
) -> set[str]:
    """Return the partitions of ``stays`` containing names that have since changed in ``dimension``."""
    if stays.has_marks(dimension.mark):
        return set()
    previous_names = (
        dimension.table.at(dimension.version_seen_by(stays))
        .read()
        .select(join_key, name_col)
    )
    affected_totals = totals.join(
        diff_by_key(previous_names, dimension.read(), [join_key]), join_key, "left_semi"
    )
    return closed_call_partitions(
        month
        for (month,) in affected_totals.select(explode("months")).distinct().collect()
    )
