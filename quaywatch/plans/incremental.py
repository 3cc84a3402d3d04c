"""Incremental processing of a growing ping table without rescanning its history.

New pings affect only the zone segments of the same vessel and day. Changed segments affect only that
vessel's results, and only since it was last in open sea. An index table with one row per vessel
identifies those days, so all other partitions are pruned. Each step records the source version it
last processed, which makes it resumable and idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, to_date, when

from quaywatch.functions.zones import in_open_sea
from quaywatch.operators.joins import skew_join, broadcast_if_small, diff_by_key
from quaywatch.operators.visits import zone_pieces
from quaywatch.session import checkpointed, run_in_parallel
from quaywatch.sources.merging import merge_into, prune_to_matching_partitions
from quaywatch.sources.partitions import collect_partition_names
from quaywatch.sources.tables import CommitMetadata, Snapshot, Table
from quaywatch.sources.warehouse import ZONE_PIECES, Warehouse

Transform = Callable[[DataFrame], DataFrame]


def recompute_changed_groups(
    table: Table,
    source: Snapshot,
    group_key: Mapping[str, Column],
    transform: Transform,
) -> None:
    """Recompute the rows of ``table`` for the groups that have new rows in ``source``.

    Each group must fall within a single partition of each table, and its partition in ``table`` must be
    derivable from the ``group_key`` columns. ``transform`` receives all source rows of the affected groups,
    with the ``group_key`` columns added.
    """
    target = table.current()
    unprocessed = source.unseen_by(target)
    if not unprocessed.writes:
        return
    processed = source.only(unprocessed.partitions).without(unprocessed)
    new_rows = unprocessed.read().withColumns(group_key)
    if not target.writes and not processed.writes:
        table.swap(target, transform(new_rows), source.mark)
        return
    groups = checkpointed(new_rows.select(*group_key).distinct())
    pruned_target = prune_to_matching_partitions(target, groups)
    affected_keys = broadcast_if_small(groups)
    # Every new row with a non-null key is in an affected group, so only previously processed rows need the semi join.
    prior_rows = skew_join(
        processed.read().withColumns(group_key),
        affected_keys,
        list(group_key),
        "left_semi",
    )
    recomputed = transform(
        new_rows.dropna(subset=list(group_key)).unionByName(prior_rows)
    ).select(table.spec.columns)
    table.swap(
        pruned_target,
        pruned_target.read()
        .join(affected_keys, list(group_key), "left_anti")
        .unionByName(recomputed),
        source.mark,
    )


def update_segments(
    state: Warehouse,
    pings: Snapshot,
    to_tracks: Transform,
    *parallel_steps: Callable[[Snapshot], object],
) -> Snapshot:
    """Update the zone segments from ``pings``, then the vessel-day index, and return the latest segment snapshot.

    ``parallel_steps`` run concurrently with the index update and must depend only on that snapshot.
    """
    table = state.zone_pieces
    revision = lit(table.current().version + 1)
    group_key = {"vessel_id": col("vessel_id"), "day": to_date("event_time")}
    recompute_changed_groups(
        table,
        pings,
        group_key,
        lambda df: zone_pieces(to_tracks(df)).withColumn("revision", revision),
    )
    segments = table.current()
    steps = (partial(_update_vessel_days, state.vessel_days.current()), *parallel_steps)
    run_in_parallel(state.spark, *(partial(step, segments) for step in steps))
    return segments


def get_source_segments(state: Warehouse, vessel_days: Snapshot) -> Snapshot:
    """Return the zone segment snapshot that the ``vessel_days`` snapshot was built from."""
    return state.zone_pieces.at(vessel_days.marks.get(ZONE_PIECES.name, 0))


@dataclass(frozen=True)
class HistoryTails:
    """The trailing ranges of vessel histories that need reprocessing in the zone segment snapshot ``pieces``.

    ``starts`` holds the ``tail_start`` of each affected vessel, and ``days`` the partitions with data for
    those vessels from then on. If ``starts`` is None, the full history of every vessel is affected.
    """

    pieces: Snapshot
    starts: DataFrame | None = None
    days: Collection[str] = ()

    @classmethod
    def changed_after(
        cls,
        state: Warehouse,
        revision: int,
        extra_segments: DataFrame | None = None,
        vessel_days: Snapshot | None = None,
    ) -> HistoryTails:
        """Return the tails covering the segments recomputed after ``revision``, plus any ``extra_segments``.

        A tail starts at an open-sea segment before the vessel's first change, because no visit can
        span one. If there is none, it covers the vessel's full history. Segments come from the snapshot
        that ``vessel_days`` was built from; ``vessel_days`` defaults to the latest version.
        """
        vessel_days = vessel_days or state.vessel_days.current()
        segments = get_source_segments(state, vessel_days)
        if revision == 0:
            return cls(segments)
        changed_segments = _read_revised_after(segments, revision)
        if extra_segments is not None:
            changed_segments = changed_segments.union(extra_segments)
        last_sea_time_sql = "array_max(filter(sea_times, time -> time < first_change))"
        tail_starts = checkpointed(
            changed_segments.groupBy("vessel_id")
            .agg(expr("min(first_time) AS first_change"))
            .join(vessel_days.read(), "vessel_id")
            .withColumn(
                "tail_start",
                expr(
                    f"coalesce({last_sea_time_sql}, CAST(array_min(days) AS TIMESTAMP_NTZ))"
                ),
            )
            .selectExpr(
                "vessel_id",
                "tail_start",
                "filter(days, day -> day >= to_date(tail_start)) AS days",
            )
        )
        day_partitions = collect_partition_names(
            tail_starts.selectExpr("explode(days) AS day"), ZONE_PIECES
        )
        return cls(
            segments, broadcast_if_small(tail_starts.drop("days")), day_partitions
        )

    def history(self) -> DataFrame:
        """Return the zone segments within the tails."""
        return self.read(self.pieces, "first_time")

    def read(
        self, stored: Snapshot, time_col: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read rows whose vessel and ``time_col`` fall within a tail, scanning ``partitions`` (default: ``days``)."""
        if self.starts is None:
            return stored.read()
        rows = stored.only(self.days if partitions is None else partitions).read()
        return (
            skew_join(rows, self.starts, "vessel_id", "inner")
            .filter(f"{time_col} >= tail_start")
            .drop("tail_start")
        )


def recompute_changed_vessels(
    table: Table,
    key_cols: Sequence[str],
    state: Warehouse,
    transform: Transform,
    extra_segments: DataFrame | None = None,
    metadata: CommitMetadata | None = None,
) -> None:
    """Incrementally update a per-vessel table that ``transform`` derives from the zone segments in ``state``.

    ``key_cols`` must start with the vessel ID and a ping timestamp whose day partitions the table. Only the
    :class:`HistoryTails` are recomputed, obsolete rows are deleted, and only changed partitions are rewritten.
    """
    target, metadata = table.current(), metadata or {}
    if target.has_marks({**state.zone_pieces.current().mark, **metadata}):
        return
    tails = HistoryTails.changed_after(
        state, target.marks.get(ZONE_PIECES.name, 0), extra_segments
    )
    recomputed = transform(tails.history())
    metadata = {**tails.pieces.mark, **metadata}
    if target.writes:
        apply_changes(
            target,
            diff_by_key(tails.read(target, key_cols[1]), recomputed, key_cols),
            key_cols,
            metadata,
        )
    else:
        table.swap(target, recomputed, metadata)


def apply_changes(
    stored: Snapshot,
    changes: DataFrame,
    key_cols: Sequence[str],
    metadata: CommitMetadata,
) -> None:
    """Merge the inserts, updates and deletes of a :func:`~quaywatch.operators.joins.diff_by_key` result."""
    rows = changes.select(*key_cols, "new.*", "change_type")
    merge_into(
        stored, rows, key_cols, deleted=expr("change_type = 'removed'"), marks=metadata
    )


def read_signed_changes(source: Snapshot, target: Snapshot) -> DataFrame:
    """Return the rows added to (``sign`` 1) or removed from (-1) ``source`` since ``target`` last processed it.

    Rows rewritten without changes appear with both signs, so they cancel out in sign-weighted sums.
    """
    last_processed = source.table.at(source.version_seen_by(target))
    added = source.without(last_processed).read()
    removed = last_processed.without(source).read()
    return added.withColumn("sign", lit(1)).union(removed.withColumn("sign", lit(-1)))


def _read_revised_after(pieces: Snapshot, revision: int) -> DataFrame:
    return pieces.since(revision).read().filter(col("revision") > revision)


def _update_vessel_days(stored: Snapshot, pieces: Snapshot) -> None:
    processed_version = pieces.version_seen_by(stored)
    if processed_version >= pieces.version:
        return
    updates = (
        _read_revised_after(pieces, processed_version)
        .groupBy("vessel_id", "day")
        .agg(F.max(when(in_open_sea(), col("first_time"))).alias("sea_time"))
        .groupBy("vessel_id")
        .agg(
            expr("collect_list(day) AS new_days"),
            expr("collect_list(sea_time) AS new_sea_times"),
        )
    )
    non_null_arrays = {
        name: coalesce(name, array())
        for name in ("days", "sea_times", "new_days", "new_sea_times")
    }
    unchanged_times_sql = (
        "filter(sea_times, time -> NOT array_contains(new_days, to_date(time)))"
    )
    merged = (
        stored.read()
        .join(updates, "vessel_id", "full")
        .withColumns(non_null_arrays)
        .selectExpr(
            "vessel_id",
            "array_union(days, new_days) AS days",
            f"{unchanged_times_sql} || new_sea_times AS sea_times",
        )
    )
    stored.table.swap(stored, merged, pieces.mark)
