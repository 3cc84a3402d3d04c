"""Inserts, deletes and upserts that rewrite only the affected partitions.

Each operation takes the snapshot its caller has read and commits the next version. A row's partition
must be determined by its key so that an update can find the row it replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from quaywatch.operators.joins import broadcast_if_small
from quaywatch.session import checkpointed
from quaywatch.sources.partitions import (
    OPEN_MONTHS_KEY,
    UNPARTITIONED,
    collect_partition_names,
    route_partitions,
)
from quaywatch.sources.tables import Batch, CommitMetadata, Snapshot


def insert_missing(
    snapshot: Snapshot,
    df: DataFrame,
    key_cols: Sequence[str],
    marks: CommitMetadata | None = None,
) -> None:
    """Append rows whose key is not already in the table. Keys in ``df`` must be non-null and unique."""
    if not snapshot.writes:
        snapshot.table.append(df, marks, snapshot)
        return
    new_rows = checkpointed(
        df.join(
            prune_to_matching_partitions(snapshot, df).read(),
            list(key_cols),
            "left_anti",
        )
    )
    if not new_rows.isEmpty():
        snapshot.table.append(new_rows, marks, snapshot)
    elif marks:
        snapshot.table.set_marks(snapshot, marks)


def delete_matching(snapshot: Snapshot, keys: DataFrame) -> None:
    """Delete rows that match ``keys``, using all of its columns as the join key."""
    affected = prune_to_matching_partitions(
        snapshot, snapshot.read().join(keys, keys.columns, "left_semi")
    )
    if affected.writes:
        snapshot.table.tidy(
            affected,
            affected.read().join(keys, keys.columns, "left_anti"),
            grouped=affected.is_split,
        )


def merge_into(
    snapshot: Snapshot,
    changes: DataFrame,
    key_cols: Sequence[str],
    deleted: Column | None = None,
    marks: CommitMetadata | None = None,
) -> None:
    """Upsert ``changes`` into the table, matching on non-null ``key_cols``.

    Changes that satisfy ``deleted`` delete the matching rows instead.
    """

    def select_upserts(df: DataFrame) -> DataFrame:
        return (df if deleted is None else df.filter(~deleted)).select(
            snapshot.table.spec.columns
        )

    if not snapshot.writes:
        snapshot.table.swap(snapshot, select_upserts(changes), marks)
        return
    changes = checkpointed(changes)
    affected = prune_to_matching_partitions(snapshot, changes)
    unchanged_rows = affected.read().join(
        broadcast_if_small(changes.select(*key_cols)), list(key_cols), "left_anti"
    )
    snapshot.table.swap(
        affected, unchanged_rows.unionByName(select_upserts(changes)), marks
    )


def merge_aggregates(
    snapshot: Snapshot,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch: Batch,
) -> None:
    """Idempotently merge a batch into a table of running aggregates; ``combine`` reduces rows to one per key."""
    if not batch.is_in(snapshot):
        affected = prune_to_matching_partitions(snapshot, df)
        snapshot.table.swap(
            affected,
            combine(
                affected.read().unionByName(df.select(snapshot.table.spec.columns))
            ),
            batch.mark,
        )


def prune_to_matching_partitions(snapshot: Snapshot, df: DataFrame) -> Snapshot:
    """Prune ``snapshot`` to the partitions that the rows of ``df`` belong to.

    ``df`` is evaluated only if the snapshot contains partitioned data.
    """
    if not snapshot.partitions - {UNPARTITIONED}:
        return snapshot
    spec = snapshot.table.spec
    routed_spec = replace(
        spec,
        partitions=route_partitions(
            spec.partitions, snapshot.marks.get(OPEN_MONTHS_KEY)
        ),
    )
    return snapshot.only(collect_partition_names(df, routed_spec))


def prune_to_matching_folders(
    snapshot: Snapshot, filter_rows: Callable[[DataFrame], DataFrame]
) -> Snapshot:
    """Prune each write to the folders containing rows returned by ``filter_rows``, which must preserve all columns.

    Files that are not yet partitioned must be rewritten anyway, so they are not scanned.
    """
    if not (snapshot.writes and snapshot.is_split):
        return snapshot
    folder = regexp_extract(
        "_metadata.file_path", r"/(write=[^/]+(/\w+=[^/]+)*)/[^/]+$", 1
    )
    matched_rows = filter_rows(snapshot.read().withColumn("_folder", folder))
    matched_folders = {
        name for (name,) in matched_rows.select("_folder").distinct().collect()
    }
    unmatched_writes = [
        write.without(
            {
                name
                for name in write.partitions
                if f"{write.folder}/{name}".rstrip("/") in matched_folders
            }
        )
        for write in snapshot.writes
    ]
    return snapshot.without(replace(snapshot, writes=unmatched_writes))
