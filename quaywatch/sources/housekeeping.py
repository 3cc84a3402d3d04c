"""Compaction and retention to limit the read and storage costs of frequently written tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from quaywatch.sources.tables import Snapshot, Table

MAX_WRITES_PER_PARTITION = 32


def compact(table: Table, max_writes: int = MAX_WRITES_PER_PARTITION) -> None:
    """Compact partitions that frequent appends have fragmented across more than ``max_writes`` folders."""
    snapshot = table.current()
    write_counts = Counter(
        name for write in snapshot.writes for name in write.partitions
    )
    if fragmented_partitions := {
        name for name, count in write_counts.items() if count > max_writes
    }:
        affected = snapshot.only(fragmented_partitions)
        table.tidy(affected, affected.read())


def find_expired_folders(
    table: Table, keep_versions: int, followers: Iterable[Snapshot] = ()
) -> list[str]:
    """List table-owned folders unreferenced by the latest ``keep_versions`` versions, for a retention job to delete.

    ``followers`` are snapshots of downstream tables. The version each one last processed and all later
    versions are also retained, because it needs that baseline to detect changes.
    """
    if keep_versions < 1:
        raise ValueError("at least the current version must be kept")
    latest = table.current()
    processed_versions = filter(None, map(latest.version_seen_by, followers))
    min_version = min([max(latest.version - keep_versions + 1, 0), *processed_versions])
    candidate_folders = {
        folder
        for version in range(min_version)
        for folder in _get_owned_folders(table.at(version))
    }
    return sorted(
        map(
            table.data.path,
            candidate_folders - _get_owned_folders(table.at(min_version)),
        )
    )


def _get_owned_folders(snapshot: Snapshot) -> set[str]:
    owned_writes = (write for write in snapshot.writes if not write.attached)
    return {
        f"{write.folder}/{name}".rstrip("/")
        for write in owned_writes
        for name in write.partitions
    }
