"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Overwriting a Parquet directory in place loses rows if the job fails midway. Instead, Spark writes every
change to a new directory, and a small numbered JSON manifest then lists the directories in the table::

    ais_pings/data/write=20260207T120500-3f9c/event_month=2026-02/event_day=2026-02-07/part-*.parquet
    ais_pings/versions/1.json

The manifest also stores commit metadata (``marks``), such as the last micro-batch or source version
processed. Data and metadata are committed atomically, which makes the jobs idempotent.
Files are never deleted. If two concurrent jobs, such as overlapping scheduled runs, replace the same rows
or set the same metadata key, the second fails without committing. Appends can run concurrently with any job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quaywatch.functions.times import utc_now
from quaywatch.sources.files import Folder
from quaywatch.sources.partitions import (
    DEFAULT_PARTITION_PATH,
    OPEN_MONTHS_KEY,
    UNPARTITIONED,
    route_partitions,
)
from quaywatch.sources.schemas import TableSpec

CommitMetadata = Mapping[str, Any]


class ConcurrentUpdateError(RuntimeError):
    """Another job changed the same partitions or metadata keys first. Rerun the job to resolve the conflict."""


@dataclass(frozen=True)
class Write:
    """The output of one Spark write, or the subset of its ``partitions`` that is still referenced.

    ``version`` is the table version that added its latest rows. An ``attached`` write
    refers to external files stored outside the table directory.
    """

    folder: str
    partitions: Sequence[str]
    version: int = 0
    whole: bool = True
    attached: bool = False

    @property
    def folders(self) -> list[str]:
        """The minimal list of directories that covers exactly these partitions."""
        return (
            [self.folder]
            if self.whole
            else [f"{self.folder}/{name}" for name in self.partitions]
        )

    def without(self, partitions: Collection[str]) -> Write:
        """Return a copy of this write that excludes ``partitions``."""
        remaining = [name for name in self.partitions if name not in partitions]
        return replace(
            self,
            partitions=remaining,
            whole=self.whole and len(remaining) == len(self.partitions),
        )


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a table version, or a subset of it, isolated from later writes."""

    table: Table
    version: int = 0
    writes: Sequence[Write] = ()
    marks: CommitMetadata = field(default_factory=dict)

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions."""
        return {name for write in self.writes for name in write.partitions}

    @property
    def is_split(self) -> bool:
        """Whether all rows are stored in partition directories."""
        return UNPARTITIONED not in self.partitions

    @property
    def mark(self) -> CommitMetadata:
        """The commit metadata a derived table uses to record this source version."""
        return {self.table.spec.name: self.version}

    def has_marks(self, metadata: CommitMetadata) -> bool:
        """Return whether this version's commit metadata contains every entry in ``metadata``."""
        return all(self.marks.get(key) == value for key, value in metadata.items())

    def only(self, partitions: Collection[str]) -> Snapshot:
        """Prune to the smallest subset that contains all rows in ``partitions``."""
        excluded = (
            set()
            if UNPARTITIONED in partitions
            else self.partitions - {UNPARTITIONED, *partitions}
        )
        return self._holding(write.without(excluded) for write in self.writes)

    def since(self, version: int) -> Snapshot:
        """Prune to the smallest subset that contains all rows added or changed after ``version``."""
        return self._holding(write for write in self.writes if write.version > version)

    def version_seen_by(self, derived: Snapshot) -> int:
        """Return the last version of this table that ``derived`` has processed."""
        return derived.marks.get(self.table.spec.name, 0)

    def unseen_by(self, derived: Snapshot) -> Snapshot:
        """Return the subset that ``derived`` has not processed yet."""
        return self.since(self.version_seen_by(derived))

    def without(self, other: Snapshot) -> Snapshot:
        """Return this snapshot excluding the data in ``other``, which may come from any version."""
        excluded_by_folder = {
            write.folder: set(write.partitions) for write in other.writes
        }
        return self._holding(
            write.without(excluded_by_folder.get(write.folder, ()))
            for write in self.writes
        )

    def read(self, with_partitions: bool = False) -> DataFrame:
        """Read the snapshot. ``with_partitions`` adds the partition columns, so filters can prune partitions."""
        spark = self.table.spark
        spec = self.table.spec
        data_folder = self.table.data
        partitions = spec.partitions if with_partitions else {}
        schema = ", ".join(
            [spec.schema, *(f"{column} STRING" for column in partitions)]
        )
        partition_exprs = [f"{expr} AS {column}" for column, expr in partitions.items()]
        if partitions and DEFAULT_PARTITION_PATH in self.partitions:
            default_partition = self._holding(
                write.without(self.partitions - {DEFAULT_PARTITION_PATH})
                for write in self.writes
            )
            return (
                self.without(default_partition)
                .read(with_partitions)
                .union(default_partition.read().selectExpr("*", *partition_exprs))
            )
        dfs = [
            spark.read.schema(spec.schema)
            .parquet(write.folder)
            .selectExpr(*spec.columns, *partition_exprs)
            for write in self.writes
            if write.attached
        ]
        if managed_paths := [
            data_folder.path(folder)
            for write in self.writes
            if not write.attached
            for folder in write.folders
        ]:
            reader = spark.read.schema(schema).option("basePath", data_folder.location)
            dfs.append(
                reader.parquet(*managed_paths).selectExpr(*spec.columns, *partitions)
            )
        if not dfs:
            return spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
            )
        return reduce(DataFrame.union, dfs)

    def _holding(self, writes: Iterable[Write]) -> Snapshot:
        return replace(self, writes=[write for write in writes if write.partitions])


@dataclass(frozen=True)
class Batch:
    """A sequentially numbered batch from a source, such as a streaming micro-batch."""

    source: str
    number: int

    @property
    def mark(self) -> CommitMetadata:
        """The commit metadata that records this batch as processed."""
        return {self.source: self.number}

    def is_in(self, snapshot: Snapshot) -> bool:
        """Return whether this batch is already committed in ``snapshot``."""
        return snapshot.marks.get(self.source, -1) >= self.number


class Table:
    """A versioned table defined by ``spec``, stored in a directory of the same name under ``location``."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.data = Folder(spark, f"{location.rstrip('/')}/{spec.name}/data")
        self._versions = Folder(spark, f"{location.rstrip('/')}/{spec.name}/versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.exists("1.json")

    def current(self) -> Snapshot:
        """Return the latest snapshot, using exponential search to avoid listing the full version history."""
        version, step = 0, 1
        while step:
            if self._versions.exists(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return self.at(version)

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``. Version 0 is the empty table."""
        if version == 0:
            return Snapshot(self)
        manifest = json.loads(self._versions.read_text(f"{version}.json"))
        return Snapshot(
            self,
            version,
            [Write(**write) for write in manifest["writes"]],
            manifest["marks"],
        )

    def read(self, with_partitions: bool = False) -> DataFrame:
        """Read the latest snapshot."""
        return self.current().read(with_partitions)

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or populated from ``df``."""
        if not self.exists():
            self._commit(Snapshot(self), None if df is None else self._write(df))

    def attach(self, parquet_path: str) -> None:
        """Create the table from external Parquet files without copying them. Missing columns are read as null.

        The files are never modified: the first job to change their rows writes the result into the table.
        """
        if not self.exists():
            self._commit(
                Snapshot(self), Write(parquet_path, [UNPARTITIONED], attached=True)
            )

    def append(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        base_snapshot: Snapshot | None = None,
    ) -> None:
        """Append ``df``. ``base_snapshot`` is the version the caller read, used for conflict detection."""
        self.swap(replace(base_snapshot or self.current(), writes=()), df, metadata)

    def append_once(self, df: DataFrame, batch: Batch) -> None:
        """Append ``df`` idempotently, skipping the write if ``batch`` is already committed."""
        snapshot = self.current()
        if not batch.is_in(snapshot):
            self.append(df, batch.mark, snapshot)

    def publish(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``df`` as a new version."""
        self.swap(self.current(), df, metadata)

    def swap(
        self,
        to_replace: Snapshot,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        grouped: bool = False,
    ) -> None:
        """Atomically replace the data in ``to_replace`` with ``df``, preserving concurrent appends.

        Set ``grouped`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        self._commit(
            to_replace,
            self._write(df, grouped, {**to_replace.marks, **(metadata or {})}),
            metadata,
        )

    def tidy(
        self,
        to_replace: Snapshot,
        retained_df: DataFrame,
        metadata: CommitMetadata | None = None,
        grouped: bool = False,
    ) -> None:
        """Like :meth:`swap`, but only rewrites rows from ``to_replace``, so derived tables need not reprocess them."""
        latest_version = max(write.version for write in to_replace.writes)
        self._commit(
            to_replace,
            replace(
                self._write(retained_df, grouped, to_replace.marks),
                version=latest_version,
            ),
            metadata,
        )

    def set_marks(self, base_snapshot: Snapshot, metadata: CommitMetadata) -> None:
        """Commit a metadata-only update."""
        self._commit(replace(base_snapshot, writes=()), None, metadata)

    def _write(
        self,
        df: DataFrame,
        grouped: bool = False,
        metadata: CommitMetadata | None = None,
    ) -> Write:
        folder = f"write={utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        partitions = route_partitions(
            self.spec.partitions, (metadata or {}).get(OPEN_MONTHS_KEY)
        )
        output_df = df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in self.spec.types.items()
            ),
            *(f"{expr} AS {column}" for column, expr in partitions.items()),
        )
        if partitions and not grouped:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            output_df = output_df.hint("rebalance", *partitions)
        output_df.write.partitionBy(*partitions).parquet(self.data.path(folder))
        written_paths = self.data.glob(
            "/".join([folder, *(f"{column}=*" for column in partitions)])
        )
        return Write(folder, sorted(path.partition("/")[2] for path in written_paths))

    def _commit(
        self,
        to_replace: Snapshot,
        new_write: Write | None,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Write the next manifest with optimistic concurrency, retrying if a concurrent append takes the version."""
        metadata = metadata or {}
        while True:
            current = self.current()
            if to_replace.without(current).writes or any(
                current.marks.get(key) != to_replace.marks.get(key) for key in metadata
            ):
                raise ConcurrentUpdateError(
                    f"another job changed {self.spec.name} after version {to_replace.version}"
                )
            version, writes = current.version + 1, list(
                current.without(to_replace).writes
            )
            if new_write and new_write.partitions:
                writes.append(replace(new_write, version=new_write.version or version))
            manifest = {
                "spec": asdict(self.spec),
                "writes": [asdict(write) for write in writes],
                "marks": {**current.marks, **metadata},
            }
            if self._versions.create_text(
                f"{version}.json", json.dumps(manifest, indent=1)
            ):
                return


def discover_tables(spark: SparkSession, location: str) -> dict[str, Table]:
    """Return the tables under ``location`` by name, using the spec in each table's first manifest."""
    folder = Folder(spark, location)
    specs = (
        TableSpec(**json.loads(folder.read_text(path))["spec"])
        for path in folder.glob("*/versions/1.json")
    )
    return {spec.name: Table(spark, location, spec) for spec in specs}
