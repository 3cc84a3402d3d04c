"""Monthly partition rollover for the staging table.

By default, staging creates a partition for every event month in the data. After the first rollover, only
the run time determines which months are opened. Pings for any other month, or with a null event time, go
to the default partition, where they remain visible to all jobs and reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from quaywatch.functions.times import as_utc
from quaywatch.plans.staging import split_by_ingest_time
from quaywatch.sources.inputs import PINGS_AS_OF, read_table
from quaywatch.sources.merging import prune_to_matching_folders
from quaywatch.sources.partitions import (
    DEFAULT_PARTITION_PATH,
    OPEN_MONTHS_KEY,
    UNPARTITIONED,
    month_of,
    get_partition_months,
)
from quaywatch.sources.schemas import PINGS
from quaywatch.sources.tables import Batch, CommitMetadata, Snapshot
from quaywatch.sources.warehouse import Warehouse

DEFAULT_RUNS = (datetime(2026, 1, 31), datetime(2026, 2, 28), PINGS_AS_OF)


def roll_over(
    warehouse: Warehouse, as_of: datetime, metadata: CommitMetadata | None = None
) -> None:
    """Open the month of ``as_of`` and the next, and move their pings out of the default partition, in one commit.

    Months that already have partitions stay open.
    """
    snapshot = warehouse.staging.current()
    current_month = as_utc(as_of).replace(day=1)
    months_to_open = {
        f"{month:%Y-%m}"
        for month in (current_month, current_month + timedelta(days=31))
    }
    open_months = sorted(
        {
            *snapshot.marks.get(
                OPEN_MONTHS_KEY,
                get_partition_months(
                    snapshot.partitions - {DEFAULT_PARTITION_PATH, UNPARTITIONED}
                ),
            ),
            *months_to_open,
        }
    )
    metadata = {OPEN_MONTHS_KEY: open_months, **(metadata or {})}
    default_partition = snapshot.only({DEFAULT_PARTITION_PATH})
    if open_months == snapshot.marks.get(OPEN_MONTHS_KEY):
        # An append concurrent with an earlier rollover may have written open-month pings to the default partition.
        default_partition = default_partition.unseen_by(warehouse.zone_pieces.current())
    to_rewrite = prune_to_matching_folders(
        default_partition,
        lambda pings: pings.filter(expr(month_of("event_time")).isin(open_months)),
    )
    if to_rewrite.writes:
        warehouse.staging.swap(to_rewrite, to_rewrite.read(), metadata)
    elif not snapshot.has_marks(metadata):
        warehouse.staging.set_marks(snapshot, metadata)


def replay_rollovers(
    warehouse: Warehouse, pings: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """At each run time, stage the newly ingested pings and roll over. The last run stages all remaining pings.

    Returns the added, moved and total row counts per run and partition, computed from the committed
    versions. An interrupted replay resumes at the first uncommitted step.
    """
    staging = warehouse.staging
    source = f"rollovers until {max(run_times).isoformat()}"
    counts = []
    for run_no, (as_of, batch_pings) in enumerate(
        zip(sorted(run_times), split_by_ingest_time(pings, sorted(run_times)[:-1])),
        start=1,
    ):
        append_batch = Batch(f"{source}: landing", run_no)
        rollover_batch = Batch(source, run_no)
        staging.append_once(batch_pings, append_batch)
        if not rollover_batch.is_in(staging.current()):
            roll_over(warehouse, as_of, rollover_batch.mark)
        after_append = _find_batch_snapshot(staging.current(), append_batch)
        after_rollover = _find_batch_snapshot(staging.current(), rollover_batch)
        before_rollover = staging.at(after_rollover.version - 1)
        partitions_df = warehouse.spark.range(1).select(
            explode(lit([None, *after_rollover.marks[OPEN_MONTHS_KEY]])).alias("month")
        )
        counts += [
            partitions_df.selectExpr(
                f"{run_no} AS run_no", "month", "0 AS added", "0 AS moved", "0 AS held"
            ),
            _read_partition_months(
                after_append.since(after_append.version - 1)
            ).selectExpr(f"{run_no}", "month", "1", "0", "0"),
            _read_partition_months(before_rollover.without(after_rollover)).selectExpr(
                f"{run_no}", "month", "0", "-1", "0"
            ),
            _read_partition_months(after_rollover.without(before_rollover)).selectExpr(
                f"{run_no}", "month", "0", "1", "0"
            ),
            _read_partition_months(after_rollover).selectExpr(
                f"{run_no}", "month", "0", "0", "1"
            ),
        ]
    return (
        reduce(DataFrame.union, counts)
        .groupBy(
            "run_no",
            expr(
                "coalesce('y' || replace(month, '-', '_m'), 'default') AS partition_name"
            ),
        )
        .agg(
            F.sum("added").alias("rows_added"),
            F.sum("moved").alias("rows_moved"),
            F.sum("held").alias("row_count"),
        )
    )


def staging_month_rollover(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = DEFAULT_RUNS
) -> DataFrame:
    """Load a staging table that starts with only the default partition and return its partition row counts per run."""
    warehouse = Warehouse.scratch(spark)
    warehouse.staging.set_marks(warehouse.staging.current(), {OPEN_MONTHS_KEY: []})
    return replay_rollovers(warehouse, read_table(spark, data_dir, PINGS), run_times)


def _find_batch_snapshot(snapshot: Snapshot, batch: Batch) -> Snapshot:
    """Return the snapshot in which ``batch`` was committed, searching backwards from ``snapshot``."""
    while batch.is_in(previous := snapshot.table.at(snapshot.version - 1)):
        snapshot = previous
    return snapshot


def _read_partition_months(snapshot: Snapshot) -> DataFrame:
    """Return the partition ``month`` of each row, or null for rows in the default partition."""
    default_partition = snapshot.only({DEFAULT_PARTITION_PATH})
    partitioned_df = snapshot.without(default_partition).read(with_partitions=True)
    return partitioned_df.selectExpr("event_month AS month").union(
        default_partition.read().selectExpr("NULL")
    )
