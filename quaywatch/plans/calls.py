"""Insert new arrivals into the calls table and close open calls. Calls are never deleted or reopened."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from quaywatch.functions.times import timestamp_literal
from quaywatch.operators.calls import CALL_KEY, get_max_call_id, with_new_call_ids
from quaywatch.operators.visits import arrivals, with_scheduled_departure
from quaywatch.plans.delivery import create_scratch_warehouse
from quaywatch.plans.incremental import HistoryTails
from quaywatch.reports.visits import read_zone_segments
from quaywatch.session import checkpointed
from quaywatch.sources.housekeeping import compact
from quaywatch.sources.partitions import get_partition_months
from quaywatch.sources.schemas import CALLS
from quaywatch.sources.tables import CommitMetadata, Snapshot
from quaywatch.sources.warehouse import (
    CALL_FACTS,
    OPEN_CALLS,
    ZONE_PIECES,
    Warehouse,
    closed_call_partitions,
)


def call_id_metadata(calls: Snapshot) -> CommitMetadata:
    """Return commit metadata that prevents concurrent jobs from committing the same call IDs.

    Every job that assigns call IDs must include it.
    """
    return {"numbered_after_version": calls.version}


@dataclass(frozen=True)
class CallRun:
    """A run that derives calls from zone segments, starting from the ``stored`` snapshot."""

    stored: Snapshot

    @property
    def run_no(self) -> int:
        """The 1-based run number."""
        return self.stored.marks.get("run", 0) + 1

    @property
    def follows_on(self) -> bool:
        """Whether the previous run's commit metadata is still valid, i.e. no other job has added calls since."""
        return (
            self.run_no > 1
            and not self.stored.since(self.stored.marks["run_version"]).writes
        )

    def number(
        self, new_calls: DataFrame, segments: Snapshot, as_of: datetime
    ) -> tuple[DataFrame, CommitMetadata]:
        """Assign IDs to new calls and return them with this run's commit metadata."""
        max_call_id = (
            self.stored.marks["highest_call_id"]
            if self.follows_on
            else get_max_call_id(self.stored.read())
        )
        calls_with_ids = checkpointed(with_new_call_ids(new_calls, max_call_id))
        metadata = {
            **segments.mark,
            **call_id_metadata(self.stored),
            "run": self.run_no,
            "run_version": self.stored.version + 1,
            "highest_call_id": get_max_call_id(calls_with_ids, max_call_id),
        }
        return (
            calls_with_ids.withColumns(
                {"added_at": timestamp_literal(as_of), "added_in_run": lit(self.run_no)}
            ),
            metadata,
        )


def merge_calls(
    warehouse: Warehouse, as_of: datetime, metadata: CommitMetadata | None = None
) -> None:
    """Run one incremental merge: insert new arrivals, then close existing and new calls that have departed.

    Only open calls are rewritten. Closed calls are read only for the months affected by new pings.
    """
    run = CallRun(warehouse.calls.current())
    snapshot = run.stored
    open_calls = run.stored.only({OPEN_CALLS})
    # Reprocess the full history if another job added calls, as they have not been checked against it yet.
    tails = HistoryTails.changed_after(
        warehouse, snapshot.marks[ZONE_PIECES.name] if run.follows_on else 0
    )
    history = tails.history()
    existing_calls = tails.read(
        snapshot,
        "arrival",
        {OPEN_CALLS, *closed_call_partitions(get_partition_months(tails.days))},
    )

    new_arrivals = (
        arrivals(history)
        .select(*CALL_KEY, "zone_code")
        .join(existing_calls, CALL_KEY, "left_anti")
    )
    new_calls, run_metadata = run.number(new_arrivals, tails.pieces, as_of)
    calls = _fill_departures(
        open_calls.read().unionByName(new_calls, allowMissingColumns=True),
        history,
        run.run_no,
    )
    warehouse.calls.swap(open_calls, calls, {**run_metadata, **(metadata or {})})
    compact(warehouse.calls)


def close_calls(warehouse: Warehouse, segments: DataFrame) -> None:
    """Close open calls from the given zone segments outside a scheduled run, without inserting new calls."""
    open_calls = warehouse.calls.current().only({OPEN_CALLS})
    warehouse.calls.swap(open_calls, _fill_departures(open_calls.read(), segments))


def close_open_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close departed calls in a scratch warehouse and return the resulting state of all previously open calls."""
    warehouse = create_scratch_warehouse(spark, data_dir, CALL_FACTS)
    previously_open = warehouse.calls.read().filter("departure IS NULL")
    close_calls(warehouse, read_zone_segments(spark, data_dir))
    return (
        warehouse.calls.read()
        .join(previously_open, "call_id", "left_semi")
        .select(CALLS.columns)
    )


def _fill_departures(
    calls: DataFrame, segments: DataFrame, run_no: int | None = None
) -> DataFrame:
    """Return all ``calls``, filling in the departure of open calls that have an exit in ``segments``."""
    should_close = expr("departure IS NULL AND exit IS NOT NULL")
    return with_scheduled_departure(calls, segments, "exit").withColumns(
        {
            "departure": coalesce("departure", "exit"),
            "closed_in_run": when(should_close, lit(run_no)).otherwise(
                col("closed_in_run")
            ),
        }
    )
