"""Warehouse tables under one directory: staging, the vessel and terminal dimensions and the call fact table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from quaywatch.session import new_scratch_folder
from quaywatch.sources.partitions import by_month_and_day, day_of, month_of
from quaywatch.sources.schemas import (
    CALLS,
    MESSAGES,
    PINGS,
    TERMINALS,
    VESSELS,
    TableSpec,
)
from quaywatch.sources.tables import Table

# Columns that warehouse tables add to the input schemas are null for rows from the input dataset.

# ``from_feed`` distinguishes feed messages from input dataset pings, as their sequence numbers can overlap.
# The feed continues from the end of the input dataset, so its pings are treated as more recent.
STAGING = TableSpec(
    PINGS.name, f"{PINGS.schema}, from_feed BOOLEAN", by_month_and_day("event_time")
)

# Tombstones for feed messages whose superseded pings were deleted by cleanup, so later loads do not re-ingest them.
CLEANED_MESSAGES = TableSpec(
    "cleaned_messages",
    "ingest_seq BIGINT, event_time TIMESTAMP_NTZ",
    STAGING.partitions,
)

QUARANTINE = TableSpec(
    "message_quarantine",
    f"{MESSAGES.schema}, reason STRING",
    {"received_day": day_of("received_at")},
)

# The ``named_`` columns identify the ping that supplied the name, so an older ping cannot overwrite it.
VESSEL_DIMENSION = TableSpec(
    VESSELS.name,
    f"{VESSELS.schema}, named_at TIMESTAMP_NTZ, named_from_feed BOOLEAN, named_seq BIGINT",
)

# Audit columns record when a refresh inserted each call and which runs (1-based) inserted and closed it.
# Open calls have a dedicated partition, so closing a call only appends to its month partition.
OPEN_CALLS = "arrival_month=open"
CALL_FACTS = TableSpec(
    CALLS.name,
    f"{CALLS.schema}, added_at TIMESTAMP_NTZ, added_in_run INT, closed_in_run INT",
    {"arrival_month": f"if(departure IS NULL, 'open', {month_of('arrival')})"},
)

# Staged pings aggregated into zone segments; see :mod:`quaywatch.operators.visits`. ``revision`` is the
# version of this table in which the vessel-day was last computed.
ZONE_PIECES = TableSpec(
    "zone_pieces",
    "vessel_id STRING, day DATE, zone_code STRING, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ,"
    " pings BIGINT, revision INT",
    by_month_and_day("day"),
)

# Per-vessel index of the days with zone segments and the start time of each day's last open-sea segment.
VESSEL_DAYS = TableSpec(
    "vessel_days", "vessel_id STRING, days ARRAY<DATE>, sea_times ARRAY<TIMESTAMP_NTZ>"
)


def closed_call_partitions(months: Iterable[str]) -> set[str]:
    """Return the partition names of closed calls for the given arrival months (``yyyy-MM``)."""
    return {f"arrival_month={month}" for month in months}


class Warehouse:
    """The tables under one location, which can also be used as the data directory for any report."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.staging = self.table(STAGING)
        self.quarantine = self.table(QUARANTINE)
        self.zone_pieces = self.table(ZONE_PIECES)
        self.vessel_days = self.table(VESSEL_DAYS)
        self.vessels = self.table(VESSEL_DIMENSION)
        self.terminals = self.table(TERMINALS)
        self.calls = self.table(CALL_FACTS)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_folder(spark))

    def table(self, spec: TableSpec) -> Table:
        """Return the warehouse table for ``spec``. Jobs declare the specs of the tables they own."""
        return Table(self.spark, self.location, spec)

    def state_of(self, target_spec: TableSpec) -> Warehouse:
        """Return the private warehouse for the state tables of the job that maintains ``target_spec``."""
        return Warehouse(self.spark, f"{self.location}/{target_spec.name}/state")

    def checkpoint_of(self, target_spec: TableSpec) -> str:
        """Return the default checkpoint location of the stream that maintains ``target_spec``."""
        return f"{self.location}/{target_spec.name}/checkpoint"
