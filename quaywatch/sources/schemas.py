"""Input table schemas. Schemas are always declared, never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its DDL schema, and the SQL expression for each partition column."""

    name: str
    schema: str
    partitions: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.schema)
        }

    @property
    def columns(self) -> list[str]:
        """The column names, excluding partition columns."""
        return list(self.types)


_BOUNDS_SCHEMA = "lat_min DECIMAL(9,6), lat_max DECIMAL(9,6), lon_min DECIMAL(9,6), lon_max DECIMAL(9,6)"

MESSAGES = TableSpec(
    "ais_messages", "msg_seq BIGINT, received_at TIMESTAMP_NTZ, payload STRING"
)
PINGS = TableSpec(
    "ais_pings",
    "ingest_seq BIGINT, vessel_id STRING, vessel_name STRING, zone_code STRING,"
    " lat DECIMAL(9,6), lon DECIMAL(9,6), event_time TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ",
)
CALLS = TableSpec(
    "port_calls",
    "call_id BIGINT, vessel_id STRING, zone_code STRING, arrival TIMESTAMP_NTZ, departure TIMESTAMP_NTZ",
)
CALL_IMPORTS = TableSpec(
    "call_imports",
    "vessel_id STRING, zone_code STRING, arrival TIMESTAMP_NTZ, departure TIMESTAMP_NTZ",
)
VESSELS = TableSpec(
    "vessels", "vessel_id STRING, vessel_name STRING, registered_at TIMESTAMP_NTZ"
)
VESSEL_LABELS = TableSpec("vessel_labels", "vessel_id STRING, is_service BOOLEAN")
TERMINALS = TableSpec("terminals", "zone_code STRING, description STRING, city STRING")
GEOFENCES = TableSpec(
    "geofences",
    f"fence_id BIGINT, fence_set STRING, zone_code STRING, {_BOUNDS_SCHEMA}",
)
COVERAGE_BOXES = TableSpec("coverage_boxes", f"box_id BIGINT, {_BOUNDS_SCHEMA}")
SERVICE_VESSELS = TableSpec(
    "service_vessels", "vessel_id STRING, vessel_name STRING, kind STRING"
)

# Full replacements for the two tables above, used after a site configuration change.
REVISED_COVERAGE_BOXES = TableSpec("coverage_boxes_revised", COVERAGE_BOXES.schema)
REVISED_SERVICE_VESSELS = TableSpec("service_vessels_revised", SERVICE_VESSELS.schema)

INPUT_TABLES = (
    MESSAGES,
    PINGS,
    CALLS,
    CALL_IMPORTS,
    VESSELS,
    VESSEL_LABELS,
    TERMINALS,
    GEOFENCES,
    COVERAGE_BOXES,
    SERVICE_VESSELS,
    REVISED_COVERAGE_BOXES,
    REVISED_SERVICE_VESSELS,
)
