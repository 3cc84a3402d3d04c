"""Parse raw feed messages and validate them for staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from quaywatch.functions.payloads import (
    is_vessel_id,
    json_identifier,
    json_number,
    json_string,
    parse_report_time,
)
from quaywatch.operators.boxes import with_containing_boxes, with_zone
from quaywatch.rules import LIVE_FENCES, POSITION_REPORT, UNKNOWN_VESSEL_NAME

# VARIANT preserves each value's JSON type and distinguishes a missing key from an explicit null.
HEADER_SCHEMA = "MessageType VARIANT"
MESSAGE_SCHEMA = (
    f"{HEADER_SCHEMA},"
    " MetaData STRUCT<MMSI VARIANT, ShipName VARIANT, latitude VARIANT, longitude VARIANT, time_utc VARIANT>"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse ``payload`` into typed columns without failing on malformed input.

    Adds ``well_formed``, ``message_type``, ``vessel_id``, ``vessel_name``, ``lat``, ``lon`` and
    ``event_time``, or only ``fields`` if given. A field of the wrong JSON type is null.

    JSON allows duplicate keys, so this enables them for variants in the session config. Otherwise one
    value with duplicate keys would null out all other fields of the message.
    """
    messages.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, "true")
    # A message whose MetaData is not an object fails the full schema but is still well formed.
    parsed = (
        _repartition_for_parsing(messages)
        .withColumn("_message", _parse_payload(MESSAGE_SCHEMA))
        .withColumn("_message", _extract_single_object("_message"))
        .withColumn("_header", when(isnull("_message"), _parse_payload(HEADER_SCHEMA)))
        .withColumn("_header", _extract_single_object("_header"))
    )
    well_formed = expr("_message IS NOT NULL OR _header IS NOT NULL")
    metadata = col("_message.MetaData")
    ship_name = metadata["ShipName"]
    field_exprs = {
        "well_formed": well_formed,
        "message_type": json_string(
            coalesce("_message.MessageType", "_header.MessageType")
        ),
        "vessel_id": json_identifier(
            metadata["MMSI"], get_json_object("payload", "$.MetaData.MMSI")
        ),
        "vessel_name": when(
            well_formed & ship_name.isNull(), UNKNOWN_VESSEL_NAME
        ).otherwise(json_string(ship_name)),
        "lat": json_number(metadata["latitude"]),
        "lon": json_number(metadata["longitude"]),
        "event_time": parse_report_time(json_string(metadata["time_utc"])),
    }
    # ``inline`` blocks predicate pushdown, which would make each filter parse the payload again.
    decoded = inline(
        array(
            struct(
                *(field_exprs[field].alias(field) for field in fields or field_exprs)
            )
        )
    )
    return parsed.select(*messages.columns, decoded)


def validate_messages(
    messages: DataFrame,
    coverage_boxes: DataFrame,
    service_vessels: DataFrame,
    zero_is_position: bool = False,
) -> DataFrame:
    """Decode messages and add ``reason``: the first failed validation rule, or null if all pass.

    Only rejected messages keep their ``payload``, which makes the result cheap to cache.
    """
    service_vessel_flags = service_vessels.selectExpr("vessel_id", "true AS listed")
    decoded = with_containing_boxes(decode(messages), coverage_boxes, "coverage").join(
        service_vessel_flags, "vessel_id", "left"
    )
    rules = {
        "malformed": col("well_formed"),
        "wrong_type": col("message_type") == POSITION_REPORT,
        "bad_id": is_vessel_id(col("vessel_id")),
        "bad_position": expr(
            "lat IS NOT NULL AND lon IS NOT NULL"
            if zero_is_position
            else "lat != 0 AND lon != 0"
        ),
        "outside_coverage": expr("size(coverage) > 0"),
        "service_vessel": isnull("listed"),
        "bad_time": isnotnull("event_time"),
    }
    reason = coalesce(
        *(when(condition, None).otherwise(name) for name, condition in rules.items())
    )
    return (
        decoded.withColumn("reason", reason)
        .withColumn("payload", expr("CASE WHEN reason IS NOT NULL THEN payload END"))
        .drop("well_formed", "message_type", "coverage", "listed")
    )


def get_accepted_pings(validated: DataFrame, geofences: DataFrame) -> DataFrame:
    """Return staging rows for messages that passed validation. Zones are assigned from the unrounded position."""
    return with_zone(
        validated.filter("reason IS NULL"), geofences, LIVE_FENCES
    ).selectExpr(
        "msg_seq AS ingest_seq",
        "vessel_id",
        "vessel_name",
        "zone_code",
        "CAST(lat AS DECIMAL(9,6)) AS lat",
        "CAST(lon AS DECIMAL(9,6)) AS lon",
        "event_time",
        "received_at AS landed_at",
        "true AS from_feed",
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return messages that failed validation, with their raw payloads for inspection and replay."""
    return validated.filter("reason IS NOT NULL").select(
        "msg_seq", "received_at", "payload", "reason"
    )


def _repartition_for_parsing(messages: DataFrame) -> DataFrame:
    """Repartition a batch that has fewer partitions than cores, since parsing costs far more than reading."""
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        not messages.isStreaming and messages.rdd.getNumPartitions() < parallelism
    )
    return (
        messages.repartition(parallelism, "msg_seq") if needs_repartition else messages
    )


def _parse_payload(schema: str) -> Column:
    """Parse ``payload`` wrapped in a JSON envelope to detect trailing content.

    Spark stops reading after the first JSON value and would accept ``{} junk``. The envelope
    ends in a checksum, which the parser reaches only by reading the whole payload.
    """
    envelope = expr(
        """concat('{"body":[', payload, '],"checksum":', xxhash64(payload), '}')"""
    )
    return from_json(
        envelope,
        f"body ARRAY<STRUCT<{schema}>>, checksum BIGINT, error STRING",
        _STRICT_JSON,
    )


def _extract_single_object(envelope_col: str) -> Column:
    """Return the body of a parsed envelope if it is exactly one JSON object, otherwise null."""
    return expr(
        f"CASE WHEN {envelope_col}.error IS NULL AND {envelope_col}.checksum = xxhash64(payload)"
        f" AND size({envelope_col}.body) = 1 THEN get({envelope_col}.body, 0) END"
    )
