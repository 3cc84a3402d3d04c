"""Extract typed values from JSON feed messages. Parsers return null on invalid input instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_substr,
    schema_of_variant,
    when,
)

# A report time is everything before the first dot and must be exactly yyyy-MM-dd HH:mm:ss.
_REPORT_TIME_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(?:\.|\z)"
_INTEGER_PATTERN = r"\A-?\d+\z"
_VESSEL_ID_PATTERN = r"\A[1-9]\d{0,19}\z"


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant. Any JSON value casts to string, but only strings cast to binary."""
    return value.try_cast("binary").cast("string")


def json_number(value: Column) -> Column:
    """Extract a JSON number from a variant as a double. Quoted numbers and booleans return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_identifier(value: Column, raw_text: Column) -> Column:
    """Return a JSON string unchanged, or a JSON integer as a decimal string.

    A variant cannot distinguish an integer wider than 64 bits from a fractional number, so those
    rare values fall back to ``raw_text``, the value's original text in the message.
    """
    is_bigint_or_string = schema_of_variant(value).isin("BIGINT", "STRING")
    return when(is_bigint_or_string, value.cast("string")).when(
        value.isNotNull(), regexp_substr(raw_text, lit(_INTEGER_PATTERN))
    )


def parse_report_time(text: Column) -> Column:
    """Parse a timestamp like ``2026-03-28 04:05:06.123 +0000 UTC``, truncated to whole seconds."""
    return regexp_extract(text, _REPORT_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def is_vessel_id(text: Column) -> Column:
    """Check whether the text is a usable vessel id (MMSI): 1 to 20 digits without a leading zero."""
    return text.rlike(_VESSEL_ID_PATTERN)
