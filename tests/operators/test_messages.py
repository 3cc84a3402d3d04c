"""All payloads in these tests are synthetic, and most are intentionally malformed."""

from decimal import Decimal
from random import Random

import pytest

from quaywatch.operators.messages import (
    get_accepted_pings,
    decode,
    get_rejected_messages,
    validate_messages,
)
from quaywatch.rules import OPEN_SEA
from quaywatch.sources.schemas import MESSAGES
from quaywatch.sources.sites import read_site
from tests import brute_force
from tests.made_up import START, generate_edge_case_messages, payload
from tests.support import assert_same_rows, create_df

EDGE_CASE_JSON = [
    "{} {}",
    "{},{}",
    "{} junk",
    '{}],"checksum":1}',
    " \n{}\t ",
    "{'MessageType': 'PositionReport'}",
    '{"MessageType": "PositionReport",}',
    '{"messagetype": "PositionReport", "metadata": {"MMSI": 1}}',
    '{"MetaData": {"latitude": NaN}}',
    '{"MetaData": {"latitude": "NaN", "longitude": 1E1}}',
    '{"MetaData": {"MMSI": 0100}}',
    '{"MetaData": {"MMSI": 100.0}}',
    '{"MetaData": {"MMSI": 1e2}}',
    '{"MetaData": {"MMSI": 99999999999999999999}}',
    '{"MetaData": {"MMSI": 1, "MMSI": 2}}',
    '{"MetaData": {"MMSI": 1, "ShipName": {"a": 1, "a": 2}, "latitude": 44.4}}',
    '{"MessageType": [{"b": {"a": 1, "a": 2}}], "MetaData": {"MMSI": 1}}',
    '{"MetaData": {"\\u004dMSI": 3, "ShipName": "\\ud83d\\udea2"}}',
    '{"MetaData": "", "MessageType": "PositionReport"}',
    '{"MetaData": null}',
    '{"MetaData": 5, "MessageType": "PositionReport"}',
]
EDGE_CASE_TIMESTAMPS = [
    "2026-01-30 24:00:00.0",
    "2026-01-30 23:59:60.0",
    "2026-1-30 01:00:00.0",
    "2026-01-30T01:00:00.0",
    " 2026-01-30 01:00:00",
    "2026-01-30 01:00:00\n",
    "2026-01-30 01:00:00.",
    "2024-02-29 01:00:00.5.5",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "2026-03-08 02:30:00",
]


@pytest.fixture(scope="module")
def site(spark, awkward):
    return read_site(spark, awkward)


def messages(spark, payloads):
    return create_df(
        spark,
        MESSAGES.schema,
        [(seq, START, text) for seq, text in enumerate(payloads)],
    )


def assert_decoding_matches_reference(spark, payloads):
    decoded_df = decode(messages(spark, payloads)).drop("received_at")
    assert_same_rows(
        decoded_df,
        [(seq, text, *brute_force.decode(text)) for seq, text in enumerate(payloads)],
    )


def test_decode_matches_strict_json_parser(spark):
    base_payloads = [text for _, _, text in generate_edge_case_messages(Random(0))]
    assert_decoding_matches_reference(
        spark,
        [
            *base_payloads,
            *EDGE_CASE_JSON,
            *(payload(time_utc=text) for text in EDGE_CASE_TIMESTAMPS),
        ],
    )


def test_decode_handles_truncated_and_corrupted_payloads(spark):
    valid_payload = payload()
    truncated = [valid_payload[:i] for i in range(len(valid_payload))]
    corrupted = [
        prefix + replacement + valid_payload[len(prefix) + 1 :]
        for prefix in truncated
        for replacement in ["", *'{}[]",:.-0e\\ ']
    ]
    assert_decoding_matches_reference(spark, truncated + corrupted)


def test_rejection_reason_is_first_failed_rule(spark, site):
    cases = {
        "oops": "malformed",
        payload("ShipStaticData", MMSI=0): "wrong_type",
        payload(MMSI="100\n", latitude=0): "bad_id",
        payload(MMSI=103, longitude=0): "bad_position",
        payload(MMSI=103, latitude=8.9999999): "outside_coverage",
        payload(MMSI="103", time_utc=""): "service_vessel",
        payload(time_utc="2026-01-30 01:00:00 +0000 UTC"): "bad_time",
    }
    validated_df = validate_messages(
        messages(spark, [*cases, payload()]), site.coverage_boxes, site.service_vessels
    )
    assert_same_rows(
        get_rejected_messages(validated_df).select("payload", "reason"), cases.items()
    )


def test_zero_longitude_is_accepted_when_enabled(spark, site):
    messages_df = messages(spark, [payload(longitude=0), payload(longitude=None)])
    validated_df = validate_messages(
        messages_df, site.coverage_boxes, site.service_vessels, zero_is_position=True
    )
    assert_same_rows(
        validated_df.select("msg_seq", "reason"), [(0, None), (1, "bad_position")]
    )


def test_zone_is_assigned_before_coordinates_are_rounded(spark, site):
    messages_df = messages(
        spark,
        [
            payload(latitude=10),
            payload(latitude=9.9999997),
            payload(longitude=-0.7000005),
        ],
    )
    pings_df = get_accepted_pings(
        validate_messages(messages_df, site.coverage_boxes, site.service_vessels),
        site.geofences,
    )
    assert_same_rows(
        pings_df.select("ingest_seq", "zone_code", "lat", "lon"),
        [
            (0, "A", Decimal("10"), Decimal("-0.7")),
            (1, OPEN_SEA, Decimal("10"), Decimal("-0.7")),
            (2, "A", Decimal("10.2"), Decimal("-0.700001")),
        ],
    )
