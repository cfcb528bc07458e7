"""Decoding, validating and encoding single messages. The corrupted texts are made up for the tests."""

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from smogline.operators.alerts import decode_alerts, encode_alerts, build_alerts
from smogline.operators.readings import (
    DECODABLE,
    decode_readings,
    encode_readings,
    deduplicate_storable,
    to_storage_rows,
)
from smogline.operators.responses import flatten_responses
from smogline.plans.loads import rejected_readings
from smogline.schema import READING as READING_SCHEMA
from tests.support import rules
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.records import (
    ABSENT,
    READING,
    alert_text,
    body_text,
    make_dataframe,
    reading_text,
    topic_records,
)

FEW_LARGE_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)

# Case name -> (payload, expected reject reason, whether an alert is expected).
CASES = {
    "at the threshold": (reading_text(aqi=3), None, False),
    "above the threshold": (reading_text(aqi=4), None, True),
    "index out of range": (reading_text(aqi=99), None, True),
    "unpadded date": (reading_text(date="2024-1-5"), None, True),
    "impossible time": (reading_text(time="25:99"), None, True),
    "extra key": (reading_text(sender="b"), None, True),
    "accented city": (reading_text(city="São Tomé"), None, True),
    "longest city": (reading_text(city="\U0001f32b" * 255), None, True),
    "repeated key": ('{"aqi": "low", ' + reading_text()[1:], None, True),
    "impossible date": (reading_text(date="2024-02-30"), "bad_date", False),
    "text after the date": (reading_text(date="2024-01-05 x"), "bad_date", False),
    "absent key": (reading_text(ozone=ABSENT), "missing_key", False),
    "key without its dot": (reading_text().replace("2.5", "2_5"), "missing_key", False),
    "null index": (reading_text(aqi=None), "null_aqi", False),
    "quoted index": (reading_text(aqi="4"), "malformed", False),
    "fractional index": (reading_text(aqi=3.5), "malformed", False),
    "number for a city": (reading_text(city=7), "malformed", False),
    "cut off": (reading_text()[:40], "malformed", False),
    "empty": ("", "malformed", False),
    "null": (None, "malformed", False),
    "single quotes": (reading_text().replace('"', "'"), "malformed", False),
    "bare NaN": (reading_text(ozone=math.nan), "malformed", False),
    "text after the object": (reading_text() + " x", "malformed", False),
    "null pollutant": (reading_text(ozone=None), "null_value", True),
    "long city": (reading_text(city="x" * 256), "too_long", True),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    decoded_df = decode_readings(
        topic_records(spark, [payload for payload, _, _ in CASES.values()])
    )
    alerts_df = build_alerts(decoded_df.where(DECODABLE), keep=("message_offset",))
    alerted_offsets = {row["message_offset"] for row in collect_rows(alerts_df)}
    reject_reasons = {
        row["message_offset"]: row["reason"] for row in collect_rows(decoded_df)
    }
    return {
        name: (reject_reasons[offset], offset in alerted_offsets)
        for offset, name in enumerate(CASES)
    }


@pytest.mark.parametrize("case", CASES)
def test_reject_reason_and_alert(verdicts, case):
    assert verdicts[case] == CASES[case][1:]


def first_message_fields(messages_df):
    return list(json.loads(messages_df.first().value).items())


def test_api_response_converts_to_message_alert_and_storage_row(spark):
    response = (
        200,
        body_text(),
        None,
        *(READING[name] for name in ("message_id", "date", "time", "city")),
    )
    schema = "status INT, body STRING, error STRING, message_id STRING, date STRING, time STRING, city STRING"
    message_df = encode_readings(
        flatten_responses(make_dataframe(spark, [response], schema))
    )
    assert first_message_fields(message_df) == list(json.loads(reading_text()).items())

    decoded_df = decode_readings(topic_records(spark, [message_df.first().value]))
    assert first_message_fields(encode_alerts(build_alerts(decoded_df))) == list(
        json.loads(alert_text()).items()
    )
    assert to_storage_rows(decoded_df).first().carbon_monoxide == 201.94000244140625


def test_alert_encoding_keeps_null_fields_and_writes_non_finite_numbers_as_valid_json(
    spark,
):
    reading = READING | {
        "city": None,
        "time": "Infinity",
        "ozone": math.nan,
        "lat": math.inf,
        "lon": -math.inf,
    }
    payload = (
        encode_alerts(build_alerts(make_dataframe(spark, [reading], READING_SCHEMA)))
        .first()
        .value
    )
    assert rules.parse_json_object(payload) == reading | {
        "ozone": None,
        "message": "Pollution Level High",
    }
    assert decode_alerts(topic_records(spark, [payload])).first().readable


def test_deduplication_keeps_first_storable_record_per_message_id(spark):
    payloads = [
        reading_text(ozone=None),
        reading_text(aqi=1),
        reading_text(aqi=2),
        reading_text(message_id="other"),
    ]
    deduplicated_df = deduplicate_storable(
        decode_readings(topic_records(spark, payloads))
    )
    assert sorted(row["message_offset"] for row in collect_rows(deduplicated_df)) == [
        1,
        3,
    ]


def test_alert_threshold_is_configurable(spark):
    decoded_df = decode_readings(
        topic_records(spark, [reading_text(aqi=aqi) for aqi in range(1, 6)])
    )
    assert [build_alerts(decoded_df, threshold).count() for threshold in range(6)] == [
        5,
        4,
        3,
        2,
        1,
        0,
    ]


def test_strict_decoding_error_identifies_invalid_record(spark, odd):
    assert (
        len(
            decode_readings(
                topic_records(spark, [reading_text()]), strict=True
            ).collect()
        )
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="offset 1: null_aqi"):
        decode_readings(
            topic_records(spark, [reading_text(), reading_text(aqi=None)]), strict=True
        ).count()
    with pytest.raises(SparkRuntimeException, match="rejected the record"):
        rejected_readings(spark, odd.folder, strict=True)


READINGS = st.fixed_dictionaries(
    {
        **dict.fromkeys(
            ("message_id", "time", "city"), st.none() | st.text(max_size=12)
        ),
        **dict.fromkeys(rules.FLOAT_COLUMNS, st.none() | st.floats(allow_nan=False)),
        "date": st.dates().map(str),
        "aqi": st.integers(-(2**31), 2**31 - 1),
    }
)


@FEW_LARGE_EXAMPLES
@given(st.lists(READINGS, min_size=25, max_size=25))
def test_encode_decode_round_trip(spark, readings):
    payloads = [
        row["value"]
        for row in collect_rows(
            encode_readings(make_dataframe(spark, readings, READING_SCHEMA))
        )
    ]
    decoded_df = decode_readings(topic_records(spark, payloads)).where(DECODABLE)
    assert_same_rows(decoded_df.select(*rules.COLUMNS), readings)


EDITS = st.tuples(
    st.integers(0, len(reading_text())),
    st.integers(0, 3),
    st.text('{}[]",:\\ \t\n\x00\x7f-+.019eEu/', max_size=3)
    | st.sampled_from(["null", "true", "e400", "0" * 40]),
)


@FEW_LARGE_EXAMPLES
@given(st.lists(EDITS, min_size=300, max_size=300))
def test_corrupted_payload_validation_matches_standard_json_parser(spark, edits):
    payloads = [
        reading_text()[:pos] + inserted + reading_text()[pos + num_removed :]
        for pos, num_removed, inserted in edits
    ]
    for row in collect_rows(decode_readings(topic_records(spark, payloads))):
        expected = rules.validate_reading(
            rules.parse_json_object(payloads[row["message_offset"]])
        )
        assert rules.pick(row, *expected) == expected
