"""Tests for the timestamp, MAC address, vibration level and byte decoding column functions."""

from datetime import date, datetime

from pyspark.sql import functions as F

from millrace.functions import sensors, text, times
from tests.building import create_dataframe
from tests.comparing import collect_rows


def _assert_function_results(
    spark, function, input_type: str, cases: list[tuple]
) -> None:
    df = create_dataframe(
        spark, f"given {input_type}", [(given,) for given, _ in cases]
    )
    assert [
        value for (value,) in collect_rows(df.select(function(F.col("given"))))
    ] == [expected for _, expected in cases]


def test_valid_time_truncates_to_microseconds_and_parses_as_utc(spark):
    cases = [
        ("2024-02-29T23:59:59.999999999Z", datetime(2024, 2, 29, 23, 59, 59, 999999)),
        ("1969-12-31T23:59:59.5", datetime(1969, 12, 31, 23, 59, 59, 500000)),
    ]
    invalid_suffixes = [
        " 00:00:00",
        "T24:00:00",
        "T23:59:60",
        "T00:00",
        "T00:00:00.",
        "T00:00:00+09:00",
        "T00:00:00\n",
    ]
    invalid_timestamps = [
        "2023-02-29T00:00:00",
        None,
        *[f"2024-02-29{suffix}" for suffix in invalid_suffixes],
    ]
    _assert_function_results(
        spark,
        times.valid_time,
        "string",
        cases + [(timestamp, None) for timestamp in invalid_timestamps],
    )


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    cases = [
        (datetime(2024, 2, 29, 23, 59), date(2024, 2, 29)),
        (datetime(1969, 12, 31, 23, 59), date(1969, 12, 31)),
    ]
    _assert_function_results(spark, times.utc_date, "timestamp", cases)


def test_address_requires_exactly_six_hex_pairs(spark):
    invalid_macs = [
        "02:ab:00:00:00",
        "02:ab:00:00:00:0g",
        "02:ab:00:00:00:0f\n",
        " 02:ab:00:00:00:0f",
        None,
    ]
    _assert_function_results(
        spark,
        sensors.address,
        "string",
        [
            ("02:ab:00:00:00:0f", "02:AB:00:00:00:0F"),
            *[(mac, None) for mac in invalid_macs],
        ],
    )


def test_site_extracts_prefix_before_first_slash(spark):
    _assert_function_results(
        spark,
        sensors.site,
        "string",
        [("mill/vib/2", "mill"), ("mill", "mill"), ("/vib", None), (None, None)],
    )


def test_level_requires_all_three_axes(spark):
    invalid_payloads = [
        [9, 1, 2],
        [9, 1, None, 3],
        [9, 1, float("nan"), 3],
        [9, float("-inf"), 2, 3],
        None,
    ]
    _assert_function_results(
        spark,
        sensors.level,
        "array<double>",
        [([None, 1, 3, 2, 8], 3.0), *[(payload, None) for payload in invalid_payloads]],
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The corrupted byte sequences are synthetic test data.
    samples = [
        b"ok",
        b"\xff",
        b"a\xe2\x82",
        b"\xf0\x9f\x94\xa5",
        b"\xc0\x80",
        b"\xed\xa0\x80",
    ]
    _assert_function_results(
        spark,
        text.utf8_text,
        "binary",
        [(sample, sample.decode(errors="replace")) for sample in samples],
    )


def test_only_padded_standard_base64_is_decoded(spark):
    _assert_function_results(
        spark,
        text.base64_bytes,
        "string",
        [("aHU=", b"hu"), ("", b""), ("aHU", None), ("a-_b", None)],
    )
