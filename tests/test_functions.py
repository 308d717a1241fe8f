import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import timestamp_seconds

from signalyard.functions.hashing import signal_hash
from signalyard.functions.text import as_int, as_number, to_double
from signalyard.functions.times import (
    as_utc,
    epoch_seconds,
    time_from_calendar,
    time_from_milliseconds,
    utc_day,
    valid_time,
)
from tests.deployment import frame

KNOWN_HASHES = {
    "": 377927480,
    "a": -1454233464,
    "ab": -1952917201,
    "abc": -112296174,
    "vehicle_speed": -292408090,
    "温度": -1585984222,
    "😀": 505616009,
    "a😀": -857026610,
    "sig_82409": 370748430,
    "sig_108486": 370748430,
    None: None,
}


def results(spark, function, inputs) -> dict:
    df = frame(spark, [(text,) for text in inputs], "`the.text` string")
    return dict(df.select("*", function("the.text")).collect())


def test_hash_is_compatible_with_existing_lakes(spark):
    assert results(spark, signal_hash, KNOWN_HASHES) == KNOWN_HASHES


def test_hash_matches_scala_murmur3_on_random_strings(spark):
    rng = random.Random(1)
    alphabet = "ab_ 0\n\x00é温￿😀\U0010ffff"
    inputs = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(40)] * 5 + [301, 5000]
    }
    murmur3 = getattr(getattr(spark._jvm.scala.util.hashing, "MurmurHash3$"), "MODULE$")
    seed = murmur3.stringSeed()
    assert results(spark, signal_hash, inputs) == {
        text: murmur3.stringHash(text, seed) for text in inputs
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            as_number,
            {
                "1.5": 1.5,
                " 2\t\n": 2.0,
                "+1e3": 1000.0,
                "-.5": -0.5,
                "7.": 7.0,
                "1" * 30: float("1" * 30),
            },
        ),
        (
            as_number,
            dict.fromkeys(
                [
                    None,
                    "",
                    " ",
                    ".",
                    "NaN",
                    "Infinity",
                    "1,5",
                    "1e999",
                    "9" * 400,
                    "1d",
                    "٣",
                    "\x011",
                ]
            ),
        ),
        (
            as_int,
            {
                "-7": -7,
                " +7 ": 7,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "7.0": None,
                "": None,
            },
        ),
        (
            valid_time,
            {
                "1e9": 1e9,
                "1999999999.999999": 1999999999.999999,
                " 1709251200 ": 1709251200.0,
            },
        ),
        (
            valid_time,
            dict.fromkeys(
                [
                    "999999999.9",
                    "2e9",
                    "1999999999.99999999",
                    "1709251200000",
                    "NaN",
                    None,
                ]
            ),
        ),
        (
            time_from_milliseconds,
            {
                "1709251200500": 1709251200.5,
                "1e12": 1e9,
                "2e12": None,
                "1709251200": None,
            },
        ),
        (
            time_from_calendar,
            {
                " 2024-03-10 02:30:00 ": 1710037800.0,
                "2024-02-29 00:00:00": 1709164800.0,
            },
        ),
        (
            time_from_calendar,
            dict.fromkeys(
                [
                    "2023-02-29 00:00:00",
                    "2024-03-10T02:30:00",
                    "2024-03-10",
                    "1990-01-01 00:00:00",
                ]
            ),
        ),
        (
            to_double,
            {
                " 2 ": 2.0,
                "1e3": 1000.0,
                "-Infinity": -math.inf,
                "": None,
                "2024-03-05 10:00:00": None,
            },
        ),
    ],
)
def test_string_parsing(spark, function, expected):
    assert results(spark, function, expected) == expected


def test_to_double_preserves_nan(spark):
    assert math.isnan(results(spark, to_double, ["NaN"])["NaN"])


def test_time_functions_use_utc_regardless_of_session_timezone(spark):
    # 02:30 on this date falls in the DST gap of the session time zone.
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    seconds = timestamp.replace(tzinfo=UTC).timestamp()
    df = frame(spark, [(timestamp, seconds)], "moment timestamp_ntz, seconds double")
    row = df.select(
        epoch_seconds("moment"),
        utc_day("seconds"),
        as_utc(timestamp_seconds("seconds")),
    ).first()
    assert tuple(row) == (seconds, timestamp.date(), timestamp)
