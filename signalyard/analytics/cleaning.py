"""Message deduplication and timestamp normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from signalyard.columns import HASH, SESSION, SIGNAL, TIME, VALUE
from signalyard.functions.times import (
    time_from_calendar,
    time_from_milliseconds,
    valid_time,
)
from signalyard.operators.partitioning import build_hash_lookup, with_hash_from_lookup
from signalyard.operators.series import SERIES_KEYS, filter_series_messages
from signalyard.sources.lake import read_lake, write_lake


def deduplicate_readings(messages: DataFrame) -> DataFrame:
    """Keep the maximum string value per session, signal and time, and flag conflicting values."""
    return (
        filter_series_messages(messages)
        .groupBy(*SERIES_KEYS, TIME)
        .agg(
            F.max(VALUE).alias(VALUE),
            count("*").alias("copies"),
            (~F.min(VALUE).eqNullSafe(F.max(VALUE))).alias("conflicting"),
        )
    )


def write_deduplicated_readings(messages: DataFrame, output_path: str) -> DataFrame:
    """Write the output of `deduplicate_readings` in the lake's layout and read it back."""
    deduplicated = deduplicate_readings(messages)
    write_lake(
        with_hash_from_lookup(deduplicated, build_hash_lookup(messages)), output_path
    )
    return read_lake(
        messages.sparkSession, output_path, columns=deduplicated.schema
    ).drop(HASH)


def normalize_timestamps(messages: DataFrame) -> DataFrame:
    """Convert each message's time from seconds, milliseconds or a date string to epoch seconds.

    The export's plain cast would misread milliseconds and turn date strings into null.
    """
    parsers = {
        "seconds": valid_time,
        "milliseconds": time_from_milliseconds,
        "calendar": time_from_calendar,
    }
    parsed = messages.withColumn("seconds", valid_time(TIME))
    for time_format in ("milliseconds", "calendar"):
        parsed = parsed.withColumn(
            time_format, when(isnull("seconds"), parsers[time_format](TIME))
        )
    matched_formats = (
        when(isnotnull(time_format), time_format) for time_format in parsers
    )
    return parsed.select(
        SESSION,
        SIGNAL,
        col(TIME).alias("raw_time"),
        VALUE,
        coalesce(*matched_formats, lit("unusable")).alias("time_kind"),
        coalesce(*parsers).alias(TIME),
    )
