"""Data profiling of messages by signal, session, firmware and day."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    stddev_pop,
    struct,
    translate,
    when,
)

from signalyard.columns import HASH, PATH, SESSION, SIGNAL, TIME, VALUE
from signalyard.functions.hashing import signal_hash
from signalyard.functions.text import as_number
from signalyard.functions.times import is_valid_time, utc_day, valid_time
from signalyard.operators.catalog import deduplicate_catalog
from signalyard.operators.grouping import repartition_by_row_count
from signalyard.operators.series import filter_valid_times
from signalyard.sources.scans import union_by_name
from signalyard.sources.scratch import materialize, materialize_with_metrics

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def summarize_name_hashes(messages: DataFrame) -> DataFrame:
    """Return each signal name's partition hash, message count, and number of names with that hash."""
    names_per_hash = count("*").over(Window.partitionBy(HASH))
    return _count_signal_names(messages).withColumn("names_in_folder", names_per_hash)


def find_name_variants(messages: DataFrame) -> DataFrame:
    """Find signal names that differ only in case, surrounding whitespace or Unicode normalization.

    Variants hash to different lake partitions. `main_name` is the most frequent variant.
    """

    @arrow_udf("string")
    def normalize_nfc(names: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", name) for name in names.to_pylist()], "string"
        )

    normalized_name = translate(
        btrim(normalize_nfc(SIGNAL), lit(" \t\r\n")), _UPPER, _LOWER
    )
    names = materialize(
        _count_signal_names(messages).withColumn("normal_name", normalized_name)
    )
    groups = names.groupBy("normal_name").agg(
        count("*").alias("spellings"),
        F.min(struct(-col("message_count"), SIGNAL))[SIGNAL].alias("main_name"),
    )
    return names.join(groups.filter("spellings > 1"), "normal_name").select(
        SIGNAL, "normal_name", HASH, "message_count", "main_name"
    )


def _count_signal_names(messages: DataFrame) -> DataFrame:
    counts = messages.filter(isnotnull(SIGNAL)).groupBy(SIGNAL).count()
    return counts.select(
        SIGNAL, signal_hash(SIGNAL).alias(HASH), col("count").alias("message_count")
    )


def profile_signals(messages: DataFrame) -> DataFrame:
    """Compute volume, data quality and value statistics for each signal."""
    parsed = messages.select(
        SIGNAL,
        SESSION,
        is_valid_time(TIME).alias("is_timed"),
        as_number(VALUE).alias("number"),
        length(VALUE).alias("length"),
    )
    return parsed.groupBy(SIGNAL).agg(
        count("*").alias("message_count"),
        count_distinct(SESSION).alias("session_count"),
        (count("*") - count_if("is_timed")).alias("bad_time_count"),
        (count("*") - count("length")).alias("null_count"),
        count("number").alias("numeric_count"),
        (count("length") - count("number")).alias("text_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        avg("number").alias("mean_value"),
        stddev_pop("number").alias("stddev_value"),
        F.max("length").alias("max_length"),
    )


def summarize_sessions(messages: DataFrame) -> DataFrame:
    """Compute each session's time range and counts, as an index into the signal-partitioned lake."""
    keys = [SESSION, SIGNAL, TIME, VALUE]
    session_messages = messages.filter(isnotnull(SESSION)).select(*keys)
    message_counts = (
        repartition_by_row_count(session_messages, keys, messages.count())
        .groupBy(*keys)
        .count()
    )
    return (
        message_counts.withColumn(TIME, valid_time(TIME))
        .groupBy(SESSION)
        .agg(
            F.sum("count").alias("message_count"),
            count("*").alias("distinct_count"),
            count_distinct(SIGNAL).alias("signal_count"),
            F.min(TIME).alias("start_time"),
            F.max(TIME).alias("end_time"),
            (F.max(TIME) - F.min(TIME)).alias("duration"),
            F.sum(when(isnull(TIME), col("count")).otherwise(0)).alias(
                "bad_time_count"
            ),
        )
    )


def compute_coverage_by_firmware(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute, per firmware and signal, the fraction of the firmware's sessions that send the signal.

    Signals that a firmware never sends have a row too, which shows what an update added or dropped.
    """
    sessions = deduplicate_catalog(catalog).groupBy(PATH, "firmware").count()
    file_signals = messages.select(PATH, SIGNAL).distinct()
    # Add a null-signal sentinel row per file, so the same aggregation counts total sessions.
    with_sentinels = file_signals.filter(isnotnull(SIGNAL)).union(
        file_signals.select(PATH, lit(None)).distinct()
    )
    session_counts = materialize_with_metrics(
        with_sentinels.join(sessions, PATH)
        .groupBy("firmware", SIGNAL)
        .agg(F.sum("count").alias("sessions"))
    )
    firmware_totals = session_counts.frame.filter(isnull(SIGNAL)).select(
        "firmware", col("sessions").alias("session_count")
    )
    by_signal = session_counts.frame.filter(isnotnull(SIGNAL))
    # The report needs the full cross join. Firmware totals are broadcast only if measured as small.
    grid = (
        by_signal.select(SIGNAL)
        .distinct()
        .crossJoin(session_counts.bounding(firmware_totals))
        .unionByName(by_signal, allowMissingColumns=True)
        .groupBy("firmware", SIGNAL)
        .agg(
            F.max("session_count").alias("session_count"),
            coalesce(F.max("sessions"), lit(0)).alias("sessions_with_signal"),
        )
    )
    return grid.withColumn(
        "coverage", col("sessions_with_signal") / col("session_count")
    )


def compute_volume_rollup(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count messages, sessions and signals per day and vehicle, per day, and in total."""
    daily_counts = materialize(
        filter_valid_times(messages)
        .groupBy(utc_day(TIME).alias("event_day"), SESSION, SIGNAL)
        .count()
    )
    vehicles = deduplicate_catalog(catalog).select(
        col("id").alias(SESSION), "vehicle_id"
    )

    def aggregate_level(name: str, df: DataFrame, *keys: str) -> DataFrame:
        totals = df.groupBy(*keys).agg(
            coalesce(F.sum("count"), lit(0)).alias("message_count"),
            count_distinct(SESSION).alias("session_count"),
            count_distinct(SIGNAL).alias("signal_count"),
        )
        return totals.select(lit(name).alias("level"), "*")

    return union_by_name(
        [
            aggregate_level(
                "vehicle_day",
                daily_counts.join(vehicles, SESSION, "left"),
                "event_day",
                "vehicle_id",
            ),
            aggregate_level("day", daily_counts, "event_day"),
            aggregate_level("total", daily_counts),
        ]
    )
