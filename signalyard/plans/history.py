"""Per-session history of ingestion cycles, derived from the ledger, lake and skip reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    nullif,
    regexp_extract,
)

from signalyard.columns import PATH, column
from signalyard.plans.ingest import CycleResult, read_report
from signalyard.plans.ledger import read_recorded_sessions
from signalyard.plans.verdicts import BlockValidationCache
from signalyard.settings import IngestSettings
from signalyard.sources.lake import read_lake
from signalyard.sources.probing import DAMAGED, FILE_PROBLEMS
from signalyard.sources.scans import file_attribute, create_empty_df, union_by_name
from signalyard.sources.storage import UNIQUE_NAME_PATTERN


def read_ingested_sessions(
    spark: SparkSession, settings: IngestSettings, cycles: Sequence[CycleResult]
) -> DataFrame:
    """Return each `id` these cycles ingested, with its 1-based `cycle_no` and `message_count`.

    Messages are counted in the lake, so they must have been ingested with `source_id_col` set.
    """
    if settings.source_id_col is None:
        raise ValueError(
            "counting messages per session needs the setting source_id_col"
        )
    batch_ids = lit([cycle.batch_id or "" for cycle in cycles]).cast("array<string>")
    recorded = read_recorded_sessions(spark, settings).select(
        "id", array_position(batch_ids, col("batch_id")).cast("int").alias("cycle_no")
    )
    lake = read_lake(
        spark, settings.lake_path, settings.signal_col, [settings.source_id_col]
    )
    message_counts = lake.groupBy(column(settings.source_id_col).alias("id")).agg(
        count("*").alias("message_count")
    )
    return (
        recorded.filter("cycle_no > 0")
        .join(message_counts, "id", "left")
        .fillna({"message_count": 0})
    )


def read_rows_by_cycle(
    spark: SparkSession, lake_path: str, cycles: Sequence[CycleResult]
) -> DataFrame:
    """Return the messages these cycles added, with the 1-based cycle number as `batch_no`."""
    lake = read_lake(spark, lake_path)
    batch_ids = lit([cycle.batch_id or "" for cycle in cycles]).cast("array<string>")
    batch_id = regexp_extract(
        file_attribute(lake, "file_name"), f"^{UNIQUE_NAME_PATTERN}", 0
    )
    batch_no = array_position(batch_ids, nullif(batch_id, lit(""))).cast("int")
    return lake.withColumn("batch_no", batch_no).filter("batch_no > 0")


def read_session_history(
    spark: SparkSession, settings: IngestSettings, cycles: Sequence[CycleResult]
) -> DataFrame:
    """Return ingested sessions and those skipped for file problems, with each one's skip count."""
    reports = [read_report(spark, cycle) for cycle in cycles]
    skip_counts = (
        union_by_name([create_empty_df(spark, "id string, reason string"), *reports])
        .filter(col("reason").isin(*FILE_PROBLEMS))
        .groupBy("id")
        .agg(count("*").cast("int").alias("times_skipped"))
    )
    return (
        read_ingested_sessions(spark, settings, cycles)
        .join(skip_counts, "id", "full")
        .fillna({"times_skipped": 0, "message_count": 0})
        .select("id", "cycle_no", "times_skipped", "message_count")
    )


def read_corruption_history(
    spark: SparkSession, settings: IngestSettings, cycles: Sequence[CycleResult]
) -> DataFrame:
    """Return each `id` these cycles skipped as corrupt, with its `path` and `bad_file`.

    `times_reported` is the number of cycles that skipped it. `times_decoded` is the number of times
    its file was decoded to detect the corruption, which is 0 if the corruption is evident from the
    start or end of the file.
    """
    reports = union_by_name(
        [read_report(spark, cycle) for cycle in [CycleResult(), *cycles]]
    )
    corruption_reports = reports.filter(col("reason") == DAMAGED).groupBy(
        "id", PATH, "bad_file"
    )
    decode_failures = BlockValidationCache(spark, settings).damaged().groupBy(PATH)
    return (
        corruption_reports.agg(count("*").alias("times_reported"))
        .join(decode_failures.agg(count("*").alias("times_decoded")), PATH, "left")
        .fillna({"times_decoded": 0})
        .select("id", PATH, "bad_file", "times_reported", "times_decoded")
    )
