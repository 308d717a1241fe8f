"""Streaming export of the lake to a downstream table: pass-through, quarantined or deduplicated."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from signalyard.columns import MESSAGE_COLUMNS, SESSION, SIGNAL, TIME, column
from signalyard.functions.text import is_number, to_double
from signalyard.functions.times import in_valid_range, is_valid_time, utc_day
from signalyard.operators.multiset import count_rows_per_side, null_safe_join
from signalyard.settings import ExportSettings
from signalyard.sources.scratch import materialize_with_metrics
from signalyard.sources.targets import Target
from signalyard.streaming.jobs import (
    RunningJob,
    Trigger,
    get_batch_token,
    processing_time_trigger,
    follow_batches,
    follow_lake,
    read_listed,
    start_appending,
    start_foreach_batch,
)
from signalyard.streaming.listed import follow_listed

EXPORT_SCHEMA = f"{SESSION} string, {SIGNAL} string, {TIME} double, value string"
QUARANTINE_SCHEMA = (
    f"{SESSION} string, {SIGNAL} string, {TIME} string, value string, reason string"
)

_PARTITION_COLUMN = "event_day"
_UNDATED_BUCKETS = 64


def as_exported(
    lake: DataFrame, columns: Sequence[str] = MESSAGE_COLUMNS, time_col: str = TIME
) -> DataFrame:
    """Select `columns` and cast `time_col` to double. Non-numeric strings become null."""
    return lake.select(*map(column, columns)).withColumn(time_col, to_double(time_col))


def start_export(
    spark: SparkSession,
    settings: ExportSettings,
    trigger: Trigger | None = None,
    after_step: Callable[[str], None] | None = None,
) -> RunningJob:
    """Append every lake row to the target. After a restart, only unprocessed files are exported.

    The job is stateless apart from its source offsets, so late and duplicate rows pass through
    unchanged. `after_step` is called after each step of a warehouse load.
    """
    source_args = settings.lake_path, settings.columns, settings.hash_col
    columns = [*settings.columns, *filter(None, [settings.hash_col])]
    max_files = settings.max_files_per_trigger
    transform = partial(as_exported, columns=columns, time_col=settings.time_col)
    start_query = partial(
        start_appending,
        target=settings.sink,
        checkpoint_path=settings.checkpoint_path,
        trigger=trigger or processing_time_trigger(settings.interval_seconds),
        after_step=after_step,
    )
    if not settings.follow_batches:
        return RunningJob(
            start_query(
                transform(
                    follow_lake(spark, *source_args, max_files_per_trigger=max_files)
                )
            )
        )
    if settings.sink.is_streaming:
        return RunningJob(start_query(transform(follow_listed(spark, *source_args))))
    # foreachBatch sinks can load the listed files with Spark's native reader.
    paths_stream = follow_batches(spark, settings.lake_path, max_files)
    return RunningJob(
        start_query(
            paths_stream,
            rows_of=lambda paths_df: transform(read_listed(paths_df, *source_args)),
        )
    )


def export_totals(exported_df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count and the count, min and max of finite event times for each group."""
    finite_time = when(F.abs(TIME) < float("inf"), col(TIME))
    return exported_df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count(finite_time).alias("timed_count"),
        F.min(finite_time).alias("min_time"),
        F.max(finite_time).alias("max_time"),
    )


def quarantine_reason() -> Column:
    """Return the reason a lake row fails validation, or null if it is valid."""
    return (
        when(coalesce(SESSION, lit("")) == "", "no_session")
        .when(coalesce(SIGNAL, lit("")) == "", "no_signal")
        .when(is_valid_time(TIME), lit(None))
        .when(is_number(TIME), "time_out_of_range")
        .otherwise("bad_time")
    )


def start_export_with_quarantine(
    lake: DataFrame,
    target: Target,
    quarantine: Target,
    checkpoint_path: str,
    trigger: Trigger,
) -> RunningJob:
    """Export the valid rows of a lake stream and quarantine the rest unchanged, with a reason.

    Each table has its own query and checkpoint, so a failure between the two writes does not
    create duplicates.
    """
    validated_df = lake.select(*MESSAGE_COLUMNS, quarantine_reason().alias("reason"))
    valid_df = as_exported(validated_df.filter("reason IS NULL"))
    invalid_df = validated_df.filter("reason IS NOT NULL")
    return RunningJob(
        start_appending(valid_df, target, f"{checkpoint_path}/target", trigger),
        start_appending(
            invalid_df, quarantine, f"{checkpoint_path}/quarantine", trigger
        ),
    )


def count_export_outcomes(
    spark: SparkSession, target: Target, quarantine: Target
) -> DataFrame:
    """Count rows by signal and outcome, which is either `exported` or the quarantine reason."""
    exported_df = target.read(spark, EXPORT_SCHEMA).select(
        lit("exported").alias("outcome"), SIGNAL
    )
    quarantined_df = quarantine.read(spark, QUARANTINE_SCHEMA).select("reason", SIGNAL)
    return (
        exported_df.union(quarantined_df)
        .groupBy("outcome", SIGNAL)
        .agg(count("*").alias("row_count"))
    )


def start_deduplicated_export(
    lake: DataFrame, target_path: str, checkpoint_path: str, trigger: Trigger
) -> RunningJob:
    """Export each distinct message in a lake stream once, no matter how late duplicates arrive.

    Unbounded lateness rules out a watermark, and a state store would have to hold a full copy of
    the lake. Instead, each micro-batch is deduplicated against the target, which is partitioned by
    event day, reading only the affected days and sessions. Rows without a valid time occur in
    almost every micro-batch, so they are hashed by session into separate partitions.
    """
    target = Target(target_path, partition_by=(_PARTITION_COLUMN,))

    def get_new_rows(batch_df: DataFrame) -> DataFrame:
        undated_bucket = concat(
            lit("undated-"), pmod(xxhash64(SESSION), lit(_UNDATED_BUCKETS))
        )
        event_day = when(in_valid_range(TIME), utc_day(TIME).cast("string"))
        incoming_df = batch_df.withColumn(
            _PARTITION_COLUMN, coalesce(event_day, undated_bucket)
        )
        # Valid times span fewer than 12,000 days, which bounds the size of the collected set.
        partition_dirs = expr(
            f"collect_set(concat('{_PARTITION_COLUMN}=', {_PARTITION_COLUMN}))"
        )
        affected_keys = materialize_with_metrics(
            incoming_df.select(SESSION, _PARTITION_COLUMN).distinct(),
            folders=partition_dirs,
        )
        target_df = target.read_partitions(
            incoming_df.sparkSession,
            incoming_df.schema,
            affected_keys.metrics["folders"],
        )
        existing_df = null_safe_join(
            target_df,
            affected_keys.join_side,
            [SESSION, _PARTITION_COLUMN],
            "left_semi",
        )
        new_df = count_rows_per_side(
            incoming_df, existing_df, ("arrived", "sent")
        ).filter("sent = 0")
        return new_df.select(*incoming_df.columns).hint("rebalance", _PARTITION_COLUMN)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = get_batch_token(batch_df.sparkSession, checkpoint_path, batch_id)
        target.append_once(batch_df.sparkSession, token, lambda: get_new_rows(batch_df))

    return RunningJob(
        start_foreach_batch(as_exported(lake), write_batch, checkpoint_path, trigger)
    )


def read_deduplicated_export(spark: SparkSession, target_path: str) -> DataFrame:
    """Read the rows written by `start_deduplicated_export`."""
    return (
        Target(target_path)
        .read(spark, f"{EXPORT_SCHEMA}, {_PARTITION_COLUMN} string")
        .drop(_PARTITION_COLUMN)
    )
