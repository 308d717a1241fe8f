"""Long-format time series and skew-tolerant window operations over them.

A *series* is one signal of one session, and a *point* is its value at one timestamp. One session
may hold a third of all rows, so nothing here puts a whole series into one window partition. Each
series is split into one-hour blocks, and only rows at block boundaries are combined across blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from signalyard.columns import SESSION, SIGNAL, TIME, VALUE
from signalyard.functions.text import is_number, to_double
from signalyard.functions.times import bucket, is_valid_time
from signalyard.operators.grouping import repartition_by_row_count

SERIES_KEYS = (SESSION, SIGNAL)
BLOCK_SECONDS = 3600

# Sentinel value reported by a failed sensor.
FAILED_SENSOR_VALUE = 65535.0

# Takes a time-ordered window spec and returns the columns to compute over it.
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def filter_valid_times(messages: DataFrame) -> DataFrame:
    """Keep the messages with a valid time, casting it to double."""
    return messages.filter(is_valid_time(TIME)).withColumn(TIME, to_double(TIME))


def filter_numeric_values(messages: DataFrame) -> DataFrame:
    """Keep the messages with a numeric value, casting it to double."""
    return messages.filter(is_number(VALUE)).withColumn(VALUE, to_double(VALUE))


def filter_valid_measurements(messages: DataFrame) -> DataFrame:
    """`numeric` without the readings of failed sensors."""
    return filter_numeric_values(messages).filter(col(VALUE) != FAILED_SENSOR_VALUE)


def filter_series_messages(messages: DataFrame) -> DataFrame:
    """Apply `filter_valid_times` to the messages with a non-null session and signal."""
    return filter_valid_times(messages.filter(isnotnull(SESSION) & isnotnull(SIGNAL)))


def to_points(readings: DataFrame, row_count: int | None = None) -> DataFrame:
    """Deduplicate readings to one row per series and timestamp, keeping the maximum value.

    `row_count` sizes the partitions. The raw message count is sufficient and cheap to compute.
    """
    return to_slotted_points(readings, 60, row_count).drop("slot")


def to_slotted_points(
    readings: DataFrame, slot_seconds: float, row_count: int | None = None
) -> DataFrame:
    """Like `to_points`, but add `slot`, the index of each point's time bucket of `slot_seconds`.

    Grouping by series and slot needs no further shuffle, unless a slot is longer than a block.
    """
    keys = [*SERIES_KEYS, "slot"]
    slotted_df = readings.select(
        *SERIES_KEYS, bucket(TIME, slot_seconds).alias("slot"), TIME, VALUE
    )
    partition_keys = keys if slot_seconds <= BLOCK_SECONDS else [*keys, TIME]
    partitioned_df = repartition_by_row_count(
        slotted_df,
        partition_keys,
        slotted_df.count() if row_count is None else row_count,
    )
    return partitioned_df.groupBy(*keys, TIME).agg(F.max(VALUE).alias(VALUE))


def to_numeric_points(messages: DataFrame) -> DataFrame:
    """Return the points of all numeric series."""
    return to_points(
        filter_numeric_values(filter_series_messages(messages)), messages.count()
    )


def with_time_lookback(
    points: DataFrame,
    keys: Sequence[str],
    lookback_seconds: float,
    columns: WindowColumns,
) -> DataFrame:
    """Add window columns that look back at most `lookback_seconds`.

    The trailing points of each block are replicated into the next block. Points older than the
    lookback may or may not be in the window.
    """
    block_seconds = max(BLOCK_SECONDS, 4 * lookback_seconds)
    own_block = bucket(TIME, block_seconds)
    overlap_block = bucket(TIME, block_seconds, lookback_seconds)
    blocks = when(own_block == overlap_block, array(own_block)).otherwise(
        array(own_block, overlap_block)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(TIME)
    windowed_df = points.withColumn("_block", explode(blocks)).withColumns(
        columns(block_window)
    )
    return windowed_df.filter(col("_block") == own_block).drop("_block")


def with_row_lookback(
    points: DataFrame, keys: Sequence[str], lookback_rows: int, columns: WindowColumns
) -> DataFrame:
    """Add window columns that need the preceding `lookback_rows` points, regardless of their age.

    For most points, these are in the same block. The leading points of each block are recomputed
    over a series-wide window containing only the first and last `lookback_rows` points per block.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(TIME)
    flagged_df = _with_time_block(points).withColumns(
        {
            "_is_head": lag(TIME, lookback_rows).over(block_window).isNull(),
            "_is_tail": lead(TIME, lookback_rows).over(block_window).isNull(),
            **columns(block_window),
        }
    )
    boundary_df = flagged_df.filter("_is_head OR _is_tail").select(
        *points.columns, "_is_head"
    )
    series_window = Window.partitionBy(*keys).orderBy(TIME)
    head_df = boundary_df.withColumns(columns(series_window)).filter("_is_head")
    non_head_df = flagged_df.filter("NOT _is_head").drop("_block", "_is_tail")
    return non_head_df.unionByName(head_df).drop("_is_head")


def runs(
    points: DataFrame,
    keys: Sequence[str],
    state_col: str,
    max_gap_seconds: float = float("inf"),
    aggregations: Mapping[str, tuple[Callable[[str], Column], str]] | None = None,
) -> DataFrame:
    """Return one row per run of consecutive points with the same non-null `state_col`.

    A gap longer than `max_gap_seconds` also ends a run. Each run has `start_time`, `last_time`,
    `point_count`, and the next run's start as `end_time`. `aggregations` maps extra output names to
    (function, column) pairs; each function must be able to merge its own partial results, like
    `F.sum` and `F.max`. Runs are detected per block and then merged across block boundaries.
    """
    aggregations = aggregations or {}

    def assign_run_ids(
        df: DataFrame,
        window: WindowSpec,
        start_col: str,
        end_col: str,
        can_merge: Column,
    ):
        continues_run = (
            can_merge
            & (lag(state_col).over(window) == col(state_col))
            & (col(start_col) - lag(end_col).over(window) <= max_gap_seconds)
        )
        flagged_df = df.withColumns(
            {
                "_starts": when(continues_run, 0).otherwise(1),
                "_next": lead(start_col).over(window),
            }
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return flagged_df.withColumn("_run", F.sum("_starts").over(cumulative_window))

    block_window = Window.partitionBy(*keys, "_block").orderBy(TIME)
    block_runs_df = (
        assign_run_ids(_with_time_block(points), block_window, TIME, TIME, lit(True))
        .groupBy(*keys, "_block", "_run", state_col)
        .agg(
            F.min(TIME).alias("start_time"),
            F.max(TIME).alias("last_time"),
            max_by("_next", TIME).alias("end_time"),
            count("*").alias("point_count"),
            *(
                agg_fn(source_col).alias(name)
                for name, (agg_fn, source_col) in aggregations.items()
            ),
        )
        .withColumn("_is_first", col("_run") == 1)
    )
    is_boundary_run = col("_is_first") | isnull("end_time")
    series_window = Window.partitionBy(*keys).orderBy("start_time")
    merged_df = (
        assign_run_ids(
            block_runs_df.filter(is_boundary_run),
            series_window,
            "start_time",
            "last_time",
            col("_is_first"),
        )
        .groupBy(*keys, "_run", state_col)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("last_time").alias("last_time"),
            max_by(coalesce("end_time", "_next"), "start_time").alias("end_time"),
            F.sum("point_count").alias("point_count"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()),
        )
        .drop("_run")
    )
    return merged_df.unionByName(
        block_runs_df.filter(~is_boundary_run).select(*merged_df.columns)
    )


def _with_time_block(points: DataFrame) -> DataFrame:
    return points.withColumn("_block", bucket(TIME, BLOCK_SECONDS))
