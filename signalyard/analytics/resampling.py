"""Resample and align irregular time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    last,
    max_by,
    min_by,
    sequence,
    when,
)

from signalyard.columns import SESSION, SIGNAL, TIME, VALUE
from signalyard.functions.times import bucket
from signalyard.operators.series import (
    SERIES_KEYS,
    filter_series_messages,
    filter_numeric_values,
    to_numeric_points,
    with_time_lookback,
    to_slotted_points,
)


def downsample(
    messages: DataFrame, seconds: int = 60, start_col: str = "minute_start"
) -> DataFrame:
    """Compute the count, min, max, mean, first and last value of each numeric series per interval."""
    return (
        to_slotted_points(
            filter_numeric_values(filter_series_messages(messages)),
            seconds,
            messages.count(),
        )
        .groupBy(*SERIES_KEYS, "slot")
        .agg(
            (col("slot") * seconds).alias("start"),
            count("*").alias("point_count"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
            avg(VALUE).alias("mean_value"),
            min_by(VALUE, TIME).alias("first_value"),
            max_by(VALUE, TIME).alias("last_value"),
        )
        .drop("slot")
        .withColumnRenamed("start", start_col)
    )


def align_wide(
    messages: DataFrame,
    anchor: str,
    others: Sequence[str],
    max_age_seconds: float = 120,
) -> DataFrame:
    """Return one row per `anchor` point, with each other signal's last value within the max age.

    This is an as-of join, implemented as a single window over the pivoted signals to avoid a range
    join. Values never come from a later time or from another session.
    """
    signals = [anchor, *others]
    value_cols = [f"_signal_{i}" for i in range(len(signals))]
    pivoted = (
        filter_numeric_values(
            filter_series_messages(messages.filter(col(SIGNAL).isin(signals)))
        )
        .groupBy(SESSION, TIME)
        .agg(
            *(
                F.max(when(col(SIGNAL) == name, col(VALUE))).alias(value_col)
                for name, value_col in zip(signals, value_cols, strict=True)
            )
        )
    )

    def forward_fill(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        def get_recent_value(value_col: str) -> Column:
            last_seen_at = F.max(when(isnotnull(value_col), col(TIME))).over(
                running_window
            )
            return when(
                col(TIME) - last_seen_at <= max_age_seconds,
                last(value_col, True).over(running_window),
            )

        return {value_col: get_recent_value(value_col) for value_col in value_cols[1:]}

    aligned = with_time_lookback(pivoted, [SESSION], max_age_seconds, forward_fill)
    return (
        aligned.filter(isnotnull(value_cols[0]))
        .select(SESSION, TIME, *value_cols)
        .toDF(SESSION, TIME, *signals)
    )


def interpolate(
    messages: DataFrame, step_seconds: int = 30, max_gap_seconds: float = 120
) -> DataFrame:
    """Linearly interpolate each numeric series at multiples of `step_seconds`.

    Values are never extrapolated, and gaps longer than `max_gap_seconds` are not filled.
    """
    time = col(TIME)
    value = col(VALUE)
    grid_time = col("grid_time")
    first_step = coalesce(
        bucket("previous_time", step_seconds) + 1, ceil(time / step_seconds)
    )
    last_step = bucket(TIME, step_seconds)
    grid_points = (
        _build_segments(messages, max_gap_seconds)
        .filter(first_step <= last_step)
        .withColumn("grid_time", explode(sequence(first_step, last_step)))
        .withColumn("grid_time", grid_time * step_seconds)
    )
    fraction = (grid_time - col("previous_time")) / (time - col("previous_time"))
    interpolated = col("previous_value") + (value - col("previous_value")) * fraction
    return grid_points.select(
        *SERIES_KEYS,
        grid_time,
        when(grid_time == time, value).otherwise(interpolated).alias(VALUE),
    )


def compute_time_weighted_means(
    messages: DataFrame, max_gap_seconds: float = 120
) -> DataFrame:
    """Compute the trapezoidal integral and time-weighted mean of each numeric series.

    The integral of a speed is a distance, and the mean isn't biased by uneven sampling.
    """
    duration = col(TIME) - col("previous_time")
    totals = (
        _build_segments(messages, max_gap_seconds)
        .filter(isnotnull("previous_time"))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("segment_count"),
            F.sum(duration).alias("covered_seconds"),
            F.sum(duration * ((col(VALUE) + col("previous_value")) / 2)).alias(
                "integral"
            ),
        )
    )
    return totals.withColumn("weighted_mean", col("integral") / col("covered_seconds"))


def _build_segments(messages: DataFrame, max_gap_seconds: float) -> DataFrame:
    """Pair each point with its predecessor. `previous_time` is null if the gap exceeds the limit."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        previous_time = lag(TIME).over(window)
        return {
            "previous_time": when(
                col(TIME) - previous_time <= max_gap_seconds, previous_time
            ),
            "previous_value": lag(VALUE).over(window),
        }

    return with_time_lookback(
        to_numeric_points(messages), SERIES_KEYS, max_gap_seconds, build_lag_columns
    )
