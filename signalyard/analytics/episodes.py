"""Things that happen in a series: states, episodes, dropouts, spikes and faults."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    stddev_samp,
    when,
)

from signalyard.columns import SESSION, SIGNAL, TIME, VALUE
from signalyard.functions.times import bucket
from signalyard.operators.quantiles import exact_percentiles
from signalyard.operators.series import (
    SERIES_KEYS,
    filter_series_messages,
    filter_numeric_values,
    to_numeric_points,
    with_row_lookback,
    runs,
    to_points,
)
from signalyard.sources.scratch import materialize, materialize_with_metrics

# The part of a tile that lies on one side of a window's border.
_HALF_WINDOW_KEYS = (SESSION, "tile", "side")


def compute_state_intervals(messages: DataFrame) -> DataFrame:
    """Each series as the intervals in which its text stays the same, such as gears and modes."""
    points = to_points(
        filter_series_messages(messages.filter(isnotnull(VALUE))), messages.count()
    )
    return runs(points, SERIES_KEYS, VALUE).select(
        *SERIES_KEYS, "start_time", VALUE, "last_time", "end_time", "point_count"
    )


def find_episodes_above(
    messages: DataFrame,
    signal: str,
    limit: float,
    max_gap_seconds: float = 30,
    min_points: int = 2,
) -> DataFrame:
    """The stretches in which a signal stays above a limit without falling silent."""
    points = to_numeric_points(messages.filter(col(SIGNAL) == signal))
    totals = {"peak_value": (F.max, VALUE), "value_sum": (F.sum, VALUE)}
    judged = points.withColumn("is_above", col(VALUE) > limit)
    found = runs(judged, [SESSION], "is_above", max_gap_seconds, totals)
    return found.filter(col("is_above") & (col("point_count") >= min_points)).select(
        SESSION,
        "start_time",
        col("last_time").alias("end_time"),
        "point_count",
        "peak_value",
        (col("value_sum") / col("point_count")).alias("mean_value"),
    )


def find_dropouts(messages: DataFrame, factor: float = 2.5) -> DataFrame:
    """Gaps in a series that are over `factor` times the signal's median gap across all sessions."""
    times = filter_series_messages(messages).select(*SERIES_KEYS, TIME).distinct()
    linked = with_row_lookback(
        times, SERIES_KEYS, 1, lambda window: {"gap_start": lag(TIME).over(window)}
    )
    ends = linked.filter("gap_start IS NOT NULL").selectExpr(
        *SERIES_KEYS, "gap_start", f"{TIME} AS gap_end"
    )
    gaps = materialize(ends).selectExpr("*", "gap_end - gap_start AS gap_seconds")
    periods = materialize_with_metrics(
        exact_percentiles(gaps, SIGNAL, "gap_seconds", {"usual_period": 50})
    )
    is_long = col("gap_seconds") > factor * col("usual_period")
    return (
        gaps.join(periods.join_side, SIGNAL)
        .filter(is_long)
        .select(*gaps.columns, "usual_period")
    )


def find_spikes(
    messages: DataFrame, history_points: int = 8, deviations: float = 6
) -> DataFrame:
    """Points that lie far from the mean of the points just before them.

    A history that is incomplete or constant has no meaningful spread, and flags nothing.
    """

    def history(window: WindowSpec) -> dict[str, Column]:
        before = window.rowsBetween(-history_points, -1)
        is_full = lag(TIME, history_points).over(window).isNotNull()
        return {
            "history_mean": avg(VALUE).over(before),
            # The running update behind stddev gives exactly 0 if all values are equal.
            "history_stddev": when(is_full, stddev_samp(VALUE).over(before)),
        }

    spread = col("history_stddev")
    is_spike = (spread > 0) & (
        F.abs(col(VALUE) - col("history_mean")) > deviations * spread
    )
    return with_row_lookback(
        to_numeric_points(messages), SERIES_KEYS, history_points, history
    ).filter(is_spike)


def summarize_trigger_context(
    messages: DataFrame,
    trigger: str = "fault_code",
    before_seconds: int = 60,
    after_seconds: int = 30,
) -> DataFrame:
    """For each message of the `trigger` signal, what every other numeric series did around it.

    Joining faults to points would grow with the product of the two. Instead time is cut into tiles
    as wide as the window, so that each window is the end of one tile and the start of the next. A
    running aggregate from that shared border outwards then answers all faults of a tile at once.
    """
    width = before_seconds + after_seconds
    faults = (
        filter_series_messages(
            messages.filter((col(SIGNAL) == trigger) & isnotnull(VALUE))
        )
        .select(SESSION, col(TIME).alias("fault_time"), col(VALUE).alias("fault_code"))
        .distinct()
        .withColumn("first_tile", bucket("fault_time", width, -before_seconds))
    )
    # `outwards` grows with the distance from the border: it is the time, negated before the border.
    halves = materialize_with_metrics(
        faults.selectExpr(
            SESSION,
            "fault_time",
            "fault_code",
            f"""stack(2, first_tile, -1, {before_seconds} - fault_time,
                         first_tile + 1, 1, fault_time + {after_seconds})
                AS (tile, side, outwards)""",
        )
    )
    points = materialize(
        filter_numeric_values(
            filter_series_messages(messages.filter(col(SIGNAL) != trigger))
        )
        .withColumn("tile", bucket(TIME, width))
        .join(
            halves.bounding(halves.frame.select(*_HALF_WINDOW_KEYS).distinct()),
            [SESSION, "tile"],
        )
        .groupBy(*_HALF_WINDOW_KEYS, SIGNAL, expr(f"side * {TIME} AS outwards"))
        .agg(F.max(VALUE).alias(VALUE))
    )
    ends = (
        points.select(*_HALF_WINDOW_KEYS, SIGNAL)
        .distinct()
        .join(halves.join_side, list(_HALF_WINDOW_KEYS))
    )
    return (
        _compute_running_aggregates(ends, points)
        .groupBy(SESSION, "fault_time", "fault_code", SIGNAL)
        .agg(
            F.sum("count").alias("point_count"),
            F.min("min").alias("min_value"),
            F.max("max").alias("max_value"),
            (F.sum("sum") / F.sum("count")).alias("mean_value"),
        )
    )


def _compute_running_aggregates(ends: DataFrame, points: DataFrame) -> DataFrame:
    """The ends of half windows, with the aggregates of the points from the border up to them."""
    # At equal distance points come first, as both ends of a window belong to it.
    outwards = Window.partitionBy(*_HALF_WINDOW_KEYS, SIGNAL).orderBy(
        "outwards", isnull(VALUE)
    )
    so_far = outwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggregates = {"count": count, "min": F.min, "max": F.max, "sum": F.sum}
    running = {
        name: aggregate(VALUE).over(so_far) for name, aggregate in aggregates.items()
    }
    merged = points.unionByName(ends, allowMissingColumns=True).withColumns(running)
    return merged.filter(f"{VALUE} IS NULL AND count > 0")
