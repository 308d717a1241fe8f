"""Estimate each signal's normal range using sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnotnull, lit, percentile_approx

from signalyard.columns import SIGNAL, VALUE
from signalyard.operators.series import filter_numeric_values
from signalyard.sources.scans import union_by_name
from signalyard.sources.scratch import materialize, materialize_with_metrics

# Centre on the median of a signal's distinct values to avoid catastrophic cancellation.
_MEAN_OFFSET_SQL = "sum(count * (value - centre)) / sum(count)"
_VARIANCE_SQL = (
    f"sum(count * pow(value - centre, 2)) / sum(count) - pow({_MEAN_OFFSET_SQL}, 2)"
)
_STATISTICS_SQL = (
    "sum(count) AS kept_count",
    f"if(min(value) = max(value), min(value), centre + {_MEAN_OFFSET_SQL}) AS mean_value",
    f"if(min(value) = max(value), 0D, sqrt(greatest({_VARIANCE_SQL}, 0D))) AS stddev_value",
    "min(value) AS low_limit",
    "max(value) AS high_limit",
)
_HAS_OUTLIERS_SQL = "keep_from > low_limit OR keep_to < high_limit"


def compute_sigma_clipped_limits(
    messages: DataFrame, z_threshold: float = 4, max_iterations: int = 10
) -> DataFrame:
    """Iteratively drop outliers from each signal and return statistics of the remaining values.

    The messages are scanned once and aggregated into counts per signal and value. The retained
    values always form an interval, so each iteration is a single aggregation over the counts of the
    signals that have not yet converged.
    """
    counts = materialize(
        filter_numeric_values(messages.filter(isnotnull(SIGNAL)))
        .groupBy(SIGNAL, VALUE)
        .count()
    )
    state = materialize_with_metrics(
        counts.groupBy(SIGNAL).agg(
            F.sum("count").alias("value_count"),
            percentile_approx(VALUE, 0.5, 100).alias("centre"),
            F.min(VALUE).alias("keep_from"),
            F.max(VALUE).alias("keep_to"),
            lit(True).alias("goes_on"),
        )
    )
    statistics = [expr(statistic) for statistic in _STATISTICS_SQL]
    # If squaring overflows, the standard deviation is not finite and no values are dropped.
    margin_sql = f"{float(z_threshold)}D * stddev_value"
    next_bounds = (
        f"greatest(low_limit, nanvl(mean_value - {margin_sql}, low_limit)) AS keep_from",
        f"least(high_limit, nanvl(mean_value + {margin_sql}, high_limit)) AS keep_to",
    )
    finished_dfs = []
    for iteration in range(max_iterations + 1):
        signal_stats = (
            counts.join(state.bounding(state.frame.filter("goes_on")), SIGNAL)
            .filter("value BETWEEN keep_from AND keep_to")
            .groupBy(SIGNAL, "value_count", "centre")
            .agg(*statistics)
            .selectExpr("*", *next_bounds, f"{iteration} AS rounds")
            .selectExpr(
                "*", f"rounds < {max_iterations} AND ({_HAS_OUTLIERS_SQL}) AS goes_on"
            )
        )
        state = materialize_with_metrics(signal_stats, unfinished=count_if("goes_on"))
        finished_dfs.append(state.frame.filter("NOT goes_on"))
        if not state.metrics["unfinished"]:
            break
    return union_by_name(finished_dfs).selectExpr(
        SIGNAL,
        "rounds",
        "kept_count",
        "value_count - kept_count AS dropped_count",
        "mean_value",
        "stddev_value",
        "low_limit",
        "high_limit",
    )
