"""Compute exact duration percentiles per key without sorting a key's values in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, inline, lit, struct, when

from signalyard.sources.scratch import materialize_with_metrics

# The difference of two valid times is a multiple of 2**-23 s below 2**31 s. Each bin width, and the
# final pass over exact values, splits the range left by the previous pass into at most 2**19 bins.
_BIN_WIDTHS = (2.0**13, 2.0**-5)
_MAX_FINAL_PASS_ROWS = 2**19


def exact_percentiles(
    df: DataFrame,
    key: str,
    duration_col: str,
    percentiles: Mapping[str, int],
    max_final_pass_rows: int = _MAX_FINAL_PASS_ROWS,
) -> DataFrame:
    """Return one row per non-null key, with a column for each entry in `percentiles`.

    `duration_col` is in seconds. Uses the nearest-rank method: the p-th percentile of n ascending
    values is the one at rank ceil(p * n / 100). A coarse histogram locates the bin containing that
    rank, and successively finer histograms refine it within that bin. Each pass shuffles only
    counts.
    """
    value = col(duration_col)
    targets = array(
        *(
            struct(lit(name).alias("_name"), lit(p).alias("_p"))
            for name, p in percentiles.items()
        )
    )
    histogram_df = (
        df.groupBy(key, floor(value / _BIN_WIDTHS[0]).alias("_bin"))
        .count()
        .select("*", inline(targets))
        .withColumn("_total", F.sum("count").over(Window.partitionBy(key, "_name")))
        .withColumn("_place", expr("greatest((_p * _total + 99) div 100, 1)"))
    )
    for width, next_width in zip(_BIN_WIDTHS, (*_BIN_WIDTHS[1:], None), strict=True):
        target_bins = materialize_with_metrics(
            _find_target_rank_bins(histogram_df, key), largest=F.max("count")
        )
        candidates_df = df.withColumn("_bin", floor(value / width)).join(
            target_bins.join_side, [key, "_bin"]
        )
        if (
            next_width is None
            or (target_bins.metrics["largest"] or 0) <= max_final_pass_rows
        ):
            break
        histogram_df = _build_histogram(candidates_df, key, floor(value / next_width))
    percentiles_df = _find_target_rank_bins(
        _build_histogram(candidates_df, key, value), key
    )
    return percentiles_df.groupBy(key).agg(
        *(
            F.max(when(col("_name") == name, col("_bin"))).alias(name)
            for name in percentiles
        )
    )


def _build_histogram(df: DataFrame, key: str, bin_expr: Column) -> DataFrame:
    return df.groupBy(key, "_name", "_place", bin_expr.alias("_bin")).count()


def _find_target_rank_bins(histogram_df: DataFrame, key: str) -> DataFrame:
    """Return the bin containing each target rank, with the rank made relative to that bin."""
    cumulative_window = (
        Window.partitionBy(key, "_name")
        .orderBy("_bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_in_bin = col("_place") - (
        F.sum("count").over(cumulative_window) - col("count")
    )
    ranked_df = histogram_df.select(
        key, "_name", "_bin", "count", rank_in_bin.alias("_place")
    )
    return ranked_df.filter("_place BETWEEN 1 AND count")
