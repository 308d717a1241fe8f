"""Reports on the lake's layout and freshness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    lit,
    struct,
    when,
)

from signalyard.columns import HASH, SESSION, SIGNAL, TIME, WRITTEN_AT
from signalyard.functions.times import SECONDS_PER_DAY, epoch_seconds
from signalyard.operators.quantiles import exact_percentiles
from signalyard.operators.series import filter_valid_times
from signalyard.sources.scratch import materialize, materialize_with_metrics


def compute_folder_statistics(lake: DataFrame) -> DataFrame:
    """Count rows, files, signals and sessions per partition folder to expose skew and small files.

    `lake` must have a `file` column that uniquely identifies each file within a partition.
    """
    dimensions = ("file", SIGNAL, SESSION)
    counts = lake.groupBy(HASH, *dimensions).count()
    dimension_counts = counts.groupingSets(
        [(HASH, dimension) for dimension in dimensions], HASH, *dimensions
    ).agg(F.sum("count").alias("rows"), (grouping("file") == 0).alias("is_file"))
    file_rows = when(col("is_file"), col("rows"))
    frequency_sort_key = when(isnotnull(SIGNAL), struct(-col("rows"), SIGNAL))
    partition_stats = dimension_counts.groupBy(HASH).agg(
        F.sum(file_rows).alias("row_count"),
        count(file_rows).alias("file_count"),
        F.max(file_rows).alias("max_file_rows"),
        count(SIGNAL).alias("signal_count"),
        count(SESSION).alias("session_count"),
        F.min(frequency_sort_key)[SIGNAL].alias("main_signal"),
    )
    materialized = materialize_with_metrics(partition_stats, total=F.sum("row_count"))
    # An unpartitioned window is safe: n rows give fewer than sqrt(2n) distinct partition sizes.
    larger_sizes_window = Window.orderBy(desc("row_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(larger_sizes_window), lit(0)) + 1
    ranks = (
        materialized.frame.groupBy("row_count")
        .count()
        .select("row_count", rank.alias("size_rank"))
    )
    row_share = col("row_count") / (materialized.metrics["total"] or 1)
    return materialized.frame.join(materialized.bounding(ranks), "row_count").select(
        HASH,
        "row_count",
        row_share.alias("row_share"),
        *partition_stats.columns[2:],
        "size_rank"
    )


def ingestion_lag(
    lake: DataFrame, late_after_seconds: float = 2 * SECONDS_PER_DAY
) -> DataFrame:
    """Summarize the lag from event time to ingestion per `written_at`, with exact percentiles."""
    lag = epoch_seconds(WRITTEN_AT) - col(TIME)
    # Materialize the lags so that the percentile passes don't have to parse the lake again.
    lags = materialize(filter_valid_times(lake).select(WRITTEN_AT, lag.alias("lag")))
    lag_stats = lags.groupBy(WRITTEN_AT).agg(
        count("*").alias("row_count"),
        count_if(col("lag") > late_after_seconds).alias("late_count"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
    )
    percentiles = exact_percentiles(
        lags, WRITTEN_AT, "lag", {"median_lag": 50, "p95_lag": 95}
    )
    return lag_stats.join(percentiles, WRITTEN_AT).select(
        WRITTEN_AT,
        "row_count",
        "late_count",
        "min_lag",
        "median_lag",
        "p95_lag",
        "max_lag",
    )
