"""Reports based on approximate aggregation, sampling and machine learning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalyard.analytics import anomalies, limits, models, sketches
from signalyard.queries import sql
from signalyard.queries.tables import Source, open_tables
from signalyard.sources.scratch import new_scratch_path


def approx_signal_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of each numeric signal, for plausibility limits and chart ranges."""
    return sketches.estimate_signal_quantiles(open_tables(spark, source).messages)


def approx_distinct_readings(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Estimate distinct value and session counts per signal, daily and overall.

    Also writes the daily sketches.
    """
    path = output_path or new_scratch_path(spark, "daily-sketches")
    sketches_df = sketches.daily_sketches(open_tables(spark, source).messages)
    sketches_df.write.parquet(path)
    return sketches.estimate_distinct_counts(
        spark.read.schema(sketches_df.schema).parquet(path)
    )


def approx_frequent_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find the (signal, value) pairs that account for at least 0.5% of all messages."""
    return sketches.find_frequent_values(open_tables(spark, source).messages)


APPROX_FREQUENT_VALUES_SQL = """
SELECT signal_name, value, count(*) AS estimated_count,
       (sum(count(*)) OVER ())::BIGINT AS total_count
FROM messages WHERE signal_name IS NOT NULL AND value IS NOT NULL GROUP BY signal_name, value
QUALIFY estimated_count * 200 >= total_count"""


def sample_messages_per_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Take a stratified sample of 100 messages per signal, so that rare signals are represented."""
    return sketches.sample_per_signal(open_tables(spark, source).messages)


def robust_signal_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each signal's normal range after clipping outliers at four standard deviations."""
    return limits.compute_sigma_clipped_limits(open_tables(spark, source).messages)


_CLIPPED = ",\n".join(
    f"""kept_{iteration + 1} AS MATERIALIZED (
    SELECT * FROM kept_{iteration} WINDOW signal AS (PARTITION BY signal_name)
    QUALIFY min(v) OVER signal = max(v) OVER signal
            OR abs(v - avg(v) OVER signal) <= 4 * stddev_pop(v) OVER signal)"""
    for iteration in range(10)
)
_SIZES = " UNION ALL ".join(
    f"SELECT signal_name, count(*) AS n FROM kept_{iteration} GROUP BY ALL"
    for iteration in range(11)
)
ROBUST_SIGNAL_LIMITS_SQL = f"""
WITH {sql.PARSED_CTE},
kept_0 AS (SELECT signal_name, v FROM parsed WHERE signal_name IS NOT NULL AND v IS NOT NULL),
{_CLIPPED},
sizes AS (
    SELECT signal_name, (count(DISTINCT n) - 1)::INTEGER AS rounds, min(n) AS kept_count,
           max(n) - min(n) AS dropped_count
    FROM ({_SIZES}) GROUP BY signal_name)
SELECT signal_name, rounds, kept_count, dropped_count, avg(v) AS mean_value,
       stddev_pop(v) AS stddev_value,
       min(v) AS low_limit, max(v) AS high_limit
FROM sizes JOIN kept_10 USING (signal_name) GROUP BY ALL"""


def estimate_session_size(spark: SparkSession, source: Source) -> DataFrame:
    """Predict sizes for files that have none, and for a 20% holdout set to measure accuracy."""
    tables = open_tables(spark, source)
    return models.estimate_sizes(
        tables.files, tables.catalog, col("byte_count") % 5 == 0
    )


def cluster_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Group sessions into four clusters by usage pattern."""
    return models.cluster_sessions_by_usage(open_tables(spark, source).messages)


def virtual_fuel_sensor(spark: SparkSession, source: Source) -> DataFrame:
    """Predict fuel rate from vehicle speed, engine speed and throttle position."""
    return models.fit_virtual_sensor(open_tables(spark, source).messages)


def flag_anomalous_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sessions by how anomalous their signals or logger behaviour are."""
    tables = open_tables(spark, source)
    return anomalies.rank_anomalies(tables.messages, tables.catalog)
