"""Time series reports on the signals."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.analytics import correlation, episodes, resampling
from signalyard.queries import sql
from signalyard.queries.tables import Source, open_tables

SPEED = "vehicle_speed"
ENGINE_SIGNALS = ("engine_rpm", "throttle_pos", "fuel_rate", "coolant_temp")
SPEED_LIMIT = 120


def downsample_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Downsample each numeric signal to one row per session and minute."""
    return resampling.downsample(open_tables(spark, source).messages)


DOWNSAMPLE_SIGNALS_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT db_catalog_key, signal_name, floor(t / 60)::BIGINT * 60 AS minute_start,
       count(*) AS point_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, arg_min(v, t) AS first_value,
       arg_max(v, t) AS last_value
FROM points GROUP BY ALL"""


def align_signals_wide(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each speed reading to the last known value of each engine signal."""
    return resampling.align_wide(
        open_tables(spark, source).messages, SPEED, ENGINE_SIGNALS
    )


_LAST_KNOWN = ", ".join(f"""(SELECT arg_max(o.v, o.t) FROM points o
        WHERE o.signal_name = '{name}' AND o.db_catalog_key = p.db_catalog_key
          AND o.t BETWEEN p.t - 120 AND p.t) AS {name}""" for name in ENGINE_SIGNALS)
ALIGN_SIGNALS_WIDE_SQL = f"""
WITH {sql.POINTS_CTE}
SELECT db_catalog_key, t AS event_time, v AS {SPEED}, {_LAST_KNOWN}
FROM points p WHERE signal_name = '{SPEED}'"""


def resample_interpolated(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each numeric signal to a common 30-second grid using linear interpolation."""
    return resampling.interpolate(open_tables(spark, source).messages)


_SEGMENTS = f"""{sql.POINTS_CTE},
segments AS (
    SELECT *, lag(t) OVER series AS t0, lag(v) OVER series AS v0 FROM points
    WINDOW series AS ({sql.SERIES_WINDOW}) QUALIFY t - t0 <= 120)"""

RESAMPLE_INTERPOLATED_SQL = f"""
WITH {_SEGMENTS}
SELECT db_catalog_key, signal_name, t::BIGINT AS grid_time, v AS value FROM points WHERE t % 30 = 0
UNION ALL
SELECT db_catalog_key, signal_name, g, v0 + (v - v0) * (g - t0) / (t - t0)
FROM (SELECT *, unnest(range(floor(t0 / 30)::BIGINT * 30, ceil(t)::BIGINT, 30)) AS g FROM segments)
WHERE g > t0 AND g < t"""


def time_weighted_means(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the integral and time-weighted mean of each numeric signal per session."""
    return resampling.compute_time_weighted_means(open_tables(spark, source).messages)


TIME_WEIGHTED_MEANS_SQL = f"""
WITH {_SEGMENTS}
SELECT db_catalog_key, signal_name, count(*) AS segment_count, sum(t - t0) AS covered_seconds,
       sum((t - t0) * (v + v0) / 2) AS integral, integral / covered_seconds AS weighted_mean
FROM segments GROUP BY db_catalog_key, signal_name"""


def signal_dropouts(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps between readings that exceed 2.5 times the signal's median sampling interval."""
    return episodes.find_dropouts(open_tables(spark, source).messages)


SIGNAL_DROPOUTS_SQL = f"""
WITH {sql.TIMED_CTE},
gaps AS (
    SELECT db_catalog_key, signal_name, lag(t) OVER ({sql.SERIES_WINDOW}) AS gap_start, t AS gap_end,
           gap_end - gap_start AS gap_seconds
    FROM (SELECT DISTINCT db_catalog_key, signal_name, t FROM timed) QUALIFY gap_start IS NOT NULL),
periods AS (
    SELECT signal_name, list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS usual_period
    FROM gaps GROUP BY signal_name)
SELECT gaps.*, usual_period FROM gaps JOIN periods USING (signal_name)
WHERE gap_seconds > 2.5 * usual_period"""


def state_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse each signal's consecutive equal values into intervals."""
    return episodes.compute_state_intervals(open_tables(spark, source).messages)


STATE_INTERVALS_SQL = f"""
WITH {sql.TIMED_CTE},
states AS (
    SELECT db_catalog_key, signal_name, t, max(value) AS value FROM timed WHERE value IS NOT NULL
    GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER ({sql.SERIES_WINDOW})
              - row_number() OVER (PARTITION BY db_catalog_key, signal_name, value ORDER BY t)
                  AS run
    FROM states)
SELECT db_catalog_key, signal_name, min(t) AS start_time, value, max(t) AS last_time,
       lead(min(t)) OVER (PARTITION BY db_catalog_key, signal_name ORDER BY min(t)) AS end_time,
       count(*) AS point_count
FROM numbered GROUP BY db_catalog_key, signal_name, value, run"""


def threshold_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find episodes in which the vehicle speed exceeded 120 km/h."""
    return episodes.find_episodes_above(
        open_tables(spark, source).messages, SPEED, SPEED_LIMIT
    )


THRESHOLD_EPISODES_SQL = f"""
WITH {sql.POINTS_CTE},
marked AS (
    SELECT *, lag(v) OVER series > {SPEED_LIMIT} AND t - lag(t) OVER series <= 30 AS continues
    FROM points WHERE signal_name = '{SPEED}' WINDOW series AS ({sql.SERIES_WINDOW})),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER ({sql.SERIES_WINDOW}) AS episode
    FROM marked WHERE v > {SPEED_LIMIT})
SELECT db_catalog_key, min(t) AS start_time, max(t) AS end_time, count(*) AS point_count,
       max(v) AS peak_value, avg(v) AS mean_value
FROM numbered GROUP BY db_catalog_key, episode HAVING count(*) >= 2"""


def rolling_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Find readings more than six standard deviations from their signal's rolling mean."""
    return episodes.find_spikes(open_tables(spark, source).messages)


ROLLING_SPIKES_SQL = f"""
WITH {sql.POINTS_CTE},
histories AS (
    SELECT *, list(v) OVER ({sql.SERIES_WINDOW} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS history
    FROM points)
SELECT db_catalog_key, signal_name, t AS event_time, v AS value, list_avg(history) AS history_mean,
       list_stddev_samp(history) AS history_stddev
FROM histories
WHERE len(history) = 8 AND list_unique(history) > 1
    AND abs(v - history_mean) > 6 * history_stddev"""


def fault_context(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each numeric signal from 60 seconds before to 30 seconds after each fault code."""
    return episodes.summarize_trigger_context(open_tables(spark, source).messages)


FAULT_CONTEXT_SQL = f"""
WITH {sql.POINTS_CTE},
faults AS (
    SELECT DISTINCT db_catalog_key, t AS fault_time, value AS fault_code FROM timed
    WHERE signal_name = 'fault_code' AND value IS NOT NULL)
SELECT db_catalog_key, fault_time, fault_code, signal_name, count(*) AS point_count,
       min(v) AS min_value,
       max(v) AS max_value, avg(v) AS mean_value
FROM faults JOIN points USING (db_catalog_key)
WHERE signal_name != 'fault_code' AND t BETWEEN fault_time - 60 AND fault_time + 30 GROUP BY ALL"""


def signal_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise Pearson correlations between the per-minute means of numeric signals."""
    return correlation.compute_correlations(open_tables(spark, source).messages)


SIGNAL_CORRELATIONS_SQL = f"""
WITH {sql.TIMED_CTE},
cells AS (
    SELECT db_catalog_key, floor(t / 60) AS minute, signal_name,
           CASE WHEN min(v) = max(v) THEN min(v) ELSE avg(v) END AS v
    FROM (SELECT db_catalog_key, signal_name, t, max(v) AS v FROM timed WHERE v != 65535
          GROUP BY ALL)
    GROUP BY db_catalog_key, minute, signal_name)
SELECT a.signal_name AS signal_a, b.signal_name AS signal_b, count(*) AS cell_count,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b USING (db_catalog_key, minute)
WHERE a.signal_name < b.signal_name GROUP BY signal_a, signal_b HAVING count(*) >= 30"""
