"""Reports that profile, clean and sort the messages in the session files."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.analytics import cleaning, overlap, profiles
from signalyard.plans.audit import sort_canonically
from signalyard.queries import sql
from signalyard.queries.tables import Source, open_tables
from signalyard.sources.scratch import new_scratch_path


def sort_messages_canonical(spark: SparkSession, source: Source) -> DataFrame:
    """Return all messages with row numbers in lexicographic order."""
    return sort_canonically(open_tables(spark, source).messages)


SORT_MESSAGES_CANONICAL_SQL = f"""
SELECT row_number() OVER (ORDER BY db_catalog_key NULLS FIRST, signal_name NULLS FIRST,
                          event_time NULLS FIRST, value NULLS FIRST) AS position, {sql.MESSAGE}
FROM messages"""


def hash_signal_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each signal name's partition key and the number of names that hash to it."""
    return profiles.summarize_name_hashes(open_tables(spark, source).messages)


HASH_SIGNAL_NAMES_SQL = f"""
WITH {sql.hashes("messages")}
SELECT signal_name, hash AS hash_signal_name, count(*) AS message_count,
       count(*) OVER (PARTITION BY hash) AS names_in_folder
FROM messages JOIN hashes USING (signal_name) GROUP BY signal_name, hash"""


def signal_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find signal names that differ only in case, surrounding whitespace or Unicode form."""
    return profiles.find_name_variants(open_tables(spark, source).messages)


SIGNAL_NAME_VARIANTS_SQL = f"""
WITH {sql.hashes("messages")},
names AS (
    SELECT signal_name,
           translate(trim(nfc_normalize(signal_name), ' ' || chr(9) || chr(10) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal_name,
           hash AS hash_signal_name, count(*) AS message_count
    FROM messages JOIN hashes USING (signal_name) GROUP BY signal_name, hash)
SELECT *, first(signal_name)
    OVER (PARTITION BY normal_name ORDER BY message_count DESC, signal_name) AS main_name
FROM names QUALIFY count(*) OVER (PARTITION BY normal_name) > 1"""


def signal_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the volume, data quality and value range of each signal."""
    return profiles.profile_signals(open_tables(spark, source).messages)


SIGNAL_PROFILE_SQL = f"""
WITH {sql.PARSED_CTE}
SELECT signal_name, count(*) AS message_count, count(DISTINCT db_catalog_key) AS session_count,
       count(*) - count(t) AS bad_time_count, count(*) - count(value) AS null_count,
       count(v) AS numeric_count, count(value) - count(v) AS text_count, min(v) AS min_value,
       max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS stddev_value,
       max(length(value))::INTEGER AS max_length
FROM parsed GROUP BY signal_name"""


def session_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each session's time range and its message and signal counts."""
    return profiles.summarize_sessions(open_tables(spark, source).messages)


SESSION_SUMMARY_SQL = f"""
WITH {sql.PARSED_CTE}
SELECT db_catalog_key, count(*) AS message_count,
       count(DISTINCT [signal_name, event_time, value]) AS distinct_count,
       count(DISTINCT signal_name) AS signal_count, min(t) AS start_time, max(t) AS end_time,
       max(t) - min(t) AS duration, count(*) - count(t) AS bad_time_count
FROM parsed WHERE db_catalog_key IS NOT NULL GROUP BY db_catalog_key"""


def signal_coverage_by_firmware(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of sessions that contain each signal, per firmware version."""
    tables = open_tables(spark, source)
    return profiles.compute_coverage_by_firmware(tables.catalog, tables.messages)


SIGNAL_COVERAGE_BY_FIRMWARE_SQL = f"""
WITH {sql.ENTRIES_CTE},
sent AS (SELECT DISTINCT id, firmware, signal_name FROM entries JOIN messages USING (path)),
sessions AS (SELECT id, firmware, list(signal_name) AS names FROM sent GROUP BY ALL),
checked AS (
    SELECT *, unnest((SELECT list(DISTINCT signal_name) FROM sent)) AS signal_name FROM sessions)
SELECT firmware, signal_name, count(*) AS session_count,
       count(*) FILTER (list_contains(names, signal_name)) AS sessions_with_signal,
       sessions_with_signal / session_count AS coverage
FROM checked WHERE signal_name IS NOT NULL GROUP BY firmware, signal_name"""


def fleet_volume_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up message volume by day and vehicle, with daily subtotals and a grand total."""
    tables = open_tables(spark, source)
    return profiles.compute_volume_rollup(tables.messages, tables.catalog)


FLEET_VOLUME_ROLLUP_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.PARSED_CTE}
SELECT ['vehicle_day', 'day', NULL, 'total'][grouping(event_day, vehicle_id) + 1] AS level,
       event_day,
       vehicle_id, count(*) AS message_count, count(DISTINCT db_catalog_key) AS session_count,
       count(DISTINCT signal_name) AS signal_count
FROM (SELECT *, {sql.utc_day("t")} AS event_day FROM parsed WHERE t IS NOT NULL)
LEFT JOIN entries ON id = db_catalog_key GROUP BY ROLLUP (event_day, vehicle_id)"""


def resolve_repeated_readings(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Deduplicate readings by session, signal and event time, and write them in the lake layout."""
    path = output_path or new_scratch_path(spark, "clean-lake")
    return cleaning.write_deduplicated_readings(
        open_tables(spark, source).messages, path
    )


RESOLVE_REPEATED_READINGS_SQL = f"""
WITH {sql.TIMED_CTE}
SELECT db_catalog_key, signal_name, t AS event_time, max(value) AS value, count(*) AS copies,
       count(DISTINCT value) > 1 AS conflicting
FROM timed GROUP BY db_catalog_key, signal_name, t"""


def repair_event_times(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each message's event time to epoch seconds, detecting its original format."""
    return cleaning.normalize_timestamps(open_tables(spark, source).messages)


REPAIR_EVENT_TIMES_SQL = f"""
WITH readings AS (
    SELECT *, {sql.number("event_time")} AS n,
           try_strptime(trim(event_time, ' '), '%Y-%m-%d %H:%M:%S') AS instant,
           CASE WHEN n >= 1e9 AND n < 2e9 THEN 'seconds' WHEN n >= 1e12
               AND n < 2e12 THEN 'milliseconds'
                WHEN strftime(instant, '%Y-%m-%d %H:%M:%S') = trim(event_time, ' ')
                     AND epoch(instant) >= 1e9 AND epoch(instant) < 2e9 THEN 'calendar'
                ELSE 'unusable' END AS time_kind
    FROM messages)
SELECT db_catalog_key, signal_name, event_time AS raw_time, value, time_kind,
       CASE time_kind WHEN 'seconds' THEN n WHEN 'milliseconds' THEN n / 1000
                      WHEN 'calendar' THEN epoch(instant) END AS event_time
FROM readings"""


def duplicate_session_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate files that were uploaded under different paths."""
    return overlap.find_duplicate_files(open_tables(spark, source).messages)


DUPLICATE_SESSION_FILES_SQL = """
WITH files AS (
    SELECT path, list_sort(list([signal_name, event_time, value])) AS content FROM messages
    GROUP BY path)
SELECT path, min(path) OVER same AS original_path, count(*) OVER same AS group_size,
       len(content) AS message_count
FROM files WINDOW same AS (PARTITION BY content) QUALIFY group_size > 1"""


def near_duplicate_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of files whose message sets have a Jaccard similarity of at least 0.8."""
    return overlap.find_near_duplicate_files(open_tables(spark, source).messages)


_SHARED = f"""{sql.PARSED_CTE},
held AS (SELECT DISTINCT path, [signal_name, event_time, value] AS message FROM parsed
      WHERE t IS NOT NULL),
shared AS (
    SELECT a.path AS path_a, b.path AS path_b, count(*) AS n
    FROM held a JOIN held b ON a.message = b.message AND a.path != b.path GROUP BY ALL)"""

NEAR_DUPLICATE_SESSIONS_SQL = f"""
WITH {_SHARED}, sizes AS (SELECT path, count(*) AS size FROM held GROUP BY path)
SELECT path_a, path_b, n / (a.size + b.size - n) AS similarity
FROM shared JOIN sizes a ON a.path = path_a JOIN sizes b ON b.path = path_b
WHERE path_a < path_b AND similarity >= 0.8"""


def overlapping_upload_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group files into connected components linked by resent messages."""
    return overlap.find_overlap_groups(open_tables(spark, source).messages)


OVERLAPPING_UPLOAD_GROUPS_SQL = f"""
WITH RECURSIVE {_SHARED},
reach(path, other) AS (
    SELECT DISTINCT path, path FROM messages
    UNION
    SELECT path, path_b FROM reach JOIN shared ON other = path_a WHERE n >= 10)
SELECT path, min(other) AS group_path, count(*) AS group_size FROM reach GROUP BY path"""
