"""Reports on the lake and its signal map, and maintenance jobs that write a corrected lake copy.

The jobs write to `output_path`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from signalyard.analytics import lake as reports
from signalyard.columns import HASH, MESSAGE_COLUMNS
from signalyard.operators.partitioning import (
    compute_signal_hash_pairs,
    get_stored_hash_pairs,
    with_signal_hash,
)
from signalyard.plans import maintenance
from signalyard.plans.signal_map import SignalMap
from signalyard.queries import sql
from signalyard.queries.tables import Source, open_tables
from signalyard.sources.lake import read_lake, write_lake
from signalyard.sources.scans import file_attribute
from signalyard.sources.scratch import new_scratch_path
from signalyard.streaming.export import as_exported

# 2024-03-05 00:00:00 UTC in epoch seconds.
SAMPLE_RETENTION_CUTOFF = 1_709_596_800


def signal_hashes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the partition key of each signal name in the session files."""
    return compute_signal_hash_pairs(open_tables(spark, source).messages)


SIGNAL_HASHES_SQL = f"""
WITH {sql.hashes("messages")} SELECT hash AS hash_signal_name, signal_name FROM hashes"""


def add_partition_key(spark: SparkSession, source: Source) -> DataFrame:
    """Add the lake partition key to every message."""
    return with_signal_hash(
        open_tables(spark, source).messages.select(*MESSAGE_COLUMNS)
    )


ADD_PARTITION_KEY_SQL = f"""
WITH {sql.hashes("messages")}
SELECT {sql.MESSAGE}, hash AS hash_signal_name FROM messages LEFT JOIN hashes USING (signal_name)"""


def build_lake(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Write all messages to a new lake, and return the row and file counts per partition."""
    path = output_path or new_scratch_path(spark, "lake")
    write_lake(add_partition_key(spark, source), path)
    lake_df = read_lake(spark, path)
    return lake_df.groupBy(HASH).agg(
        count("*").alias("row_count"),
        count_distinct(file_attribute(lake_df, "file_name")).alias("file_count"),
    )


def distinct_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct (partition key, signal name) pairs in the lake."""
    return get_stored_hash_pairs(open_tables(spark, source).lake)


DISTINCT_SIGNALS_SQL = """
SELECT DISTINCT hash_signal_name, signal_name FROM lake_messages WHERE signal_name IS NOT NULL"""


def cast_event_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lake in the export schema, with the event time cast to double."""
    return as_exported(open_tables(spark, source).lake)


CAST_EVENT_TIME_SQL = sql.EXPORTED_LAKE_QUERY


def rebuild_signal_map(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Rebuild the signal map from the lake alone, and return it with row numbers in file order."""
    path = output_path or new_scratch_path(spark, "map")
    signal_map = SignalMap(spark, path, f"{path}-history")
    signal_map.rebuild(open_tables(spark, source).lake)
    return signal_map.numbered()


REBUILD_SIGNAL_MAP_SQL = f"""
SELECT *, row_number() OVER (ORDER BY signal_name, hash_signal_name NULLS FIRST) AS position
FROM ({DISTINCT_SIGNALS_SQL})"""


def lake_partition_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the size, skew and file count of each lake partition."""
    return reports.compute_folder_statistics(open_tables(spark, source).lake_by_file)


LAKE_PARTITION_STATS_SQL = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY hash_signal_name, written_at) AS file_rows,
           count(*) OVER (PARTITION BY hash_signal_name, signal_name) AS name_rows
    FROM lake_messages)
SELECT hash_signal_name, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
       count(DISTINCT written_at) AS file_count, max(file_rows) AS max_file_rows,
       count(DISTINCT signal_name) AS signal_count, count(DISTINCT db_catalog_key) AS session_count,
       first(signal_name ORDER BY name_rows DESC, signal_name) FILTER (signal_name IS NOT NULL)
           AS main_signal,
       rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM counted GROUP BY hash_signal_name"""


def ingestion_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the lag between event time and write time for each write to the lake."""
    return reports.ingestion_lag(open_tables(spark, source).lake)


INGESTION_LAG_SQL = f"""
WITH lags AS (
    SELECT written_at, list(epoch(written_at) - t ORDER BY t DESC) AS lags, count(*) AS n
    FROM (SELECT written_at, {sql.valid_time()} AS t FROM lake_messages) WHERE t IS NOT NULL
    GROUP BY ALL)
SELECT written_at, n AS row_count, len([x FOR x IN lags IF x > 172800]) AS late_count,
       lags[1] AS min_lag,
       lags[(n + 1) // 2] AS median_lag, lags[(95 * n + 99) // 100] AS p95_lag, lags[n] AS max_lag
FROM lags"""


def repair_lake(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Resync the sessions in the ledger with their source files, and count the changed rows."""
    tables = open_tables(spark, source)
    path = output_path or new_scratch_path(spark, "repaired-lake")
    return maintenance.repair_sessions(
        tables.lake,
        tables.ledger,
        *tables.recorded_sources(),
        path,
        tables.lake_in_folders,
    )


REPAIR_LAKE_SQL = f"""
WITH recorded AS (
    SELECT DISTINCT id AS db_catalog_key, path FROM ingest_ledger JOIN session_files USING (path)
    WHERE id IS NOT NULL AND {sql.IS_AVRO}),
expected AS (SELECT * FROM messages JOIN recorded USING (db_catalog_key, path)),
compared AS ({sql.counts("expected", "lake_messages", sql.MESSAGE, ("source", "lake"))})
SELECT db_catalog_key AS id, coalesce(sum(lake), 0)::BIGINT AS rows_before,
       coalesce(sum(source - least(source, lake)), 0)::BIGINT AS rows_added,
       coalesce(sum(lake - least(source, lake)), 0)::BIGINT AS rows_removed,
       coalesce(sum(source), 0)::BIGINT AS rows_after
FROM (SELECT DISTINCT db_catalog_key FROM recorded) LEFT JOIN compared USING (db_catalog_key)
GROUP BY ALL"""


def reingest_changed_sessions(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Replace the sessions whose source file was re-uploaded, and return the updated lake."""
    tables = open_tables(spark, source)
    path = output_path or new_scratch_path(spark, "updated-lake")
    return maintenance.reingest_changed(
        tables.lake,
        tables.ledger,
        *tables.recorded_sources(),
        path,
        tables.lake_in_folders,
    )


REINGEST_CHANGED_SESSIONS_SQL = f"""
WITH {sql.hashes("messages")},
sessions AS (SELECT id AS db_catalog_key, min(path) AS path FROM ingest_ledger GROUP BY id),
changed AS (
    SELECT db_catalog_key, path FROM sessions s JOIN session_files USING (path)
    WHERE {sql.IS_AVRO}
      AND modified_at > (SELECT max(written_at) FROM lake_messages l
            WHERE l.db_catalog_key = s.db_catalog_key))
SELECT {sql.MESSAGE}, hash_signal_name, false AS replaced
FROM lake_messages ANTI JOIN changed USING (db_catalog_key)
UNION ALL
SELECT {sql.MESSAGE}, hash, true
FROM messages JOIN changed USING (db_catalog_key, path) LEFT JOIN hashes USING (signal_name)"""


def refile_misplaced_rows(
    spark: SparkSession, source: Source, output_path: str | None = None
) -> DataFrame:
    """Move misplaced rows to the correct partition, and count them per signal and partition."""
    tables = open_tables(spark, source)
    path = output_path or new_scratch_path(spark, "refiled-lake")
    return maintenance.relocate_misplaced_rows(
        tables.lake, path, tables.lake_in_folders
    )


REFILE_MISPLACED_ROWS_SQL = f"""
WITH {sql.hashes("lake_messages")}
SELECT signal_name, hash_signal_name AS stored_hash, hash AS right_hash, count(*) AS moved_rows,
       (sum(count(*)) OVER (PARTITION BY signal_name))::BIGINT AS rows_after
FROM lake_messages LEFT JOIN hashes USING (signal_name) GROUP BY signal_name, hash_signal_name, hash
QUALIFY stored_hash IS DISTINCT FROM right_hash"""


def expire_old_sessions(
    spark: SparkSession,
    source: Source,
    output_path: str | None = None,
    cutoff: float = SAMPLE_RETENTION_CUTOFF,
) -> DataFrame:
    """Delete the sessions that ended before `cutoff`, and return row counts per partition."""
    tables = open_tables(spark, source)
    path = output_path or new_scratch_path(spark, "remaining-lake")
    return maintenance.expire_sessions(
        tables.lake, cutoff, path, f"{path}-expired", tables.lake_in_folders
    )


EXPIRE_OLD_SESSIONS_SQL = f"""
SELECT hash_signal_name, count(*) AS rows_before, count(*) FILTER (expired) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM (SELECT *, db_catalog_key IS NOT NULL
                AND max({sql.valid_time()})
                    OVER (PARTITION BY db_catalog_key) < {SAMPLE_RETENTION_CUTOFF} AS expired
      FROM lake_messages)
GROUP BY hash_signal_name"""
