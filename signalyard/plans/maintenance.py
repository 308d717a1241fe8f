"""Lake maintenance jobs: repair, re-ingestion, partition correction, retention and compaction.

Each job writes a complete new lake to `output_path`, which must not exist, and builds its report by
reading that output back. The original lake is not modified, so an interrupted job can't leave a
session partially replaced, and a running export doesn't mistake existing rows for new ones. Switch
to the new lake once the job has returned.

Set `is_partitioned` when the input is a direct scan of a lake's partition directories. Unchanged
rows are then copied from file to file, and only the changed rows are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    greatest,
    isnotnull,
    lit,
)

from signalyard.columns import (
    HASH,
    MESSAGE_COLUMNS,
    PATH,
    SESSION,
    SIGNAL,
    TIME,
    WRITTEN_AT,
    column,
    quoted,
)
from signalyard.functions.times import as_utc, valid_time
from signalyard.operators.catalog import filter_avro_files
from signalyard.operators.multiset import (
    count_rows_per_side,
    excess_count,
    null_safe_join,
)
from signalyard.operators.partitioning import (
    compute_signal_hash_pairs,
    with_hash_from_lookup,
    with_signal_hash,
)
from signalyard.sources.csv_tables import write_csv
from signalyard.sources.lake import cluster_by_signal, read_lake, write_partitioned
from signalyard.sources.scans import file_attribute, file_metadata
from signalyard.sources.scratch import MaterializedTable, materialize_with_metrics


def repair_sessions(
    lake: DataFrame,
    ledger: DataFrame,
    files: DataFrame,
    messages: DataFrame,
    output_path: str,
    is_partitioned: bool = False,
) -> DataFrame:
    """Rewrite recorded sessions to match their source files, and return change counts per id.

    A session's source rows are the messages with its key in the files the ledger records for it.
    Sessions that already match, or whose source files no longer exist, are left unchanged.
    """
    recorded = ledger.select(col("id").alias(SESSION), PATH).dropna().distinct()
    readable = materialize_with_metrics(
        recorded.join(filter_avro_files(files), PATH, "left_semi")
    )
    session_ids = readable.frame.select(SESSION).distinct()
    expected = messages.join(readable.join_side, [SESSION, PATH], "left_semi").drop(
        PATH
    )
    actual = lake.join(readable.bounding(session_ids), SESSION, "left_semi")
    row_counts = count_rows_per_side(
        expected.select(*MESSAGE_COLUMNS), actual, ("source", "lake")
    )
    totals = row_counts.groupBy(SESSION).agg(
        F.sum("lake").alias("rows_before"),
        F.sum(excess_count("source", "lake")).alias("rows_added"),
        F.sum(excess_count("lake", "source")).alias("rows_removed"),
    )
    changes = materialize_with_metrics(
        session_ids.join(totals, SESSION, "left").fillna(0)
    )
    mismatched = materialize_with_metrics(
        changes.frame.filter("rows_added + rows_removed > 0").select(SESSION)
    )
    new_rows = expected.join(mismatched.join_side, SESSION, "left_semi").withColumn(
        WRITTEN_AT, _current_utc_timestamp()
    )
    _replace_sessions(lake, mismatched, new_rows, output_path, is_partitioned)
    counts_after = _count_output_rows(lake, output_path, SESSION)
    return (
        changes.frame.join(counts_after, SESSION, "left")
        .fillna(0)
        .withColumnRenamed(SESSION, "id")
    )


def reingest_changed(
    lake: DataFrame,
    ledger: DataFrame,
    files: DataFrame,
    messages: DataFrame,
    output_path: str,
    is_partitioned: bool = False,
) -> DataFrame:
    """Replace the sessions whose source file was re-uploaded after their last write to the lake.

    Regular ingestion misses these because it tracks sessions by id only. Returns the new lake with
    a `replaced` flag.
    """
    sessions = ledger.groupBy(col("id").alias(SESSION)).agg(F.min(PATH).alias(PATH))
    last_write = lake.groupBy(SESSION).agg(F.max(WRITTEN_AT).alias("last_write"))
    uploads = sessions.join(last_write, SESSION).join(filter_avro_files(files), PATH)
    changed = materialize_with_metrics(
        uploads.filter("modified_at > last_write").select(SESSION, PATH, "modified_at")
    )
    # Guard against clock skew: if the source clock is ahead, the session would keep looking changed.
    new_rows = messages.join(changed.join_side, [SESSION, PATH]).withColumn(
        WRITTEN_AT, greatest(_current_utc_timestamp(), col("modified_at"))
    )
    _replace_sessions(
        lake, changed, new_rows.drop(PATH, "modified_at"), output_path, is_partitioned
    )
    flagged = read_lake(lake.sparkSession, output_path).join(
        changed.join_side, SESSION, "left"
    )
    return flagged.select(*MESSAGE_COLUMNS, HASH, isnotnull(PATH).alias("replaced"))


def relocate_misplaced_rows(
    lake: DataFrame, output_path: str, is_partitioned: bool = False
) -> DataFrame:
    """Move rows stored in the wrong partition, where reads that filter by signal miss them.

    Returns one row per signal name and incorrect partition.
    """
    hash_pairs = materialize_with_metrics(compute_signal_hash_pairs(lake))
    lookup = hash_pairs.join_side
    if is_partitioned and hash_pairs.is_small:
        rows = with_hash_from_lookup(lake.withColumn("_folder", col(HASH)), lookup)
        hash_matches = col(HASH).eqNullSafe(col("_folder"))
        relocated = (
            rows.filter(hash_matches)
            .union(cluster_by_signal(rows.filter(~hash_matches)))
            .drop("_folder")
        )
    else:
        relocated = cluster_by_signal(with_hash_from_lookup(lake, lookup))
    write_partitioned(relocated, output_path)
    counts_before = lake.groupBy(SIGNAL, col(HASH).alias("stored_hash")).agg(
        count("*").alias("moved_rows")
    )
    moved = with_hash_from_lookup(counts_before, lookup).filter(
        ~col(HASH).eqNullSafe(col("stored_hash"))
    )
    counts_after = _count_output_rows(lake, output_path, SIGNAL, HASH)
    return null_safe_join(moved, counts_after, [SIGNAL, HASH]).select(
        SIGNAL, "stored_hash", col(HASH).alias("right_hash"), "moved_rows", "rows_after"
    )


def expire_sessions(
    lake: DataFrame,
    cutoff: float,
    output_path: str,
    report_path: str,
    is_partitioned: bool = False,
) -> DataFrame:
    """Delete sessions whose last valid time is before `cutoff`, and return counts per partition.

    Sessions are never partially deleted. Rows with a null session key and sessions without a valid
    time are retained. The list of expired sessions is written as CSV to `report_path`.
    """
    end_times = (
        lake.filter(isnotnull(SESSION))
        .groupBy(SESSION)
        .agg(F.max(valid_time(TIME)).alias("end_time"))
    )
    expired = materialize_with_metrics(end_times.filter(col("end_time") < cutoff))
    write_csv(
        expired.frame.withColumn("end_time", col("end_time").cast("decimal(16, 6)")),
        report_path,
    )
    _replace_sessions(lake, expired, None, output_path, is_partitioned)
    counts_before = (
        lake.join(expired.join_side, SESSION, "left")
        .groupBy(HASH)
        .agg(count("*").alias("rows_before"), count("end_time").alias("rows_deleted"))
    )
    counts_after = _count_output_rows(lake, output_path, HASH)
    return null_safe_join(counts_before, counts_after, [HASH], "left").fillna(
        {"rows_after": 0}
    )


def compact_lake(
    lake: DataFrame, max_rows_per_file: int, output_path: str
) -> DataFrame:
    """Compact each partition into the fewest files of at most `max_rows_per_file` rows each.

    `lake` must be a direct scan of the lake's files. A row's position in its partition is derived
    from its row index in its file, which is deterministic across task retries. A single shuffle is
    therefore enough, and it distributes the output files of a skewed signal across tasks.
    """
    if max_rows_per_file < 1:
        raise ValueError("max_rows_per_file must be at least 1")
    spark = lake.sparkSession
    indexed = lake.withColumns(
        {
            "_file": file_attribute(lake, "file_path"),
            "_row": file_metadata(lake, "row_index", "bigint"),
        }
    )
    preceding_files = (
        Window.partitionBy(HASH)
        .orderBy("_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("count").over(preceding_files), lit(0))
    file_offsets = materialize_with_metrics(
        indexed.groupBy(HASH, "_file").count().withColumn("_offset", offset),
        rows=F.sum("count"),
    )
    full_file_count = (file_offsets.metrics["rows"] or 0) // max_rows_per_file
    sorted_rows = (
        indexed.join(
            file_offsets.bounding(file_offsets.frame.select("_file", "_offset")),
            "_file",
        )
        .selectExpr(
            *map(quoted, lake.columns),
            f"(_offset + _row) div {max_rows_per_file} AS _part",
        )
        .repartition(
            max(spark.sparkContext.defaultParallelism, full_file_count), HASH, "_part"
        )
        .sortWithinPartitions(
            HASH, "_part", *(name for name in (SIGNAL, SESSION) if name in lake.columns)
        )
    )
    write_partitioned(
        sorted_rows.drop("_part"), output_path, maxRecordsPerFile=max_rows_per_file
    )

    compacted = read_lake(spark, output_path)
    counts_after = compacted.groupBy(HASH).agg(
        count("*").alias("row_count"),
        count_distinct(file_attribute(compacted, "file_name")).alias("files_after"),
    )
    counts_before = file_offsets.frame.groupBy(HASH).agg(
        count("*").alias("files_before")
    )
    return null_safe_join(counts_after, counts_before, [HASH]).select(
        HASH, "row_count", "files_before", "files_after"
    )


def _replace_sessions(
    lake: DataFrame,
    sessions: MaterializedTable,
    new_rows: DataFrame | None,
    output_path: str,
    is_partitioned: bool,
) -> None:
    """Write the lake to `output_path` with `sessions` removed and any `new_rows` added."""
    rows = lake.join(sessions.join_side, SESSION, "left_anti").select(
        *map(column, lake.columns)
    )
    # A session list too large to broadcast needs a shuffle join, which loses the input's clustering.
    stays_clustered = is_partitioned and sessions.is_small
    if new_rows is not None:
        hashed = with_signal_hash(new_rows)
        added = cluster_by_signal(hashed) if stays_clustered else hashed
        rows = rows.unionByName(added, allowMissingColumns=True)
    write_partitioned(rows if stays_clustered else cluster_by_signal(rows), output_path)


def _count_output_rows(lake: DataFrame, output_path: str, *keys: str) -> DataFrame:
    return (
        read_lake(lake.sparkSession, output_path)
        .groupBy(*keys)
        .agg(count("*").alias("rows_after"))
    )


def _current_utc_timestamp() -> Column:
    return as_utc(current_timestamp())
