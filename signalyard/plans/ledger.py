"""Ledger compaction, and the index that keeps a compacted ledger fast to read.

The CSV files are the source of truth. However, they aren't splittable, since fields may contain
line breaks, and only the file name identifies the batch that wrote a file. Each merged or large
file therefore has a Parquet index of its session ids and batch ids in the ledger's `_ids` folder.
An index is keyed by file version: editing the file invalidates it, and it is rebuilt from the CSV.

The merged file is published before the old files are archived, so a recorded id is never missing.
A marker file tracks each merge until it completes, and the next job to run finishes an interrupted
merge first.
"""

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from signalyard.columns import column, quoted, text_schema
from signalyard.plans.stores import Stores, write_ledger_rows
from signalyard.settings import IngestSettings
from signalyard.sources.scans import (
    create_empty_df,
    spread,
    list_table_files,
    union_by_name,
)
from signalyard.sources.storage import UNIQUE_NAME_PATTERN, StorageEntry, Storage

# Files of at least this size are indexed, regardless of which job wrote them.
INDEXED_BYTES = 32 << 20

_MERGED = "merged-"
_RECORDED = text_schema("id", "batch_id")


def read_recorded_sessions(
    spark: SparkSession,
    settings: IngestSettings,
    files: Collection[StorageEntry] | None = None,
) -> DataFrame:
    """Return each ledger row's `id` and `batch_id`, which is null for externally written rows.

    Pass the ledger's `files` if they have already been listed.
    """
    files = list_table_files(spark, settings.ledger_path) if files is None else files
    indexes = _find_complete_indexes(spark, settings, files)
    dfs = [spark.read.schema(_RECORDED).parquet(*indexes.values())] if indexes else []
    if unindexed_files := set(files) - indexes.keys():
        dfs.append(_read_ledger_ids(spark, settings, unindexed_files))
    return union_by_name(dfs or [create_empty_df(spark, _RECORDED)])


def read_ledger_with_batch_id(
    spark: SparkSession, settings: IngestSettings
) -> DataFrame:
    """Return the ledger with a `batch_id` column, which is null for externally written rows."""
    batches = (
        read_recorded_sessions(spark, settings)
        .dropna()
        .distinct()
        .withColumnRenamed("id", "_id")
    )
    ledger = Stores(spark, settings).ledger().drop("batch_id")
    return ledger.join(batches, column(settings.id_col) == col("_id"), "left").drop(
        "_id"
    )


def index_ledger(
    spark: SparkSession,
    settings: IngestSettings,
    files: Collection[StorageEntry] | None = None,
) -> int:
    """Build missing indexes for merged or large files, and return the number built.

    Batch ids are recovered from the files archived by earlier merges, where these still exist.
    """
    files = list_table_files(spark, settings.ledger_path) if files is None else files
    eligible_files = {
        f for f in files if f.name.startswith(_MERGED) or f.length >= INDEXED_BYTES
    }
    unindexed_files = (
        eligible_files - _find_complete_indexes(spark, settings, eligible_files).keys()
    )
    storage = Storage(spark, settings.ledger_path)
    for file in unindexed_files:
        ids = _read_ledger_ids(spark, settings, [file])
        if archived_files := list_table_files(
            spark, f"{settings.staging_path}/ledgers/*/previous/[0-9]*"
        ):
            batches = _read_ledger_ids(spark, settings, archived_files).groupBy("id")
            joined_df = ids.join(
                batches.agg(F.max("batch_id").alias("earlier")), "id", "left"
            )
            ids = joined_df.selectExpr("id", "coalesce(batch_id, earlier) AS batch_id")
        temp_path = storage.new_folder(f"{settings.staging_path}/ledgers")
        spread(ids).write.parquet(f"{temp_path}/ids")
        _install_index(storage, settings, f"{temp_path}/ids", file)
        storage.discard(temp_path)
    return len(unindexed_files)


def compact_ledger(spark: SparkSession, settings: IngestSettings) -> bool:
    """Compact the ledger into a single file, and return whether any work was done.

    The old files are archived under `<staging_path>/ledgers`. Ingestion must not run concurrently.
    """
    had_open_merge = finish_open_merges(spark, settings)
    if len(Storage(spark, settings.ledger_path).names(settings.ledger_path)) < 2:
        return index_ledger(spark, settings) > 0 or had_open_merge
    index_ledger(spark, settings)
    replace_ledger(
        settings,
        Stores(spark, settings).ledger(),
        read_recorded_sessions(spark, settings),
    )
    return True


def replace_ledger(
    settings: IngestSettings, rows: DataFrame, recorded: DataFrame
) -> None:
    """Replace the ledger with a single file containing `rows`, using `recorded` as its index.

    `recorded` holds the ids and batch ids of `rows`, as returned by `read_recorded_sessions`.
    """
    storage = Storage(rows.sparkSession, settings.ledger_path)
    old_files = storage.names(settings.ledger_path)
    folder = storage.new_folder(f"{settings.staging_path}/ledgers")
    write_ledger_rows(rows.repartition(1), f"{folder}/next", settings.output_dialect)
    spread(recorded).write.parquet(f"{folder}/ids")
    storage.write_text(f"{folder}/replaces", "\0".join(old_files))
    storage.touch(f"{_open_markers_path(settings)}/{folder.rpartition('/')[2]}")
    finish_open_merges(rows.sparkSession, settings)


def list_open_merges(spark: SparkSession, settings: IngestSettings) -> list[str]:
    return Storage(spark, settings.staging_path).names(_open_markers_path(settings))


def finish_open_merges(spark: SparkSession, settings: IngestSettings) -> bool:
    """Complete any unfinished merges, and return whether there were any."""
    storage = Storage(spark, settings.ledger_path)
    ledger_path = settings.ledger_path
    merge_ids = list_open_merges(spark, settings)
    for merge_id in merge_ids:
        folder = f"{settings.staging_path}/ledgers/{merge_id}"
        storage.publish(f"{folder}/next", ledger_path, _MERGED)
        storage.make_folder(f"{folder}/previous")
        replaced_names = set(storage.read_text(f"{folder}/replaces").split("\0"))
        for name in replaced_names.intersection(storage.names(ledger_path)):
            storage.move(f"{ledger_path}/{name}", f"{folder}/previous/{name}")
        if storage.exists(f"{folder}/ids"):
            if storage.names(_index_folder(settings)):
                storage.move(_index_folder(settings), f"{folder}/previous/_ids")
            (merged_file,) = (
                f for f in storage.entries(ledger_path) if f.name.startswith(_MERGED)
            )
            _install_index(storage, settings, f"{folder}/ids", merged_file)
        storage.move(f"{_open_markers_path(settings)}/{merge_id}", f"{folder}/_MERGED")
    return bool(merge_ids)


def _read_ledger_ids(
    spark: SparkSession, settings: IngestSettings, files: Collection[StorageEntry]
) -> DataFrame:
    rows = Stores(spark, settings).ledger(file_col="_file", files=files)
    batch_id_expr = f"nullif(regexp_extract(_file, r'^({UNIQUE_NAME_PATTERN})-', 1), '') AS batch_id"
    return rows.selectExpr(f"{quoted(settings.id_col)} AS id", batch_id_expr)


def _find_complete_indexes(
    spark: SparkSession, settings: IngestSettings, files: Collection[StorageEntry]
) -> dict[StorageEntry, str]:
    """Map each file version that has a complete index to its index folder."""
    storage = Storage(spark, settings.ledger_path)
    folder = _index_folder(settings)
    index_names = storage.names(folder) if files else []
    index_paths = {
        file: f"{folder}/{name}"
        for file in files
        if (name := _index_name(file)) in index_names
    }
    return {
        file: path
        for file, path in index_paths.items()
        if storage.exists(f"{path}/_WHOLE")
    }


def _install_index(
    storage: Storage, settings: IngestSettings, staged_path: str, file: StorageEntry
) -> None:
    """Move a staged index into place and mark it complete.

    Folder moves aren't atomic on object stores, so an index is valid only once it has a `_WHOLE`
    marker.
    """
    index_path = f"{_index_folder(settings)}/{_index_name(file)}"
    storage.make_folder(_index_folder(settings))
    if storage.exists(index_path):
        storage.move(
            index_path,
            f"{storage.new_folder(f'{settings.staging_path}/ledgers')}/partial",
        )
    storage.move(staged_path, index_path)
    storage.touch(f"{index_path}/_WHOLE")


def _index_name(file: StorageEntry) -> str:
    version = f"{file.name}\0{file.length}\0{file.modified_millis}"
    return hashlib.sha256(version.encode()).hexdigest()[:32]


def _index_folder(settings: IngestSettings) -> str:
    return f"{settings.ledger_path}/_ids"


def _open_markers_path(settings: IngestSettings) -> str:
    return f"{settings.staging_path}/open-merges"
