"""Move files, using the executors for large batches when they can access the file system."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace

from signalyard.columns import PATH
from signalyard.sources.access import Access, map_concurrently
from signalyard.sources.listing import list_files
from signalyard.sources.scans import spread
from signalyard.sources.storage import Storage, folder_uri, map_in_threads

# Up to this many files, moving them on the driver is faster than starting a Spark job.
FILES_MOVED_WITHOUT_TASKS = 2_000


def publish(
    spark: SparkSession,
    staged: str,
    table: str,
    prefix: str = "",
    manifest: str | None = None,
) -> None:
    """Move the files that Spark wrote to `staged` into `table`, preserving their partition folders.

    Idempotent: a retry completes an interrupted call without duplicating rows. If `manifest` is
    given, the target paths relative to `table` are first written to that folder as text files. An
    existing manifest is left unchanged.
    """
    storage = Storage(spark, staged)
    skip_manifest = manifest is None or storage.exists(manifest)
    if (
        not Access.reaches(storage.uri)
        or storage.file_count(staged) <= FILES_MOVED_WITHOUT_TASKS
    ):
        paths = storage.data_files(staged)
        if paths and not skip_manifest:
            temp_folder = storage.new_folder(f"{manifest}-drafts")
            storage.write_text(
                f"{temp_folder}/files.txt",
                "".join(f"{_add_filename_prefix(p, prefix)}\n" for p in paths),
            )
            storage.move(temp_folder, manifest)
        storage.publish(staged, table, prefix, paths)
        return
    files_df = list_files(spark, staged).filter(
        ~col(PATH).rlike(r"(^|/)(\.|_[^=/]*(/|$))")
    )
    prefixed_path = regexp_replace(PATH, "[^/]+$", f"{prefix}$0")
    if not skip_manifest:
        temp_folder = storage.new_folder(f"{manifest}-drafts")
        files_df.select(prefixed_path).hint("rebalance").write.text(
            f"{temp_folder}/files"
        )
        storage.move(f"{temp_folder}/files", manifest)
    source_uri = lit(folder_uri(spark, staged))
    target_uri = lit(folder_uri(spark, table))
    move_files(
        files_df.select(concat(source_uri, PATH), concat(target_uri, prefixed_path)),
        table,
    )


def move_files(moves_df: DataFrame, root: str) -> None:
    """Move files given as (source, target) rows of qualified paths on the file system of `root`.

    A missing source is assumed to have been moved already, so it is safe to retry after a failure.
    """
    spark = moves_df.sparkSession
    storage = Storage(moves_df.sparkSession, root)
    if Access.reaches(storage.uri):
        _move_in_tasks(moves_df.toDF("source", "target"), Access.of(spark))
        return
    rows = moves_df.toLocalIterator()
    while pairs := list(islice(rows, FILES_MOVED_WITHOUT_TASKS)):
        map_in_threads(
            storage.make_folder, {target.rpartition("/")[0] for _, target in pairs}
        )
        map_in_threads(lambda pair: storage.move_once(*pair), pairs)


def _move_in_tasks(moves_df: DataFrame, access: Access) -> None:
    def move_file(pair: dict[str, str]) -> None:
        (filesystem, source), (_, target) = map(access.open, pair.values())
        if filesystem.get_file_info(source).is_file:
            filesystem.move(source, target)

    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in filter(None, (batch.to_pylist() for batch in batches)):
            for folder in {pair["target"].rpartition("/")[0] for pair in pairs}:
                filesystem, path = access.open(folder)
                filesystem.create_dir(path)
            map_concurrently(move_file, pairs, filesystem)
        yield from ()

    result_df = spread(moves_df, "source").mapInArrow(move_batches, "none int")
    result_df.write.format("noop").mode("append").save()


def _add_filename_prefix(path: str, prefix: str) -> str:
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}{prefix}{name}"
