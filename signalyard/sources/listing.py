"""Distributed file listing. Spark's built-in listing omits empty and hidden files."""

from collections.abc import Iterator
from io import BufferedReader
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.columns import PATH
from signalyard.sources import avro_container as container
from signalyard.sources.access import Access, map_concurrently
from signalyard.sources.opening import flat_map_files
from signalyard.sources.scans import (
    FILES_PER_SCAN,
    materialize_union,
    create_empty_df,
    spread,
    union_by_name,
)
from signalyard.sources.scratch import materialize_with_metrics
from signalyard.sources.storage import StorageEntry, Storage, folder_uri, map_in_threads

_LISTING_SCHEMA = "path string, byte_count bigint, modified_at timestamp_ntz"
_FOLDER_BATCH_SIZE = 64


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path`, `byte_count` and `modified_at` of all files, even hidden ones.

    The tree is traversed breadth-first, with each level's folders distributed across all cores.
    Only Hadoop's checksum sidecars for local files are excluded. File systems that tasks can't
    access directly are listed through Hadoop, in bounded batches of folders.
    """
    uri = folder_uri(spark, folder)
    access = Access.of(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

    def list_folder_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = access.open(uri)

        def list_folder(path: str) -> pa.RecordBatch:
            selector = fs.FileSelector((root + path).rstrip("/"), allow_not_found=True)
            all_infos = filesystem.get_file_info(selector)
            checksum_names = {f".{info.base_name}.crc" for info in all_infos}
            infos = [info for info in all_infos if info.base_name not in checksum_names]
            paths = [info.path[len(root) :] for info in infos]
            sizes = [info.size if info.is_file else None for info in infos]
            mtimes = [info.mtime_ns // 1000 if info.is_file else None for info in infos]
            return pa.record_batch([paths, sizes, mtimes], schema=arrow_schema)

        for batch in batches:
            for start in range(0, len(batch), _FOLDER_BATCH_SIZE):
                paths = batch[PATH].slice(start, _FOLDER_BATCH_SIZE).to_pylist()
                yield from map_concurrently(list_folder, paths, filesystem)

    def list_children(folders_df: DataFrame) -> DataFrame:
        if Access.reaches(uri):
            return folders_df.mapInArrow(list_folder_batches, _LISTING_SCHEMA)
        return materialize_union(
            _list_via_hadoop(folders_df, uri), create_empty_df(spark, _LISTING_SCHEMA)
        )

    folders_df, level_dfs = spark.range(0, 1, 1, 1).select(lit("").alias(PATH)), []
    is_folder = isnull("byte_count")
    while True:
        level = materialize_with_metrics(
            list_children(folders_df), folders=count_if(is_folder)
        )
        level_dfs.append(level.frame.where(~is_folder))
        if not level.metrics["folders"]:
            return union_by_name(level_dfs)
        folders_df = spread(level.frame.where(is_folder).select(PATH), PATH)


def _list_via_hadoop(folders_df: DataFrame, uri: str) -> Iterator[DataFrame]:
    """List the folders on the driver, yielding DataFrames of about `FILES_PER_SCAN` entries."""
    spark, entries = folders_df.sparkSession, []
    storage = Storage(spark, uri)
    rows = folders_df.toLocalIterator()
    while batch := [uri + folder for (folder,) in islice(rows, _FOLDER_BATCH_SIZE)]:
        entries += (
            entry
            for children in map_in_threads(storage.entries, batch)
            for entry in children
        )
        if len(entries) >= FILES_PER_SCAN:
            yield _to_listing_df(spark, uri, entries)
            entries = []
    if entries:
        yield _to_listing_df(spark, uri, entries)


def _to_listing_df(
    spark: SparkSession, uri: str, entries: list[StorageEntry]
) -> DataFrame:
    paths = [entry.location[len(uri) :] for entry in entries]
    sizes = [entry.length if entry.is_file else None for entry in entries]
    mtimes = [entry.modified_millis * 1000 for entry in entries]
    schema = StructType.fromDDL(_LISTING_SCHEMA)
    table = pa.table([paths, sizes, mtimes], schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def list_session_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like `list_files`, but add each file's first four bytes as `magic`.

    Truncated files get an empty `magic`. Their messages can't be read, and a repair that mistook
    one for an empty Avro file would delete those messages from the lake.
    """
    uri = folder_uri(spark, folder)
    access = Access.of(spark)

    def read_stream_magic(stream: BinaryIO, length: int) -> bytes:
        status = container.check_framing(stream, length, count_records=False).status
        stream.seek(0)
        return b"" if status == container.DAMAGED else stream.read(len(container.MAGIC))

    def read_file_magic(filesystem: fs.FileSystem, path: str) -> bytes:
        with filesystem.open_input_file(path) as file:
            return read_stream_magic(BufferedReader(file), file.size())

    @arrow_udf("binary")
    def magic_udf(paths: pa.Array) -> pa.Array:
        filesystem, root = access.open(uri)
        magic_bytes = map_concurrently(
            lambda path: read_file_magic(filesystem, root + path),
            paths.to_pylist(),
            filesystem,
        )
        return pa.array(magic_bytes, "binary")

    def read_magic_rows(location: str, stream: BinaryIO, length: int) -> list[dict]:
        return [
            {PATH: location[len(uri) :], "magic": read_stream_magic(stream, length)}
        ]

    files_df = list_files(spark, folder)
    if Access.reaches(uri):
        return spread(files_df, PATH).withColumn("magic", magic_udf(PATH))
    locations_df = files_df.select(concat(lit(uri), PATH).alias("location"))
    magic_df = flat_map_files(
        locations_df, read_magic_rows, f"{PATH} string, magic binary", is_direct=False
    )
    return files_df.join(magic_df, PATH, "left").withColumn(
        "magic", expr("nvl(magic, X'')")
    )


def collapse_session_folders(
    files: DataFrame, session_paths_df: DataFrame
) -> DataFrame:
    """Replace the files under each session folder with one aggregated row for the session's `path`.

    The row has the total size and latest modification time of the part files, and counts as Avro
    only if all of them do.
    """
    segments_expr = f"split({PATH}, '/')"
    ancestors_expr = f"""transform(slice({segments_expr}, 2, size({segments_expr})),
                            (step, at) -> substring_index({PATH}, '/', at + 1))"""
    session_folders_df = session_paths_df.selectExpr(
        f"{PATH} AS session", f"trim(TRAILING '/' FROM {PATH}) AS folder"
    ).distinct()
    nested_files_df = files.withColumn("folder", explode(expr(ancestors_expr))).join(
        session_folders_df, "folder"
    )
    is_part_file = substr(PATH, F.length("folder") + 2).rlike(r"^[^_./][^/]*\.avro\z")
    aggregated_df = (
        nested_files_df.where(is_part_file)
        .groupBy(col("session").alias(PATH))
        .agg(
            F.sum("byte_count").alias("byte_count"),
            F.max("modified_at").alias("modified_at"),
            expr("if(min(magic) = max(magic), min(magic), X'') AS magic"),
        )
    )
    return files.join(nested_files_df.select(PATH), PATH, "left_anti").unionByName(
        aggregated_df
    )
