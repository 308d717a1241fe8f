"""Shared helpers for file scans."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    replace,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from signalyard.session import batched_listing, listing_without_locality
from signalyard.sources.avro_container import is_visible
from signalyard.sources.scratch import MaterializedTable, new_scratch_path
from signalyard.sources.storage import StorageEntry, Storage, escape_globs

# A scan takes an explicit list of paths, so larger file sets are split across several scans.
FILES_PER_SCAN = 100_000
# Up to this many files, listing on the driver is faster than launching a Spark job.
FILES_LISTED_WITHOUT_TASKS = 128

_TASKS_PER_CORE = 4


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, for rows that are small but each require file I/O."""
    # Hash the keys, or Spark would leave rows that were just grouped by them in one small task.
    partition_cols = [xxhash64(*keys)] if keys else []
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def load_files(
    spark: SparkSession, reader: DataFrameReader, locations: list[str]
) -> DataFrame:
    """Load the given files or directories in one scan, treating glob characters as literals."""
    escaped_paths = escape_globs("\0".join(locations))
    # Pass a single string, because PySpark converts a list with one JVM call per path.
    paths = (
        getattr(spark._jvm, "java.util.regex.Pattern")
        .compile("\0")
        .split(escaped_paths)
    )
    with batched_listing(spark, locations), listing_without_locality(spark):
        return DataFrame(reader._jreader.load(paths), spark)


def read_binary_files(
    spark: SparkSession, locations: list[str], **options
) -> DataFrame:
    """Read files as `binaryFile` with a few tasks per core, instead of Spark's one per 32 files."""
    scan_df = load_files(
        spark, spark.read.format("binaryFile").options(**options), locations
    )
    files_df = scan_df.select(
        file_attribute(scan_df, "file_path").alias("location"), "content"
    )
    return files_df.coalesce(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def shares(
    rows: DataFrame, file_count: int, files_per_scan: int
) -> Iterator[DataFrame]:
    """Split materialized rows that reference `file_count` files into scan-sized batches."""
    spark = rows.sparkSession
    num_batches = math.ceil(file_count / files_per_scan)
    if num_batches <= 1:
        yield from [rows] * num_batches
        return
    path = new_scratch_path(spark, "shares")
    _with_hash_bucket(rows, num_batches).hint("rebalance", "_share").write.partitionBy(
        "_share"
    ).parquet(path)
    for partition_dir in Storage(spark, path).names(path):
        yield spark.read.schema(rows.schema).parquet(f"{path}/{partition_dir}")


def _with_hash_bucket(rows: DataFrame, count: int) -> DataFrame:
    """Add a `_share` bucket column, using hash quantiles so that even small buckets are balanced."""
    hashed_df = rows.selectExpr("*", "shiftright(xxhash64(*), 16) AS _share")
    percentiles = ", ".join(f"{n / count!r}D" for n in range(1, count))
    quantiles_expr = f"percentile_approx(_share, array({percentiles}), {100 * count})"
    (quantiles,) = hashed_df.selectExpr(quantiles_expr).first()
    boundaries = ", ".join(f"{boundary}L" for boundary in quantiles or [0])
    strides = ", ".join(str(1 << n) for n in reversed(range(count.bit_length())))
    binary_search_step = f"if(get(array({boundaries}), below + stride - 1) < _share, below + stride, below)"
    bucket_expr = (
        f"aggregate(array({strides}), 0, (below, stride) -> {binary_search_step})"
    )
    return hashed_df.withColumn("_share", expr(bucket_expr))


def iter_file_batches(
    files: MaterializedTable, files_per_scan: int = FILES_PER_SCAN
) -> Iterator[list[str]]:
    """Yield the paths in a single-column materialized table as scan-sized lists."""
    for batch_df in shares(files.frame, files.row_count, files_per_scan):
        if paths := [path for (path,) in batch_df.collect()]:
            yield paths


def list_table_files(spark: SparkSession, path: str) -> set[StorageEntry]:
    """Return the non-empty files a scan of `path` would read, or an empty set if it is missing."""
    storage = Storage(spark, path)
    if (
        path == escape_globs(path)
        and len(storage.names(path)) <= FILES_LISTED_WITHOUT_TASKS
    ):
        entries = [entry for entry in storage.entries(path) if is_visible(entry.name)]
        if all(entry.is_file for entry in entries):
            return {
                e for e in entries if e.length and not e.name.endswith("._COPYING_")
            }
    try:
        scan_df = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    columns = (
        file_attribute(scan_df, "file_path"),
        "length",
        unix_millis("modificationTime"),
    )
    return {
        StorageEntry(file, True, *stats)
        for file, *stats in scan_df.select(*columns).collect()
    }


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column and nested field name, filling missing ones with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def materialize_union(dfs: Iterable[DataFrame], empty: DataFrame) -> DataFrame:
    """Union DataFrames that share a schema. The result has at least the columns of `empty`.

    Multiple inputs are materialized sequentially, so no query plan holds more than one file list.
    """
    dfs = iter(dfs)
    first_df = next(dfs, empty)
    second_df = next(dfs, None)
    if second_df is not None:
        spark = empty.sparkSession
        schema = first_df.schema
        path = new_scratch_path(spark, "parts")
        for df in chain([first_df, second_df], dfs):
            df.write.parquet(path, mode="append")
        first_df = spark.read.schema(schema).parquet(path)
    return union_by_name([empty, first_df])


def read_or_empty(
    spark: SparkSession,
    path: str,
    read: Callable[[str], DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Load `path` with `read`, or return an empty DataFrame with `schema` if it has no files.

    Any other error propagates, so that an unreadable ledger is never treated as empty.
    """
    if not Storage(spark, path).exists(path):
        return create_empty_df(spark, schema)
    return read_existing_or_empty(spark, path, read, schema)


def read_existing_or_empty(
    spark: SparkSession,
    path: str,
    read: Callable[[str], DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Like `read_or_empty`, but raise if the table is missing. `path` may be a glob pattern."""
    try:
        df = read(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"there is nothing at {path}") from error
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, schema)
    return df if df.columns else create_empty_df(spark, schema)


def file_metadata(scan_df: DataFrame, name: str, data_type: str) -> Column:
    """Return a field of the `_metadata` column, or null for a missing table's empty placeholder."""
    try:
        return scan_df.metadataColumn("_metadata")[name]
    except AnalysisException:
        if scan_df.inputFiles():
            raise
        return lit(None).cast(data_type)


def file_attribute(scan_df: DataFrame, name: str) -> Column:
    """Return each row's `file_path` or `file_name` with Spark's percent-encoding decoded."""
    encoded = file_metadata(scan_df, name, "string")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)
