"""Read and write the data lake: Snappy-compressed Parquet partitioned by signal hash."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    substring_index,
    to_timestamp_ntz,
    when,
)
from pyspark.sql.types import StructType

from signalyard.columns import (
    MESSAGE_COLUMNS,
    SIGNAL,
    WRITTEN_AT,
    column,
    hash_column_name,
    text_schema,
)
from signalyard.functions.hashing import signal_hash
from signalyard.functions.times import as_utc
from signalyard.session import batched_listing, parallel_writing
from signalyard.sources.scans import file_metadata, create_empty_df, read_or_empty
from signalyard.sources.storage import (
    UNIQUE_NAME_PATTERN,
    UNIQUE_NAME_TIME_FORMAT,
    NO_CHECKSUM_OPTIONS,
    Storage,
)


def read_lake(
    spark: SparkSession,
    path: str,
    signal_col: str = SIGNAL,
    columns: Sequence[str] | StructType | None = MESSAGE_COLUMNS,
    batch_id: str | None = None,
) -> DataFrame:
    """Read the lake with its hash partition column. Return an empty DataFrame if it doesn't exist.

    `columns` is a schema, or column names to read as strings. If None, the schemas of all files are
    merged, which preserves extra and nested fields. `batch_id` filters to one ingestion batch.
    """
    hash_col = hash_column_name(signal_col)
    data_schema = (
        columns
        if isinstance(columns, StructType)
        else text_schema(*columns or MESSAGE_COLUMNS)
    )
    schema = StructType([field for field in data_schema if field.name != hash_col]).add(
        hash_col, "integer"
    )
    reader = (
        spark.read.schema(schema) if columns else spark.read.option("mergeSchema", True)
    )
    if batch_id is not None:
        reader = reader.option("pathGlobFilter", f"{batch_id}-*")
    with batched_listing(spark, [path]):
        df = read_or_empty(spark, path, reader.parquet, schema)
    return df.withColumn(hash_col, column(hash_col).cast("int"))


def with_written_at(lake_df: DataFrame) -> DataFrame:
    """Add each row's ingestion timestamp to a scan of the lake.

    Use the timestamp stored by a rewrite, falling back to the batch start time in the file name and
    then to the file's modification time.
    """
    file_name = file_metadata(lake_df, "file_name", "string")
    timestamp_prefix = when(
        file_name.rlike(f"^{UNIQUE_NAME_PATTERN}-"), substring_index(file_name, "-", 1)
    )
    batch_time = to_timestamp_ntz(timestamp_prefix, lit(UNIQUE_NAME_TIME_FORMAT))
    file_time = as_utc(file_metadata(lake_df, "file_modification_time", "timestamp"))
    existing_cols = [WRITTEN_AT] if WRITTEN_AT in lake_df.columns else []
    return lake_df.withColumn(
        WRITTEN_AT, coalesce(*existing_cols, batch_time, file_time)
    )


def read_signals(
    spark: SparkSession,
    path: str,
    signal_names: Sequence[str],
    signal_col: str = SIGNAL,
    columns: Sequence[str] = MESSAGE_COLUMNS,
) -> DataFrame:
    """Read the rows of the given signals without reading or listing any other partition.

    Hashes can collide, so rows must match on both signal name and partition.
    """
    hash_col = hash_column_name(signal_col)
    schema = text_schema(*columns).add(hash_col, "integer")
    signals_df = spark.range(0, 1, 1, 1).select(
        explode(lit(sorted(set(signal_names))).cast("array<string>")).alias(signal_col)
    )
    keys_df = signals_df.withColumn(hash_col, signal_hash(signal_col))
    storage = Storage(spark, path)
    partition_paths = {
        f"{path}/{hash_col}={row[hash_col]}" for row in keys_df.collect()
    }
    existing_paths = sorted(filter(storage.exists, partition_paths))
    if not existing_paths:
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*existing_paths)
    filtered_df = df.filter(column(signal_col).isin(*signal_names))
    return filtered_df.join(broadcast(keys_df), [signal_col, hash_col], "left_semi").to(
        schema
    )


def cluster_by_signal(rows: DataFrame, signal_col: str = SIGNAL) -> DataFrame:
    """Cluster rows by signal hash so that a write adds few files to each partition.

    Unlike a repartition, a rebalance lets Spark split the skewed partition of a hot signal.
    """
    return rows.hint("rebalance", column(hash_column_name(signal_col)))


def write_partitioned(
    rows: DataFrame,
    path: str,
    signal_col: str = SIGNAL,
    mode: str = "errorifexists",
    **options,
) -> None:
    """Write rows in the lake's partition layout without shuffling them first."""
    writer = rows.write.options(**NO_CHECKSUM_OPTIONS, **options)
    with parallel_writing(rows.sparkSession):
        writer.parquet(
            path,
            mode=mode,
            partitionBy=hash_column_name(signal_col),
            compression="snappy",
        )


def write_lake(
    rows: DataFrame, path: str, signal_col: str = SIGNAL, mode: str = "errorifexists"
) -> None:
    """Create a lake or append to an existing one. `rows` must include the hash column."""
    write_partitioned(cluster_by_signal(rows, signal_col), path, signal_col, mode)
