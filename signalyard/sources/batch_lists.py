"""Per-batch file manifests that let consumers discover new files without listing the lake.

A manifest is a text file in the lake's `_batches` folder, with one lake-relative path per line. It
is published once all its files are in place, and manifests are published in name order. Files
removed by a rollback are recorded in the same format in `_withdrawn`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from signalyard.sources.scans import file_attribute, create_empty_df
from signalyard.sources.scratch import materialize_with_metrics
from signalyard.sources.storage import (
    Storage,
    folder_uri,
    generate_unique_name,
    escape_globs,
)

ADDED, WITHDRAWN = "_batches", "_withdrawn"


def lake_file_column(scan_df: DataFrame, lake_path: str) -> Column:
    """Return each row's source file as a lake-relative path, the format used in manifests."""
    lake_uri = folder_uri(scan_df.sparkSession, lake_path)
    return substr(file_attribute(scan_df, "file_path"), lit(len(lake_uri) + 1))


def read_listed_files(
    spark: SparkSession, lake_path: str, kind: str = ADDED
) -> DataFrame:
    """Read the file paths from all manifests of the given kind into a `value` column."""
    if not Storage(spark, lake_path).names(f"{lake_path}/{kind}"):
        return create_empty_df(spark, "value string")
    return spark.read.text(f"{escape_globs(lake_path)}/{kind}/*.txt")


def publish_lists(
    spark: SparkSession,
    staged_path: str,
    lake_path: str,
    batch_id: str,
    kind: str = ADDED,
) -> None:
    """Move staged manifests into the lake one at a time. A retry resumes an interrupted call."""
    storage = Storage(spark, lake_path)
    for name in storage.names(staged_path):
        storage.publish(staged_path, f"{lake_path}/{kind}", f"{batch_id}-", [name])


def register_unlisted_files(spark: SparkSession, lake_path: str) -> int:
    """Publish a manifest of the lake files missing from all manifests, and return their count.

    This lets consumers pick up a lake that was rewritten or populated by another writer. It must
    not run while an ingestion is active or a batch is unfinished.
    """
    storage = Storage(spark, lake_path)
    if not storage.names(lake_path):
        return 0
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(lake_path)
    )
    existing_paths = files.select(lake_file_column(files, lake_path).alias("value"))
    unlisted = materialize_with_metrics(
        existing_paths.join(read_listed_files(spark, lake_path), "value", "left_anti")
    )
    if unlisted.row_count:
        staging_dir = storage.new_folder(f"{lake_path}/_staging")
        unlisted.frame.hint("rebalance").write.text(
            f"{staging_dir}/files", compression="none"
        )
        publish_lists(spark, f"{staging_dir}/files", lake_path, generate_unique_name())
        storage.discard(staging_dir)
    return unlisted.row_count
