"""Rebuild a delivery from the lake, to replace lost source files or to share sessions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, isnull

from signalyard.columns import MESSAGE_COLUMNS, PATH, SESSION, text_schema
from signalyard.sources.avro_writing import write_avro_files
from signalyard.sources.csv_tables import read_csv, write_csv
from signalyard.sources.probing import READY, probe_sessions
from signalyard.sources.scans import materialize_union, create_empty_df, spread
from signalyard.sources.scratch import materialize
from signalyard.sources.sessions import scan_sessions, materialize_sessions
from signalyard.sources.storage import Storage


@dataclass(frozen=True)
class Delivery:
    """A directory of session files and their catalog, in the layout that ingestion expects."""

    folder: str

    @property
    def source_root(self) -> str:
        return f"{self.folder}/"

    @property
    def catalog_path(self) -> str:
        return f"{self.folder}/catalog"

    @property
    def unkeyed_path(self) -> str:
        """Path of the Parquet table of messages with a null session key."""
        return f"{self.folder}/unkeyed"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records of the catalogued files, each with its session's `path` and `size`."""
        catalog = read_csv(spark, self.catalog_path).selectExpr(
            PATH, "bigint(size) AS size"
        )
        sessions = materialize_sessions(
            probe_sessions(spread(catalog, PATH), self.source_root)
        )
        if unreadable := sessions.frame.filter(col("status") != READY).first():
            raise OSError(
                f"could not read {self.source_root}{unreadable[PATH]}: {unreadable.status}"
            )
        records = scan_sessions(sessions, labels={PATH: PATH, "size": "size"})
        schema = text_schema(*MESSAGE_COLUMNS, PATH).add("size", "long")
        return materialize_union(records, create_empty_df(spark, schema))


def restore_sessions(lake: DataFrame, output_path: str) -> Delivery:
    """Write one Avro file per session key, plus a catalog, to `output_path`, which must not exist.

    Keys are compared exactly, and duplicates and nulls are preserved. Each file is named after the
    hash of its key, so keys may contain any characters, and keys that differ only in case don't
    collide on any file system. The catalog is written last, so its presence marks a complete
    delivery.
    """
    storage = Storage(lake.sparkSession, output_path)
    delivery = Delivery(output_path)
    if storage.exists(output_path):
        raise FileExistsError(f"{output_path} exists")
    digest = f"sha2({SESSION}, 256)"
    path = expr(
        f"concat('sessions/', left({digest}, 2), '/', {digest}, '.avro') AS {PATH}"
    )
    messages = lake.select(*MESSAGE_COLUMNS)
    keyed_messages = messages.filter(isnotnull(SESSION))
    session_sizes = keyed_messages.groupBy(SESSION).agg(count("*").alias("size"))
    catalog = materialize(session_sizes.select(col(SESSION).alias("id"), path, "size"))
    write_avro_files(
        keyed_messages.select("*", path), catalog, output_path, compression="deflate"
    )
    messages.filter(isnull(SESSION)).hint("rebalance").write.parquet(
        delivery.unkeyed_path
    )
    temp_dir = storage.new_folder(f"{output_path}/_parts")
    write_csv(catalog.hint("rebalance"), f"{temp_dir}/catalog")
    storage.move(f"{temp_dir}/catalog", delivery.catalog_path)
    storage.discard(temp_dir)
    return delivery
