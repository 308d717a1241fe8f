"""Input tables for reports, read from a Parquet snapshot or from a live ingestion."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from signalyard.columns import MESSAGE_COLUMNS, PATH, SESSION, WRITTEN_AT
from signalyard.operators.catalog import filter_avro_files
from signalyard.plans.stores import Stores
from signalyard.settings import IngestSettings
from signalyard.sources.lake import read_lake, with_written_at
from signalyard.sources.listing import list_session_files, collapse_session_folders
from signalyard.sources.probing import split_source_root
from signalyard.sources.scans import file_attribute
from signalyard.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_metrics,
)
from signalyard.sources.sessions import validate_sessions, messages_of, reduce_sessions

Source = str | IngestSettings


@dataclass
class SnapshotTables:
    """Report tables read from a folder with one Parquet table per dataset."""

    spark: SparkSession
    folder: str

    lake_in_folders = False

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def messages(self) -> DataFrame:
        """The records of all readable session files, ingested or not, each with its `path`."""
        return self.table("messages")

    @cached_property
    def message_counts(self) -> DataFrame:
        """The message `count` per path and session key."""
        return _count_messages(self.messages)

    def recorded_sources(self) -> tuple[DataFrame, DataFrame]:
        """Return a mutually consistent file listing and set of messages."""
        return self.files, self.messages

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("session_catalog")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("ingest_ledger")

    @cached_property
    def files(self) -> DataFrame:
        """The source folder listing: `path`, `byte_count`, `modified_at` and `magic`."""
        return self.table("session_files")

    @cached_property
    def lake(self) -> DataFrame:
        """The lake rows with their signal hash and `written_at`."""
        return self.table("lake_messages")

    @cached_property
    def lake_by_file(self) -> DataFrame:
        """The lake rows with a `file` column. A snapshot assumes one file per partition and write."""
        return self.lake.withColumnRenamed(WRITTEN_AT, "file")

    @cached_property
    def signal_map(self) -> DataFrame:
        return self.table("signal_map")


@dataclass
class LiveTables:
    """Report tables read from the storage of a live ingestion of the standard message feed."""

    spark: SparkSession
    settings: IngestSettings

    lake_in_folders = True

    @cached_property
    def messages(self) -> DataFrame:
        return messages_of(
            self._readable, self.settings.schema, self.settings.files_per_scan
        )

    @cached_property
    def message_counts(self) -> DataFrame:
        # Each path belongs to exactly one scan, so the per-scan counts need no further aggregation.
        settings = self.settings
        return reduce_sessions(
            self._readable, _count_messages, settings.schema, settings.files_per_scan
        )

    @cached_property
    def _readable(self) -> MaterializedTable:
        return self._checked(filter_avro_files(self.files))

    def recorded_sources(self) -> tuple[DataFrame, DataFrame]:
        """Return the listing and messages of files in the ledger, for jobs that delete data.

        The messages are materialized, and a file is included only if it is complete and has the
        same version before and after the read. A file truncated during the read is therefore
        excluded from both results instead of being mistaken for a session with fewer messages.
        """
        recorded_files = self.files.join(self.ledger.select(PATH), PATH, "left_semi")
        valid_before = self._checked(filter_avro_files(recorded_files))
        messages = materialize(messages_of(valid_before, self.settings.schema))
        valid_after = self._checked(valid_before.frame).frame
        unchanged_paths = materialize_with_metrics(
            valid_before.frame.join(valid_after, [PATH, "version"]).select(PATH)
        ).join_side
        return recorded_files.join(unchanged_paths, PATH, "left_semi"), messages.join(
            unchanged_paths, PATH, "left_semi"
        )

    def _checked(self, paths: DataFrame) -> MaterializedTable:
        return validate_sessions(
            paths, self.settings.source_root, **self.settings.checks
        )

    @cached_property
    def catalog(self) -> DataFrame:
        return self._with_plain_names(Stores(self.spark, self.settings).catalog())

    @cached_property
    def ledger(self) -> DataFrame:
        stored_ledger = self._with_plain_names(
            Stores(self.spark, self.settings).ledger()
        )
        return self.catalog.limit(0).unionByName(
            stored_ledger, allowMissingColumns=True
        )

    @cached_property
    def files(self) -> DataFrame:
        folder, prefix = split_source_root(self.spark, self.settings.source_root)
        # Catalog paths are relative to the source root, which may end in a partial name.
        files_under_root = list_session_files(self.spark, folder).filter(
            col(PATH).startswith(prefix)
        )
        files = materialize(
            files_under_root.withColumn(PATH, substr(PATH, lit(len(prefix) + 1)))
        )
        return collapse_session_folders(
            files, self.catalog.select(PATH).union(self.ledger.select(PATH))
        )

    @cached_property
    def lake(self) -> DataFrame:
        lake_df = with_written_at(
            read_lake(self.spark, self.settings.lake_path, columns=None)
        )
        missing_columns = [
            name for name in MESSAGE_COLUMNS if name not in lake_df.columns
        ]
        return lake_df.withColumns(
            {name: lit(None).cast("string") for name in missing_columns}
        )

    @cached_property
    def lake_by_file(self) -> DataFrame:
        lake_df = read_lake(self.spark, self.settings.lake_path)
        return lake_df.withColumn("file", file_attribute(lake_df, "file_name"))

    @cached_property
    def signal_map(self) -> DataFrame:
        return Stores(self.spark, self.settings).signal_map().rows()

    def _with_plain_names(self, rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed(
            {self.settings.id_col: "id", self.settings.size_col: "size"}
        )


def _count_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy(PATH, SESSION).count()


def open_tables(spark: SparkSession, source: Source) -> SnapshotTables | LiveTables:
    """Return live tables for ingestion settings, or snapshot tables for a folder path."""
    if isinstance(source, IngestSettings):
        return LiveTables(spark, source)
    return SnapshotTables(spark, str(source))
