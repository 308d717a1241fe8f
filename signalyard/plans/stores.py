"""Access to the datasets of an ingestion pipeline, at the paths given in its settings."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalyard.columns import PATH, text_schema
from signalyard.plans.signal_map import SignalMap
from signalyard.settings import IngestSettings
from signalyard.sources.csv_tables import (
    STANDARD_DIALECT,
    CsvDialect,
    read_csv,
    read_delivered_csv,
    write_csv,
)
from signalyard.sources.scans import read_or_empty, read_existing_or_empty
from signalyard.sources.storage import StorageEntry


@dataclass(frozen=True)
class Stores:
    """Accessors for the catalog, ledger and signal map. Reads are not cached between calls."""

    spark: SparkSession
    settings: IngestSettings

    def catalog(self, files: Collection[StorageEntry] = ()) -> DataFrame:
        """Read the catalog, or only `files`, as strings. Raises if the directory is missing."""
        settings = self.settings
        dialect = settings.catalog_dialect
        read = partial(read_delivered_csv, self.spark, dialect=dialect, files=files)
        schema = text_schema(settings.id_col, PATH, settings.size_col)
        return read_existing_or_empty(self.spark, settings.catalog_path, read, schema)

    def ledger(
        self, file_col: str | None = None, files: Collection[StorageEntry] = ()
    ) -> DataFrame:
        """Read the ledger, which holds the catalog rows of all ingested sessions.

        A missing ledger yields an empty DataFrame with only the id column and any `file_col`.
        """
        settings = self.settings
        dialect = settings.output_dialect
        read = partial(
            read_csv, self.spark, dialect=dialect, file_col=file_col, files=files
        )
        schema = text_schema(*filter(None, [settings.id_col, file_col]))
        return read_or_empty(self.spark, settings.ledger_path, read, schema)

    def signal_map(self) -> SignalMap:
        settings = self.settings
        history_path = f"{settings.staging_path}/signal-maps"
        return SignalMap(
            self.spark,
            settings.map_path,
            history_path,
            settings.signal_col,
            settings.output_dialect,
        )


def align_to_ledger_columns(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reorder the columns of catalog rows to match an existing ledger, with new columns last.

    CSV files in a directory are read by column position, so ids would be lost if the catalog's
    column order changed.
    """
    if len(ledger.columns) < 2:
        return rows
    return ledger.limit(0).unionByName(rows, allowMissingColumns=True)


def write_ledger_rows(
    rows: DataFrame,
    path: str,
    dialect: CsvDialect = STANDARD_DIALECT,
    mode: str = "errorifexists",
) -> None:
    """Write materialized catalog rows as a single ledger file."""
    write_csv(rows.coalesce(1), path, dialect, mode)
