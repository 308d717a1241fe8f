"""Sinks for external warehouses that bulk load staged Parquet files.

A warehouse commit is not atomic with the streaming checkpoint, so a load may be replayed after a
crash. For idempotency, each load has an ID that the warehouse commits together with its rows.
"""

import importlib
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalyard.sources.scans import load_files, create_empty_df
from signalyard.sources.storage import Storage

_STATEMENT = "load_statement"
_DRIVER = "driver_module"
_CONNECTION = "connect."


class Warehouse(Protocol):
    """Interface for bulk loading into a single warehouse table."""

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been committed."""

    def load(self, load_id: str, staging_path: str) -> None:
        """Atomically load the files in `staging_path` and record the load ID."""


def open_warehouse(
    spark: SparkSession, table: str, options: Mapping[str, str]
) -> Warehouse:
    """Return a `SqlWarehouse` if the `driver_module` option is set, else a `FolderWarehouse`."""
    if _DRIVER not in options:
        return FolderWarehouse(
            spark, f"{options['path']}/{table}" if "path" in options else table
        )
    connect_args = {
        name.removeprefix(_CONNECTION): value
        for name, value in options.items()
        if name.startswith(_CONNECTION)
    }
    return SqlWarehouse(table, options[_DRIVER], connect_args, options[_STATEMENT])


@dataclass(frozen=True)
class FolderWarehouse:
    """A file-based table at `path`. Executors copy each load into its own directory.

    A load is committed by an empty marker file named after the load ID and that directory. Readers
    rely on these markers, so they never see a partial load, even on a store without rename support.
    """

    spark: SparkSession
    path: str

    def loads(self) -> dict[str, str]:
        """Return a mapping of committed load IDs to their data directories."""
        commit_markers = Storage(self.spark, self.path).names(f"{self.path}/loads")
        pairs = (marker.split("@") for marker in commit_markers)
        return {load_id: f"{self.path}/data/{folder}" for load_id, folder in pairs}

    def has_load(self, load_id: str) -> bool:
        return load_id in self.loads()

    def load(self, load_id: str, staging_path: str) -> None:
        storage = Storage(self.spark, self.path)
        folder = storage.new_folder(f"{self.path}/data")
        self.spark.read.parquet(staging_path).write.parquet(folder, mode="append")
        storage.touch(f"{self.path}/loads/{load_id}@{folder.rpartition('/')[2]}")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the rows of all committed loads."""
        if not (folders := list(self.loads().values())):
            return create_empty_df(self.spark, schema)
        return load_files(
            self.spark, self.spark.read.schema(schema).format("parquet"), folders
        )


@dataclass(frozen=True)
class SqlWarehouse:
    """A table accessed through a DB-API driver. The warehouse reads the staged files directly.

    `statement` is the bulk load SQL, with `{table}` and `{folder}` placeholders. It runs in the
    same transaction as an insert into the `<table>_loads` table, which is created if missing.
    """

    table: str
    driver_module: str
    connection: Mapping[str, str]
    statement: str

    def has_load(self, load_id: str) -> bool:
        with self._transaction() as cursor:
            cursor.execute(
                f"CREATE TABLE IF NOT EXISTS {self.table}_loads (load_id VARCHAR(80) PRIMARY KEY)"
            )
            cursor.execute(
                f"SELECT 1 FROM {self.table}_loads WHERE load_id = '{_text(load_id)}'"
            )
            return bool(cursor.fetchall())

    def load(self, load_id: str, staging_path: str) -> None:
        folder = _text(staging_path.removeprefix("file:"))
        with self._transaction() as cursor:
            cursor.execute(
                f"INSERT INTO {self.table}_loads VALUES ('{_text(load_id)}')"
            )
            cursor.execute(self.statement.format(table=self.table, folder=folder))

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a cursor and commit on success. On error, closing the connection rolls back."""
        driver = importlib.import_module(self.driver_module)
        with closing(driver.connect(**self.connection)) as conn, closing(
            conn.cursor()
        ) as cursor:
            cursor.execute("BEGIN")
            yield cursor
            cursor.execute("COMMIT")


def _text(value: str) -> str:
    return value.replace("'", "''")
