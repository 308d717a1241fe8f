"""The signal map: a single CSV file that maps signal names to lake partitions."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from signalyard.columns import SIGNAL, column, hash_column_name, text_schema
from signalyard.functions.hashing import signal_hash
from signalyard.functions.text import as_int
from signalyard.operators.partitioning import get_stored_hash_pairs
from signalyard.sources.csv_tables import (
    STANDARD_DIALECT,
    CsvDialect,
    read_csv,
    with_line_number,
    write_csv,
)
from signalyard.sources.scans import read_or_empty
from signalyard.sources.scratch import BROADCAST_BYTES
from signalyard.sources.storage import Storage, generate_unique_name

log = logging.getLogger(__name__)

_SORTED_PREFIX = "sorted-"


@dataclass(frozen=True)
class SignalMap:
    """The signal map at `path`. Each update archives the previous version under `history_path`."""

    spark: SparkSession
    path: str
    history_path: str
    signal_col: str = SIGNAL
    dialect: CsvDialect = STANDARD_DIALECT

    @property
    def hash_col(self) -> str:
        return hash_column_name(self.signal_col)

    def rows(self) -> DataFrame:
        """Return all stored rows as strings, or an empty DataFrame if the map doesn't exist."""
        return self._rows_at(self.path)

    def pairs(self) -> DataFrame:
        """Return the distinct stored pairs that have a signal name and an integer hash."""
        return self._pairs_in(self.rows()).distinct()

    def numbered(self) -> DataFrame:
        """Return the rows with the hash cast to an integer and their `position` in the file."""
        rows = self.rows().withColumn(self.hash_col, as_int(self.hash_col))
        return with_line_number(rows)

    def lookup(self) -> DataFrame | None:
        """Broadcast the pairs with a correct hash. Return None if the map is absent or too large."""
        if (
            not 0
            < Storage(self.spark, self.path).byte_count(self.path)
            <= BROADCAST_BYTES
        ):
            return None
        pairs = self._pairs_in(self.rows()).coalesce(1).distinct()
        return broadcast(
            pairs.filter(column(self.hash_col) == signal_hash(self.signal_col))
        )

    def needs_tidying(self) -> bool:
        """Return whether a map exists that isn't known to be one sorted, deduplicated file."""
        file_names = Storage(self.spark, self.path).names(self.path)
        return len(file_names) > 1 or any(
            not name.startswith(_SORTED_PREFIX) for name in file_names
        )

    def merge(self, pairs: DataFrame) -> str:
        """Merge `pairs` into the map, and return the path of the archived previous version.

        Existing pairs are never corrected or removed, since their partitions may still hold rows.
        Rows without a signal name or an integer hash are dropped and written to a report next to
        the archived version.
        """
        existing_rows = self.rows()
        version_dir = f"{self.history_path}/{generate_unique_name()}"
        if (
            self.needs_tidying()
            and not (malformed_rows := existing_rows.filter(~self._is_pair())).isEmpty()
        ):
            write_csv(malformed_rows, f"{version_dir}/dropped", self.dialect)
            log.warning(
                "dropping malformed rows of the signal map, see %s/dropped", version_dir
            )
        self._replace(self._pairs_in(existing_rows).unionByName(pairs), version_dir)
        return f"{version_dir}/previous"

    def merge_and_compare(self, pairs: DataFrame) -> DataFrame:
        """Run `merge` and return the new map with each row's `position` and an `is_new` flag."""
        previous_pairs = (
            self._pairs_in(self._rows_at(self.merge(pairs)))
            .distinct()
            .withColumn("is_new", lit(False))
        )
        joined = self.numbered().join(
            previous_pairs, [self.hash_col, self.signal_col], "left"
        )
        return joined.fillna({"is_new": True})

    def rebuild(self, lake: DataFrame) -> None:
        """Replace the map with the pairs actually stored in the lake."""
        self._replace(
            get_stored_hash_pairs(lake, self.signal_col),
            f"{self.history_path}/{generate_unique_name()}",
        )

    def _replace(self, pairs: DataFrame, version_dir: str) -> None:
        """Publish the new file before archiving the old ones, so a failure can't lose entries."""
        storage = Storage(self.spark, self.path)
        hash_value = column(self.hash_col)
        signal_name = column(self.signal_col)
        sorted_pairs = (
            pairs.select(hash_value, signal_name)
            .coalesce(1)
            .distinct()
            .sortWithinPartitions(signal_name, hash_value)
        )
        write_csv(sorted_pairs, f"{version_dir}/next", self.dialect)
        old_files = storage.names(self.path)
        storage.publish(f"{version_dir}/next", self.path, _SORTED_PREFIX)
        storage.make_folder(f"{version_dir}/previous")
        for file in old_files:
            storage.move(f"{self.path}/{file}", f"{version_dir}/previous/{file}")

    def _rows_at(self, path: str) -> DataFrame:
        schema = text_schema(self.hash_col, self.signal_col)
        rows = read_or_empty(
            self.spark,
            path,
            partial(read_csv, self.spark, dialect=self.dialect),
            schema,
        )
        return rows.select(column(self.hash_col), column(self.signal_col))

    def _is_pair(self) -> Column:
        return as_int(self.hash_col).isNotNull() & column(self.signal_col).isNotNull()

    def _pairs_in(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self._is_pair()).withColumn(
            self.hash_col, as_int(self.hash_col)
        )
