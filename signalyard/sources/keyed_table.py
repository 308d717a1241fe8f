"""A merge-on-read Parquet table for exactly-once streaming upserts. Files are never deleted."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from signalyard.functions.sets import is_in_bitmap
from signalyard.sources.scans import load_files, create_empty_df
from signalyard.sources.scratch import materialize_with_metrics
from signalyard.sources.storage import Storage

NUM_BUCKETS = 1 << 16
ROWS_PER_FOLDER = 4_096

_CHANGES, _FULL = "changes", "full"
_BUCKET_COL = "bucket"
# Partition count for versions whose folder name doesn't include one.
_DEFAULT_FOLDER_COUNT = 32


class _Version(NamedTuple):
    number: int
    kind: str
    path: str
    folder_count: int


@dataclass(frozen=True)
class KeyedTable:
    """Each micro-batch writes its changes to a new folder, and reads return the latest row per key.

    A version is committed once Spark writes its `_SUCCESS` marker. Rows are hashed by the first key
    into `NUM_BUCKETS` buckets, which each version groups into enough partition folders to hold about
    `ROWS_PER_FOLDER` rows each. The data an update reads therefore depends on the keys it touches,
    not on the table size. A full snapshot is written every `snapshot_every` versions to keep reads
    fast; versions older than a snapshot are no longer needed.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 32

    @property
    def bucket(self) -> Column:
        """The bucket ID expression, hashed from the first key column."""
        return pmod(xxhash64(self.keys[0]), lit(NUM_BUCKETS)).cast("int")

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of the rows in `df`."""
        return set(df.agg(collect_set(self.bucket)).first()[0])

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to `buckets`."""
        current_df = self._newest(self._history(self._versions(), buckets))
        return current_df.select(*StructType.fromDDL(self.schema).names)

    def has(self, version: int) -> bool:
        """Return whether this micro-batch, or a later one, has been applied."""
        return any(committed.number >= version for committed in self._versions())

    def apply(
        self, version: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply deletes, then upserts. Do nothing if `version` has already been applied."""
        versions = self._versions()
        if any(committed.number >= version for committed in versions):
            return
        changes_df = upserts.to(StructType.fromDDL(self.schema)).withColumn(
            "_alive", lit(True)
        )
        if deletes is not None:
            tombstones_df = deletes.select(*self.keys, lit(False).alias("_alive"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", lit(version).cast("bigint"))
        kind = _FULL if len(versions) >= self.snapshot_every else _CHANGES
        if kind == _FULL:
            changes_df = self._newest(self._history(versions).unionByName(changes_df))
        materialized = materialize_with_metrics(changes_df)
        folder_count = min(
            NUM_BUCKETS, 1 << (materialized.row_count // ROWS_PER_FOLDER).bit_length()
        )
        bucketed_df = materialized.frame.withColumn(
            _BUCKET_COL, self.bucket % folder_count
        ).hint("rebalance", _BUCKET_COL)
        writer = bucketed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(_BUCKET_COL).parquet(
            f"{self.path}/{version:012d}-{kind}-{uuid.uuid4().hex[:8]}-{folder_count}"
        )

    def _versions(self) -> list[_Version]:
        """List committed versions, newest first, back to and including the latest snapshot."""
        storage = Storage(self.spark, self.path)
        versions = []
        for name in reversed(storage.names(self.path)):
            number, kind, _, folder_count = [*name.split("-"), _DEFAULT_FOLDER_COUNT][
                :4
            ]
            if storage.exists(f"{self.path}/{name}/_SUCCESS"):
                versions.append(
                    _Version(
                        int(number), kind, f"{self.path}/{name}", int(folder_count)
                    )
                )
                if kind == _FULL:
                    break
        return versions

    def _history(
        self, versions: list[_Version], buckets: Collection[int] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, _alive boolean, _version bigint"
        storage = Storage(self.spark, self.path)
        paths = []
        for version in versions:
            partitions = set(storage.names(version.path))
            if buckets is not None:
                partitions &= {
                    f"{_BUCKET_COL}={bucket % version.folder_count}"
                    for bucket in buckets
                }
            paths += [f"{version.path}/{partition}" for partition in sorted(partitions)]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        df = load_files(self.spark, reader.format("parquet"), paths)
        # Filter out other buckets in the same partitions: their latest rows may not have been read.
        return (
            df
            if buckets is None
            else df.filter(is_in_bitmap(self.bucket, buckets, NUM_BUCKETS))
        )

    def _newest(self, history_df: DataFrame) -> DataFrame:
        value_cols = [name for name in history_df.columns if name not in self.keys]
        latest_row = max_by(struct(*value_cols), struct("_version", "_alive")).alias(
            "_row"
        )
        return (
            history_df.groupBy(*self.keys)
            .agg(latest_row)
            .select(*self.keys, "_row.*")
            .filter("_alive")
        )
