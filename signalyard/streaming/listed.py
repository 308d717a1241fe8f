"""Streaming data source that discovers new lake files from the batch lists.

Spark's file source lists the whole lake on every trigger and tracks every file. This source lists
a single directory and uses the name of the last list file read as its offset. List files are only
opened in tasks, so neither the checkpoint nor the plan grows with the number of lake files.
"""

import hashlib
import math
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema

from signalyard.columns import MESSAGE_COLUMNS, WRITTEN_AT
from signalyard.sources.access import Access
from signalyard.sources.avro_container import is_visible
from signalyard.sources.batch_lists import ADDED, WITHDRAWN
from signalyard.sources.storage import UNIQUE_NAME_PATTERN, folder_uri

_LISTS_PER_TASK = 16
_FILES_PER_TASK = 64
_BYTES_PER_LINE = 100
# Without this setting, an availableNow query stops after replaying an interrupted micro-batch.
_AVAILABLE_NOW_WRAPPER_CONF = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"


def follow_listed(
    spark: SparkSession,
    lake_path: str,
    columns: Sequence[str] = MESSAGE_COLUMNS,
    hash_col: str | None = None,
    written_at: bool = False,
) -> DataFrame:
    """Like `follow_lake`, but read only the files in the batch lists. The lake need not exist yet.

    The result is a regular streaming DataFrame, so it supports any sink or stateful operator and
    replays the same micro-batch after a restart. As a side effect, this enables a Spark session
    config so that `AVAILABLE_NOW` queries continue after the replay.
    """
    lake_uri = folder_uri(spark, lake_path)
    if not Access.reaches(lake_uri):
        raise ValueError(
            f"Python tasks can't open {lake_uri}; follow it by listing instead"
        )
    fields = dict.fromkeys(columns, pa.string())
    fields |= {WRITTEN_AT: pa.timestamp("us")} if written_at else {}
    fields |= {hash_col: pa.int32()} if hash_col else {}
    parallelism = spark.sparkContext.defaultParallelism
    reader = _ListedFilesReader(
        Access.of(spark), lake_uri, pa.schema(fields), hash_col, parallelism
    )
    source_name = (
        "lake_" + hashlib.sha256(repr((lake_uri, fields)).encode()).hexdigest()[:16]
    )

    class ListedFilesDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def streamReader(self, schema) -> DataSourceStreamReader:
            return reader

    spark.conf.set(_AVAILABLE_NOW_WRAPPER_CONF, True)
    spark.dataSource.register(ListedFilesDataSource)
    schema = from_arrow_schema(reader.schema, prefer_timestamp_ntz=True)
    return spark.readStream.format(source_name).schema(schema).load()


@dataclass
class _FilePartition(InputPartition):
    """An input partition covering the `[first::step]` slice of the files named in `lists`."""

    lists: list[str]
    first: int
    step: int


@dataclass(frozen=True)
class _ListedFilesReader(DataSourceStreamReader):
    access: Access
    lake: str
    schema: pa.Schema
    hash_col: str | None
    cores: int

    def initialOffset(self) -> dict:
        return {"last": "", "lists": 0}

    def latestOffset(self) -> dict:
        list_files = self._lists(ADDED)
        return {
            "last": list_files[-1].base_name if list_files else "",
            "lists": len(list_files),
        }

    def partitions(self, start: dict, end: dict) -> list[_FilePartition]:
        lists_up_to_end = [
            file for file in self._lists(ADDED) if file.base_name <= end["last"]
        ]
        new_lists = [file for file in lists_up_to_end if file.base_name > start["last"]]
        if len(lists_up_to_end) - len(new_lists) != start["lists"]:
            raise OSError(
                f"lists in {self.lake}{ADDED} were removed, or added out of order"
            )
        partitions = []
        for i in range(0, len(new_lists), _LISTS_PER_TASK):
            chunk = new_lists[i : i + _LISTS_PER_TASK]
            estimated_files = math.ceil(
                sum(file.size for file in chunk) / _BYTES_PER_LINE
            )
            num_partitions = max(
                min(estimated_files, self.cores),
                math.ceil(estimated_files / _FILES_PER_TASK),
            )
            partitions += [
                _FilePartition([file.path for file in chunk], n, num_partitions)
                for n in range(num_partitions)
            ]
        return partitions or [_FilePartition([], 0, 1)]

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        (filesystem, root), withdrawn_paths = self.access.open(self.lake), None
        for path in self._lines(partition.lists)[partition.first :: partition.step]:
            if (file := filesystem.get_file_info(root + path)).is_file:
                yield from self._rows(filesystem, file)
                continue
            withdrawn_paths = withdrawn_paths or set(
                self._lines([f.path for f in self._lists(WITHDRAWN)])
            )
            if path not in withdrawn_paths:
                raise FileNotFoundError(f"{self.lake}{path} is listed but gone")

    def _lists(self, kind: str) -> list[fs.FileInfo]:
        filesystem, root = self.access.open(self.lake)
        files = filesystem.get_file_info(
            fs.FileSelector(root + kind, allow_not_found=True)
        )
        return sorted(
            (f for f in files if is_visible(f.base_name)), key=lambda f: f.base_name
        )

    def _lines(self, list_paths: list[str]) -> list[str]:
        filesystem = self.access.open(self.lake)[0]
        lines = []
        for path in list_paths:
            with filesystem.open_input_stream(path) as stream:
                lines += stream.read().decode().splitlines()
        return lines

    def _rows(
        self, filesystem: fs.FileSystem, file: fs.FileInfo
    ) -> Iterator[pa.RecordBatch]:
        partition_value = file.path.split("/")[-2].partition("=")[2]
        defaults = {
            self.hash_col: (
                int(partition_value)
                if re.fullmatch(r"-?\d+", partition_value)
                else None
            ),
            WRITTEN_AT: _get_file_timestamp(file),
        }
        with pq.ParquetFile(file.path, filesystem=filesystem) as parquet_file:
            columns_to_read = {*parquet_file.schema_arrow.names} & {
                *self.schema.names
            } - {self.hash_col}
            for batch in parquet_file.iter_batches(
                columns=list(columns_to_read), use_threads=False
            ):
                columns = []
                for field in self.schema:
                    values = (
                        batch[field.name]
                        if field.name in columns_to_read
                        else pa.nulls(len(batch))
                    )
                    default = pa.scalar(defaults.get(field.name), field.type)
                    columns.append(values.cast(field.type).fill_null(default))
                yield pa.record_batch(columns, schema=self.schema)


def _get_file_timestamp(file: fs.FileInfo) -> datetime:
    """Parse the batch start time from the file name, falling back to the modification time."""
    if re.match(f"{UNIQUE_NAME_PATTERN}-", file.base_name):
        return datetime.strptime(file.base_name.partition("-")[0], "%Y%m%dT%H%M%S%f")
    return datetime.fromtimestamp(file.mtime_ns // 1_000_000 / 1000, UTC).replace(
        tzinfo=None
    )


# Pickle this module by value so that it is shipped to executors with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
