"""Apply a Python function to the contents of many files on the executors, on any file system."""

import sys
from collections.abc import Callable, Iterable, Iterator
from io import BufferedReader, BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.sources.access import Access
from signalyard.sources.scans import (
    iter_file_batches,
    materialize_union,
    create_empty_df,
    spread,
    read_binary_files,
)
from signalyard.sources.scratch import materialize_with_metrics

# Maximum file size supported by Spark's binary file reader.
MAX_FETCHED_FILE_BYTES = 2**31 - 1

# Maps a file's location, content stream and length to output rows.
FileProcessor = Callable[[str, BinaryIO, int], Iterable[dict]]


def flat_map_files(
    files: DataFrame, processor: FileProcessor, schema: str, is_direct: bool
) -> DataFrame:
    """Apply `processor` to the file at each distinct `location` and return the resulting rows.

    If `is_direct` (see `Access.reaches`), tasks open the files and read only the bytes they need.
    Otherwise Spark fetches each file in full, through the Hadoop client used by its own scans.
    """
    spark = files.sparkSession
    result_schema = StructType.fromDDL(schema)
    access = Access.of(spark)
    arrow_schema = to_arrow_schema(result_schema)

    def process_file(location: str, stream: BinaryIO, length: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            list(processor(location, stream, length)), arrow_schema
        )

    def open_and_process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (uri for batch in batches for uri in batch[0].to_pylist()):
            filesystem, path = access.open(location)
            with filesystem.open_input_file(path) as file:
                yield process_file(location, BufferedReader(file), file.size())

    def process_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location, value in zip(batch[0].to_pylist(), batch[1], strict=True):
                content = value.as_py()
                yield process_file(location, BytesIO(content), len(content))

    def fetch_and_process(locations: list[str]) -> DataFrame:
        binary_df = read_binary_files(spark, locations, ignoreMissingFiles=True)
        return binary_df.mapInArrow(process_contents, result_schema)

    locations_df = files.select("location").distinct()
    if is_direct:
        return spread(locations_df, "location").mapInArrow(
            open_and_process, result_schema
        )
    location_batches = iter_file_batches(materialize_with_metrics(locations_df))
    return materialize_union(
        map(fetch_and_process, location_batches), create_empty_df(spark, result_schema)
    )


# Pickle this module by value so that executors don't need to import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
