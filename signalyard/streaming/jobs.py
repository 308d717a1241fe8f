"""Shared streaming utilities: lake sources, triggers, sinks and job lifecycle management."""

import json
import time
from collections.abc import Callable, Sequence
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from signalyard.columns import MESSAGE_COLUMNS, WRITTEN_AT, column, text_schema
from signalyard.session import enable_batched_listing
from signalyard.sources.batch_lists import ADDED, WITHDRAWN, read_listed_files
from signalyard.sources.lake import with_written_at
from signalyard.sources.scans import (
    iter_file_batches,
    materialize_union,
    load_files,
    create_empty_df,
)
from signalyard.sources.scratch import materialize_with_metrics, scratch_scope
from signalyard.sources.storage import Storage, folder_uri
from signalyard.sources.targets import FOLDER, TABLE, WAREHOUSE, Target

Trigger = dict[str, bool | str]

# Process all available data, then stop. Intended for scheduled jobs.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_POLL_SECONDS = 0.05


def processing_time_trigger(seconds: float) -> Trigger:
    """Return a trigger that polls for new input at the given interval until stopped."""
    return {"processingTime": f"{int(seconds * 1000)} milliseconds"}


def follow_lake(
    spark: SparkSession,
    lake_path: str,
    columns: Sequence[str] = MESSAGE_COLUMNS,
    hash_col: str | None = None,
    written_at: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and new lake files, reading `columns` as strings. The lake may be empty."""
    Storage(spark, lake_path).make_folder(lake_path)
    schema = text_schema(*columns)
    if written_at:
        schema.add(WRITTEN_AT, "timestamp_ntz")
    # An empty lake has no partitions to infer, so declare the column or disable partition discovery.
    if hash_col:
        schema.add(hash_col, "integer")
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=not hash_col, maxFileAge=_MAX_FILE_AGE
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    enable_batched_listing(spark)
    stream = reader.parquet(lake_path)
    return with_written_at(stream) if written_at else stream


def follow_batches(
    spark: SparkSession, lake_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the paths of the files that ingestion batches have added to the lake.

    Spark lists and tracks only one or a few list files per batch, instead of every lake file.
    """
    folder = f"{lake_path}/{ADDED}"
    Storage(spark, folder).make_folder(folder)
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def read_listed(
    paths_df: DataFrame,
    lake_path: str,
    columns: Sequence[str],
    hash_col: str | None = None,
) -> DataFrame:
    """Read `columns` as strings from the lake files in a `follow_batches` micro-batch."""
    spark = paths_df.sparkSession
    schema = text_schema(*columns)
    if hash_col:
        schema.add(hash_col, "integer")
    active_files = materialize_with_metrics(
        paths_df.join(
            read_listed_files(spark, lake_path, WITHDRAWN), "value", "left_anti"
        )
    )
    lake_uri = folder_uri(spark, lake_path)
    reader = spark.read.schema(schema).format("parquet").option("basePath", lake_uri)

    def read_files(relative_paths: list[str]) -> DataFrame:
        df = load_files(spark, reader, [lake_uri + path for path in relative_paths])
        return df.select(*map(column, schema.names))

    return materialize_union(
        map(read_files, iter_file_batches(active_files)), create_empty_df(spark, schema)
    )


class RunningJob:
    """A handle for monitoring and stopping a job's streaming queries."""

    def __init__(
        self,
        *queries: StreamingQuery,
        stopping: Event | None = None,
        when_stopped: Callable[[], None] = lambda: None,
    ):
        self.queries = queries
        self._stopping = stopping or Event()
        self._when_stopped = when_stopped

    @property
    def is_active(self) -> bool:
        return any(query.isActive for query in self.queries)

    def wait(self, timeout: float | None = None) -> bool:
        """Block until the job terminates or `timeout` seconds elapse, raising any query failure."""
        deadline = None if timeout is None else time.monotonic() + timeout
        while True:
            is_active = self.is_active
            for query in self.queries:
                if (error := query.exception()) is not None:
                    self.stop()
                    raise error
            if not is_active or (deadline is not None and time.monotonic() >= deadline):
                return not is_active
            time.sleep(_POLL_SECONDS)

    def catch_up(self) -> None:
        """Block until all files currently in the lake have been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop gracefully, letting the in-flight micro-batch finish first."""
        self._stopping.set()
        for query in self.queries:
            last_timestamp = _last_trigger_timestamp(query)
            while query.isActive and query.status["isTriggerActive"]:
                if (
                    _last_trigger_timestamp(query) != last_timestamp
                    or not query.status["isDataAvailable"]
                ):
                    break
                time.sleep(_POLL_SECONDS)
            query.stop()
        self._when_stopped()


def _last_trigger_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_fn` with each micro-batch and its ID. The function must be idempotent."""

    def run_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    writer = _build_stream_writer(stream, checkpoint_path, trigger, output_mode)
    return writer.foreachBatch(run_in_scratch_scope).start()


def start_appending(
    stream: DataFrame,
    target: Target,
    checkpoint_path: str,
    trigger: Trigger,
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    after_step: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Start a query that appends a stream to any kind of target.

    `rows_of` transforms each micro-batch before it is written, and `after_step` is called after
    each step of a bulk load. Both are ignored if `target.is_streaming` is true.
    """
    if target.is_streaming:
        writer = _build_stream_writer(stream, checkpoint_path, trigger, "append")
        writer = writer.format(target.format).options(**target.options)
        return (
            writer.toTable(target.location) if target.kind == TABLE else writer.start()
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        build_df = partial(rows_of, batch_df)
        if target.kind == FOLDER:
            target.append_once(
                spark, get_batch_token(spark, checkpoint_path, batch_id), build_df
            )
        elif target.kind == WAREHOUSE:
            target.load_once(
                spark,
                get_batch_token(spark, checkpoint_path, batch_id),
                build_df,
                after_step,
            )
        else:
            target.append(build_df())

    return start_foreach_batch(stream, write_batch, checkpoint_path, trigger)


def get_batch_token(spark: SparkSession, checkpoint_path: str, batch_id: int) -> str:
    """Return a micro-batch's idempotency token, stable across restarts and unique across queries."""
    metadata = Storage(spark, checkpoint_path).read_text(f"{checkpoint_path}/metadata")
    return f"{json.loads(metadata)['id']}-{batch_id}"


def _build_stream_writer(
    stream: DataFrame, checkpoint_path: str, trigger: Trigger, mode: str
) -> DataStreamWriter:
    writer = stream.writeStream.outputMode(mode).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_path)
