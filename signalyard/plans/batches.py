"""Exactly-once batch writes to the lake, signal map and ledger.

The three outputs share no transaction, so a batch first writes all of its output to its own
staging folder and then creates a commit marker. Only then are its data files moved into the lake,
its signal names merged into the map and its catalog rows added to the ledger. Each step is
idempotent, and every cycle starts by recovering committed batches left by an interrupted run. Lake
files are never rewritten, so a concurrent export sees each row once.
"""

import logging
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from signalyard.columns import hash_column_name, quoted, text_schema
from signalyard.functions.hashing import signal_hash
from signalyard.operators.partitioning import (
    compute_signal_hash_pairs,
    with_hash_from_lookup,
)
from signalyard.plans import lake_schema
from signalyard.plans.holds import HoldMarkers
from signalyard.plans.ledger import finish_open_merges
from signalyard.plans.stores import Stores, align_to_ledger_columns, write_ledger_rows
from signalyard.session import run_concurrently
from signalyard.settings import IngestSettings
from signalyard.sources.batch_lists import publish_lists
from signalyard.sources.lake import cluster_by_signal, write_partitioned, write_lake
from signalyard.sources.moving import publish
from signalyard.sources.scans import create_empty_df
from signalyard.sources.schemas import evolve_schema
from signalyard.sources.scratch import materialize_with_metrics
from signalyard.sources.storage import Storage, generate_unique_name

log = logging.getLogger(__name__)

STAGED = "staged"
LAKE_WRITTEN = "lake"
MAP_WRITTEN = "map"
LEDGER_WRITTEN = "ledger"

_UNHASHED = "unhashed"
# Up to this many rows, hashing each row directly is faster than building a lookup table.
_MAX_ROWS_FOR_DIRECT_HASHING = 10_000

# Called with the name of each step of a batch once that step is durable.
StepListener = Callable[[str], None]


class Batch:
    """A batch and its staging folder. Its `id` prefixes the name of every file that it adds."""

    def __init__(
        self, spark: SparkSession, settings: IngestSettings, batch_id: str | None = None
    ):
        self._spark, self._settings = spark, settings
        self._storage = _get_output_storage(spark, settings)
        parent = f"{settings.staging_path}/batches"
        self._folder = (
            f"{parent}/{batch_id}" if batch_id else self._storage.new_folder(parent)
        )
        self.id = self._folder.rpartition("/")[2]
        self._mark = f"{_open_markers_path(settings)}/{self.id}"
        self._rows = f"{self._folder}/rows"
        self._written = StructType()
        self.message_count = self._unhashed_count = self._file_count = 0

    @cached_property
    def _stored_schema(self) -> StructType | None:
        return lake_schema.read_stored_schema(self._spark, self._settings)

    @cached_property
    def _lake_schema(self) -> StructType:
        return self._stored_schema or lake_schema.infer_initial_schema(
            self._spark, self._settings
        )

    @cached_property
    def _known_names(self) -> DataFrame | None:
        return Stores(self._spark, self._settings).signal_map().lookup()

    @property
    def bound_schema(self) -> StructType:
        """The merged schema of the lake and the staged data, which further rows must conform to."""
        return evolve_schema(self._lake_schema, [self._written])

    def stage_messages(self, messages: DataFrame) -> None:
        """Append messages to the staging folder, using the lake's partition layout.

        The stored signal map serves as the hash lookup, so the source is read only once. Rows with
        unknown signal names go to a temporary partition and are hashed at commit time. If there is
        no usable map, an extra pass collects the names first.
        """
        signal_col = self._settings.signal_col
        hash_col = hash_column_name(self._settings.signal_col)
        if signal_col not in messages.columns:
            messages = messages.withColumn(signal_col, lit(None).cast("string"))
        self._file_count = self._storage.file_count(self._rows)
        lookup = self._known_names or self.stage_names(
            compute_signal_hash_pairs(messages, signal_col)
        )
        is_new = f"{quoted(signal_col)} IS NOT NULL AND {quoted(hash_col)} IS NULL"
        observation = Observation()
        count_exprs = map(expr, ["count(*) AS n", f"count_if({is_new}) AS new"])
        hashed_df = cluster_by_signal(
            with_hash_from_lookup(messages, lookup, signal_col), signal_col
        )
        partition_value = expr(
            f"if({is_new}, '{_UNHASHED}', string({quoted(hash_col)}))"
        )
        output_df = hashed_df.observe(observation, *count_exprs).withColumn(
            hash_col, partition_value
        )
        write_partitioned(output_df, self._rows, signal_col, "append")
        self._written = evolve_schema(self._written, [messages.drop(hash_col).schema])
        metrics = observation.get
        self.message_count += metrics["n"]
        self._unhashed_count += metrics["new"]

    def is_untouched_by_failure(self) -> bool:
        """Return whether a failed `stage_messages` call left no partial output."""
        return self._storage.file_count(self._rows) == self._file_count

    def stage_names(self, pairs: DataFrame) -> DataFrame:
        """Stage (hash, name) pairs for the signal map and return them as a lookup table."""
        return materialize_with_metrics(
            pairs, f"{self._folder}/names/{generate_unique_name()}"
        ).join_side

    def stage_ledger_rows(self, sessions: DataFrame) -> None:
        """Stage each materialized session's catalog `row`, overwriting previously staged rows."""
        ledger = Stores(self._spark, self._settings).ledger()
        rows = align_to_ledger_columns(sessions.select("row.*"), ledger)
        dialect = self._settings.output_dialect
        write_ledger_rows(rows, f"{self._folder}/ledger", dialect, "overwrite")

    def _file_unhashed_rows(self) -> None:
        signal_col = self._settings.signal_col
        unhashed_path = f"{self._folder}/{_UNHASHED}"
        self._storage.move(
            f"{self._rows}/{hash_column_name(signal_col)}={_UNHASHED}", unhashed_path
        )
        unhashed_df = self._spark.read.schema(self._written).parquet(unhashed_path)
        write = partial(
            write_lake, path=self._rows, signal_col=signal_col, mode="append"
        )
        if self._unhashed_count > _MAX_ROWS_FOR_DIRECT_HASHING:
            lookup = self.stage_names(
                compute_signal_hash_pairs(unhashed_df, signal_col)
            )
            write(with_hash_from_lookup(unhashed_df, lookup, signal_col))
            return
        run_concurrently(
            self._spark,
            lambda: write(
                unhashed_df.withColumn(
                    hash_column_name(signal_col), signal_hash(signal_col)
                )
            ),
            lambda: self.stage_names(
                compute_signal_hash_pairs(unhashed_df.coalesce(1), signal_col)
            ),
        )

    def abandon(self) -> None:
        """Discard the staged data of an uncommitted batch."""
        self._storage.discard(self._folder)

    def commit(self, after_step: StepListener | None = None) -> None:
        """Finish staging, write the commit marker and publish the batch."""
        if self._unhashed_count:
            self._file_unhashed_rows()
        if self.message_count and (schema := self.bound_schema) != self._stored_schema:
            self._storage.write_text(
                f"{self._folder}/schema/{self.id}.json", schema.json()
            )
        self._storage.touch(self._mark)
        notify_listener(after_step, STAGED)
        self.publish(after_step)

    def publish(self, after_step: StepListener | None = None) -> None:
        """Run the remaining publish steps in order: lake, signal map, ledger."""
        settings, storage = self._settings, self._storage
        lake_path = settings.lake_path
        manifest_path = f"{self._folder}/manifest"
        storage.publish(
            f"{self._folder}/schema", f"{lake_path}/{lake_schema.SCHEMA_FOLDER}"
        )
        publish(self._spark, self._rows, lake_path, f"{self.id}-", manifest_path)
        publish_lists(self._spark, manifest_path, lake_path, self.id)
        notify_listener(after_step, LAKE_WRITTEN)
        signal_map = Stores(self._spark, settings).signal_map()
        schema = text_schema(settings.signal_col).add(signal_map.hash_col, "integer")
        if storage.exists(f"{self._folder}/names"):
            signal_map.merge(
                self._spark.read.schema(schema).parquet(f"{self._folder}/names/*")
            )
        elif signal_map.needs_tidying():
            signal_map.merge(create_empty_df(self._spark, schema))
        notify_listener(after_step, MAP_WRITTEN)
        storage.publish(f"{self._folder}/ledger", settings.ledger_path, f"{self.id}-")
        notify_listener(after_step, LEDGER_WRITTEN)
        storage.move(self._mark, f"{self._folder}/_PUBLISHED")
        storage.discard(self._folder)


def finish_open_batches(
    spark: SparkSession,
    settings: IngestSettings,
    after_step: StepListener | None = None,
) -> list[str]:
    """Publish the batches that an earlier run committed but didn't finish, and return their ids.

    Raises `SiteOnHoldError` while a migration or rollback is unfinished.
    """
    HoldMarkers(spark, settings).require_none()
    finish_open_merges(spark, settings)
    batch_ids = list_open_batches(spark, settings)
    for batch_id in batch_ids:
        log.warning("finishing interrupted batch %s", batch_id)
        Batch(spark, settings, batch_id).publish(after_step)
    return batch_ids


def list_open_batches(spark: SparkSession, settings: IngestSettings) -> list[str]:
    return Storage(spark, settings.staging_path).names(_open_markers_path(settings))


def _open_markers_path(settings: IngestSettings) -> str:
    return f"{settings.staging_path}/open"


def _get_output_storage(spark: SparkSession, settings: IngestSettings) -> Storage:
    storage = Storage(spark, settings.staging_path)
    for path in (settings.lake_path, settings.map_path, settings.ledger_path):
        if Storage(spark, path).uri != storage.uri:
            raise ValueError(f"staging_path must be on the same file system as {path}")
    return storage


def notify_listener(listener: StepListener | None, step: str) -> None:
    if listener is not None:
        listener(step)
