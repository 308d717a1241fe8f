"""Materialized views maintained incrementally from a stream of messages.

Uploads can arrive days late, so no view uses a watermark and late rows are never dropped. Each
view stores its checkpoint and tables under a single `path` and resumes from there on restart.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    count_distinct,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from signalyard.columns import SESSION, SIGNAL, TIME, VALUE, WRITTEN_AT, text_schema
from signalyard.functions.times import bucket
from signalyard.operators.catalog import deduplicate_catalog, to_manifest
from signalyard.operators.series import filter_numeric_values, filter_valid_times
from signalyard.sources.keyed_table import KeyedTable
from signalyard.sources.scans import union_by_name
from signalyard.sources.scratch import materialize, materialize_with_metrics
from signalyard.sources.storage import Storage, generate_unique_name
from signalyard.sources.targets import Target
from signalyard.streaming.jobs import RunningJob, Trigger, start_foreach_batch

# Called on every micro-batch so that views pick up new catalog entries.
CatalogReader = Callable[[SparkSession], DataFrame]

_VEHICLE_ID = "vehicle_id"


@dataclass(frozen=True)
class MaterializedView(ABC):
    """A keyed table and the streaming job that maintains it."""

    path: str

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def start(self, messages_df: DataFrame, trigger: Trigger) -> RunningJob:
        """Start maintaining the view from a stream of messages."""
        stream = self.prepare(messages_df)
        checkpoint_path = f"{self.path}/checkpoint"
        return RunningJob(
            start_foreach_batch(
                stream, self.update, checkpoint_path, trigger, self.output_mode
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the view as of its last completed micro-batch."""
        return self._table(spark).read()

    @abstractmethod
    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the view. Must be idempotent."""

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{self.path}/table", self.schema, self.keys)

    def _logged(
        self, name: str, summary_df: DataFrame, keys: list[str], batch_id: int
    ) -> KeyedTable:
        """Append a micro-batch summary, tagged with its `batch` ID, and return the log table."""
        tagged_df = summary_df.withColumn("batch", lit(batch_id).cast("bigint"))
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in tagged_df.dtypes
        )
        log_table = KeyedTable(
            summary_df.sparkSession, f"{self.path}/{name}", schema, [*keys, "batch"]
        )
        log_table.apply(batch_id, tagged_df)
        return log_table

    def _with_vehicle(
        self, summary_df: DataFrame, catalog_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Join vehicle IDs onto this micro-batch's per-session rows and any pending earlier rows.

        Rows whose session has no vehicle in the catalog yet are written once, with state `waiting`.
        Only the session and the ID of the batch holding its rows (`since`) are carried forward,
        with state `open`. The result is persisted so replays are unaffected by catalog changes.
        """
        spark = summary_df.sparkSession
        schema = StructType(
            [*summary_df.schema, *text_schema(_VEHICLE_ID, "state")]
        ).add("since", "long")

        def read_state(state_batch_id: int, state: str) -> DataFrame:
            df = get_state_target(state_batch_id).read_partitions(
                spark, schema, [f"state={state}"]
            )
            return df.drop("state")

        def get_state_target(state_batch_id: int) -> Target:
            return Target(
                f"{self.path}/sessions/{state_batch_id}", partition_by=("state",)
            )

        def resolve_vehicles() -> DataFrame:
            incoming_df = summary_df.withColumn("since", lit(batch_id).cast("long"))
            candidates_df = union_by_name(
                [incoming_df, read_state(batch_id - 1, "open").select(SESSION, "since")]
            )
            joined = materialize_with_metrics(
                candidates_df.join(_get_session_vehicles(catalog_df), SESSION, "left"),
                due=f"collect_set(if({_VEHICLE_ID} IS NOT NULL AND since < {batch_id}, since, NULL))",
            )
            matched_df, unmatched_df = (
                joined.frame.filter(f(_VEHICLE_ID)) for f in (isnotnull, isnull)
            )
            dfs_by_state = {
                "known": matched_df.filter(f"since = {batch_id}"),
                "waiting": unmatched_df.filter(f"since = {batch_id}"),
                "open": unmatched_df.select(SESSION, "since").distinct(),
            }
            if resolved_batch_ids := joined.metrics["due"]:
                pending_df = union_by_name(
                    [
                        read_state(since, "waiting").drop(_VEHICLE_ID)
                        for since in resolved_batch_ids
                    ]
                )
                resolved_df = pending_df.join(
                    matched_df.select(SESSION, "since", _VEHICLE_ID), [SESSION, "since"]
                )
                dfs_by_state["known"] = dfs_by_state["known"].unionByName(resolved_df)
            return union_by_name(
                [
                    df.withColumn("state", lit(state))
                    for state, df in dfs_by_state.items()
                ]
            )

        get_state_target(batch_id).append_once(spark, "lookup", resolve_vehicles)
        return read_state(batch_id, "known").drop("since")


@dataclass(frozen=True)
class SignalWindows(MaterializedView):
    """Fleet-wide statistics for each numeric signal over sliding event-time windows."""

    length_seconds: int = 3600
    slide_seconds: int = 900

    schema = (
        f"{SIGNAL} string, window_start bigint, reading_count bigint, "
        "min_value double, max_value double, mean_value double"
    )
    keys = (SIGNAL, "window_start")
    output_mode = "update"

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        readings_df = filter_numeric_values(
            filter_valid_times(messages_df.filter(isnotnull(SIGNAL)))
        )
        event_timestamp = timestamp_seconds(floor(TIME))
        window = F.window(
            event_timestamp,
            f"{self.length_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        stats_df = readings_df.groupBy(SIGNAL, window).agg(
            count("*").alias("reading_count"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
            avg(VALUE).alias("mean_value"),
        )
        return stats_df.withColumn("window_start", unix_seconds("window.start")).drop(
            "window"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(batch_df.sparkSession)
        if table.has(batch_id):
            # Spark only commits the state of a replayed micro-batch if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.apply(batch_id, batch_df)


@dataclass(frozen=True)
class LatestValues(MaterializedView):
    """The latest value of each signal for each vehicle.

    A session added to the catalog after its messages arrive is picked up in the next micro-batch.
    """

    catalog: CatalogReader

    schema = f"{_VEHICLE_ID} string, {SIGNAL} string, {TIME} double, {VALUE} string, {SESSION} string"
    keys = (_VEHICLE_ID, SIGNAL)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return filter_valid_times(messages_df.dropna(subset=[SESSION, SIGNAL, VALUE]))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(batch_df.sparkSession)
        reading = struct(TIME, VALUE, SESSION)
        session_latest_df = batch_df.groupBy(SESSION, SIGNAL).agg(
            F.max(reading).alias("arrived")
        )
        enriched_df = self._with_vehicle(
            session_latest_df, self.catalog(batch_df.sparkSession), batch_id
        )
        incoming_df = enriched_df.groupBy(*self.keys).agg(
            F.max("arrived").alias("arrived")
        )
        existing_df = table.read(table.buckets_of(enriched_df)).select(
            *self.keys, reading.alias("stored")
        )
        upserts_df = incoming_df.join(existing_df, list(self.keys), "left").filter(
            "stored IS NULL OR arrived > stored"
        )
        table.apply(batch_id, upserts_df.select(*self.keys, "arrived.*"))


@dataclass(frozen=True)
class SessionCompleteness(MaterializedView):
    """Each session's completion time and status (`short`, `complete` or `over` its declared size).

    The input stream must include `written_at`. Sessions missing from the catalog are `unlisted`.
    """

    catalog: CatalogReader

    schema = (
        f"{SESSION} string, received bigint, declared_size double, status string, "
        "completed_at timestamp_ntz"
    )
    keys = (SESSION,)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.filter(isnotnull(SESSION)).select(SESSION, WRITTEN_AT)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(batch_df.sparkSession)
        if table.has(batch_id):
            return
        new_counts_df = materialize(batch_df.groupBy(SESSION, WRITTEN_AT).count())
        log_table = self._logged(
            "arrivals", new_counts_df, [SESSION, WRITTEN_AT], batch_id
        )
        manifest_df = to_manifest(
            deduplicate_catalog(self.catalog(batch_df.sparkSession))
        )
        sizes_df = materialize(manifest_df.select(col("id").alias(SESSION), "size"))
        candidates_df = table.read(self._changed_buckets(table, sizes_df, batch_id))
        resized_df = candidates_df.join(sizes_df, SESSION, "left").filter(
            "NOT (declared_size <=> size)"
        )
        affected_sessions_df = materialize(
            new_counts_df.select(SESSION).union(resized_df.select(SESSION)).distinct()
        )
        arrivals_df = log_table.read(log_table.buckets_of(affected_sessions_df))
        # There is one row per session and write, so the window partitions stay small.
        running_total = F.sum("count").over(
            Window.partitionBy(SESSION).orderBy(WRITTEN_AT)
        )
        totals_df = (
            arrivals_df.join(affected_sessions_df, SESSION, "left_semi")
            .withColumn("so_far", running_total)
            .join(sizes_df, SESSION, "left")
            .groupBy(SESSION, col("size").alias("declared_size"))
            .agg(
                F.sum("count").alias("received"),
                F.min(when(expr("so_far >= size"), col(WRITTEN_AT))).alias(
                    "completed_at"
                ),
            )
        )
        status = (
            when(isnull("declared_size"), "unlisted")
            .when(expr("received < declared_size"), "short")
            .when(expr("received = declared_size"), "complete")
            .otherwise("over")
        )
        table.apply(batch_id, totals_df.withColumn("status", status))

    def _changed_buckets(
        self, table: KeyedTable, sizes_df: DataFrame, batch_id: int
    ) -> set[int] | None:
        """Return buckets whose declared sizes changed since the last batch, or None if unknown."""
        checksum = bit_xor(xxhash64(SESSION, "size"))
        current_checksums = set(
            map(tuple, sizes_df.groupBy(table.bucket).agg(checksum).collect())
        )
        storage = Storage(sizes_df.sparkSession, self.path)
        folder = f"{self.path}/sizes"
        storage.write_text(
            f"{folder}/{batch_id}/{generate_unique_name()}",
            json.dumps(sorted(current_checksums)),
        )
        if not (attempts := storage.names(f"{folder}/{batch_id - 1}")):
            return None
        previous_checksums = json.loads(
            storage.read_text(f"{folder}/{batch_id - 1}/{attempts[-1]}")
        )
        return {
            bucket
            for bucket, _ in current_checksums.symmetric_difference(
                map(tuple, previous_checksums)
            )
        }


@dataclass(frozen=True)
class VehicleTrips(MaterializedView):
    """Trips per vehicle, sessionized across session files. Late data can merge two trips.

    Messages are pre-aggregated to one span per session and time slot of `pause_seconds`, since no
    trip boundary can fall within a slot. Only the time range that a micro-batch affects is
    recomputed for each vehicle. A session added to the catalog after its messages arrive is picked
    up in the next micro-batch.
    """

    catalog: CatalogReader
    pause_seconds: float = 1800.0

    schema = (
        f"{_VEHICLE_ID} string, start_time double, end_time double, message_count bigint, "
        "session_count bigint"
    )
    keys = (_VEHICLE_ID, "start_time")

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return filter_valid_times(
            messages_df.filter(isnotnull(SESSION)).select(SESSION, TIME)
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(batch_df.sparkSession)
        summary_df = batch_df.groupBy(
            SESSION, bucket(TIME, self.pause_seconds).alias("slot")
        ).agg(
            F.min(TIME).alias("start_time"),
            F.max(TIME).alias("end_time"),
            count("*").alias("count"),
        )
        if table.has(batch_id):
            return
        # A previously pending session may have several rows per slot, so aggregate again.
        enriched_df = self._with_vehicle(
            summary_df, self.catalog(batch_df.sparkSession), batch_id
        )
        merged_df = enriched_df.groupBy(_VEHICLE_ID, SESSION, "slot").agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("count").alias("count"),
        )
        buckets = table.buckets_of(enriched_df)
        spans_df = self._logged(
            "spans", merged_df, [_VEHICLE_ID, SESSION, "slot"], batch_id
        ).read(buckets)
        new_spans_df = enriched_df.select(_VEHICLE_ID, "start_time", "end_time")
        is_within_gap = (col("since") - col("end_time") <= self.pause_seconds) & (
            col("start_time") - col("until") <= self.pause_seconds
        )
        stale_trips_df = materialize(
            table.read(buckets)
            .join(_aggregate_time_bounds(new_spans_df), _VEHICLE_ID)
            .filter(is_within_gap)
            .select(*new_spans_df.columns)
        )
        affected_spans_df = spans_df.join(
            _aggregate_time_bounds(new_spans_df.union(stale_trips_df)), _VEHICLE_ID
        ).filter("start_time >= since AND end_time <= until")
        table.apply(batch_id, self._stitched(affected_spans_df), deletes=stale_trips_df)

    def _stitched(self, spans_df: DataFrame) -> DataFrame:
        slots_df = _aggregate_time_bounds(spans_df, "slot")
        # The valid time range bounds the number of slots per vehicle, regardless of message volume.
        vehicle_window = Window.partitionBy(_VEHICLE_ID).orderBy("slot")
        is_same_trip = (
            col("since") - lag("until").over(vehicle_window) <= self.pause_seconds
        )
        trip_starts_df = slots_df.withColumn(
            "trip", when(is_same_trip, None).otherwise(col("since"))
        )
        slot_trips_df = trip_starts_df.select(
            _VEHICLE_ID, "slot", F.max("trip").over(vehicle_window).alias("trip")
        )
        return (
            spans_df.join(slot_trips_df, [_VEHICLE_ID, "slot"])
            .groupBy(_VEHICLE_ID, col("trip").alias("start_time"))
            .agg(
                F.max("end_time").alias("end_time"),
                F.sum("count").alias("message_count"),
                count_distinct(SESSION).alias("session_count"),
            )
        )


def _get_session_vehicles(catalog_df: DataFrame) -> DataFrame:
    return (
        deduplicate_catalog(catalog_df)
        .select(col("id").alias(SESSION), _VEHICLE_ID)
        .dropna()
    )


def _aggregate_time_bounds(spans_df: DataFrame, *keys: str) -> DataFrame:
    return spans_df.groupBy(_VEHICLE_ID, *keys).agg(
        F.min("start_time").alias("since"), F.max("end_time").alias("until")
    )
