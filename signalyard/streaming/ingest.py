"""Continuous ingestion job that runs until stopped."""

import time
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from signalyard.plans.ingest import CycleResult, Ingestion
from signalyard.settings import IngestSettings
from signalyard.sources.scratch import new_scratch_path
from signalyard.streaming.jobs import (
    RunningJob,
    processing_time_trigger,
    start_foreach_batch,
)


def start_ingestion(
    spark: SparkSession,
    settings: IngestSettings,
    on_cycle: Callable[[CycleResult], None] | None = None,
) -> RunningJob:
    """Run an ingestion cycle every `interval_seconds`, or back to back if cycles take longer.

    The job is driven by a rate source rather than by new catalog files, so sessions deferred by the
    budget or uploaded late don't wait for an unrelated file. Progress is tracked in the ledger, so
    the rate source's checkpoint can be temporary. If neither the catalog nor the ledger has
    changed, a cycle skips parsing both and only checks sessions whose files are still pending.
    """
    ingestion, stop_event = Ingestion(spark, settings), Event()
    earliest_start = time.monotonic()

    def on_trigger(_batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal earliest_start
        # Triggers fire on multiples of the interval, which may be too soon after an overrun.
        if stop_event.wait(max(0.0, earliest_start - time.monotonic())):
            return
        earliest_start = time.monotonic() + settings.interval_seconds
        result = ingestion.run_cycle()
        if on_cycle is not None:
            on_cycle(result)

    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    trigger = processing_time_trigger(settings.interval_seconds)
    query = start_foreach_batch(
        rate_reader.load(), on_trigger, new_scratch_path(spark, "clock"), trigger
    )
    return RunningJob(query, stopping=stop_event, when_stopped=ingestion.close)
