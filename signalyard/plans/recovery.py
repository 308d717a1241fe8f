"""Recover ingestion state from the lake when the ledger is missing or incomplete.

Batches written by this library resume automatically. These jobs handle a lost ledger, or a lake
left partially written by a writer without that safeguard. They require each message to carry its
session key.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from signalyard.columns import PATH, SESSION, column, text_schema
from signalyard.operators.catalog import deduplicate_catalog
from signalyard.operators.multiset import null_safe_join, missing_rows
from signalyard.operators.partitioning import compute_signal_hash_pairs
from signalyard.plans.batches import Batch, finish_open_batches
from signalyard.plans.ingest import (
    plan_cycle,
    filter_ready_sessions,
    iter_session_scans,
)
from signalyard.plans.stores import Stores, write_ledger_rows
from signalyard.settings import IngestSettings
from signalyard.sources.csv_tables import (
    STANDARD_DIALECT,
    CsvDialect,
    read_csv,
    write_csv,
)
from signalyard.sources.lake import read_lake
from signalyard.sources.scans import materialize_union, create_empty_df
from signalyard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from signalyard.sources.sessions import materialize_sessions

log = logging.getLogger(__name__)


def recover_interrupted(spark: SparkSession, settings: IngestSettings) -> str | None:
    """Complete the ready sessions that already have rows in the lake, adding only missing rows.

    A normal cycle would ingest them in full and duplicate the existing rows. Returns the id of the
    batch that completes and records them, or None if there are no such sessions.
    """
    finish_open_batches(spark, settings)
    with scratch_scope(spark):
        stores = Stores(spark, settings)
        ready = filter_ready_sessions(
            plan_cycle(stores.catalog(), stores.ledger(), settings)
        )
        lake_keys = read_lake(spark, settings.lake_path, settings.signal_col, [SESSION])
        lake_ids = lake_keys.select(col(SESSION).alias("id")).distinct()
        interrupted = materialize_sessions(ready.join(lake_ids, "id", "left_semi"))
        if interrupted.row_count == 0:
            return None
        deduplicated = interrupted.frame.groupBy(PATH).agg(
            F.min("id").alias("id"), min_by("files", "id").alias("files")
        )
        batch = Batch(spark, settings)
        scans = iter_session_scans(
            materialize_sessions(deduplicated), settings, batch.bound_schema
        )
        records = (scan.records for scan in scans)
        source = materialize(
            materialize_union(records, create_empty_df(spark, text_schema(SESSION)))
        )
        # Only lake rows with a source session key can match, so filter the rest before the shuffle.
        source_keys = materialize_with_metrics(
            source.select(SESSION).distinct()
        ).join_side
        lake = read_lake(spark, settings.lake_path, settings.signal_col, source.schema)
        existing_rows = null_safe_join(lake, source_keys, [SESSION], "left_semi")
        batch.stage_messages(missing_rows(source, existing_rows))
        batch.stage_names(compute_signal_hash_pairs(source, settings.signal_col))
        batch.stage_ledger_rows(interrupted.frame)
        batch.commit()
    log.info(
        "added %d messages to %d sessions", batch.message_count, interrupted.row_count
    )
    return batch.id


def rebuild_ledger(
    catalog: DataFrame,
    message_counts: DataFrame,
    lake: DataFrame,
    ledger_path: str,
    report_path: str,
    id_col: str = "id",
    size_col: str = "size",
    dialect: CsvDialect = STANDARD_DIALECT,
) -> DataFrame:
    """Write a new ledger of the fully ingested catalog entries, then read it back and return it.

    Entries with fewer rows in the lake than in their source file are written to the report instead.
    They become pending, and `recover_interrupted` completes them. `message_counts` holds the
    `count` for each path and session key in the source files.
    """
    session_id = col(SESSION).alias(id_col)
    lake_counts = lake.groupBy(session_id).agg(count("*").alias("lake_count"))
    source_counts = message_counts.select(
        session_id, PATH, col("count").alias("source_count")
    )
    is_complete = col("lake_count") >= coalesce("source_count", lit(0))
    matched = materialize_with_metrics(
        deduplicate_catalog(catalog, id_col, size_col)
        .join(lake_counts, id_col)
        .join(source_counts, [id_col, PATH], "left")
    )
    incomplete = matched.frame.filter(~is_complete).select(
        column(id_col), PATH, "source_count", "lake_count"
    )
    write_csv(incomplete.hint("rebalance"), report_path)
    ledger_rows = matched.frame.filter(is_complete).select(
        *map(column, catalog.columns)
    )
    write_ledger_rows(ledger_rows, ledger_path, dialect)
    return read_csv(catalog.sparkSession, ledger_path, dialect, catalog.columns)
