"""Incremental ingestion from a catalog of Avro sessions into the lake, signal map and ledger."""

import logging
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalyard.columns import PATH, quoted, text_schema
from signalyard.plans.backlog import SKIP_REASONS, Backlog
from signalyard.plans.batches import Batch, StepListener, finish_open_batches
from signalyard.plans.ledger import compact_ledger, index_ledger, read_recorded_sessions
from signalyard.plans.stores import Stores
from signalyard.plans.verdicts import BlockValidationCache
from signalyard.session import run_concurrently
from signalyard.settings import IngestSettings
from signalyard.sources.csv_tables import read_csv, write_csv
from signalyard.sources.probing import FILE_PROBLEMS, READY
from signalyard.sources.scans import create_empty_df, list_table_files, union_by_name
from signalyard.sources.scratch import MaterializedTable, RollingScratchSpace
from signalyard.sources.sessions import SessionScan, scans_of, materialize_sessions
from signalyard.sources.storage import StorageEntry, Storage

log = logging.getLogger(__name__)

_REPORT_COLUMNS = ["id", PATH, "size", "reason", "bad_file"]
_REPORT_ROWS_PER_FILE = 1_000_000
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class CycleResult:
    """Summary of one ingestion cycle.

    Attributes:
        batch_id: None if the cycle admitted nothing.
        waiting: Number of sessions deferred to later cycles by the budget, most not yet probed.
        skipped: Number of catalog rows that can't currently be ingested, by reason.
        opened: Number of sessions whose files the cycle probed.
        report_path: CSV folder listing the skipped rows, if there are any.
        finished_batches: Batches from an interrupted run that this cycle recovered first.
    """

    batch_id: str | None = None
    session_count: int = 0
    message_count: int = 0
    waiting: int = 0
    skipped: dict[str, int] = field(default_factory=dict)
    opened: int = 0
    report_path: str | None = None
    finished_batches: tuple[str, ...] = ()


class Ingestion:
    """Runs successive ingestion cycles for one lake. Use as a context manager, or call `close`.

    The stored ledger is the source of truth for progress. Every cycle lists the ledger and catalog
    files but parses them only if they have changed. If the catalog has only gained files, just the
    new ones are parsed. An idle cycle therefore only re-probes sessions with missing or bad files.

    Only one job may write to the lake, signal map and ledger at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: IngestSettings,
        after_step: StepListener | None = None,
    ):
        self._spark = spark
        self._settings = settings
        self._after_step = after_step
        self._backlogs = RollingScratchSpace(spark)
        self._plans = RollingScratchSpace(spark)
        self._backlog: Backlog | None = None
        self._catalog_files: set[StorageEntry] = set()
        self._ledger_files: set[StorageEntry] = set()

    def __enter__(self) -> "Ingestion":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Clear the cached backlog and delete the intermediate tables of earlier cycles."""
        self._backlog = None
        self._backlogs.close()
        self._plans.close()

    def run_cycle(self) -> CycleResult:
        """Ingest the largest ready sessions, up to the budget.

        Unreadable sessions are reported, stay pending and don't count against the budget. A cycle
        that admits nothing leaves the lake, signal map and ledger unchanged.
        """
        try:
            recovered_ids = tuple(
                finish_open_batches(self._spark, self._settings, self._after_step)
            )
            self._update_backlog()
            with self._plans.step():
                cycle = replace(
                    self._ingest(self._backlog), finished_batches=recovered_ids
                )
        except BaseException:
            self.close()
            raise
        log.info("%s", cycle)
        return cycle

    def _update_backlog(self) -> None:
        spark = self._spark
        settings = self._settings
        id_col = self._settings.id_col
        listed_at = time.time()
        catalog_files = list_table_files(spark, settings.catalog_path)
        ledger_files = list_table_files(spark, settings.ledger_path)
        is_cache_valid = (
            self._ledger_files == ledger_files and self._catalog_files <= catalog_files
        )
        cached_backlog = self._backlog if is_cache_valid else None
        new_files = catalog_files - self._catalog_files
        stores = Stores(spark, settings)
        if cached_backlog and not new_files:
            return
        index_ledger(spark, settings, ledger_files)
        recorded_ids = (
            read_recorded_sessions(spark, settings, ledger_files)
            .select("id")
            .toDF(id_col)
        )
        if (
            cached_backlog
            and (new_rows := stores.catalog(new_files)).columns
            == cached_backlog.columns
        ):
            catalog = cached_backlog.remaining_rows().unionByName(new_rows)
            recorded_ids = recorded_ids.join(new_rows, id_col, "left_semi")
            row_estimate = cached_backlog.pending_count + _estimate_row_count(new_files)
        else:
            catalog = (
                stores.catalog(catalog_files)
                if catalog_files
                else stores.catalog().limit(0)
            )
            row_estimate = _estimate_row_count(catalog_files | ledger_files)
        with self._backlogs.step():
            self._backlog = Backlog(catalog, recorded_ids, settings, row_estimate)
        self._catalog_files = {
            _to_cache_entry(file, listed_at) for file in catalog_files
        }
        self._ledger_files = ledger_files

    def _ingest(self, backlog: Backlog) -> CycleResult:
        plan = backlog.plan()
        if (admitted := backlog.admit(plan)) is None:
            return self._outcome(plan)
        batch = Batch(self._spark, self._settings)
        try:
            plan, admitted = self._stage(batch, backlog, plan, admitted)
        except BaseException:
            batch.abandon()
            raise
        if admitted is None:
            batch.abandon()
            return self._outcome(plan)
        batch.commit(self._after_step)
        backlog.remove(admitted)
        self._note_own_ledger_files(batch.id)
        counts = {
            "session_count": admitted.row_count,
            "message_count": batch.message_count,
        }
        return replace(self._outcome(plan), batch_id=batch.id, **counts)

    def _stage(
        self,
        batch: Batch,
        backlog: Backlog,
        plan: MaterializedTable,
        admitted: MaterializedTable,
    ) -> tuple[MaterializedTable, MaterializedTable | None]:
        """Stage the admitted sessions and return the final plan and admitted sessions.

        If a scan fails to decode, earlier scans stay staged. The remaining sessions are validated
        block by block, and corrupt ones are replaced by the next sessions in rank order.
        """
        settings, staged_id_dfs, to_stage = self._settings, [], admitted

        def stage_messages() -> None:
            for scan in iter_session_scans(to_stage, settings, batch.bound_schema):
                batch.stage_messages(scan.records)
                staged_id_dfs.append(scan.sessions.select("id"))

        def exclude_staged(sessions: DataFrame) -> DataFrame:
            return (
                sessions.join(union_by_name(staged_id_dfs), "id", "left_anti")
                if staged_id_dfs
                else sessions
            )

        while True:
            try:
                stage_ledger = partial(batch.stage_ledger_rows, admitted.frame)
                run_concurrently(
                    self._spark,
                    stage_messages,
                    stage_ledger,
                    partial(_write_skip_report, plan, settings),
                )
                return plan, admitted
            except (PySparkException, Py4JJavaError):
                validation_cache = BlockValidationCache(self._spark, settings)
                if not (
                    batch.is_untouched_by_failure()
                    and validation_cache.judge(exclude_staged(plan.frame))
                ):
                    raise
            plan = backlog.plan(look_again=False)
            if (admitted := backlog.admit(plan)) is None:
                return plan, None
            to_stage = materialize_sessions(exclude_staged(admitted.frame))

    def _note_own_ledger_files(self, batch_id: str) -> None:
        """Track this job's ledger writes so that only external changes invalidate the backlog."""
        spark, settings = self._spark, self._settings
        files = list_table_files(spark, settings.ledger_path)
        self._ledger_files |= {file for file in files if file.name.startswith(batch_id)}
        if (
            settings.max_ledger_files is not None
            and len(files) > settings.max_ledger_files
        ):
            compact_ledger(spark, settings)
            if self._ledger_files == files:
                self._ledger_files = list_table_files(spark, settings.ledger_path)

    def _outcome(self, plan: MaterializedTable) -> CycleResult:
        counts = plan.metrics
        return CycleResult(
            waiting=self._backlog.pending_count
            - sum(counts[status] for status in FILE_PROBLEMS),
            opened=sum(counts[status] for status in (READY, *FILE_PROBLEMS)),
            skipped={
                reason: counts[reason] for reason in SKIP_REASONS if counts[reason]
            },
            report_path=_write_skip_report(plan, self._settings),
        )


def run_cycle(
    spark: SparkSession,
    settings: IngestSettings,
    after_step: StepListener | None = None,
) -> CycleResult:
    """Run a single cycle with a new `Ingestion`."""
    with Ingestion(spark, settings, after_step) as ingestion:
        return ingestion.run_cycle()


def drain_backlog(
    spark: SparkSession,
    settings: IngestSettings,
    after_step: StepListener | None = None,
) -> list[CycleResult]:
    """Run cycles until one admits no sessions, and return the results of the non-empty cycles."""
    cycles = []
    with Ingestion(spark, settings, after_step) as ingestion:
        while (cycle := ingestion.run_cycle()).batch_id is not None:
            cycles.append(cycle)
    return cycles


def plan_cycle(
    catalog: DataFrame, ledger: DataFrame, settings: IngestSettings
) -> MaterializedTable:
    """Plan a cycle with no budget, so that every pending session is probed."""
    return Backlog(catalog, ledger, replace(settings, budget=None)).plan()


def filter_ready_sessions(plan: MaterializedTable) -> DataFrame:
    """Return the sessions in a plan that are ready to ingest."""
    return plan.frame.filter(f"status = '{READY}'")


def iter_session_scans(
    sessions: MaterializedTable,
    settings: IngestSettings,
    target_schema: StructType | None = None,
) -> Iterator[SessionScan]:
    """Yield message scans of materialized sessions, per the settings and `target_schema`."""
    source_columns = {settings.source_id_col: "id", settings.source_path_col: PATH}
    lineage_columns = {name: source for name, source in source_columns.items() if name}
    return scans_of(
        sessions,
        settings.schema,
        lineage_columns,
        settings.files_per_scan,
        target_schema,
    )


def read_report(spark: SparkSession, cycle: CycleResult) -> DataFrame:
    """Return the `id`, `path`, `size`, `reason` and `bad_file` of the rows a cycle skipped."""
    if cycle.report_path is None:
        return create_empty_df(spark, text_schema(*_REPORT_COLUMNS))
    return read_csv(spark, cycle.report_path, columns=_REPORT_COLUMNS)


def _to_cache_entry(file: StorageEntry, listed_at: float) -> StorageEntry:
    """Return the entry to cache, invalidating its modification time if it is too recent to trust.

    On stores with one-second timestamp resolution, a newly written file can be modified again
    without its timestamp changing.
    """
    seconds, millis = divmod(file.modified_millis, 1000)
    return (
        file._replace(modified_millis=-1)
        if not millis and listed_at - seconds < 2
        else file
    )


def _estimate_row_count(files: set[StorageEntry]) -> int:
    return sum(file.length for file in files) // _BYTES_PER_ROW


def _write_skip_report(plan: MaterializedTable, settings: IngestSettings) -> str | None:
    """Write a report of the skipped rows and return its path, or None if there are none.

    Reports are named by content hash, so each is written only once.
    """
    if not (row_count := sum(plan.metrics[reason] for reason in SKIP_REASONS)):
        return None
    path = f"{settings.staging_path}/skipped/{int(plan.metrics['skipped_digest']) % 2**64:016x}"
    storage = Storage(plan.frame.sparkSession, path)
    if not storage.exists(path):
        report = plan.frame.filter(f"status != '{READY}'").selectExpr(
            "id",
            PATH,
            f"row.{quoted(settings.size_col)} AS size",
            "status AS reason",
            "bad_file",
        )
        temp_path = storage.new_folder(f"{settings.staging_path}/skipped/_drafts")
        file_count = math.ceil(row_count / _REPORT_ROWS_PER_FILE)
        write_csv(report.coalesce(file_count), temp_path, mode="append")
        storage.move(temp_path, path)
        log.warning("some catalog rows can't be ingested, see %s", path)
    return path
