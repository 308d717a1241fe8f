"""Roll back ingestion runs from a given time onward, so their sessions can be re-ingested.

A session is rolled back in full, including any rows written before that time. The rollback plan is
persisted first, along with a rewritten version of every affected file that retains some rows. A
hold marker then blocks ingestion while the lake, the signal map and finally the ledger are updated,
so no session becomes pending while it still has rows in the lake. Each step is idempotent.

No data is deleted: files removed from the lake are archived with the plan.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    regexp_extract,
)

from signalyard.columns import SESSION, WRITTEN_AT, column, hash_column_name
from signalyard.operators.multiset import count_rows_per_side
from signalyard.plans.batches import (
    LAKE_WRITTEN,
    LEDGER_WRITTEN,
    MAP_WRITTEN,
    STAGED,
    StepListener,
    finish_open_batches,
    notify_listener,
)
from signalyard.plans.holds import HoldMarkers
from signalyard.plans.ledger import (
    finish_open_merges,
    read_recorded_sessions,
    replace_ledger,
)
from signalyard.plans.stores import Stores
from signalyard.settings import IngestSettings
from signalyard.sources.batch_lists import WITHDRAWN, lake_file_column, publish_lists
from signalyard.sources.csv_tables import write_csv
from signalyard.sources.lake import read_lake, with_written_at
from signalyard.sources.moving import move_files
from signalyard.sources.scans import (
    file_attribute,
    iter_file_batches,
    load_files,
    create_empty_df,
    union_by_name,
)
from signalyard.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from signalyard.sources.storage import (
    UNIQUE_NAME_PATTERN,
    Storage,
    folder_uri,
    generate_unique_name,
)

log = logging.getLogger(__name__)

LAKE_CLEARED = "cleared"

_HOLD_PREFIX = "rollback-"


@dataclass(frozen=True)
class Rollback:
    """A persisted rollback plan. Its sessions are listed as CSV under `undone` in its directory."""

    spark: SparkSession
    settings: IngestSettings
    id: str

    @property
    def folder(self) -> str:
        return f"{_rollbacks_path(self.settings)}/{self.id}"

    def sessions(self) -> DataFrame:
        """Return the `id` of each session in the rollback."""
        return self._stored("sessions", "id string")

    def finish(self, after_step: StepListener | None = None) -> None:
        """Run the remaining steps and release the hold."""
        storage = Storage(self.spark, self.folder)
        steps = {
            LAKE_CLEARED: self._take_files_out,
            LAKE_WRITTEN: self._put_kept_rows_back,
            MAP_WRITTEN: self._rebuild_map,
            LEDGER_WRITTEN: self._shorten_ledger,
        }
        for name, step in steps.items():
            if not storage.exists(f"{self.folder}/_done/{name}"):
                step()
                storage.touch(f"{self.folder}/_done/{name}")
            notify_listener(after_step, name)
        HoldMarkers(self.spark, self.settings).lift(
            _HOLD_PREFIX + self.id, f"{self.folder}/_done/all"
        )

    def _take_files_out(self) -> None:
        lake_path = self.settings.lake_path
        publish_lists(
            self.spark, f"{self.folder}/withdrawn", lake_path, self.id, WITHDRAWN
        )
        # Use a new directory for each attempt, since an interrupted move may leave a copy behind.
        root_uris = (
            folder_uri(self.spark, root)
            for root in (lake_path, f"{self.folder}/{generate_unique_name()}")
        )
        files = self._stored("files", "_file string")
        move_files(
            files.select(*(concat(lit(root_uri), "_file") for root_uri in root_uris)),
            lake_path,
        )

    def _put_kept_rows_back(self) -> None:
        """Move rewritten files into the lake under their original names to avoid re-exporting."""
        move_files(
            self._stored("moves", "source string, target string"),
            self.settings.lake_path,
        )

    def _rebuild_map(self) -> None:
        settings = self.settings
        lake = read_lake(
            self.spark, settings.lake_path, settings.signal_col, [settings.signal_col]
        )
        Stores(self.spark, settings).signal_map().rebuild(lake)

    def _shorten_ledger(self) -> None:
        spark, settings = self.spark, self.settings
        finish_open_merges(spark, settings)
        ledger = Stores(spark, settings).ledger()
        rollback_ids = self.sessions()
        recorded = read_recorded_sessions(spark, settings)
        if not recorded.join(rollback_ids, "id", "left_semi").isEmpty():
            retained_rows = ledger.join(
                rollback_ids.toDF("_id"), column(settings.id_col) == col("_id"), "anti"
            )
            replace_ledger(
                settings, retained_rows, recorded.join(rollback_ids, "id", "anti")
            )

    def _stored(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def roll_back(
    spark: SparkSession,
    settings: IngestSettings,
    since: datetime,
    after_step: StepListener | None = None,
) -> Rollback | None:
    """Remove the rows written at or after `since`. A naive datetime is interpreted as UTC.

    The sessions those rows belong to are removed entirely from the lake and the ledger. Files with
    no affected rows are not modified. Any interrupted rollback is completed first. Returns None if
    there was nothing to do. Ingestion and exports must not be running, and rows that were already
    exported are not retracted.
    """
    with scratch_scope(spark):
        holds, resumed = HoldMarkers(spark, settings), None
        for name in (name for name in holds.names() if name.startswith(_HOLD_PREFIX)):
            resumed = Rollback(spark, settings, name.removeprefix(_HOLD_PREFIX))
            resumed.finish(after_step)
        finish_open_batches(spark, settings)
        if (planned := _plan(spark, settings, since)) is None:
            return resumed
        holds.place(_HOLD_PREFIX + planned.id)
        notify_listener(after_step, STAGED)
        planned.finish(after_step)
    log.info("the sessions that were undone are listed in %s/undone", planned.folder)
    return planned


def count_rows_per_session(spark: SparkSession, settings: IngestSettings) -> DataFrame:
    """Return `lake_rows` and `ledger_rows` for each `id` in the lake or ledger, including null."""
    lake = read_lake(
        spark, settings.lake_path, settings.signal_col, _key_columns(settings)
    )
    lake_ids = lake.select(_session_key(lake, settings).alias("id"))
    return count_rows_per_side(
        lake_ids, read_recorded_sessions(spark, settings), ("lake_rows", "ledger_rows")
    )


def build_rollback_report(
    before: DataFrame, after: DataFrame, rollback: Rollback | None
) -> DataFrame:
    """Combine `count_rows_per_session` from before and after a rollback, with an `undone` flag."""
    snapshots = {"before": before, "after": after}
    count_cols = [
        f"{store}_rows_{phase}" for store in ("lake", "ledger") for phase in snapshots
    ]
    count_dfs = [
        df.toDF("id", f"lake_rows_{phase}", f"ledger_rows_{phase}")
        for phase, df in snapshots.items()
    ]
    rollback_ids = (
        rollback.sessions()
        if rollback
        else create_empty_df(before.sparkSession, "id string")
    )
    by_id = union_by_name(
        [*count_dfs, rollback_ids.withColumn("undone", lit(True))]
    ).groupBy("id")
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    return by_id.agg((count("undone") > 0).alias("undone"), *totals)


def _plan(
    spark: SparkSession, settings: IngestSettings, since: datetime
) -> Rollback | None:
    """Persist the rollback plan: its sessions, the affected files and the rows they retain."""
    since_utc = (since.astimezone(UTC) if since.tzinfo else since).replace(tzinfo=None)

    def with_rollback_columns(scan: DataFrame) -> DataFrame:
        lineage_cols = {
            "_file": lake_file_column(scan, settings.lake_path),
            "_id": _session_key(scan, settings),
        }
        is_late = f"{WRITTEN_AT} >= TIMESTAMP_NTZ '{since_utc}' AS _is_late"
        return with_written_at(scan.withColumns(lineage_cols)).selectExpr("*", is_late)

    lake = read_lake(spark, settings.lake_path, settings.signal_col, columns=None)
    rows = with_rollback_columns(lake).select("_file", "_id", "_is_late")
    affected_ids = materialize_with_metrics(
        rows.filter("_is_late").selectExpr("_id AS id").distinct()
    )
    if not affected_ids.row_count:
        return None
    plan_dir = Storage(spark, settings.staging_path).new_folder(
        _rollbacks_path(settings)
    )
    rollback_ids = materialize_with_metrics(
        affected_ids.frame.dropna(), f"{plan_dir}/sessions"
    )
    write_csv(rollback_ids.frame.hint("rebalance"), f"{plan_dir}/undone")
    rollback_flags = rollback_ids.bounding(
        rollback_ids.frame.selectExpr("id AS _id", "true AS _is_undone")
    )

    def with_removal_flag(df: DataFrame) -> DataFrame:
        should_remove = "_is_late OR _is_undone IS NOT NULL AS _goes"
        return df.join(rollback_flags, "_id", "left").selectExpr("*", should_remove)

    by_file = with_removal_flag(
        rows if rollback_ids.is_small else rows.distinct()
    ).groupBy("_file")
    file_flags = by_file.agg(
        bool_or("_goes").alias("loses"), (~bool_and("_goes")).alias("keeps")
    )
    undated_count = (
        f"count_if(keeps AND _file NOT RLIKE r'(^|/){UNIQUE_NAME_PATTERN}-')"
    )
    affected_files = materialize_with_metrics(
        file_flags.filter("loses"), f"{plan_dir}/files", undated=undated_count
    )
    withdrawn_files = affected_files.frame.filter("NOT keeps").select("_file")
    withdrawn_files.hint("rebalance").write.text(
        f"{plan_dir}/withdrawn", compression="none"
    )
    data_df = lake.drop(hash_column_name(settings.signal_col))
    # A file without a batch id in its name would look new once rewritten, so store the write time.
    output_cols = dict.fromkeys(
        data_df.columns + [WRITTEN_AT] * bool(affected_files.metrics["undated"])
    )

    def read_retained_rows(paths: list[str]) -> DataFrame:
        scan = load_files(
            spark, spark.read.schema(data_df.schema).format("parquet"), paths
        )
        return (
            with_removal_flag(with_rollback_columns(scan))
            .filter("NOT _goes")
            .select(*map(column, output_cols), "_file")
        )

    _stage_rewrites(
        replace(affected_files, frame=affected_files.frame.filter("keeps")),
        read_retained_rows,
        plan_dir,
        settings,
    )
    return Rollback(spark, settings, plan_dir.rpartition("/")[2])


def _stage_rewrites(
    files: MaterializedTable,
    read_rows: Callable[[list[str]], DataFrame],
    plan_dir: str,
    settings: IngestSettings,
) -> None:
    """Stage one replacement for each `_file`, and write the source and target paths of the moves."""
    spark = files.frame.sparkSession
    rewrite_dir = f"{plan_dir}/kept"
    target = concat(lit(folder_uri(spark, settings.lake_path)), "_file").alias("target")
    Storage(spark, rewrite_dir).make_folder(rewrite_dir)
    targets = replace(files, frame=files.frame.select(target))
    for paths in iter_file_batches(targets, settings.files_per_scan):
        keyed_rows = (
            read_rows(paths).withColumn("_file", md5("_file")).repartition("_file")
        )
        writer = keyed_rows.write.option("maxRecordsPerFile", 0).partitionBy("_file")
        writer.parquet(rewrite_dir, mode="append", compression="snappy")
    staged_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(rewrite_dir)
    )
    sources = materialize(
        staged_files.select(file_attribute(staged_files, "file_path").alias("source"))
    )
    join_key = regexp_extract("source", r"/_file=(\w+)/[^/]*$", 1)
    moves = sources.join(files.frame, join_key == md5("_file")).select("source", target)
    moves.write.parquet(f"{plan_dir}/moves")


def _key_columns(settings: IngestSettings) -> list[str]:
    return [name for name in (settings.source_id_col, SESSION) if name]


def _session_key(lake: DataFrame, settings: IngestSettings) -> Column:
    """Return the catalog id stored at ingestion, falling back to the logger's session key."""
    if not (
        available_cols := [
            name for name in _key_columns(settings) if name in lake.columns
        ]
    ):
        raise ValueError(
            "the lake's rows don't name their sessions; see the setting source_id_col"
        )
    return coalesce(*map(column, available_cols))


def _rollbacks_path(settings: IngestSettings) -> str:
    return f"{settings.staging_path}/rollbacks"
