"""Migrate the lake, signal map and ledger to another site, possibly on a different file system.

Data is copied only through Spark's readers and writers, so the sites can be on any storage the
Spark session can access. A hold marker blocks ingestion at the target until the copy is verified.
"""

import logging
import math
import zlib

from pyspark.sql import DataFrame, SparkSession

from signalyard.columns import SESSION, hash_column_name
from signalyard.operators.digests import compute_bucket_digests, compare_digests
from signalyard.operators.multiset import find_count_differences
from signalyard.plans import lake_schema
from signalyard.plans.batches import (
    LAKE_WRITTEN,
    LEDGER_WRITTEN,
    MAP_WRITTEN,
    StepListener,
    notify_listener,
    list_open_batches,
)
from signalyard.plans.holds import HoldMarkers, SiteOnHoldError
from signalyard.plans.ledger import (
    finish_open_merges,
    list_open_merges,
    read_recorded_sessions,
    replace_ledger,
)
from signalyard.plans.stores import Stores
from signalyard.settings import IngestSettings
from signalyard.sources.batch_lists import register_unlisted_files
from signalyard.sources.csv_tables import write_csv
from signalyard.sources.lake import read_lake, with_written_at
from signalyard.sources.scans import load_files
from signalyard.sources.scratch import scratch_scope
from signalyard.sources.storage import Storage
from signalyard.sources.targets import Target

log = logging.getLogger(__name__)

PART_COPIED = "part"
BYTES_PER_PART = 1 << 40

_HOLD_NAME = "migration"


class CopyMismatchError(RuntimeError):
    """The target site's data doesn't match the source. The target remains on hold."""


def migrate_site(
    spark: SparkSession,
    source: IngestSettings,
    target: IngestSettings,
    after_step: StepListener | None = None,
    bytes_per_part: int = BYTES_PER_PART,
) -> bool:
    """Copy the outputs of `source` to the empty `target`. Return False if already migrated.

    The lake is copied without a shuffle, in parts that each group partitions totalling about
    `bytes_per_part`. Rows keep their partition, even an incorrect one, and their ingestion time. An
    interrupted copy resumes at the part it had reached. The source site is only read, and must be
    idle.
    """
    storage = Storage(spark, target.staging_path)
    holds = HoldMarkers(spark, target)
    verified_marker = f"{target.staging_path}/migration/_VERIFIED"
    if storage.exists(verified_marker):
        return False
    HoldMarkers(spark, source).require_none()
    if list_open_batches(spark, source) or list_open_merges(spark, source):
        raise SiteOnHoldError(
            "the old site has unfinished work; run a cycle there first"
        )
    if (source.id_col, source.signal_col) != (target.id_col, target.signal_col):
        raise ValueError("both sites must have the same id_col and signal_col")
    if _HOLD_NAME not in holds.names():
        for path in (target.lake_path, target.map_path, target.ledger_path):
            if Storage(spark, path).names(path):
                raise FileExistsError(f"{path} is not empty")
        holds.place(_HOLD_NAME)
    storage.make_folder(f"{target.staging_path}/migration")
    with scratch_scope(spark):
        _copy_lake(spark, source, target, bytes_per_part, after_step)
        notify_listener(after_step, LAKE_WRITTEN)
        _copy_map(spark, source, target)
        notify_listener(after_step, MAP_WRITTEN)
        _copy_ledger(spark, source, target)
        notify_listener(after_step, LEDGER_WRITTEN)
        if differing_stores := find_differing_stores(spark, source, target):
            raise CopyMismatchError(
                f"the copy differs in: {', '.join(differing_stores)}"
            )
    holds.lift(_HOLD_NAME, verified_marker)
    log.info("%s is a verified copy of %s", target.lake_path, source.lake_path)
    return True


def find_differing_stores(
    spark: SparkSession, source: IngestSettings, target: IngestSettings
) -> list[str]:
    """Return which of `lake`, `map` and `ledger` differ between two sites, as multisets of rows."""
    source_lake = read_lake(spark, source.lake_path, source.signal_col, columns=None)
    lakes = source_lake, read_lake(
        spark, target.lake_path, target.signal_col, source_lake.schema
    )
    column_names = sorted(source_lake.columns, key=lambda name: name != SESSION)
    digests = (compute_bucket_digests(lake, column_names) for lake in lakes)
    sites = Stores(spark, source), Stores(spark, target)

    def has_differences(left: DataFrame, right: DataFrame) -> bool:
        return (
            left.columns != right.columns
            or not find_count_differences(left, right, ("_a", "_b")).isEmpty()
        )

    differences = {
        "lake": compare_digests(*digests, column_names[0]).buckets,
        "map": has_differences(*(site.signal_map().rows() for site in sites)),
        "ledger": has_differences(*(site.ledger() for site in sites)),
    }
    return [name for name, differs in differences.items() if differs]


def _copy_lake(
    spark: SparkSession,
    source: IngestSettings,
    target: IngestSettings,
    bytes_per_part: int,
    after_step: StepListener | None,
) -> None:
    source_storage = Storage(spark, source.lake_path)
    target_storage = Storage(spark, target.lake_path)
    hash_col = hash_column_name(source.signal_col)
    plan_path = f"{target.staging_path}/migration/parts"
    if not target_storage.names(plan_path):
        target_storage.touch(
            f"{plan_path}/{math.ceil(source_storage.byte_count(source.lake_path) / bytes_per_part) or 1}"
        )
    part_count = int(target_storage.names(plan_path)[0])
    paths_by_part = {}
    for name in source_storage.names(source.lake_path):
        part_index = zlib.crc32(name.encode()) % part_count
        paths_by_part.setdefault(part_index, []).append(f"{source.lake_path}/{name}")
    schema = read_lake(spark, source.lake_path, source.signal_col, columns=None).schema
    reader = (
        spark.read.schema(schema).format("parquet").option("basePath", source.lake_path)
    )
    sink = Target(
        target.lake_path, options={"compression": "snappy"}, partition_by=(hash_col,)
    )
    for part_index, partition_paths in sorted(paths_by_part.items()):
        rows = with_written_at(load_files(spark, reader, partition_paths))
        sink.append_once(spark, f"{_HOLD_NAME}-{part_index}", lambda rows=rows: rows)
        notify_listener(after_step, PART_COPIED)
    if schema_files := source_storage.names(
        f"{source.lake_path}/{lake_schema.SCHEMA_FOLDER}"
    ):
        source_storage.copy(
            *(
                f"{site.lake_path}/{lake_schema.SCHEMA_FOLDER}/{schema_files[-1]}"
                for site in (source, target)
            )
        )
    register_unlisted_files(spark, target.lake_path)


def _copy_map(
    spark: SparkSession, source: IngestSettings, target: IngestSettings
) -> None:
    storage = Storage(spark, target.map_path)
    if Storage(spark, source.map_path).names(source.map_path) and not storage.names(
        target.map_path
    ):
        temp_dir = storage.new_folder(f"{target.staging_path}/migration")
        rows = Stores(spark, source).signal_map().rows()
        write_csv(rows.coalesce(1), f"{temp_dir}/map", target.output_dialect)
        storage.publish(f"{temp_dir}/map", target.map_path)
        storage.discard(temp_dir)


def _copy_ledger(
    spark: SparkSession, source: IngestSettings, target: IngestSettings
) -> None:
    finish_open_merges(spark, target)
    paths = source.ledger_path, target.ledger_path
    source_has_ledger, target_has_ledger = (
        bool(Storage(spark, path).names(path)) for path in paths
    )
    if source_has_ledger and not target_has_ledger:
        replace_ledger(
            target,
            Stores(spark, source).ledger(),
            read_recorded_sessions(spark, source),
        )
