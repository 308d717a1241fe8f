"""Settings for the ingestion and export jobs, and loaders for their config files."""

import json
import logging
import tomllib
from dataclasses import dataclass, field, fields
from typing import Any

from pyspark.sql import SparkSession

from signalyard.columns import MESSAGE_COLUMNS, SIGNAL, TIME
from signalyard.sources.csv_tables import CsvDialect
from signalyard.sources.scans import FILES_PER_SCAN
from signalyard.sources.storage import Storage
from signalyard.sources.targets import CONNECTOR_STREAM, FOLDER, Target

log = logging.getLogger(__name__)

# Legacy config keys used by existing deployments, mapped to the current setting names.
_LEGACY_INGEST_KEYS = {
    "inputDir": "source_root",
    "inputDbCat": "catalog_path",
    "outputDir": "lake_path",
    "outputDbCat": "ledger_path",
    "outputSignalMap": "map_path",
    "tmpDir": "staging_path",
    "minBatchTimeSeconds": "interval_seconds",
    "sessionIDColNameDbCat": "id_col",
    "moduleColName": "signal_col",
    "filesizeColName": "size_col",
}
_LEGACY_BUDGET_MILLIONS_KEY = "maxBatchSizeMillonOfMessages"
_LEGACY_EXPORT_KEYS = {
    "inputDir": "lake_path",
    "checkpointLocation": "checkpoint_path",
    "tableReferenceSink": "target",
    "timeColName": "time_col",
}
_LEGACY_WAREHOUSE_OPTIONS = {
    "jsonKeyFile": "credentialsFile",
    "bigQueryProjectId": "parentProject",
    "bigQueryGcsBucket": "temporaryGcsBucket",
}
_IGNORED_LEGACY_KEYS = (
    "outputDir",
    "bigQueryDatasetLocation",
    "proxyHost",
    "proxyPort",
)


@dataclass(frozen=True)
class IngestSettings:
    """Input paths, output paths and per-cycle limits for the ingestion job.

    Attributes:
        source_root: Prefix prepended as is to each catalog path, so it usually ends in a slash.
        catalog_path: CSV file or folder with a header and an id, `path` and size per session.
        lake_path, ledger_path, map_path: Output locations. They need not exist yet.
        staging_path: Holds uncommitted batches, reports and superseded signal maps. Files are
            moved from here into the outputs, so it must be on the same file system.
        budget: Load limit per cycle, in the unit of the size column. None means unlimited.
        interval_seconds: Minimum time between cycle starts in the continuous job.
        schema: DDL string of the fields to keep and their types. By default all are kept.
        source_id_col, source_path_col: If set, columns that add the catalog id or path to each
            lake row.
        verify_blocks: Decode every block of a file before ingesting it, instead of checking only
            its header and final sync marker. This reads the file twice, but also detects
            corruption that Spark's reader silently skips. When disabled, full verification runs
            only for a week after a file has failed to decode.
        exact_paths: Treat a path with empty, `.` or `..` segments as missing instead of
            normalizing it.
        max_ledger_files: Compact the ledger when a batch takes its file count above this limit.
        csv_escape, csv_empty_is_null: See `CsvDialect`. The latter applies to the catalog only.
    """

    source_root: str
    catalog_path: str
    lake_path: str
    ledger_path: str
    map_path: str
    staging_path: str
    budget: float | None = None
    interval_seconds: float = 5.0
    id_col: str = "id"
    signal_col: str = SIGNAL
    size_col: str = "size"
    schema: str | None = None
    source_id_col: str | None = None
    source_path_col: str | None = None
    verify_blocks: bool = False
    exact_paths: bool = False
    max_ledger_files: int | None = None
    csv_escape: str = '"'
    csv_empty_is_null: bool = False
    files_per_scan: int = FILES_PER_SCAN

    def __post_init__(self):
        output_paths = [
            self.lake_path,
            self.ledger_path,
            self.map_path,
            self.staging_path,
        ]
        if not all([self.source_root, self.catalog_path, *output_paths]):
            raise ValueError("no location may be empty")
        if len({path.rstrip("/") for path in output_paths}) < len(output_paths):
            raise ValueError("lake, ledger, map and staging need a folder each")
        if self.budget is not None and not self.budget >= 0:
            raise ValueError(f"budget must not be negative, got {self.budget}")
        if self.interval_seconds < 0 or self.files_per_scan < 1:
            raise ValueError(
                "interval_seconds must not be negative, nor files_per_scan below 1"
            )

    @property
    def text_columns(self) -> tuple[str, ...]:
        """Columns that the lake stores as strings for the export, whatever their source type."""
        return (
            MESSAGE_COLUMNS if self.signal_col == SIGNAL and self.schema is None else ()
        )

    @property
    def checks(self) -> dict:
        """Keyword arguments for session file validation."""
        return {"text_columns": self.text_columns, "exact_paths": self.exact_paths}

    @property
    def catalog_dialect(self) -> CsvDialect:
        return CsvDialect(self.csv_escape, self.csv_empty_is_null)

    @property
    def output_dialect(self) -> CsvDialect:
        return CsvDialect(self.csv_escape)


@dataclass(frozen=True)
class ExportSettings:
    """Source and sink settings for the append-only export job.

    Attributes:
        target, target_kind, target_format, target_options, staging_path: See `Target`.
        columns: The lake columns to export. They are read as strings.
        time_col: The column in `columns` that is cast to double.
        hash_col: If set, the lake's partition column is exported too.
        max_files_per_trigger: Limits micro-batch size, e.g. for the initial backfill of a lake.
        follow_batches: Discover new files from the batch manifests that this library's ingestion
            writes to the lake, instead of listing the lake. Files from other writers are exported
            once `register_unlisted_files` has registered them. `max_files_per_trigger` then counts
            manifests, and is not supported with a `table` or `stream` target.
    """

    lake_path: str
    checkpoint_path: str
    target: str
    target_kind: str = FOLDER
    target_format: str = "parquet"
    target_options: dict[str, str] = field(default_factory=dict)
    columns: tuple[str, ...] = MESSAGE_COLUMNS
    time_col: str = TIME
    hash_col: str | None = None
    interval_seconds: float = 5.0
    max_files_per_trigger: int | None = None
    follow_batches: bool = False
    staging_path: str | None = None

    def __post_init__(self):
        if self.time_col not in self.columns:
            raise ValueError(
                f"time_col {self.time_col!r} is not among {list(self.columns)}"
            )
        if (
            self.sink.is_streaming
            and self.follow_batches
            and self.max_files_per_trigger
        ):
            raise ValueError(
                f"a {self.target_kind} target takes all new batch lists at once"
            )

    @property
    def sink(self) -> Target:
        target_args = (
            self.target,
            self.target_kind,
            self.target_format,
            self.target_options,
        )
        return Target(*target_args, staging_path=self.staging_path)


def load_ingest_settings(spark: SparkSession, path: str) -> IngestSettings:
    """Load ingestion settings from a YAML, TOML or JSON file at any URI that Spark supports."""
    config = _read_config_file(spark, path)
    if "outputDbCat" in config:
        # Legacy deployments wrote their ledger and signal map with Spark's default CSV escape.
        config.setdefault("csv_escape", "\\")
    if _LEGACY_BUDGET_MILLIONS_KEY in config:
        config["budget"] = float(config.pop(_LEGACY_BUDGET_MILLIONS_KEY)) * 1e6
    elif config.get("budget") is not None:
        config["budget"] = float(config["budget"])
    return _build_settings(IngestSettings, config, _LEGACY_INGEST_KEYS, path)


def load_export_settings(spark: SparkSession, path: str) -> ExportSettings:
    """Load export settings from a YAML, TOML or JSON file at any URI that Spark supports."""
    config = _read_config_file(spark, path)
    if "tableReferenceSink" in config:
        options = {
            new: config.pop(old)
            for old, new in _LEGACY_WAREHOUSE_OPTIONS.items()
            if old in config
        }
        config = {
            "target_kind": CONNECTOR_STREAM,
            "target_format": "bigquery",
            "target_options": options | {"table": config["tableReferenceSink"]},
        } | config
    for key in _IGNORED_LEGACY_KEYS:
        if config.pop(key, None) is not None:
            log.warning("%s: %s has no effect", path, key)
    if "columns" in config:
        config["columns"] = tuple(config["columns"])
    return _build_settings(ExportSettings, config, _LEGACY_EXPORT_KEYS, path)


def _read_config_file(spark: SparkSession, path: str) -> dict[str, Any]:
    text = Storage(spark, path).read_text(path)
    if path.endswith(".json"):
        config = json.loads(text)
    elif path.endswith(".toml"):
        config = tomllib.loads(text)
    else:
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                f"{path}: install PyYAML, or use a .toml or .json file"
            ) from error
        config = yaml.safe_load(text)
    if not isinstance(config, dict):
        raise ValueError(f"{path}: expected a mapping of settings")
    return config


def _build_settings(
    settings_cls: type, config: dict[str, Any], legacy_keys: dict[str, str], path: str
):
    kwargs = {legacy_keys.get(key, key): value for key, value in config.items()}
    if unknown_keys := sorted(
        set(kwargs) - {setting.name for setting in fields(settings_cls)}
    ):
        raise ValueError(f"{path}: unknown settings {unknown_keys}")
    try:
        return settings_cls(**kwargs)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error
