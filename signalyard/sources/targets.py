"""Target tables that the export appends to."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from signalyard.session import batched_listing
from signalyard.sources.moving import publish
from signalyard.sources.scans import create_empty_df, read_or_empty
from signalyard.sources.storage import Storage, generate_unique_name
from signalyard.sources.warehouse import FolderWarehouse, Warehouse, open_warehouse

FOLDER = "folder"
TABLE = "table"
CONNECTOR_STREAM = "stream"
CONNECTOR_BATCH = "batch"
WAREHOUSE = "warehouse"

# The steps of a bulk load.
LOAD_STAGED, LOADED = "load_staged", "loaded"

_FILE_FORMATS = ("parquet", "orc", "json", "csv")
_STAGED_MARKER = ".staged"


@dataclass(frozen=True)
class Target:
    """A table to append to. `kind` selects the write method:

    - `folder`: files in `format` at the path `location`, with exactly-once delivery.
    - `table`: the catalog table `location`, written through Spark's streaming table sink.
    - `stream`: the streaming sink of the connector `format`, with the table set in `options`.
    - `batch`: the batch writer of a connector with no streaming sink, such as JDBC. A crash can
      duplicate a micro-batch, which `plans.reconcile` detects.
    - `warehouse`: the table `location` in the warehouse configured by `options` (see
      `open_warehouse`). Rows are staged under `staging_path`, tagged with their `load_id` and
      bulk loaded exactly once.
    """

    location: str
    kind: str = FOLDER
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    staging_path: str | None = None

    def __post_init__(self):
        if self.kind not in (
            FOLDER,
            TABLE,
            CONNECTOR_STREAM,
            CONNECTOR_BATCH,
            WAREHOUSE,
        ):
            raise ValueError(f"unknown kind of target {self.kind!r}")
        if self.kind == WAREHOUSE and not self.staging_path:
            raise ValueError("a target of kind 'warehouse' needs a staging_path")

    @property
    def is_streaming(self) -> bool:
        """Whether the target uses a Spark streaming sink rather than a write per micro-batch."""
        return self.kind in (TABLE, CONNECTOR_STREAM)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the target. Folder targets use `schema` and are empty if they don't exist yet."""
        if self.kind == TABLE:
            spark.catalog.refreshTable(self.location)
            return spark.table(self.location)
        if self.kind == WAREHOUSE and isinstance(
            warehouse := self.warehouse(spark), FolderWarehouse
        ):
            return warehouse.read(schema)
        reader = spark.read.format(self.format).options(**self.options)
        if self.kind != FOLDER:
            return reader.load()
        with batched_listing(spark):
            return read_or_empty(
                spark, self.location, reader.schema(schema).load, schema
            )

    def read_partitions(
        self,
        spark: SparkSession,
        schema: StructType | str,
        partition_dirs: Iterable[str],
    ) -> DataFrame:
        """Read the given `column=value` partitions without listing files in the others."""
        existing_dirs = set(
            Storage(spark, self.location).names(self.location)
        ).intersection(partition_dirs)
        if not existing_dirs:
            return create_empty_df(spark, schema)
        reader = spark.read.format(self.format).options(
            **self.options, basePath=self.location
        )
        with batched_listing(spark):
            return reader.schema(schema).load(
                [f"{self.location}/{name}" for name in existing_dirs]
            )

    def append(self, df: DataFrame) -> None:
        """Append rows outside of the streaming query."""
        if self.kind == FOLDER:
            self.append_once(df.sparkSession, generate_unique_name(), lambda: df)
            return
        if self.kind == WAREHOUSE:
            self.load_once(df.sparkSession, generate_unique_name(), lambda: df)
            return
        if self.kind != CONNECTOR_BATCH and self.format in _FILE_FORMATS:
            raise ValueError(
                f"readers of {self.location} see only the files in the log of Spark's file sink; "
                "use a target of kind 'folder'"
            )
        writer = df.write.format(self.format).options(**self.options).mode("append")
        if self.kind == TABLE:
            writer.saveAsTable(self.location)
        else:
            writer.save()

    def append_once(
        self,
        spark: SparkSession,
        idempotency_key: str,
        build_df: Callable[[], DataFrame],
    ) -> None:
        """Append rows to a folder target, unless they were already appended under this key.

        Rows are written to a hidden staging directory, marked complete and then published. A retry
        finds the marker and moves only the remaining files, without calling `build_df`.
        """
        storage = Storage(spark, self.location)

        def write(output_dir: str) -> None:
            writer = build_df().write.format(self.format).options(**self.options)
            writer.partitionBy(*self.partition_by).save(output_dir, mode="append")

        staging_dir = _ensure_staged(
            storage, f"{self.location}/_staging/{idempotency_key}", write
        )
        publish(spark, staging_dir, self.location)
        storage.discard(staging_dir)

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return open_warehouse(spark, self.location, self.options)

    def load_once(
        self,
        spark: SparkSession,
        load_id: str,
        build_df: Callable[[], DataFrame],
        after_step: Callable[[str], None] | None = None,
    ) -> None:
        """Bulk load rows into the warehouse, unless `load_id` has already been loaded.

        Files fully staged by an interrupted attempt are reused without calling `build_df`. Staged
        files are deleted after loading only if this call wrote them.
        """
        warehouse = self.warehouse(spark)
        storage = Storage(spark, self.staging_path)
        if warehouse.has_load(load_id):
            return

        def write(output_dir: str) -> None:
            build_df().withColumn("load_id", lit(load_id)).write.parquet(
                output_dir, mode="append"
            )

        notify = after_step or (lambda step: None)
        staging_dir = _ensure_staged(storage, f"{self.staging_path}/{load_id}", write)
        notify(LOAD_STAGED)
        warehouse.load(load_id, storage.qualify(staging_dir))
        notify(LOADED)
        storage.discard(staging_dir)


def _ensure_staged(
    storage: Storage, staging_root: str, write: Callable[[str], None]
) -> str:
    """Return the directory under `staging_root` that is marked complete, writing one if needed."""
    for name in storage.names(staging_root):
        if name.endswith(_STAGED_MARKER):
            return f"{staging_root}/{name.removesuffix(_STAGED_MARKER)}"
    write(staging_dir := storage.new_folder(staging_root))
    storage.touch(staging_dir + _STAGED_MARKER)
    return staging_dir
