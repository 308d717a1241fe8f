"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or that must stay stable after executor loss, are materialized there as
Parquet. This also gives Spark accurate size statistics and enables column pruning.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import BinaryType, StringType

from signalyard.columns import quoted
from signalyard.sources.storage import Storage

BROADCAST_BYTES = 32 << 20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="signalyard-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active scratch space or the checkpoint directory."""
    return f"{_scope.get() or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A dedicated directory that holds intermediate tables until it is discarded."""

    def __init__(self, spark: SparkSession):
        parent = shared_folder(spark)
        self._storage = Storage(spark, parent)
        self._folder = self._storage.new_folder(parent)

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Write intermediate tables created inside the block to this scratch space."""
        token = _scope.set(self._folder)
        try:
            yield
        finally:
            _scope.reset(token)

    def discard(self) -> None:
        self._storage.discard(self._folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    DataFrames that depend on them must not be used outside the block.
    """
    space = ScratchSpace(spark)
    try:
        with space.in_use():
            yield
    finally:
        space.discard()


class RollingScratchSpace:
    """Scratch space for sequential steps that each need only the previous step's tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._spaces: list[ScratchSpace] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Retain the tables created inside the block and delete earlier ones on success."""
        self._spaces.append(space := ScratchSpace(self._spark))
        with space.in_use():
            yield
        while len(self._spaces) > 1:
            self._spaces.pop(0).discard()

    def close(self) -> None:
        while self._spaces:
            self._spaces.pop().discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, truncating their lineage."""
    return _stored_at(rows, new_scratch_path(rows.sparkSession, "table"))


def _stored_at(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    row_count: int
    byte_count: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.byte_count <= BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The table with a broadcast hint if small; otherwise joins shuffle with skew handling."""
        return self.bounding(self.frame)

    def bounding(self, subset_df: DataFrame) -> DataFrame:
        """Broadcast `subset_df` if this table is small. It must be no larger than the table."""
        return broadcast(subset_df) if self.is_small else subset_df


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, /, **metrics: Column | str
) -> MaterializedTable:
    """Materialize `rows`, collecting row count, estimated size and `metrics` in the same pass.

    Metrics are aggregate Columns or SQL expressions. If given, `path` is the output directory and
    must not exist yet.
    """
    variable_width_cols = [
        f.name for f in rows.schema if isinstance(f.dataType, (StringType, BinaryType))
    ]
    size_exprs = [f"{16 * len(rows.columns)}L"]
    size_exprs += [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in variable_width_cols
    ]
    metrics |= {
        "_rows": "count(*)",
        "_bytes": f"coalesce(sum({' + '.join(size_exprs)}), 0)",
    }
    # Parse SQL metrics as one expression, since each Column built in Python costs several JVM calls.
    sql_metrics = ", ".join(
        f"'{name}', {sql}" for name, sql in metrics.items() if isinstance(sql, str)
    )
    column_metrics = (
        metric.alias(name)
        for name, metric in metrics.items()
        if isinstance(metric, Column)
    )
    observation = Observation()
    observed_df = rows.observe(
        observation, expr(f"named_struct({sql_metrics}) AS _spelt"), *column_metrics
    )
    materialized_df = _stored_at(
        observed_df, path or new_scratch_path(rows.sparkSession, "table")
    )
    values = observation.get
    values |= values.pop("_spelt").asDict()
    return MaterializedTable(
        materialized_df, values.pop("_rows"), values.pop("_bytes"), values
    )
