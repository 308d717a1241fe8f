"""A temporary ingestion deployment, with helpers to inspect its files without Spark."""

import csv
import uuid
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.columns import MESSAGE_COLUMNS
from signalyard.settings import IngestSettings
from tests.avro_files import avro_bytes

MESSAGE_SCHEMA = ", ".join(f"{name} string" for name in MESSAGE_COLUMNS)
START_EPOCH = 1_709_251_200


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def messages_of(
    session_id: str, count: int = 3, signals=("speed", "rpm")
) -> list[tuple]:
    return [
        (session_id, signals[i % len(signals)], f"{START_EPOCH + i}.000", str(i))
        for i in range(count)
    ]


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Read the rows of every CSV file in the folder, skipping headers."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="") as file:
            rows += list(csv.reader(file))[1:]
    return rows


def make_corrupt_avro(rows: list[tuple]) -> bytes:
    """Build an Avro file with a corrupt last block but an intact header and final sync marker."""
    content = avro_bytes(rows, codec="deflate")
    return content[:-40] + bytes(20) + content[-20:]


class Stopped(Exception):
    pass


def crash_after_step(last_step: str):
    def listener(step):
        if step == last_step:
            raise Stopped

    return listener


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function and return a list that records each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def job_count(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


class Deployment:
    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.root = spark, root
        self.source = root / "source"
        self.catalog = root / "catalog"
        self.lake, self.ledger, self.map = (
            root / "out" / name for name in ("lake", "ledger", "map")
        )
        self.source.mkdir()
        self.catalog.mkdir()

    def settings(self, root: str | None = None, **overrides) -> IngestSettings:
        subdirs = (
            "source/",
            "catalog",
            "out/lake",
            "out/ledger",
            "out/map",
            "out/staging",
        )
        return IngestSettings(
            *(f"{root or self.root}/{path}" for path in subdirs), **overrides
        )

    def mount(self) -> str:
        """Return a ViewFS URI for the root that only the session's Hadoop config can resolve."""
        mount_table = f"mount{uuid.uuid4().hex}"
        self.spark.conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./site", self.root.as_uri()
        )
        return f"viewfs://{mount_table}/site"

    def add_file(self, path: str, content: bytes) -> None:
        (self.source / path).parent.mkdir(parents=True, exist_ok=True)
        (self.source / path).write_bytes(content)

    def add_catalog(self, rows, header=("id", "path", "size")) -> None:
        with (self.catalog / f"{uuid.uuid4().hex}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([header, *rows])

    def add_sessions(
        self, sessions: dict[str, list[tuple]], sizes: dict[str, int] | None = None
    ) -> Counter:
        """Write sessions as Avro files, add them to the catalog and return their messages."""
        for session_id, rows in sessions.items():
            self.add_file(f"{session_id}.avro", avro_bytes(rows))
        self.add_catalog(
            [
                (
                    session_id,
                    f"{session_id}.avro",
                    (sizes or {}).get(session_id, len(rows)),
                )
                for session_id, rows in sessions.items()
            ]
        )
        return Counter(row for rows in sessions.values() for row in rows)

    def add_lake_file(self, rows, folder: int = 0, **extra_columns) -> Path:
        """Write a Parquet file directly to a lake partition, bypassing ingestion."""
        columns = {
            name: pa.array([row[i] for row in rows], "string")
            for i, name in enumerate(MESSAGE_COLUMNS)
        }
        path = self.lake / f"hash_signal_name={folder}" / f"{uuid.uuid4().hex}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(
            pa.table(
                columns
                | {name: [value] * len(rows) for name, value in extra_columns.items()}
            ),
            temp_path,
        )
        return temp_path.rename(path)

    def lake_files(self) -> list[Path]:
        return sorted(self.lake.glob("*=*/[!.]*.parquet"))

    def lake_rows(self) -> Counter:
        rows = (
            row
            for path in self.lake_files()
            for row in pq.ParquetFile(path).read().to_pylist()
        )
        return Counter(tuple(row.get(name) for name in MESSAGE_COLUMNS) for row in rows)

    def ledger_ids(self) -> list[str]:
        return sorted(row[0] for row in read_csv_rows(self.ledger))

    def map_names(self) -> list[str]:
        return [row[1] for row in read_csv_rows(self.map)]

    def outputs(self) -> dict[Path, int]:
        """Return the modification time of every ingestion output file, keyed by path."""
        return {
            path: path.stat().st_mtime_ns
            for path in (self.root / "out").rglob("*")
            if path.is_file()
        }
