"""File and directory operations via the Hadoop FileSystem API, supporting any Spark URI."""

import re
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import UTC, datetime
from functools import lru_cache
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from signalyard.sources.avro_container import is_visible

# The pattern of names from `generate_unique_name`, and the format of their timestamp prefix.
UNIQUE_NAME_PATTERN = r"\d{8}T\d{12}-[0-9a-f]{8}"
UNIQUE_NAME_TIME_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"

# Writer options that skip the checksum file Hadoop writes next to each local file, since creating
# it spawns a process. Other file systems are not affected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_SCHEME_AND_AUTHORITY = re.compile(r"([A-Za-z][\w+.-]*:)?(//[^/]*)?")
# Reuse one thread pool, because each thread opens its own JVM connection.
_request_pool = ThreadPoolExecutor(16, "storage")


class StorageEntry(NamedTuple):
    """A file or directory listing entry. Equal entries are assumed to have the same content."""

    location: str
    is_file: bool
    length: int
    modified_millis: int

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]


def map_in_threads(func: Callable, items: Collection) -> list:
    """Apply `func` to each item concurrently. Errors are raised only after all calls finish."""
    futures = [_request_pool.submit(func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def escape_globs(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def folder_uri(spark: SparkSession, directory: str) -> str:
    """Return a directory's fully qualified URI with a trailing slash."""
    return Storage(spark, directory).qualify(directory).rstrip("/") + "/"


@lru_cache(maxsize=64)
def _get_hadoop_client(spark: SparkSession, top: str) -> tuple:
    """Return the session-configured Hadoop FileSystem for `top`, plus JVM helper classes."""
    class_names = (
        "org.apache.hadoop.fs.Path",
        "org.apache.hadoop.fs.FileUtil",
        "scala.Predef",
    )
    path_class, *helpers = (getattr(spark._jvm, name) for name in class_names)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class(f"{top}/").getFileSystem(hadoop_conf), path_class, *helpers


class Storage:
    """A client for the file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        root_uri = _SCHEME_AND_AUTHORITY.match(location)[0]
        self._fs, self._path, self._util, self._scala = _get_hadoop_client(
            spark, root_uri
        )
        self._spark = spark
        self._own_folders: set[str] = set()

    @property
    def uri(self) -> str:
        """The scheme and authority. Files can only be moved between paths that share both."""
        return self._fs.getUri().toString()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path), False).close()

    def read_text(self, path: str) -> str:
        """Read a small text file, such as a config file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def first_bytes(self, path: str, num_bytes: int) -> bytes:
        """Read a file's first `num_bytes` bytes, decompressing if its extension implies a codec."""
        stream = self._fs.open(self._path(path))
        try:
            if not path.endswith(".csv"):
                codec_factory = (
                    self._spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
                )
                codec = codec_factory(self._fs.getConf()).getCodec(self._path(path))
                stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def copy(self, source: str, target: str) -> str:
        """Copy a file to a new path on any file system and return that path."""
        target_fs = Storage(self._spark, target)._fs
        source_path = self._path(source)
        target_path = self._path(target)
        self._util.copy(
            self._fs, source_path, target_fs, target_path, False, self._fs.getConf()
        )
        return target

    def file_count(self, directory: str) -> int:
        """Count the files under a directory recursively, or return 0 if it is missing."""
        exists = self.exists(directory)
        return (
            self._fs.getContentSummary(self._path(directory)).getFileCount()
            if exists
            else 0
        )

    def byte_count(self, path: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it is missing."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def names(self, directory: str) -> list[str]:
        """List the sorted names visible to Spark in a directory; empty if it is missing."""
        path = self._path(directory)
        if not self._fs.exists(path):
            return []
        names = (
            entry.rpartition("/")[2] for entry in self._paths(self._fs.listStatus(path))
        )
        return sorted(filter(is_visible, names))

    def entries(self, path: str) -> list[StorageEntry]:
        """List the file at `path` or the directory's sorted contents; empty if it is missing."""
        hadoop_path = self._path(path)
        if not self._fs.exists(hadoop_path):
            return []
        statuses = self._fs.listStatus(hadoop_path)
        return sorted(
            StorageEntry(
                location, status.isFile(), status.getLen(), status.getModificationTime()
            )
            for location, status in zip(self._paths(statuses), statuses, strict=False)
        )

    def file_at(self, location: str) -> StorageEntry | None:
        """Return the file entry at a qualified path, or None. Makes fewer calls than `entries`."""
        try:
            status = self._fs.getFileStatus(self._path(location))
        except Py4JJavaError:
            if self.exists(location):
                raise
            return None
        if not status.isFile():
            return None
        return StorageEntry(
            location, True, status.getLen(), status.getModificationTime()
        )

    def data_files(self, staging_dir: str) -> list[str]:
        """List relative paths of the data files in a directory or its `column=value` partitions."""
        names = self.names(staging_dir)
        if not any("=" in name for name in names):
            return names
        partition_files = self._paths(
            self._fs.globStatus(self._path(f"{escape_globs(staging_dir)}/*=*/*"))
        )
        return sorted(
            filter(is_visible, ("/".join(p.split("/")[-2:]) for p in partition_files))
        )

    def _paths(self, statuses) -> list[str]:
        # Fetch a single string, because reading a Java array costs one JVM call per element.
        joined = self._scala.genericWrapArray(self._util.stat2Paths(statuses)).mkString(
            "\0"
        )
        return [entry for entry in joined.split("\0") if entry]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target's parent must exist, and the target must not."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_once(self, source: str, target: str) -> None:
        """Move idempotently, doing nothing if the target exists or the source is missing."""
        source_path = self._path(source)
        target_path = self._path(target)
        try:
            if not (
                self._fs.exists(target_path)
                or self._fs.rename(source_path, target_path)
            ):
                raise OSError(f"could not move {source} to {target}")
        except (OSError, Py4JJavaError):
            if self._fs.exists(source_path):
                raise

    def publish(
        self,
        staging_dir: str,
        table_dir: str,
        prefix: str = "",
        paths: list[str] | None = None,
    ) -> None:
        """Move staged `data_files` into a table. For many files, `sources.moving` uses executors.

        This is idempotent: Spark gives each output file a unique name, and moved files leave the
        staging directory, so a retry completes an interrupted call without duplicating rows.
        """

        def move_file(path: str) -> None:
            partition_dir, separator, name = path.rpartition("/")
            target = f"{table_dir}/{partition_dir}{separator}{prefix}{name}"
            try:
                self.move(f"{staging_dir}/{path}", target)
            except (OSError, Py4JJavaError):
                # Object stores rename by copying, so a crash can leave the file in both locations.
                if not self.exists(target):
                    raise

        if paths := self.data_files(staging_dir) if paths is None else paths:
            self.make_folder(table_dir)
            partition_dirs = {path.rpartition("/")[0] for path in paths} - {""}
            missing_dirs = partition_dirs and partition_dirs.difference(
                self.names(table_dir)
            )
            map_in_threads(
                self.make_folder,
                [f"{table_dir}/{partition_dir}" for partition_dir in missing_dirs],
            )
            map_in_threads(move_file, paths)

    def new_folder(self, parent: str) -> str:
        """Create a uniquely named directory under `parent` and return its path."""
        directory = f"{parent}/{generate_unique_name()}"
        self.make_folder(directory)
        self._own_folders.add(directory)
        return directory

    def discard(self, directory: str) -> None:
        """Delete a directory this instance created with `new_folder`. Other paths are ignored."""
        if directory in self._own_folders:
            self._own_folders.remove(directory)
            self._fs.delete(self._path(directory), True)
