"""Storage access for Python tasks, using PyArrow file systems and Spark's Hadoop configuration."""

import os
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Hadoop S3A settings mapped to their PyArrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_GCS_KEY_FILES = (
    "fs.gs.auth.service.account.json.keyfile",
    "google.cloud.auth.service.account.json.keyfile",
)
_CREDENTIAL_KEY_PATTERN = (
    rf"^fs\.s3a\.(bucket\..+\.)?({'|'.join(_S3_OPTIONS)})$|^fs\.azure\.account\.key\."
    rf"|^({'|'.join(_GCS_KEY_FILES)}|fs.gs.project.id)$"
    r"|^dfs\.(nameservices|ha\.namenodes|namenode\.rpc-address|client\.failover\.proxy)"
)
_SCHEMES = ("file", "s3", "s3a", "s3n", "gs", "abfs", "abfss", "hdfs")
_REQUESTS_PER_TASK = 16


@dataclass(frozen=True)
class Access:
    """A Spark session's storage settings, in a serializable form that can be sent to tasks."""

    settings: dict[str, str] = field(repr=False)
    _stores: dict[tuple[str, str], fs.FileSystem] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def of(cls, spark: SparkSession) -> "Access":
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        return cls(dict(hadoop_conf.getValByRegex(_CREDENTIAL_KEY_PATTERN) or {}))

    @staticmethod
    def reaches(*uris: str) -> bool:
        """Return whether PyArrow supports all these qualified URIs. Other schemes need Hadoop."""
        return all(uri.partition(":")[0] in _SCHEMES for uri in uris)

    def open(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a qualified Hadoop URI to a PyArrow file system and path."""
        scheme, _, remainder = uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), remainder
        authority, _, path = remainder.removeprefix("//").partition("/")
        if (scheme, authority) not in self._stores:
            self._stores[scheme, authority] = self._connect(scheme, authority)
        bucket = "" if scheme == "hdfs" else authority.partition("@")[0]
        return self._stores[scheme, authority], f"{bucket}/{path}"

    def s3_options(self, bucket: str) -> dict[str, str]:
        """Return the PyArrow S3 options for a bucket. Per-bucket settings override global ones."""
        options = {
            option: self.settings.get(f"fs.s3a.bucket.{bucket}.{hadoop_key}")
            or self.settings.get(f"fs.s3a.{hadoop_key}")
            for hadoop_key, option in _S3_OPTIONS.items()
        }
        return {option: value for option, value in options.items() if value}

    def _connect(self, scheme: str, authority: str) -> fs.FileSystem:
        if scheme in ("s3", "s3a", "s3n"):
            options = self.s3_options(authority)
            if not options.keys() & {"region", "endpoint_override"}:
                options["region"] = fs.resolve_s3_region(authority)
            return fs.S3FileSystem(**options)
        if scheme == "gs":
            for key_file in filter(None, map(self.settings.get, _GCS_KEY_FILES)):
                os.environ["GOOGLE_APPLICATION_CREDENTIALS"] = key_file
            return fs.GcsFileSystem(project_id=self.settings.get("fs.gs.project.id"))
        if scheme in ("abfs", "abfss"):
            host = authority.partition("@")[2]
            account_key = self.settings.get(f"fs.azure.account.key.{host}")
            return fs.AzureFileSystem(host.partition(".")[0], account_key=account_key)
        if scheme == "hdfs":
            hdfs_conf = {
                name: value
                for name, value in self.settings.items()
                if name.startswith("dfs.")
            }
            return fs.HadoopFileSystem(
                f"hdfs://{authority}" if authority else "default",
                0,
                extra_conf=hdfs_conf,
            )
        raise ValueError(f"Python tasks can't open {scheme}: paths")


def map_concurrently(
    func: Callable, items: Iterable, filesystem: fs.FileSystem
) -> list:
    """Apply `func` to each item, using a thread pool if the file system is remote."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return list(map(func, items))
    with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
        return list(pool.map(func, items))


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
