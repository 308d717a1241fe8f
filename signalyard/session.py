"""SparkSession construction and the configuration overrides that jobs apply at runtime."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every cycle runs the same plans, so compile their generated code once and keep it valid in
    # the sessions that streaming queries clone.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_MAX_LOCAL_FOLDERS = 10_000
_IGNORE_DATA_LOCALITY_KEY = "spark.sql.sources.ignoreDataLocality"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str, master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `options` override defaults; `spark-submit` sets resources."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULT_CONF | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results once all have finished."""
    first_step, *other_steps = steps
    with ThreadPoolExecutor(len(steps)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(step))
            for step in other_steps
        ]
        return [first_step(), *(future.result() for future in futures)]


def batched_listing(
    spark: SparkSession, paths: Sequence[str] = ()
) -> AbstractContextManager[None]:
    """Limit file listing to one task per core for scans defined in this context.

    By default Spark launches a task per path, which takes longer than reading a small session.
    If `paths` are given and local, listing runs on the driver instead: it checks each path
    anyway, so tasks would only return the same metadata again.
    """
    if paths and paths[0].startswith("file:"):
        return _temporary_conf_default(
            spark, _LISTING_THRESHOLD_KEY, max(len(paths), _MAX_LOCAL_FOLDERS)
        )
    return _temporary_conf_default(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def enable_batched_listing(spark: SparkSession) -> None:
    """Enable `batched_listing` for the whole session, since streams list files on every trigger."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)


def listing_without_locality(spark: SparkSession) -> AbstractContextManager[None]:
    """Skip block location lookups when listing files for scans defined in this context.

    The lookup costs one request per file, or a subprocess on a mounted local disk, and data
    locality has no benefit when a task reads many small files.
    """
    return _temporary_conf_default(spark, _IGNORE_DATA_LOCALITY_KEY, "true")


def parallel_writing(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep small shuffles parallel in this context by limiting AQE partition coalescing.

    A small batch still adds a file to every lake partition, and Spark would otherwise write them
    all from a single task.
    """
    return _temporary_conf_default(spark, _MIN_PARTITION_SIZE_KEY, "1k")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query in this context as soon as the query finishes.

    Use this for steps that materialize their results. The files otherwise remain until garbage
    collection.
    """
    return _temporary_conf_default(spark, _SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Set a Spark option for the duration of the context, unless the user has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
