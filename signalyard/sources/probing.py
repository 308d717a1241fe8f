"""Resolve session paths to files and validate on the executors that they are readable."""

import hashlib
import json
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    sha2,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from signalyard.columns import PATH, quoted
from signalyard.sources import avro_container as container
from signalyard.sources.access import Access, map_concurrently
from signalyard.sources.opening import MAX_FETCHED_FILE_BYTES, flat_map_files
from signalyard.sources.scans import iter_file_batches, materialize_union
from signalyard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from signalyard.sources.storage import Storage, folder_uri, map_in_threads

READY = "ready"
FILE_MISSING = "file_missing"
NOT_AVRO = "not_avro"
DAMAGED = "damaged"
# UNFIT_TYPE: a message field's type can't be read as a string. UNREACHABLE: storage access failed.
UNFIT_TYPE = "unfit_type"
UNREACHABLE = "unreachable"
FILE_PROBLEMS = (FILE_MISSING, NOT_AVRO, DAMAGED, UNFIT_TYPE, UNREACHABLE)

_UNCHANGED = "unchanged"
# File names that Spark's readers skip or reject.
_IGNORED_NAME_PATTERN = r"^[_.]|\._COPYING_$|:"
_TEXT_TYPES = ("string", "int", "long", "double", "boolean", "null")


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


_FILES_TYPE = pa.list_(pa.struct(_string_fields("location", "layout", "schema")))
_PROBE_RESULT_ARROW_TYPE = pa.struct(
    _string_fields("status", "bad_file", "version") | {"files": _FILES_TYPE}
)
# Schema of the columns added by `probe_sessions`.
PROBE_RESULT_TYPE = from_arrow_type(_PROBE_RESULT_ARROW_TYPE)
_LOOKUP_SCHEMA = pa.schema(
    _string_fields(PATH, "version", "name", "location", "problem")
)


def source_path(source_root: str, path: Column) -> Column:
    """Resolve a catalog path by appending it to the source root, without adding a separator."""
    return concat(lit(source_root), path)


def split_source_root(spark: SparkSession, source_root: str) -> tuple[str, str]:
    """Split a source root into its qualified folder URI and the name prefix after the last slash."""
    folder, separator, stem = source_root.rpartition("/")
    return folder_uri(spark, folder + separator or "."), stem


def normalize_relative_path(path: str) -> str | None:
    """Resolve empty, `.` and `..` segments. Return None if the path is invalid or not below its root."""
    segments = []
    for segment in path.split("/"):
        if segment == ".." and not segments or "\0" in segment:
            return None
        if segment == "..":
            segments.pop()
        elif segment not in ("", "."):
            segments.append(segment)
    return "/".join(segments) or None


def probe_sessions(
    sessions: DataFrame,
    source_root: str,
    *,
    text_columns: Sequence[str] = (),
    exact_paths: bool = False,
) -> DataFrame:
    """Validate the files at each `path`, and add `status`, `bad_file`, `version` and `files`.

    A session is a file or a folder of `.avro` files, and is `READY` only if all of them are
    complete Avro files whose `text_columns` can be read as strings. Each file has a `location` and
    `schema`, and files with the same `layout` have the same fields. Paths can't escape the root;
    with `exact_paths`, a path that isn't already normalized is reported as missing.

    `version` changes whenever a file changes. Previously probed rows with an unchanged `version`
    keep their result, and their files are not reopened.
    """
    spark = sessions.sparkSession
    copies_uri = folder_uri(spark, new_scratch_path(spark, "copies"))
    prober = _Prober(
        Access.of(spark),
        *split_source_root(spark, source_root),
        copies_uri,
        tuple(text_columns),
        exact_paths,
    )
    was_probed = "version" in sessions.columns
    versioned_df = sessions.selectExpr(
        "*", f"{'version' if was_probed else 'string(NULL)'} AS _known"
    )
    probe_fn = (
        _probe_directly
        if Access.reaches(prober.folder, copies_uri)
        else _probe_via_hadoop
    )
    result_exprs = [
        f"if(_probe.status = '{_UNCHANGED}', {name}, _probe.{name}) AS {name}"
        for name in _PROBE_RESULT_ARROW_TYPE.names
    ]
    passthrough_cols = [
        quoted(name)
        for name in sessions.columns
        if name not in _PROBE_RESULT_ARROW_TYPE.names
    ]
    return probe_fn(versioned_df, prober).selectExpr(
        *passthrough_cols, *(result_exprs if was_probed else ["_probe.*"])
    )


@dataclass(frozen=True)
class _Prober:
    access: Access
    folder: str
    stem: str
    copies: str
    text_columns: tuple[str, ...]
    exact_paths: bool

    def location(self, path: str) -> str | None:
        normalized_path = normalize_relative_path(raw_path := self.stem + path)
        is_invalid = (
            normalized_path is None or self.exact_paths and normalized_path != raw_path
        )
        return None if is_invalid else self.folder + normalized_path

    def probe(self, path: str, known_version: str | None) -> dict:
        if (location := self.location(path)) is None:
            return {"status": FILE_MISSING}
        try:
            return self._check(location, known_version)
        except (FileNotFoundError, NotADirectoryError):
            return {"status": FILE_MISSING}
        except OSError:
            return {"status": UNREACHABLE}

    def described(self, location: str, framing: container.FramingResult) -> dict:
        if framing.status != container.OK:
            status = DAMAGED if framing.status == container.DAMAGED else NOT_AVRO
            return {"location": location, "status": status}
        field_types = (
            f["type"] for f in framing.fields if f["name"].lower() in self.text_columns
        )
        is_compatible = all(
            container.type_word(field_type) in _TEXT_TYPES for field_type in field_types
        )
        metadata = {
            "location": location,
            "layout": compute_layout_digest(framing),
            "schema": framing.schema,
        }
        return metadata | {"status": READY if is_compatible else UNFIT_TYPE}

    def _check(self, location: str, known_version: str | None) -> dict:
        filesystem, root = self.access.open(location)
        files = container.list_session_parts(filesystem, root)
        valid_files = []
        version = _digest([(file.path, file.size, file.mtime_ns) for file in files])
        if version == known_version and not any(
            _needs_copy(file.base_name) for file in files
        ):
            return {"status": _UNCHANGED}
        for file in files:
            framing = container.check_file(filesystem, file.path, count_records=False)
            metadata = self.described(location + file.path[len(root) :], framing)
            if metadata["status"] != READY:
                return {
                    "status": metadata["status"],
                    "bad_file": file.base_name,
                    "version": version,
                }
            visible_location = ensure_visible_location(
                self.access, metadata["location"], self.copies
            )
            valid_files.append(metadata | {"location": visible_location})
        return {
            "status": READY if files else FILE_MISSING,
            "version": version,
            "files": valid_files,
        }


def ensure_visible_location(access: Access, location: str, copies_uri: str) -> str:
    """Return a location Spark can read, copying the file first if Spark would skip its name."""
    if not _needs_copy(location.rpartition("/")[2]):
        return location
    copy_location = f"{copies_uri}{_digest(location)}.avro"
    (source_fs, source), (target_fs, target) = access.open(location), access.open(
        copy_location
    )
    target_fs.create_dir(target.rpartition("/")[0])
    fs.copy_files(
        source, target, source_filesystem=source_fs, destination_filesystem=target_fs
    )
    return copy_location


def with_visible_locations(files: DataFrame, folder: str) -> DataFrame:
    """Add a `location` that Spark can read for each `path` under `folder`.

    Like `ensure_visible_location`, but works on any file system. Empty files are not copied.
    """
    spark = files.sparkSession
    storage = Storage(files.sparkSession, folder)
    uri = folder_uri(spark, folder)
    copies_uri = folder_uri(spark, new_scratch_path(spark, "copies"))
    needs_copy = substring_index(PATH, "/", -1).rlike(_IGNORED_NAME_PATTERN) & (
        col("byte_count") > 0
    )

    def copy_file(path: str) -> None:
        storage.copy(
            uri + path, f"{copies_uri}{hashlib.sha256(path.encode()).hexdigest()}.avro"
        )

    for paths in iter_file_batches(
        materialize_with_metrics(files.where(needs_copy).select(PATH))
    ):
        map_in_threads(copy_file, paths)
    copy_location = concat(lit(copies_uri), sha2(PATH, 256), lit(".avro"))
    original_location = concat(lit(uri), PATH)
    return files.withColumn(
        "location", when(needs_copy, copy_location).otherwise(original_location)
    )


def compute_layout_digest(framing: container.FramingResult) -> str:
    """Return a schema fingerprint of the field names and types, independent of field order."""
    return _digest(
        sorted((field["name"], json.dumps(field["type"])) for field in framing.fields)
    )


def _needs_copy(file_name: str) -> bool:
    return re.search(_IGNORED_NAME_PATTERN, file_name) is not None


def _digest(value) -> str:
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()[:32]


def _probe_directly(sessions: DataFrame, prober: _Prober) -> DataFrame:
    @arrow_udf(PROBE_RESULT_TYPE)
    def probe_udf(paths: pa.Array, versions: pa.Array) -> pa.Array:
        keys = list(zip(paths.to_pylist(), versions.to_pylist(), strict=True))
        distinct_keys = set(keys)
        filesystem = prober.access.open(prober.folder)[0]
        results = map_concurrently(
            lambda key: prober.probe(*key), distinct_keys, filesystem
        )
        results_by_key = dict(zip(distinct_keys, results, strict=True))
        return pa.array([results_by_key[key] for key in keys], _PROBE_RESULT_ARROW_TYPE)

    return sessions.withColumn("_probe", probe_udf.asNondeterministic()(PATH, "_known"))


def _probe_via_hadoop(sessions: DataFrame, prober: _Prober) -> DataFrame:
    """Resolve paths on the driver, as Spark scans do, and read new or changed files on executors."""
    spark = sessions.sparkSession
    sessions_df = materialize(sessions)

    def look_up_paths(paths: list[str]) -> DataFrame:
        listings = map_in_threads(
            lambda path: _look_up_session_files(spark, prober, path), paths
        )
        rows = [
            file | {PATH: path}
            for path, listing in zip(paths, listings, strict=True)
            for file in listing
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows, _LOOKUP_SCHEMA))

    def describe_file(location: str, stream: BinaryIO, length: int) -> Iterator[dict]:
        yield prober.described(location, container.check_framing(stream, length, False))

    path_batches = iter_file_batches(
        materialize_with_metrics(sessions_df.select(PATH).distinct())
    )
    files_df = materialize(
        materialize_union(map(look_up_paths, path_batches), look_up_paths([]))
    )
    candidates_df = sessions_df.select(PATH, "_known").distinct().join(files_df, PATH)
    changed_df = candidates_df.where("problem IS NULL AND NOT (version <=> _known)")
    schema = "location string, status string, layout string, schema string"
    checked_df = files_df.join(
        flat_map_files(changed_df, describe_file, schema, is_direct=False),
        "location",
        "left",
    )
    status_expr = f"coalesce(problem, status, '{FILE_MISSING}')"
    first_failure_expr = f"min(if({status_expr} != '{READY}', struct(name, {status_expr} AS status), NULL))"
    results_df = checked_df.groupBy(PATH).agg(
        expr(
            f"""struct(coalesce({first_failure_expr}.status, '{READY}') AS status,
                       {first_failure_expr}.name AS bad_file, min(version) AS version,
                       sort_array(collect_list(struct(location, layout, schema))) AS files)"""
        ).alias("_found")
    )
    session_status = expr(f"if(_found.version = _known, '{_UNCHANGED}', _found.status)")
    joined_df = sessions_df.join(materialize(results_df), PATH)
    return joined_df.withColumn(
        "_probe", col("_found").withField("status", session_status)
    )


def _look_up_session_files(
    spark: SparkSession, prober: _Prober, path: str
) -> list[dict]:
    """List a session's files, setting `problem` for errors detectable from file metadata alone."""
    storage = Storage(spark, prober.folder)
    location = prober.location(path)
    try:
        single_file = location and storage.file_at(location)
        entries = (
            [single_file]
            if single_file
            else storage.entries(location) if location else []
        )
        session_entries = (
            e
            for e in entries
            if e.location == location or container.is_session_part(e.name)
        )
        files = [entry for entry in session_entries if entry.is_file]
        visible_locations = [
            (
                storage.copy(
                    file.location, f"{prober.copies}{_digest([path, file.name])}.avro"
                )
                if _needs_copy(file.name)
                else file.location
            )
            for file in files
        ]
    except Py4JJavaError:
        return [{"problem": UNREACHABLE}]
    # Copies are only valid for one probe, so their locations are included in the version.
    version = _digest([files, visible_locations])
    rows = []
    for file, visible_location in zip(files, visible_locations, strict=True):
        problem = UNREACHABLE if file.length > MAX_FETCHED_FILE_BYTES else None
        metadata = {"version": version, "name": file.name, "location": visible_location}
        rows.append(metadata | {"problem": problem if file.length else NOT_AVRO})
    return rows or [{"problem": FILE_MISSING}]


# Pickle this module by value so that executors don't need to import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
