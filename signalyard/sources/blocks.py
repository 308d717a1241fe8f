"""Validate that each block of an Avro file decodes to exactly its declared record count.

Spark's reader treats some corruption as end of file and fails on the rest. With
`ignoreCorruptFiles` it stops at the first corrupt block, so it returns fewer records than declared.
Trailing bytes in a block are detected only when the reader advances to the next one, so a block
that is last in its file, or is validated in isolation, is written twice to a small trial file.

The validation functions take the files' `root` path, which determines how tasks access them.
"""

import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace

from signalyard.columns import text_schema
from signalyard.sources import avro_container as container
from signalyard.sources.access import Access
from signalyard.sources.opening import flat_map_files
from signalyard.sources.scans import (
    file_attribute,
    iter_file_batches,
    materialize_union,
    create_empty_df,
)
from signalyard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from signalyard.sources.sessions import read_avro
from signalyard.sources.storage import folder_uri

# A segment of a `source` file, the `location` to decode for it, and the expected count (`due`).
_DECODE_TRIAL_SCHEMA = (
    "source string, start long, length long, location string, due long, content binary"
)

# A segment's offset, length and declared record count (None unless it is framed as one block).
_Segment = tuple[int, int, int | None]
_TrialPlanner = Callable[
    [str, list[_Segment] | None, Callable[[_Segment], dict]], Iterator[dict]
]


def validate_segments(files: DataFrame, root: str) -> DataFrame:
    """Return `location`, `start`, `length` and `is_good` for each segment between sync markers.

    A file without a readable header produces no rows.
    """
    return _run_decode_trials(
        files,
        root,
        lambda _, segments, build_segment_trial: map(
            build_segment_trial, segments or ()
        ),
    )


def unsound_files(files: DataFrame, root: str) -> DataFrame:
    """Return the distinct `location` of each file with an unreadable header or a corrupt block."""

    def plan_trials(
        location: str, segments: list[_Segment] | None, build_segment_trial
    ) -> Iterator[dict]:
        declared_counts = [count for *_, count in segments or ()]
        if segments is None or None in declared_counts:
            yield {}
        elif segments:
            yield build_segment_trial(segments[-1])
            if len(segments) > 1:
                yield {"location": location, "due": sum(declared_counts)}

    trial_results = _run_decode_trials(files, root, plan_trials)
    return materialize(
        trial_results.filter("NOT is_good").select("location").distinct()
    )


def _run_decode_trials(
    files: DataFrame, root: str, planner: _TrialPlanner
) -> DataFrame:
    spark = files.sparkSession
    access = Access.of(files.sparkSession)
    trial_dir = folder_uri(spark, new_scratch_path(spark, "trials"))

    def prepare_trials(source: str, stream: BinaryIO, length: int) -> Iterator[dict]:
        trials = _build_decode_trials(source, stream, length, trial_dir, planner)
        return (_written(access, trial) | {"source": source} for trial in trials)

    has_direct_access = Access.reaches(folder_uri(spark, root), trial_dir)
    trials = materialize_with_metrics(
        flat_map_files(files, prepare_trials, _DECODE_TRIAL_SCHEMA, has_direct_access)
    )
    if not Access.reaches(trial_dir):
        unwritten_trials = trials.frame.filter("content IS NOT NULL").selectExpr(
            "substring_index(location, '=', -1) AS trial",
            "string(substring(content, 1, length(content) - 1))",
        )
        unwritten_trials.write.partitionBy("trial").text(
            trial_dir, compression="none", lineSep="\n"
        )

    def count_decoded_records(locations: list[str]) -> DataFrame:
        scan_df = read_avro(
            spark, locations, text_schema("_no_field"), ignoreCorruptFiles=True
        )
        file_counts = scan_df.groupBy(
            file_attribute(scan_df, "file_path").alias("file")
        ).count()
        location = regexp_replace(
            "file", "(/trials-\\w{32}/trial=\\w{32})/[^/]*$", "$1"
        )
        return file_counts.select(location.alias("location"), "count")

    file_batches = iter_file_batches(
        replace(trials, frame=trials.frame.select("location").dropna())
    )
    decoded_counts = materialize_union(
        map(count_decoded_records, file_batches),
        create_empty_df(spark, "location string, count bigint"),
    )
    return trials.frame.join(decoded_counts, "location", "left").select(
        col("source").alias("location"),
        "start",
        "length",
        coalesce("count", lit(0)).eqNullSafe(col("due")).alias("is_good"),
    )


def _build_decode_trials(
    source: str,
    stream: BinaryIO,
    file_length: int,
    trial_dir: str,
    planner: _TrialPlanner,
) -> Iterator[dict]:
    header = container.read_header(stream, file_length)
    segments = None
    header_length = stream.tell()
    if header:
        segments = [
            (
                start,
                len(data),
                (
                    container.read_block_record_count(data, header)
                    if is_terminated
                    else None
                ),
            )
            for start, data, is_terminated in container.pieces(stream, header.marker)
        ]

    def read_range(start: int, length: int) -> bytes:
        stream.seek(start)
        return stream.read(length)

    def build_segment_trial(segment: _Segment) -> dict:
        start, length, count = segment
        trial = {"start": start, "length": length, "due": count and 2 * count}
        if not count:
            return trial
        # End the sync marker with a newline so that Spark's text writer can produce the file when
        # tasks can't write it directly.
        sync_marker = header.marker[:-1] + b"\n"
        content = (
            read_range(0, header_length - len(sync_marker))
            + sync_marker
            + 2 * (read_range(start, length) + sync_marker)
        )
        return trial | {
            "location": f"{trial_dir}trial={uuid.uuid4().hex}",
            "content": content,
        }

    return planner(source, segments, build_segment_trial)


def _written(access: Access, trial: dict) -> dict:
    """Write the trial file if PyArrow can, and return the trial. `content` is kept if it can't."""
    if "content" in trial and Access.reaches(trial["location"]):
        filesystem, path = access.open(trial["location"])
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path, compression=None) as out:
            out.write(trial.pop("content"))
    return trial


# Pickle this module by value so that its helpers are shipped with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
