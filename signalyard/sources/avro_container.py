"""Executor-side inspection of Avro container files without decoding records.

Spark's Avro reader treats a truncated file as a shorter valid one, and cannot skip a corrupt file
entirely. Each file's framing is therefore validated first, and Spark decodes only those that pass.
"""

import json
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader, BytesIO
from typing import BinaryIO

from pyarrow import fs
from pyspark import cloudpickle

# The magic bytes of an Avro container file, and the length of the sync marker after each block.
MAGIC = b"Obj\x01"
SYNC_BYTES = 16

OK = "ok"
EMPTY = "empty"
NOT_AVRO = "not_avro"
DAMAGED = "damaged"

_READ_BYTES = 1 << 20
_MOST_RECORDS = 1 << 31


@dataclass(frozen=True)
class AvroHeader:
    """The parsed header of an Avro container file."""

    fields: tuple[dict, ...]
    codec: str
    marker: bytes
    schema: str


@dataclass(frozen=True)
class FramingResult:
    """The validation result for one file. The other attributes are set only if `status` is `OK`."""

    status: str
    codec: str | None = None
    fields: tuple[dict, ...] = ()
    record_count: int | None = None
    schema: str | None = None


def is_visible(relative_path: str) -> bool:
    """Return whether Spark's file listing would include this path rather than treat it as hidden."""
    return not any(
        name.startswith(".") or (name.startswith("_") and "=" not in name)
        for name in relative_path.split("/")
    )


def is_session_part(name: str) -> bool:
    """Return whether a file directly inside a session folder is one of its Avro part files."""
    return name.endswith(".avro") and not name.startswith(("_", "."))


def list_session_parts(store: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    """Return the part files of a session folder, or the single file at `path` whatever its name."""
    path_info = store.get_file_info(path)
    if path_info.type == fs.FileType.Directory:
        children = store.get_file_info(fs.FileSelector(path))
        parts = (
            file
            for file in children
            if file.is_file and is_session_part(file.base_name)
        )
        return sorted(parts, key=lambda file: file.path)
    return [path_info] if path_info.is_file else []


def check_file(store: fs.FileSystem, path: str, count_records: bool) -> FramingResult:
    """Open a file and validate it with `check_framing`."""
    with store.open_input_file(path) as file:
        return check_framing(BufferedReader(file), file.size(), count_records)


def check_framing(stream: BinaryIO, length: int, count_records: bool) -> FramingResult:
    """Check that a file consists of an Avro header followed by complete blocks.

    The header and every block end with the file's sync marker, so two small reads detect a
    truncated upload of any size. With `count_records` every block is visited, which also detects
    gaps in the middle of the file.
    """
    if length == 0:
        return FramingResult(EMPTY)
    if stream.read(len(MAGIC)) != MAGIC:
        return FramingResult(NOT_AVRO)
    if (header := read_header(stream, length)) is None:
        return FramingResult(DAMAGED)
    try:
        record_count = (
            sum(_iter_block_counts(stream, header.marker, length))
            if count_records
            else None
        )
        stream.seek(length - SYNC_BYTES)
        _expect_sync_marker(stream, header.marker)
    except ValueError:
        return FramingResult(DAMAGED)
    return FramingResult(OK, header.codec, header.fields, record_count, header.schema)


def read_header(stream: BinaryIO, length: int) -> AvroHeader | None:
    """Parse the header and leave the stream just past it. Return None if truncated or invalid."""
    stream.seek(0)
    if stream.read(len(MAGIC)) != MAGIC:
        return None
    try:
        metadata = dict(_iter_header_entries(stream, length))
        schema = metadata[b"avro.schema"].decode()
        fields = tuple(json.loads(schema)["fields"])
        if not all(
            isinstance(field["name"], str) and field["type"] for field in fields
        ):
            return None
        codec = metadata.get(b"avro.codec", b"null").decode()
        return AvroHeader(
            fields, codec, _read_bytes(stream, SYNC_BYTES, length), schema
        )
    except (ValueError, KeyError, TypeError):
        return None


def pieces(stream: BinaryIO, sync_marker: bytes) -> Iterator[tuple[int, bytes, bool]]:
    """Split the rest of the stream on the sync marker.

    Yields each segment's offset, its bytes, and whether a sync marker terminates it.
    """
    offset, remainder = stream.tell(), b""
    while chunk := stream.read(max(_READ_BYTES, len(remainder))):
        *terminated_segments, remainder = (remainder + chunk).split(sync_marker)
        for segment in terminated_segments:
            yield offset, segment, True
            offset += len(segment) + len(sync_marker)
    if remainder:
        yield offset, remainder, False


def read_block_record_count(segment: bytes, header: AvroHeader) -> int | None:
    """Return a segment's declared record count, or None if it isn't framed as exactly one block."""
    stream = BytesIO(segment)
    try:
        count = _read_long(stream)
        if (
            not 0 <= count < _MOST_RECORDS
            or _read_long(stream) != len(segment) - stream.tell()
        ):
            return None
        if count == 0 and (data := stream.read()):
            return (
                None if header.codec != "deflate" or zlib.decompress(data, -15) else 0
            )
    except (ValueError, zlib.error):
        return None
    return count


def type_word(avro_type) -> str:
    """Return the Avro type name. A union of null and one other type resolves to that type."""
    if isinstance(avro_type, dict):
        return type_word(avro_type["type"])
    if isinstance(avro_type, list):
        non_null_types = [
            type_name for type_name in map(type_word, avro_type) if type_name != "null"
        ]
        return non_null_types[0] if len(non_null_types) == 1 else "union"
    return avro_type


def _iter_header_entries(
    stream: BinaryIO, length: int
) -> Iterator[tuple[bytes, bytes]]:
    while count := _read_long(stream):
        if count < 0:
            _read_long(stream)
        for _ in range(abs(count)):
            yield _read_bytes(stream, _read_long(stream), length), _read_bytes(
                stream, _read_long(stream), length
            )


def _iter_block_counts(
    stream: BinaryIO, sync_marker: bytes, length: int
) -> Iterator[int]:
    while stream.tell() < length:
        count = _read_long(stream)
        size = _read_long(stream)
        if count < 0 or not 0 <= size <= length - stream.tell():
            raise ValueError("block exceeds the file")
        stream.seek(size, 1)
        _expect_sync_marker(stream, sync_marker)
        yield count


def _expect_sync_marker(stream: BinaryIO, sync_marker: bytes) -> None:
    if stream.read(SYNC_BYTES) != sync_marker:
        raise ValueError("block marker is missing")


def _read_bytes(stream: BinaryIO, size: int, length: int) -> bytes:
    if not 0 <= size <= length - stream.tell():
        raise ValueError("header exceeds the file")
    return stream.read(size)


def _read_long(stream: BinaryIO) -> int:
    """Read a zigzag-encoded varint of up to ten bytes."""
    value = 0
    for shift in range(0, 70, 7):
        byte = stream.read(1)
        if not byte:
            break
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return (value >> 1) ^ -(value & 1)
    raise ValueError("number is incomplete")


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
