"""Read and write Avro container files without Spark. Unions are always `["null", type]`."""

import io
import json
import struct
import zlib

MESSAGE_FIELDS = dict.fromkeys(
    ("db_catalog_key", "signal_name", "event_time", "value"), "string"
)
SYNC_MARKER = bytes(range(16))


def avro_bytes(rows, fields=MESSAGE_FIELDS, codec="null", rows_per_block=4) -> bytes:
    """Serialize tuples to an Avro file. `fields` maps names to Avro types; all are nullable."""
    schema = record("Message", fields)
    metadata = [
        b"avro.schema",
        json.dumps(schema).encode(),
        b"avro.codec",
        codec.encode(),
    ]
    parts = [
        b"Obj\x01",
        _encode_long(2),
        *map(_encode_bytes, metadata),
        _encode_long(0),
        SYNC_MARKER,
    ]
    for start in range(0, len(rows), rows_per_block):
        block = rows[start : start + rows_per_block]
        data = b"".join(_encode(row, schema) for row in block)
        parts += [
            _encode_long(len(block)),
            _encode_bytes(
                zlib.compress(data, wbits=-15) if codec == "deflate" else data
            ),
            SYNC_MARKER,
        ]
    return b"".join(parts)


def record(name: str, fields: dict) -> dict:
    """Build an Avro record schema with nullable fields."""
    field_schemas = [
        {"name": field, "type": ["null", avro_type]}
        for field, avro_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": field_schemas}


def parse_avro(content: bytes) -> tuple[str, dict, list[dict]]:
    """Return a file's codec, schema and records. Raises ValueError if the file is corrupt."""
    codec, schema, blocks = parse_avro_blocks(content)
    if any(records is None for _, records in blocks):
        raise ValueError("damaged")
    return codec, schema, [record for _, records in blocks for record in records]


def parse_avro_blocks(
    content: bytes,
) -> tuple[str, dict, list[tuple[int, list[dict] | None]]]:
    """Return the codec, schema, and each block's byte length and records (None if corrupt)."""
    stream = io.BytesIO(content)
    if stream.read(4) != b"Obj\x01":
        raise ValueError("not Avro")
    metadata = {}
    while count := _read_long(stream):
        metadata.update(
            (_decode(stream, "string"), _decode(stream, "bytes")) for _ in range(count)
        )
    schema = json.loads(metadata["avro.schema"])
    codec = metadata.get("avro.codec", b"null").decode()
    sync_marker = _read_exact(stream, 16)
    *raw_blocks, trailing_bytes = stream.read().split(sync_marker)
    blocks = [
        (len(raw_block), _block(raw_block, codec, schema)) for raw_block in raw_blocks
    ]
    return codec, schema, blocks + [(len(trailing_bytes), None)] * bool(trailing_bytes)


def _block(raw_block: bytes, codec: str, schema: dict) -> list[dict] | None:
    stream = io.BytesIO(raw_block)
    try:
        count = _read_long(stream)
        data = _decode(stream, "bytes")
        block = io.BytesIO(zlib.decompress(data, -15) if codec == "deflate" else data)
        records = [_decode(block, schema) for _ in range(count)]
    except (ValueError, IndexError, OverflowError, zlib.error):
        return None
    return None if stream.read() or block.read() else records


def _encode(value, avro_type) -> bytes:
    if isinstance(avro_type, list):
        return (
            _encode_long(0)
            if value is None
            else _encode_long(1) + _encode(value, avro_type[1])
        )
    if avro_type in ("double", "boolean"):
        return struct.pack("<d" if avro_type == "double" else "?", value)
    if isinstance(avro_type, str):
        return (
            _encode_long(value)
            if avro_type in ("int", "long")
            else _encode_bytes(value.encode() if avro_type == "string" else value)
        )
    if avro_type["type"] == "record":
        return b"".join(
            _encode(field_value, field["type"])
            for field_value, field in zip(value, avro_type["fields"], strict=True)
        )
    if avro_type["type"] == "map":
        items = [
            _encode_bytes(key.encode()) + _encode(item, avro_type["values"])
            for key, item in value.items()
        ]
    else:
        items = [_encode(item, avro_type["items"]) for item in value]
    return (
        (_encode_long(len(items)) if items else b"") + b"".join(items) + _encode_long(0)
    )


def _decode(stream, avro_type):
    if isinstance(avro_type, list):
        return _decode(stream, avro_type[_read_long(stream)])
    if avro_type == "null":
        return None
    if avro_type in ("int", "long"):
        return _read_long(stream)
    if avro_type in ("double", "boolean"):
        unpacker = struct.Struct("<d" if avro_type == "double" else "?")
        return unpacker.unpack(_read_exact(stream, unpacker.size))[0]
    if avro_type in ("string", "bytes"):
        data = _read_exact(stream, _read_long(stream))
        return data.decode() if avro_type == "string" else data
    if avro_type["type"] == "record":
        return {
            field["name"]: _decode(stream, field["type"])
            for field in avro_type["fields"]
        }
    items = []
    while count := _read_long(stream):
        items += [_decode(stream, avro_type["items"]) for _ in range(count)]
    return items


def _encode_bytes(data: bytes) -> bytes:
    return _encode_long(len(data)) + data


def _encode_long(value: int) -> bytes:
    remaining = (value << 1) ^ (value >> 63)
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def _read_exact(stream, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise ValueError("cut off")
    return data


def _read_long(stream) -> int:
    value, factor = 0, 1
    while (byte := _read_exact(stream, 1)[0]) > 127:
        value = value + (byte - 128) * factor
        factor = factor * 128
    value += byte * factor
    return (value >> 1) ^ -(value & 1)
