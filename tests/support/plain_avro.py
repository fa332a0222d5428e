"""Row-by-row reference Avro codec that follows the specification, used to verify the columnar implementation."""

import io
import json
import struct
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_TIMESTAMP_UNITS = {
    "timestamp-millis": timedelta(milliseconds=1),
    "timestamp-micros": timedelta(microseconds=1),
}
_FLOAT_FORMATS = {"float": "<f", "double": "<d"}


def encode(value, schema: str) -> bytes | None:
    """Encode a value as Avro binary, or return None if a required value is null or missing."""
    try:
        return _write(value, _expand_schema(json.loads(schema), {}))
    except LookupError:
        return None


def decode(body: bytes, schema: str):
    """Decode an Avro message body, raising ValueError if it is invalid."""
    return _read_value(io.BytesIO(body), _expand_schema(json.loads(schema), {}))


def encode_varint(number: int) -> bytes:
    remaining = (number << 1) ^ (number >> 63)
    encoded = b""
    while remaining > 127:
        remaining, encoded = remaining >> 7, encoded + bytes([remaining & 127 | 128])
    return encoded + bytes([remaining])


def _expand_schema(node, named_types: dict) -> dict:
    """Normalize every type in a schema to a dictionary, resolving named type references."""
    if isinstance(node, list):
        return {
            "type": "union",
            "branches": [_expand_schema(branch, named_types) for branch in node],
        }
    if isinstance(node, str):
        return named_types.get(node.rpartition(".")[2], {"type": node})
    node = {
        **node,
        **{
            key: _expand_schema(node[key], named_types)
            for key in ("items", "values")
            if key in node
        },
    }
    if "fields" in node:
        node["fields"] = [
            {**field, "type": _expand_schema(field["type"], named_types)}
            for field in node["fields"]
        ]
    if "name" in node:
        named_types[node["name"]] = node
    return node


def _write(value, node: dict) -> bytes:
    avro_type = node["type"]
    logical_type = node.get("logicalType")
    if avro_type == "union":
        index = next(
            i
            for i, branch in enumerate(node["branches"])
            if (branch["type"] == "null") == (value is None)
        )
        return encode_varint(index) + (
            b"" if value is None else _write(value, node["branches"][index])
        )
    if value is None:
        raise LookupError("a required value is null")
    if logical_type == "date":
        value = (value - _EPOCH.date()).days
    elif logical_type in _TIMESTAMP_UNITS:
        value = (value - _EPOCH) // _TIMESTAMP_UNITS[logical_type]
    elif logical_type == "decimal":
        numerator, denominator = value.as_integer_ratio()
        unscaled = numerator * 10 ** node["scale"] // denominator
        value = unscaled.to_bytes(
            node.get("size") or max(unscaled, ~unscaled).bit_length() // 8 + 1,
            signed=True,
        )
    match avro_type:
        case "record":
            return b"".join(
                _write(value[field["name"]], field["type"]) for field in node["fields"]
            )
        case "array":
            encoded_items = [_write(item, node["items"]) for item in value]
        case "map":
            entries = dict(value).items()
            encoded_items = [
                _write(key, {"type": "string"}) + _write(item, node["values"])
                for key, item in entries
            ]
        case "int" | "long" | "enum":
            return encode_varint(
                node["symbols"].index(value) if avro_type == "enum" else value
            )
        case "float" | "double":
            return struct.pack(_FLOAT_FORMATS[avro_type], value)
        case "boolean":
            return bytes([value])
        case "fixed":
            return value
        case _:
            data = value.encode() if avro_type == "string" else value
            return encode_varint(len(data)) + data
    return (
        (encode_varint(len(encoded_items)) if encoded_items else b"")
        + b"".join(encoded_items)
        + b"\0"
    )


def _read_value(stream: io.BytesIO, node: dict):
    avro_type = node["type"]
    logical_type = node.get("logicalType")
    match avro_type:
        case "null":
            return None
        case "union":
            return _read_value(
                stream, _select_by_index(node["branches"], _read_varint(stream))
            )
        case "enum":
            return _select_by_index(node["symbols"], _read_varint(stream))
        case "boolean":
            return _select_by_index([False, True], _read_bytes(stream, 1)[0])
        case "record":
            return {
                field["name"]: _read_value(stream, field["type"])
                for field in node["fields"]
            }
        case "array":
            return [
                _read_value(stream, node["items"]) for _ in _iter_block_items(stream)
            ]
        case "map":
            return [
                (
                    _read_value(stream, {"type": "string"}),
                    _read_value(stream, node["values"]),
                )
                for _ in _iter_block_items(stream)
            ]
        case "float" | "double":
            return struct.unpack(
                _FLOAT_FORMATS[avro_type],
                _read_bytes(stream, struct.calcsize(_FLOAT_FORMATS[avro_type])),
            )[0]
        case "int" | "long":
            number = _read_varint(stream, 32 if avro_type == "int" else 64)
            if logical_type == "date":
                return date.fromordinal(_EPOCH.toordinal() + number)
            return (
                _EPOCH + number * _TIMESTAMP_UNITS[logical_type]
                if logical_type in _TIMESTAMP_UNITS
                else number
            )
    data = _read_bytes(
        stream, node["size"] if avro_type == "fixed" else _read_varint(stream)
    )
    if logical_type == "decimal":
        unscaled = int.from_bytes(data, signed=True)
        if not data or abs(unscaled) >= 10 ** node["precision"]:
            raise ValueError("not a decimal of that precision")
        return Decimal(f"{unscaled}e-{node['scale']}")
    return data.decode() if avro_type == "string" else data


def _iter_block_items(stream: io.BytesIO):
    while count := _read_varint(stream):
        if count < 0:
            _read_varint(stream)
        yield from range(abs(count))


def _read_varint(stream: io.BytesIO, bits: int = 64) -> int:
    unsigned = 0
    for shift in range(0, 70, 7):
        byte = _read_bytes(stream, 1)[0]
        unsigned |= (byte & 127) << shift
        if byte < 128 and unsigned < 2**bits:
            return (unsigned >> 1) ^ -(unsigned & 1)
        if byte < 128:
            break
    raise ValueError("number out of range")


def _read_bytes(stream: io.BytesIO, size: int) -> bytes:
    if size < 0 or len(data := stream.read(size)) < size:
        raise ValueError("cut off")
    return data


def _select_by_index(options: list, index: int):
    if not 0 <= index < len(options):
        raise ValueError("no such option")
    return options[index]
