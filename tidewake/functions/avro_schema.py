"""Parse Avro schemas into a type tree that maps each Avro type to its Arrow type."""

import json
from decimal import Decimal
from typing import Any, NamedTuple

import pyarrow as pa

_PRIMITIVES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}

_LOGICAL_TYPES = {
    ("int", "date"): pa.date32(),
    ("long", "timestamp-millis"): pa.timestamp("ms", "UTC"),
    ("long", "timestamp-micros"): pa.timestamp("us", "UTC"),
}


class AvroType(NamedTuple):
    """A parsed Avro type. ``kind`` is the Avro type name, or ``optional`` for a union of null and one other type."""

    kind: str
    arrow: pa.DataType
    inner: "AvroType | None" = None
    fields: "tuple[AvroField, ...]" = ()
    symbols: tuple[str, ...] = ()
    size: int = 0
    null_branch: int = 0


class AvroField(NamedTuple):
    name: str
    type: AvroType
    default: Any = None
    aliases: tuple[str, ...] = ()

    def defaults(self, count: int) -> pa.Array:
        """Return an Arrow array with the default value repeated ``count`` times.

        Avro encodes bytes defaults as strings with one character per byte, and decimal defaults as bytes.
        """
        value, arrow_type = self.default, self.type.arrow
        if isinstance(value, str) and not pa.types.is_string(arrow_type):
            value = value.encode("latin-1")
            if pa.types.is_decimal(arrow_type):
                value = Decimal(
                    f"{int.from_bytes(value, 'big', signed=True)}e-{arrow_type.scale}"
                )
        return pa.repeat(pa.scalar(value, arrow_type), count)


def parse_schema(text: str) -> AvroType:
    return _parse(json.loads(text), "", {})


def _parse(node: Any, namespace: str, known: dict[str, AvroType]) -> AvroType:
    if isinstance(node, list):
        if len(node) != 2 or "null" not in node:
            raise ValueError(
                f"only unions of null and one other type are supported: {node}"
            )
        inner = _parse(node[1 - node.index("null")], namespace, known)
        return AvroType("optional", inner.arrow, inner, null_branch=node.index("null"))

    node = {"type": node} if isinstance(node, str) else node
    kind = node["type"]
    if kind in _PRIMITIVES:
        return AvroType(kind, _resolve_logical_type(node, _PRIMITIVES[kind]))
    if kind == "array":
        inner = _parse(node["items"], namespace, known)
        return AvroType(kind, pa.list_(inner.arrow), inner)
    if kind == "map":
        inner = _parse(node["values"], namespace, known)
        return AvroType(kind, pa.map_(pa.string(), inner.arrow), inner)
    if kind not in ("record", "enum", "fixed"):
        if (name := _full_name(kind, namespace)) not in known:
            raise ValueError(f"unknown or recursive Avro type {name}")
        return known[name]

    name = _full_name(node["name"], node.get("namespace", namespace))
    if kind == "enum":
        known[name] = AvroType(kind, pa.string(), symbols=tuple(node["symbols"]))
    elif kind == "fixed":
        known[name] = AvroType(
            kind, _resolve_logical_type(node, pa.binary()), size=node["size"]
        )
    else:
        record_namespace = name.rpartition(".")[0]
        fields = tuple(
            AvroField(
                f["name"],
                _parse(f["type"], record_namespace, known),
                f.get("default"),
                tuple(f.get("aliases", ())),
            )
            for f in node["fields"]
        )
        known[name] = AvroType(
            kind, pa.struct([(f.name, f.type.arrow) for f in fields]), fields=fields
        )
    return known[name]


def _resolve_logical_type(node: dict, base_type: pa.DataType) -> pa.DataType:
    if node.get("logicalType") == "decimal" and base_type == pa.binary():
        return pa.decimal128(node["precision"], node.get("scale", 0))
    return _LOGICAL_TYPES.get((node["type"], node.get("logicalType")), base_type)


def _full_name(name: str, namespace: str) -> str:
    return name if "." in name or not namespace else f"{namespace}.{name}"
