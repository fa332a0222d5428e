"""Encode typed columns as Avro payloads in Arrow batches, without the external spark-avro JAR.

Avro encodes a record by concatenating its fields, and concatenation propagates nulls. A null in a required field
therefore makes the entire payload null without an explicit check.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tidewake.functions import avro_schema
from tidewake.functions.avro_schema import AvroType, parse_schema

# Pickle these modules by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(avro_schema)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_avro(value: Column | str, schema: str) -> Column:
    """Encode a column in its most compact Avro binary form, returning null if a required value is null.

    Struct fields are matched by name. Fields not in the schema are dropped, and missing fields use their defaults.
    """
    avro_type = parse_schema(schema)

    def encode(values: pa.Array) -> pa.Array:
        return _encode(values, avro_type)

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a filter on its result and encode twice.
    return arrow_udf(encode, "binary").asNondeterministic()(value)


def _encode(values: pa.Array, avro_type: AvroType) -> pa.Array:
    if values.null_count and avro_type.kind != "optional":
        present = values.is_valid().to_numpy(zero_copy_only=False)
        return _encode(values.drop_null(), avro_type).take(
            pa.array(np.cumsum(present) - 1, mask=~present)
        )
    if not len(values):
        return pa.array([], pa.binary())
    match avro_type.kind:
        case "optional":
            absent = bytes([2 * avro_type.null_branch])
            present = bytes([2 - 2 * avro_type.null_branch])
            return pc.if_else(
                values.is_null(),
                absent,
                _concat(present, _encode(values, avro_type.inner)),
            )
        case "record":
            input_fields = {field.name for field in values.type}
            columns = [
                (
                    values.field(f.name)
                    if f.name in input_fields
                    else f.defaults(len(values))
                )
                for f in avro_type.fields
            ]
            return _concat(
                *[
                    _encode(column, field.type)
                    for column, field in zip(columns, avro_type.fields)
                ]
            )
        case "array" | "map":
            return _encode_collections(values, avro_type)
    return _encode_scalars(values.cast(avro_type.arrow), avro_type)


def _encode_collections(values: pa.Array, avro_type: AvroType) -> pa.Array:
    """Encode each array or map as a single block of elements followed by the empty terminating block."""
    if avro_type.kind == "map":
        elements = _concat(
            _add_length_prefix(values.keys.cast(pa.binary())),
            _encode(values.items, avro_type.inner),
        )
    else:
        elements = _encode(values.values, avro_type.inner)
    offsets = values.offsets.to_numpy()
    block = _concat(
        _encode_varints(np.diff(offsets)),
        pc.binary_join(pa.ListArray.from_arrays(offsets, elements), b""),
    )
    return pc.if_else(np.diff(offsets) == 0, b"\0", _concat(block, b"\0"))


def _encode_scalars(values: pa.Array, avro_type: AvroType) -> pa.Array:
    match avro_type.kind:
        case "int" | "long":
            return _encode_varints(
                values.view(
                    pa.int32() if avro_type.kind == "int" else pa.int64()
                ).to_numpy()
            )
        case "enum":
            return _encode(
                pc.index_in(values, pa.array(avro_type.symbols)),
                AvroType("int", pa.int32()),
            )
        case "boolean":
            return pc.if_else(values, b"\1", b"\0")
        case "float" | "double":
            return values.view(pa.binary(avro_type.arrow.byte_width)).cast(pa.binary())
    values = (
        _encode_decimals(values, avro_type.size)
        if pa.types.is_decimal(avro_type.arrow)
        else values.cast(pa.binary())
    )
    if avro_type.kind == "fixed":
        return pc.if_else(
            pc.equal(pc.binary_length(values), avro_type.size), values, None
        )
    return _add_length_prefix(values)


def _encode_decimals(values: pa.Array, min_size: int) -> pa.Array:
    """Encode decimals as big-endian two's complement, trimming sign-extension bytes down to ``min_size``."""
    byte_matrix = np.frombuffer(
        values.buffers()[1], np.uint8, 16 * len(values), 16 * values.offset
    ).reshape(-1, 16)[:, ::-1]
    keep_mask = np.ones(byte_matrix.shape, bool)
    keep_mask[:, :-1] = byte_matrix[:, :-1] != (byte_matrix[:, 1:] >> 7) * np.uint8(
        0xFF
    )
    keep_mask[:, 16 - min_size :] = True
    return _pack_bytes(byte_matrix, np.logical_or.accumulate(keep_mask, axis=1))


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    """Encode zigzag varints: 7 bits per byte, low bits first, with the continuation bit on all but the last byte."""
    numbers = numbers.astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, int(zigzag.max()).bit_length() or 1, 7, dtype=np.uint64
    )
    keep_mask = shifted > 0
    keep_mask[:, 0] = True
    return _pack_bytes(
        np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8), keep_mask
    )


def _pack_bytes(byte_matrix: np.ndarray, keep_mask: np.ndarray) -> pa.Array:
    """Pack the bytes selected by ``keep_mask`` into one binary value per row of ``byte_matrix``."""
    offsets = np.concatenate([[0], np.cumsum(keep_mask.sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(byte_matrix[keep_mask])],
    )


def _add_length_prefix(values: pa.Array) -> pa.Array:
    return _concat(_encode_varints(pc.binary_length(values).to_numpy()), values)


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
