"""JVM-based Avro encoding and decoding for clusters with spark-avro. Mirrors the Python implementation."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit, struct, when
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from tidewake.functions.avro_schema import AvroType, parse_schema

_CODEC_CLASS = "org.apache.spark.sql.avro.AvroDataToCatalyst"


def is_available(spark: SparkSession) -> bool:
    """Check whether spark-avro is on the JVM classpath. The PySpark wrappers can be imported even without it."""
    return getattr(spark._jvm, "org.apache.spark.util.Utils").classIsLoadable(
        _CODEC_CLASS
    )


def decode_envelope(
    body: Column, writer: Column, writers: Mapping[int, str], reader: str
) -> Column:
    """Decode each payload from its writer schema, ``writers[writer]``, into the reader schema.

    A malformed payload decodes to a struct whose fields are all null.
    """
    options = {"mode": "PERMISSIVE", "avroSchema": reader}
    return coalesce(
        *[
            when(writer == n, from_avro(body, schema, options))
            for n, schema in writers.items()
        ]
    )


def is_valid_envelope(
    body: Column, writer: Column, writers: Mapping[int, str]
) -> Column:
    ops = [
        decode_envelope(body, writer, {writer_id: schema}, schema)["op"]
        for writer_id, schema in writers.items()
    ]
    return isnotnull(coalesce(*ops))


def encode(value: Column, value_type: DataType, schema: str) -> Column:
    """Encode a struct as Avro, matching fields by name. Return null if a required field is null."""
    conformed, is_complete = _conform_to_schema(value, value_type, parse_schema(schema))
    return when(is_complete, to_avro(conformed, schema))


def _conform_to_schema(
    value: Column, value_type: DataType, avro_type: AvroType
) -> tuple[Column, Column]:
    """Project a value onto exactly the fields of its Avro schema, as ``to_avro`` requires.

    Returns the conformed value and a boolean column that is true if all required fields are non-null.
    """
    if avro_type.kind == "optional":
        conformed, is_complete = _conform_to_schema(value, value_type, avro_type.inner)
        return when(value.isNotNull(), conformed), value.isNull() | is_complete
    if avro_type.kind != "record":
        return value.cast(from_arrow_type(avro_type.arrow)), value.isNotNull()
    fields, conditions = [], [value.isNotNull()]
    for field in avro_type.fields:
        if field.name in value_type.names:
            conformed, is_complete = _conform_to_schema(
                value[field.name], value_type[field.name].dataType, field.type
            )
            conditions.append(is_complete)
        else:
            conformed = lit(field.defaults(1)[0].as_py()).cast(
                from_arrow_type(field.type.arrow)
            )
        fields.append(conformed.alias(field.name))
    return struct(*fields), reduce(and_, conditions)
