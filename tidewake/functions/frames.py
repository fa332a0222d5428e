"""Schema Registry wire format: a zero magic byte, a four-byte big-endian schema id, then the Avro payload."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, when

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def classify_frame(column: str) -> Column:
    """Classify a binary value as ``tombstone``, ``short_header``, ``wrong_magic`` or ``framed``."""
    return expr(f"""
        CASE WHEN {column} IS NULL THEN 'tombstone'
            WHEN length({column}) < {HEADER_BYTES} THEN 'short_header'
            WHEN substring({column}, 1, 1) != X'{MAGIC_BYTE.hex()}' THEN 'wrong_magic'
            ELSE 'framed' END
    """)


def extract_schema_id(column: str) -> Column:
    """Return the unsigned schema id, or null if the value has no valid wire-format header."""
    return when(
        classify_frame(column) == "framed",
        expr(f"bigint(conv(hex(substring({column}, 2, 4)), 16, 10))"),
    )


def strip_header(column: str) -> Column:
    """Return the payload without the wire-format header."""
    return expr(f"substring({column}, {HEADER_BYTES + 1})")


def frame(schema_id: int, payload: Column) -> Column:
    """Prepend the wire-format header to a payload. A null payload stays null."""
    return concat(lit(MAGIC_BYTE + schema_id.to_bytes(4, "big")), payload)
