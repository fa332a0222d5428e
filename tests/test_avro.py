"""Test the columnar Avro functions against the spec's examples, a reference codec and the Apache Avro reader."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

import pytest
from tidewake.functions.avro_schema import parse_schema


def make_record_schema(**fields) -> str:
    avro_fields = [
        {"name": name, **(spec if "default" in spec else {"type": spec})}
        for name, spec in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Row", "fields": avro_fields})


DECIMAL_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 12, "scale": 2}

ALL_TYPES_SCHEMA = make_record_schema(
    flag="boolean",
    small="int",
    large=["long", "null"],
    ratio="float",
    weight=["null", "double"],
    text="string",
    blob="bytes",
    colour={"type": "enum", "name": "Colour", "symbols": ["RED", "GREEN"]},
    code={"type": "fixed", "name": "Code", "size": 2},
    price=["null", DECIMAL_TYPE],
    balance={
        "type": "fixed",
        "name": "Balance",
        "size": 12,
        "logicalType": "decimal",
        "precision": 25,
        "scale": 3,
    },
    day={"type": "int", "logicalType": "date"},
    seen={"type": "long", "logicalType": "timestamp-micros"},
    grid={"type": "array", "items": {"type": "array", "items": ["null", "int"]}},
    labels={"type": "map", "values": "Colour"},
)


def random_row(rng: Random) -> dict:
    return {
        "flag": rng.random() < 0.5,
        "small": rng.choice([0, -1, 63, 64, -(2**31), 2**31 - 1]),
        "large": rng.choice([None, -(2**63), 2**63 - 1, rng.getrandbits(40)]),
        "ratio": rng.choice([0.0, -1.5, float("inf")]),
        "weight": rng.choice([None, rng.random()]),
        "text": rng.choice(["", "Zoë 😀", "x" * 300]),
        "blob": rng.randbytes(rng.randrange(4)),
        "colour": rng.choice(["RED", "GREEN"]),
        "code": rng.randbytes(2),
        "price": rng.choice(
            [
                None,
                *map(
                    Decimal, ["0.00", "1.27", "1.28", "-1.28", "-1.29", "9999999999.99"]
                ),
            ]
        ),
        "balance": Decimal(rng.randrange(-(10**24), 10**24)) / 1000,
        "day": date(1969, 12, 31) + timedelta(days=rng.randrange(30_000)),
        "seen": datetime(
            2024, 3, 31, microsecond=rng.randrange(10**6), tzinfo=timezone.utc
        ),
        "grid": [
            rng.choices([None, 1, -70], k=rng.randrange(3))
            for _ in range(rng.randrange(3))
        ],
        "labels": [(f"k{n}", "RED") for n in range(rng.randrange(3))],
    }


@pytest.mark.parametrize("unsupported", [["int", "string"], ["null", "Row"]])
def test_parse_schema_rejects_complex_unions_and_recursive_types(unsupported):
    with pytest.raises(ValueError):
        parse_schema(make_record_schema(field=unsupported))
