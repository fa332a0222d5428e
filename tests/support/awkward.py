"""Generate a small dataset with a high rate of edge cases.

All data is synthetic, including the names and the deliberately corrupted messages. IDs and timestamps are drawn from
small pools so that nulls, ties, foreign key changes, deletes and events exactly on a cutoff often occur together.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support.events import (
    REGISTRY_RESPONSES,
    to_arrow_table,
    ms_to_datetime,
    make_message,
    get_registry_response,
)
from tidewake.functions.instants import DAY_MS, to_epoch_ms, utc
from tidewake.shop import KEYS, ROW_SCHEMAS, TABLES
from tidewake.sources.dataset import SCHEMAS, WAREHOUSE_SCHEMA

_TEXTS = [
    "Ana",
    "ana",
    " Ana ",
    "",
    "  ",
    "\t",
    "Zoë",
    "Zoë",
    'a,"b"\\',
    "two\r\nlines",
    "￮",
    "😀",
    "x" * 3000,
]
_DATES = [
    date(2023, 12, 31),
    *[date(2024, *day) for day in ((1, 1), (2, 29), (5, 31), (6, 1), (8, 2))],
]
_AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "-0.01", "1.28", "-1.28", "10.00", "20.00", "9999999999.99")
]
_CUTOFFS = [
    "03-01",
    "05-01",
    "06-01",
    "06-01 01:00",
    "06-15",
    "08-01",
    "08-01 01:00",
    "08-30 01:00",
    "08-31 01:00",
]
_BOUNDARY_OFFSETS_MS = [0, 0, -1, 1, 1_800_000, 1_800_001, DAY_MS, DAY_MS + 1]
_ID_CARDINALITIES = {
    "customer_id": 12,
    "order_id": 40,
    "item_id": 160,
    "payment_id": 60,
    "shipping_id": 50,
}


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset directory of Parquet files. Omitted tables are written empty."""
    responses = [
        {"subject": r["subject"], "version": r["version"], "reply": json.dumps(r)}
        for r in REGISTRY_RESPONSES
    ]
    for name, schema in SCHEMAS.items():
        rows = responses if name == "registry_replies" else tables.get(name, [])
        pq.write_table(to_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int, hot_share: float = 0) -> dict[str, list[dict]]:
    """Generate the test tables. ``hot_share`` is the fraction of customer and order IDs set to a single hot key."""
    generator = _EdgeCaseGenerator(seed, hot_share)
    return {
        **{f"bronze_{table}": generator.log(table) for table in TABLES},
        "change_messages": [
            row for table in TABLES for row in generator.messages(table)
        ],
        "order_dumps": generator.dumps(),
        "warehouse_rows": generator.warehouse_rows(),
    }


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int, hot_share: float):
        super().__init__(seed)
        self.hot_share = hot_share

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random() < null_rate else value

    def time_ms(self) -> int:
        if self.random() < 0.6:
            return to_epoch_ms(utc(f"2024-{self.choice(_CUTOFFS)}")) + self.choice(
                _BOUNDARY_OFFSETS_MS
            )
        return to_epoch_ms(utc("2024-01-01")) + self.randrange(240 * DAY_MS)

    def instant(self):
        return ms_to_datetime(self.time_ms()) + timedelta(
            microseconds=self.choice([0, 0, 1, 999])
        )

    def row(self, schema: str) -> dict:
        pools = {"STRING": _TEXTS, "DATE": _DATES, "DECIMAL(12,2)": _AMOUNTS}
        row = {}
        for name, sql_type in map(str.split, schema.split(", ")):
            if name in _ID_CARDINALITIES:
                is_hot = (
                    name in ("customer_id", "order_id")
                    and self.random() < self.hot_share
                )
                id_value = 7 if is_hot else self.randrange(-1, _ID_CARDINALITIES[name])
                row[name] = self.maybe(
                    (
                        id_value
                        if sql_type == "BIGINT"
                        else "" if id_value < 0 else f"i{id_value}"
                    ),
                    0.04,
                )
            else:
                row[name] = self.maybe(
                    self.instant()
                    if sql_type == "TIMESTAMP"
                    else self.choice(pools[sql_type])
                )
        return row

    def events(self, table: str, count: int) -> list[dict]:
        key, rows_by_key, events = KEYS[table], {}, []
        for offset in self.sample(range(2 * count), count):
            random_row = self.row(ROW_SCHEMAS[table])
            old = rows_by_key.get(random_row[key], random_row)
            rows_by_key[random_row[key]] = new = {
                name: self.choice([old, old, random_row])[name] for name in random_row
            }
            op = self.choice("rcccuuuddt")
            before = self.choice(
                [old, random_row, None, {**dict.fromkeys(old), key: old[key]}]
            )
            source = {
                "db": "data",
                "schema": "public",
                "table": table,
                "ts_ms": self.maybe(self.time_ms(), 0.04),
            }
            change = {
                "before": before if op in "ud" else self.maybe(before, 0.9),
                "after": self.maybe(new, 0.9 if op == "d" else 0.04),
                "op": op,
                "source": {
                    **source,
                    "lsn": self.maybe(self.randrange(12)),
                    "txid": self.maybe(self.randrange(150)),
                },
            }
            if events and self.random() < 0.1:
                redelivered = self.choice(events)
                change = {name: redelivered[name] for name in change}
            position = {
                "kafka_partition": self.randrange(2),
                "kafka_offset": 2**31 - count + offset,
            }
            timestamps = {
                "event_ts_ms": self.maybe(self.time_ms()),
                "kafka_ts": self.instant(),
            }
            events.append({**change, **position, **timestamps, "table_name": table})
        return events

    def log(self, table: str) -> list[dict]:
        events = self.events(table, 100 + 2 * _ID_CARDINALITIES[KEYS[table]])
        return self.sample(events + self.choices(events, k=20), len(events) + 20)

    def messages(self, table: str) -> list[dict]:
        num_versions = {"orders": 2, "items": 3}.get(table, 1)
        wrong_schema_id = get_registry_response(
            "payments" if table == "orders" else "orders"
        )["id"].to_bytes(4)
        messages = []
        for event in self.events(table, 120):
            tags = self.maybe(self.sample(_TEXTS, self.randrange(4)))
            added_fields = {
                "note": self.maybe(self.choice(_TEXTS)),
                "gift": self.random() < 0.5,
                "tags": tags,
            }
            message = make_message(
                table,
                event,
                self.randint(1, num_versions),
                **added_fields,
                weight_kg=self.maybe(self.random()),
            )
            if (value := message["value"]) and self.random() < 0.25:
                truncated = value[: self.randrange(len(value))]
                unknown_schema_values = [
                    b"\0" + schema_id + value[5:]
                    for schema_id in (wrong_schema_id, b"\xff\xff\xff\xfe")
                ]
                message["value"] = self.choice(
                    [
                        b"",
                        value[:4],
                        value[:5],
                        truncated,
                        b"\1" + value[1:],
                        value + b"!",
                        *unknown_schema_values,
                    ]
                )
            if self.random() < 0.08:
                message["topic"] = self.choice(
                    [str.upper, "{} ".format, "{}_old".format]
                )(message["topic"])
            messages.append(message)
        return messages

    def dumps(self) -> list[dict]:
        rows, snapshot = [], {}
        for day, micros in (("03-01", 0), ("05-01", 1), ("05-01", 500), ("08-01", 0)):
            snapshot = {
                order_id: row
                for order_id, row in snapshot.items()
                if self.random() < 0.8
            }
            snapshot.update(
                {
                    row["order_id"]: row
                    for row in (self.row(ROW_SCHEMAS["orders"]) for _ in range(20))
                }
            )
            dumped_at = utc(f"2024-{day}") + timedelta(microseconds=micros)
            rows += [
                {**row, "dumped_at": dumped_at}
                for order_id, row in snapshot.items()
                if order_id is not None
            ]
        return rows

    def warehouse_rows(self) -> list[dict]:
        update_times = [
            None,
            utc("2023-06-30 23:59:59.999999"),
            utc("2023-07-01"),
            utc("2023-11-05 08:30:00.000001"),
        ]
        rows = [
            {
                **self.row(WAREHOUSE_SCHEMA),
                "order_id": self.randrange(25, 70),
                "updated_at": self.choice(update_times),
            }
            for _ in range(120)
        ]
        return rows + self.choices(rows, k=20)
