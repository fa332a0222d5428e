"""Silver to gold: the incremental warehouse load and the nightly refresh that runs it as its last step."""

import hashlib
import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tidewake.functions.events import event_field
from tidewake.functions.instants import micros_to_datetime
from tidewake.jobs.silver import TableResult, refresh_silver
from tidewake.operators.star import Silver, build_gold, gold_source_columns
from tidewake.operators.state import DeleteMode
from tidewake.operators.tables import Tables, union_tables
from tidewake.operators.versions import newer_than, replace_groups
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.files import (
    create_text,
    list_names,
    read_text,
    work_folder,
    write_parquet,
)
from tidewake.sources.lake import Lake
from tidewake.sources.warehouse import VERSION_COLUMN, Warehouse


@dataclass(frozen=True)
class LoadResult:
    """Result of a warehouse load.

    ``outcome`` is ``full``, ``increment`` or ``nothing_new``. ``mark`` is the high-water mark the load started from.
    """

    outcome: str
    mark: datetime | None
    new_orders: int = 0
    rows_appended: int = 0
    resumed: bool = False


@dataclass(frozen=True)
class RefreshResult:
    tables: list[TableResult]
    load: LoadResult


def load_gold(lake: Lake, warehouse: Warehouse, keep_keys: bool = False) -> LoadResult:
    """Append gold rows for the silver orders that are newer than the warehouse's high-water mark.

    Only changes to the order itself are detected, and late-arriving orders at or below the mark are never loaded.
    :class:`tidewake.jobs.live_gold.LiveGold` has neither limitation.

    Rows are staged next to the journal before any are appended. If a load fails midway, the next one first appends
    the staged rows missing from the warehouse, regardless of later changes to silver, and then loads new orders. Each
    order version is therefore written exactly once, with all its rows built by the same load.
    """
    journal = _Journal(lake, warehouse)
    if not journal.is_open:
        return _load_new_orders(lake, warehouse, keep_keys, journal)
    entry = journal.load(journal.number)
    pending_df = lake.spark.read.parquet(entry.staged)
    if (existing_df := warehouse.read()) is not None:
        pending_df = pending_df.exceptAll(
            newer_than(existing_df, VERSION_COLUMN, entry.mark).select(
                pending_df.columns
            )
        )
    new_order_count = entry.new_orders
    rows_appended = warehouse.append(pending_df)
    journal.close()
    # Without a high-water mark, a follow-up load would repeat the full load.
    if warehouse.high_water_mark(entry.mark) is not None:
        next_load = _load_new_orders(
            lake, warehouse, keep_keys, _Journal(lake, warehouse)
        )
        new_order_count = new_order_count + next_load.new_orders
        rows_appended = rows_appended + next_load.rows_appended
    return LoadResult(
        "full" if entry.mark is None else "increment",
        entry.mark,
        new_order_count,
        rows_appended,
        resumed=True,
    )


def _load_new_orders(
    lake: Lake, warehouse: Warehouse, keep_keys: bool, journal: "_Journal"
) -> LoadResult:
    high_water_mark = warehouse.high_water_mark(journal.earlier_mark())
    silver = lake.read_silver()
    orders = newer_than(silver["orders"], VERSION_COLUMN, high_water_mark)
    with work_folder(lake.spark, journal.path) as staging_dir:
        if high_water_mark is None:
            new_order_count = orders.count()
        elif new_order_count := write_parquet(orders, f"{staging_dir}/orders"):
            # Reuse the staged orders: hot key detection and the filters on the other four tables all read them.
            orders = lake.spark.read.schema(orders.schema).parquet(
                f"{staging_dir}/orders"
            )
            silver = silver.narrowed_to(
                orders,
                lambda children: _stage_child_tables(children, keep_keys, staging_dir),
            )
        else:
            return LoadResult("nothing_new", high_water_mark)
        gold_df = build_gold(silver, keep_keys)
        staged_path = f"{staging_dir}/rows"
        observation = Observation()
        write_parquet(
            gold_df.observe(
                observation, unix_micros(F.max(VERSION_COLUMN)).alias("micros")
            ),
            staged_path,
        )
        journal.open(
            _LoadJournalEntry(
                high_water_mark, new_order_count, staged_path, observation.get["micros"]
            )
        )
        rows_appended = warehouse.append(
            lake.spark.read.schema(gold_df.schema).parquet(staged_path)
        )
        journal.close()
    return LoadResult(
        "full" if high_water_mark is None else "increment",
        high_water_mark,
        new_order_count,
        rows_appended,
    )


def _stage_child_tables(children: Tables, keep_keys: bool, staging_dir: str) -> Tables:
    """Stage the child data for an incremental load, so hot key detection and the join don't both scan silver.

    All child tables are staged in one job so that they share a single broadcast of the order keys.
    """
    columns = {table: gold_source_columns(table, keep_keys) for table in children}
    path = f"{staging_dir}/children"
    combined_df = union_tables(children, lambda table, df: df.select(columns[table]))
    # Write uncompressed: a hot order's rows compress so well that the planner would underestimate and broadcast them.
    writer = combined_df.hint("rebalance").write.option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(path, partitionBy="table_name", compression="none")
    staged_df = combined_df.sparkSession.read.schema(combined_df.schema).parquet(path)
    return {
        table: staged_df.where(col("table_name") == table).select(columns[table])
        for table in children
    }


def read_high_water_mark(lake: Lake, warehouse: Warehouse) -> datetime | None:
    """Return the high-water mark recorded in the journal for the last completed load."""
    return _Journal(lake, warehouse).earlier_mark()


def nightly_refresh(
    lake: Lake,
    warehouse: Warehouse,
    until: datetime | None = None,
    deletes: DeleteMode = "ignore",
    keep_keys: bool = False,
) -> RefreshResult:
    """Refresh silver before loading gold, so the load never reads a stale or partially written table."""
    table_results = refresh_silver(lake, deletes=deletes, until=until)
    return RefreshResult(table_results, load_gold(lake, warehouse, keep_keys))


def rebuild_gold(logs: Tables, target: AtomicParquetTable) -> int:
    """Fully rebuild a gold table, applying deletes and keeping all id columns. Returns the row count."""
    return target.replace(
        build_gold(Silver.from_logs(logs, "apply"), keep_keys=True)
    ).table_rows


def upsert_gold(
    existing_df: DataFrame, logs: Tables, target: AtomicParquetTable
) -> int:
    """Upsert every order in the change logs into the existing warehouse rows and write the result to ``target``.

    Each such order's rows are replaced by its current rows, or removed if the order was deleted. ``existing_df`` may
    be read from ``target`` itself. Returns the row count.
    """
    order_ids = logs["orders"].select(event_field("order_id").alias("order_id"))
    current_df = build_gold(Silver.from_logs(logs, "apply"))
    return target.replace(replace_groups(existing_df, order_ids, current_df)).table_rows


@dataclass(frozen=True)
class _LoadJournalEntry:
    """A load's starting high-water mark, new order count, staging path and latest staged version timestamp."""

    mark: datetime | None
    new_orders: int
    staged: str
    newest_micros: int | None = None


class _Journal:
    """Write-ahead log of numbered marker files that record the start and completion of each warehouse load."""

    def __init__(self, lake: Lake, warehouse: Warehouse):
        self.spark = lake.spark
        self.path = lake.checkpoint(
            "gold-loads", hashlib.sha256(warehouse.identity.encode()).hexdigest()[:16]
        )
        names = list(list_names(self.spark, self.path))
        self.number = (
            max(
                (
                    int(name.partition(".")[0])
                    for name in names
                    if name.endswith(".finished")
                ),
                default=0,
            )
            + 1
        )
        self.is_open = f"{self.number}.started" in names

    def earlier_mark(self) -> datetime | None:
        """Return the latest timestamp appended by the last completed load, or else its starting high-water mark."""
        if self.number == 1:
            return None
        last_entry = self.load(self.number - 1)
        return micros_to_datetime(last_entry.newest_micros) or last_entry.mark

    def load(self, load_number: int) -> _LoadJournalEntry:
        payload = json.loads(
            read_text(self.spark, f"{self.path}/{load_number}.started")
        )
        return _LoadJournalEntry(
            **{
                **payload,
                "mark": payload["mark"] and datetime.fromisoformat(payload["mark"]),
            }
        )

    def open(self, entry: _LoadJournalEntry) -> None:
        create_text(
            self.spark,
            f"{self.path}/{self.number}.started",
            json.dumps(asdict(entry), default=str),
        )

    def close(self) -> None:
        create_text(self.spark, f"{self.path}/{self.number}.finished", "{}")
