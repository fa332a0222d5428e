"""Incrementally maintain gold from changes to any of the five source tables, rebuilding only the affected orders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewake.operators.joins import SAMPLED
from tidewake.operators.narrowing import SmallSide
from tidewake.operators.star import Silver, build_gold
from tidewake.operators.state import flatten_after
from tidewake.operators.tables import Tables, union_all
from tidewake.session import caching, materialize, run_concurrently
from tidewake.shop import KEYS, ORDER_CHILDREN, PARENTS, TABLES
from tidewake.sources.committed import Progress
from tidewake.sources.files import work_folder
from tidewake.sources.merged import GroupTable, StateTable


class LiveGold:
    """An incrementally maintained gold table and its five source state tables. Applies deletes and keeps all ids.

    After any sequence of batches, the table equals a full rebuild from all their events. Each state table is
    range-partitioned by its own key and its parent's key, and a batch reads only the affected ranges. No-op events,
    such as stale or duplicate ones, trigger no rebuild. See :func:`build_gold` for ``stamp_any_change``.
    """

    def __init__(self, spark: SparkSession, path: str, stamp_any_change: bool = False):
        self.spark = spark
        self.path = path
        self.stamp_any_change = stamp_any_change
        self.table = GroupTable(spark, f"{path}/gold", "order_id")
        self.states = {
            table: StateTable(
                spark, f"{path}/state/{table}", key, KEYS.get(PARENTS.get(table))
            )
            for table, key in KEYS.items()
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(
        self, changes: Tables, progress: Progress = None, sampled: Tables | None = None
    ) -> None:
        """Apply a batch of change events to gold. Only the first batch needs an entry for every table.

        This is idempotent: reapplying a batch after success or after a failure at any point produces the same table.

        ``sampled`` holds the events sampled by :func:`with_sample_flag`, which saves the initial build a hot key scan.
        """
        run_concurrently(
            self.spark, lambda table: self.states[table].merge(changes[table]), changes
        )
        state_versions = {
            table: state.folder.head().number for table, state in self.states.items()
        }
        # Cache lazily: each cache is populated by the single job that measures its size or detects its hot keys.
        with work_folder(self.spark, self.path) as staging_dir, caching(
            lazily=True
        ) as cache:
            if self.table.exists():
                # Materialize instead of caching: a cache would repeat its five-table query plan in every lookup.
                affected_orders = materialize(
                    self._affected_orders(cache), "affected", f"{staging_dir}/affected"
                )
                silver = Silver(
                    self._rows_for(SmallSide.measure(affected_orders), cache)
                )
            else:
                samples = {
                    table: flatten_after(events, [SAMPLED])
                    for table, events in (sampled or {}).items()
                }
                affected_orders, silver = None, Silver(
                    {table: state.read() for table, state in self.states.items()},
                    samples,
                )
            gold_df = build_gold(
                silver, keep_keys=True, stamp_any_change=self.stamp_any_change
            )
            self.table.replace_groups(
                gold_df,
                affected_orders,
                {**(progress or {}), "built_from": state_versions},
            )
        # Compact only after gold is committed: a retry needs the superseded events to find moved rows' previous orders.
        for table in (self.table, *self.states.values()):
            table.compact_if_due()

    def _affected_orders(self, cache: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the ids of orders with a change to the order, its customer, or a current or former child row."""
        state_versions = self.table.folder.head().progress["built_from"]

        def get_affected_order_ids(table: str) -> DataFrame:
            changes = self.states[table].changes(since=state_versions[table])
            if table == "orders":
                return changes.select("order_id")
            if not self.stamp_any_change:
                changes = changes.where("old.after IS DISTINCT FROM new.after")
            if table == "customers":
                return self.states["orders"].referring(
                    SmallSide.measure(cache(changes.select("customer_id")))
                )
            # The stored events contain a child row's previous order id even when the ``before`` image doesn't.
            return changes.selectExpr(
                "explode(array(old.after.order_id, new.after.order_id)) AS order_id"
            )

        return (
            union_all(
                run_concurrently(self.spark, get_affected_order_ids, TABLES).values()
            )
            .dropna()
            .distinct()
        )

    def _rows_for(
        self, order_ids: SmallSide, cache: Callable[[DataFrame], DataFrame]
    ) -> Tables:
        """Read the current source rows for the given orders. May include child rows since moved to other orders."""
        current_orders = cache(self.states["orders"].read(order_ids))

        def read_current_rows(table: str) -> DataFrame:
            state = self.states[table]
            if table == "customers":
                return state.read(state.keys_of(current_orders))
            return cache(
                state.read(SmallSide.measure(cache(state.referring(order_ids))))
            )

        return {
            "orders": current_orders,
            **run_concurrently(
                self.spark, read_current_rows, ("customers", *ORDER_CHILDREN)
            ),
        }
