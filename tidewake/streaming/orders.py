"""Streaming joins of orders with customers and payments."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from tidewake.functions.events import POSITION_COLUMNS
from tidewake.functions.instants import duration_ms
from tidewake.operators.joins import ChildTable, join_children, lookup_join
from tidewake.operators.narrowing import prefilter
from tidewake.operators.state import inserts_with_commit_time, filter_has_after_image
from tidewake.operators.tables import union_all
from tidewake.sources.merged import AppendTable
from tidewake.streaming.batches import Batch, Interval, for_each_batch

_CUSTOMER_COLUMNS = ("customer_name", "city", "state", "country")
_PLACEMENT_COLUMNS = ["order_id", "placed_ms"]
_PAYMENT_COLUMNS = ("payment_id", "payment_amount", "paid_ms")


def start_enriching_orders(
    events: DataFrame,
    read_customers: Callable[[], DataFrame],
    target: AppendTable,
    checkpoint: str,
    interval: Interval = None,
) -> StreamingQuery:
    """Start appending each order's after image to ``target``, enriched with the customer's name and address.

    Customers are reloaded for each batch, so the stream keeps working after their table is refreshed.
    """

    def enrich_batch(batch: Batch) -> None:
        if batch.is_in(target.folder):
            return
        customers = read_customers().selectExpr(
            "customer_id", "true AS customer_found", *_CUSTOMER_COLUMNS
        )
        batch_customers = prefilter(
            {"customers": customers}, batch.rows, "customer_id"
        )["customers"]
        target.append(
            lookup_join(batch.rows, batch_customers, "customer_id").fillna(
                {"customer_found": False}
            ),
            batch.progress,
        )
        target.compact_if_due()

    after_images = filter_has_after_image(events).select(
        *POSITION_COLUMNS, "op", "event_ts_ms", "after.*"
    )
    return for_each_batch(after_images, enrich_batch, checkpoint, interval)


class PaymentMatches:
    """Matches new orders to payments committed within ``max_wait`` after them, marking unmatched orders as unpaid.

    Spark's stream-stream outer join only emits an unpaid order once the watermark has passed it, and drops late
    payments. Here an order is reported as unpaid immediately, until a matching payment arrives. Each batch joins only
    its new rows against stored rows for the same orders in the same or adjacent time buckets, and appends the results.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_wait: timedelta = timedelta(days=1)
    ):
        self.inserts = AppendTable(spark, f"{path}/inserts", ["order_id", "slot"])
        self.matches = AppendTable(spark, f"{path}/matches", _PLACEMENT_COLUMNS)
        self.checkpoint = f"{path}/checkpoint"
        self.patience = max_wait

    def start(
        self, orders: DataFrame, payments: DataFrame, interval: Interval = None
    ) -> StreamingQuery:
        order_inserts = inserts_with_commit_time(orders, "placed_ms").select(
            _PLACEMENT_COLUMNS
        )
        payment_inserts = inserts_with_commit_time(payments, "paid_ms").select(
            "order_id", *_PAYMENT_COLUMNS
        )
        inserts = union_all([order_inserts, payment_inserts]).dropna(subset="order_id")
        bucketed = inserts.withColumn(
            "slot", _time_bucket(coalesce("placed_ms", "paid_ms"), self.patience)
        )
        return for_each_batch(bucketed, self._apply, self.checkpoint, interval)

    def read(self) -> DataFrame:
        matches = self.matches.read()
        return _add_unpaid_orders(
            matches.where("status = 'paid'"), matches.where("status = 'unpaid'")
        )

    def _apply(self, batch: Batch) -> None:
        if not batch.is_in(self.matches.folder):
            if not batch.is_in(self.inserts.folder):
                new_rows = batch.rows.distinct()
                if self.inserts.exists():
                    new_rows = new_rows.subtract(
                        self.inserts.read(self.inserts.keys_of(batch.rows))
                    )
                self.inserts.append(new_rows, batch.progress)
            self.matches.append(self._new_matches(), batch.progress)
        # Compact last: until the matches are committed, a retry needs this batch to be the inserts table's last commit.
        self.inserts.compact_if_due()
        self.matches.compact_if_due()

    def _new_matches(self) -> DataFrame:
        new_rows = self.inserts.read_last()
        prev_commit = self.inserts.folder.head().number - 1
        if not prev_commit:
            return match_payments(
                _select_placements(new_rows), _select_payments(new_rows), self.patience
            )
        lookup_keys = self.inserts.keys_of(
            new_rows.withColumn("slot", expr("explode(sequence(slot - 1, slot + 1))"))
        )
        existing = self.inserts.stored(lookup_keys, through=prev_commit)
        new_order_matches = match_payments(
            _select_placements(new_rows),
            _select_payments(new_rows.unionByName(existing)),
            self.patience,
        )
        return new_order_matches.unionByName(
            _join_payments_in_window(
                _select_placements(existing), _select_payments(new_rows), self.patience
            )
        )


def match_payments(
    orders: DataFrame, payments: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Return one row per order placement and payment within ``max_wait`` after it, or one ``unpaid`` row if none."""
    return _add_unpaid_orders(
        _join_payments_in_window(orders, payments, max_wait), orders
    )


def _join_payments_in_window(
    orders: DataFrame, payments: DataFrame, max_wait: timedelta
) -> DataFrame:
    # Bucket by time to avoid comparing an order's rows that are far apart. Buckets skewed on either side are salted.
    join_keys = ["order_id", "slot"]
    payment_bucket = _time_bucket(col("paid_ms"), max_wait)
    bucketed_orders = orders.withColumn(
        "slot", _time_bucket(col("placed_ms"), max_wait)
    )
    bucketed_payments = payments.withColumn(
        "slot", explode(array(payment_bucket, payment_bucket - 1))
    )
    joined = join_children(
        bucketed_orders.select(join_keys).distinct(),
        join_keys,
        [ChildTable(bucketed_orders, "inner"), ChildTable(bucketed_payments, "inner")],
    )
    candidates = joined.selectExpr(
        *_PLACEMENT_COLUMNS,
        "'paid' AS status",
        *_PAYMENT_COLUMNS,
        "paid_ms - placed_ms AS wait_ms",
    )
    return candidates.where(col("wait_ms").between(0, duration_ms(max_wait)))


def _add_unpaid_orders(paid: DataFrame, orders: DataFrame) -> DataFrame:
    unpaid = orders.join(
        paid.select(_PLACEMENT_COLUMNS).distinct(), _PLACEMENT_COLUMNS, "anti"
    )
    return union_all([paid, unpaid.withColumn("status", lit("unpaid"))])


def _select_placements(inserts: DataFrame) -> DataFrame:
    return inserts.select(_PLACEMENT_COLUMNS).dropna()


def _select_payments(inserts: DataFrame) -> DataFrame:
    return inserts.select("order_id", *_PAYMENT_COLUMNS).dropna(subset="paid_ms")


def _time_bucket(time_ms: Column, bucket_width: timedelta) -> Column:
    return floor(time_ms / duration_ms(bucket_width))
