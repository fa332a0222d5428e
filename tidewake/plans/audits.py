"""Data quality audits for the change logs and the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tidewake.analytics import log_audits, table_audits
from tidewake.analytics.schema_drift import schema_drift
from tidewake.operators.star import build_gold
from tidewake.operators.wire import route_topics
from tidewake.plans import sql
from tidewake.plans.gold import FIRST_LOAD
from tidewake.plans.warehouse import WAREHOUSE_NEWEST_VERSIONS_SQL
from tidewake.shop import (
    KEYS,
    ORDER_CHILDREN,
    PARENTS,
    TABLES,
    get_column_names,
    topic_of,
)
from tidewake.sources.dataset import Dataset
from tidewake.streaming.ingest import ingest_tables


def audit_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return log_audits.offset_gaps(Dataset(spark, data_dir).read("change_messages"))


AUDIT_OFFSET_GAPS_SQL = """
    SELECT topic, kafka_partition, kafka_offset + 1 AS gap_start, lead(kafka_offset) OVER in_order - 1 AS gap_end,
        gap_end - gap_start + 1 AS missing_count, timestamp AS ts_before, lead(timestamp) OVER in_order AS ts_after
    FROM change_messages WINDOW in_order AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
    QUALIFY missing_count > 0
"""


def audit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the five topics, then check per partition that each message is in bronze or quarantine exactly once."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.scratch_lake(with_history=False)
    ingest_tables(lake, dataset.feed(), dataset.registry(), TABLES)
    routed = route_topics(dataset.read("change_messages"), TABLES)
    return log_audits.reconcile_ingest(
        routed, lake.read_logs(), lake.read_quarantines()
    )


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which schema versions define each source column and how often messages include and populate it."""
    dataset = Dataset(spark, data_dir)
    return schema_drift(
        dataset.read("change_messages"),
        dataset.registry(),
        {table: topic_of(table) for table in TABLES},
    )


def audit_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that span multiple partitions, whose changes may therefore be read out of order."""
    return log_audits.split_keys(Dataset(spark, data_dir).read("change_messages"))


AUDIT_SPLIT_KEYS_SQL = """
    WITH spans AS (
        SELECT topic, key, kafka_partition, count(*) AS messages, min(timestamp) AS first_ts, max(timestamp) AS last_ts
        FROM change_messages WHERE key IS NOT NULL GROUP BY ALL
    )
    SELECT topic, hex(key) AS key_hex, count(*) AS partitions, CAST(sum(messages) AS BIGINT) AS messages,
        bool_or(EXISTS (
            SELECT 1 FROM spans b
            WHERE b.topic = a.topic AND b.key = a.key AND b.kafka_partition <> a.kafka_partition
                AND b.first_ts <= a.last_ts AND a.first_ts <= b.last_ts
        )) AS interleaved
    FROM spans a GROUP BY topic, key HAVING count(*) > 1
"""


def audit_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and delay of redeliveries, to help size the deduplication window."""
    return log_audits.redeliveries(Dataset(spark, data_dir).logs())


_DELIVERED_CHANGES = sql.each_table(lambda table: f"""
        SELECT count(*) AS deliveries, count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
            min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
        FROM bronze_{table} GROUP BY before, after, op, source
    """)

AUDIT_REDELIVERIES_SQL = f"""
    SELECT table_name, {sql.utc_date("first_ts")} AS arrival_day, count(*) AS changes,
        CAST(sum(messages) - count(*) AS BIGINT) AS resent, CAST(sum(deliveries) - sum(messages) AS BIGINT) AS copies,
        max({sql.epoch_millis("last_ts")} - {sql.epoch_millis("first_ts")}) AS max_resend_delay_ms
    FROM {_DELIVERED_CHANGES} GROUP BY table_name, arrival_day
"""


def audit_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and lateness of out-of-order events, to help choose a safe watermark delay."""
    return log_audits.late_arrivals(Dataset(spark, data_dir).logs())


AUDIT_LATE_ARRIVALS_SQL = f"""
    WITH measured AS (
        SELECT *, greatest(0, coalesce(max(event_ts_ms) OVER earlier - event_ts_ms, 0)) AS lateness
        FROM (SELECT DISTINCT * FROM {sql.EVENTS})
        WINDOW earlier AS (
            PARTITION BY table_name, kafka_partition ORDER BY kafka_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    SELECT table_name, {sql.utc_date("kafka_ts")} AS arrival_day, count(*) AS event_count,
        count(*) - count(event_ts_ms) AS untimed, count(*) FILTER (lateness > 0) AS late,
        count(*) FILTER (lateness > 3600000) AS late_over_hour, count(*) FILTER (lateness > 86400000) AS late_over_day,
        max(lateness) AS max_lateness_ms
    FROM measured GROUP BY table_name, arrival_day
"""


def audit_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per table and day, flagging bulk updates and outages."""
    return log_audits.change_volume(Dataset(spark, data_dir).logs())


AUDIT_CHANGE_VOLUME_SQL = f"""
    WITH events AS (SELECT DISTINCT *, {sql.utc_date("kafka_ts")} AS arrival_day FROM {sql.EVENTS}),
    calendar AS (
        SELECT table_name,
            CAST(unnest(generate_series(min(arrival_day), max(arrival_day), INTERVAL 1 DAY)) AS DATE) AS arrival_day
        FROM events GROUP BY table_name
    ),
    days AS (
        SELECT table_name, arrival_day, count(op) AS event_count, count(*) FILTER (op = 'r') AS snapshot_reads,
            {sql.OP_COUNTS}
        FROM calendar LEFT JOIN events USING (table_name, arrival_day) GROUP BY table_name, arrival_day
    )
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN CAST(median(event_count) OVER week AS BIGINT) END AS baseline,
        CASE WHEN event_count > 3 * baseline THEN 'spike' WHEN event_count < baseline / 3 THEN 'drop'
            ELSE 'normal' END AS flag
    FROM days WINDOW week AS (PARTITION BY table_name ORDER BY arrival_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""


def audit_change_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are inconsistent with the previous change to the same row, indicating a lost event."""
    return log_audits.sequence_breaks(Dataset(spark, data_dir).logs())


def _sequence_problems_sql(table: str) -> str:
    mismatch_condition = " OR ".join(
        f"before.{name} IS NOT NULL AND before.{name} IS DISTINCT FROM known.{name}"
        for name in get_column_names(table)
    )
    return f"""
        WITH changes AS (
            SELECT *, {sql.event_id(table)} AS id FROM bronze_{table} WHERE id IS NOT NULL AND source.lsn IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id, source.lsn, op ORDER BY kafka_partition, kafka_offset) = 1
        ),
        steps AS (
            SELECT *, lag(after) OVER (PARTITION BY id ORDER BY source.lsn, kafka_partition, kafka_offset) AS known
            FROM changes
        )
        SELECT kafka_partition, kafka_offset, CAST(id AS VARCHAR) AS row_id, op, source.lsn,
            CASE WHEN op = 'c' AND known IS NOT NULL THEN 'insert_on_existing'
                WHEN op = 'u' AND known IS NULL THEN 'update_without_row'
                WHEN op = 'd' AND known IS NULL THEN 'delete_without_row'
                WHEN op IN ('u', 'd') AND ({mismatch_condition}) THEN 'before_mismatch' END AS problem
        FROM steps WHERE problem IS NOT NULL
    """


AUDIT_CHANGE_SEQUENCE_SQL = f"SELECT * FROM {sql.each_table(_sequence_problems_sql)}"


def audit_source_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ between the change log and a source dump, indicating lost or out-of-order changes."""
    dataset = Dataset(spark, data_dir)
    return log_audits.reconcile_with_dumps(
        dataset.log("orders"), dataset.read("order_dumps"), "order_id"
    )


AUDIT_SOURCE_DUMPS_SQL = f"""
    WITH l AS (
        SELECT dumped_at, after.*
        FROM (SELECT DISTINCT dumped_at FROM order_dumps)
        JOIN bronze_orders ON source.ts_ms * 1000 < epoch_us(dumped_at)
        QUALIFY after.order_id IS NOT NULL
            AND row_number() OVER (PARTITION BY dumped_at, {sql.event_id("orders")} ORDER BY {sql.NEWEST_FIRST}) = 1
    )
    SELECT dumped_at, order_id,
        CASE WHEN l.order_id IS NULL THEN 'missing_in_log' WHEN s.order_id IS NULL THEN 'missing_in_source'
            ELSE 'different' END AS problem,
        s.customer_id AS source_customer_id, s.order_date AS source_order_date, s.total_amount AS source_total_amount,
        l.customer_id AS log_customer_id, l.order_date AS log_order_date, l.total_amount AS log_total_amount
    FROM order_dumps s FULL JOIN l USING (dumped_at, order_id)
    WHERE (s.order_id, s.customer_id, s.order_date, s.total_amount)
        IS DISTINCT FROM (l.order_id, l.customer_id, l.order_date, l.total_amount)
"""


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-deleted rows whose parent order or customer is missing, and report the reason."""
    return table_audits.orphans(Dataset(spark, data_dir).logs())


def _orphans_sql(table: str) -> str:
    parent = PARENTS[table]
    return f"""
        SELECT CAST(child.{KEYS[table]} AS VARCHAR) AS row_id, child.{KEYS[parent]} AS parent_id,
            CASE WHEN parent_id IS NULL THEN 'null_reference'
                WHEN parent_id IN (SELECT {sql.event_id(parent)} FROM bronze_{parent}) THEN 'parent_deleted'
                ELSE 'parent_unknown' END AS reason
        FROM {sql.live(table)} child ANTI JOIN {sql.live(parent)} USING ({KEYS[parent]})
    """


AUDIT_ORPHANS_SQL = f"SELECT * FROM {sql.each_table(_orphans_sql, PARENTS)}"


def audit_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-deleted orders whose total does not match the sum of their items or payments."""
    silver = Dataset(spark, data_dir).silver(
        "orders", "items", "payments", deletes="apply"
    )
    return table_audits.amount_mismatches(silver)


AUDIT_ORDER_AMOUNTS_SQL = f"""
    WITH i AS {sql.live("items")}, p AS {sql.live("payments")},
    sums AS (
        SELECT order_id, total_amount,
            (SELECT {sql.total("price")} FROM i WHERE i.order_id = o.order_id) AS items_amount,
            (SELECT {sql.total("payment_amount")} FROM p WHERE p.order_id = o.order_id) AS paid_amount,
            EXISTS (SELECT 1 FROM p WHERE p.order_id = o.order_id) AS has_payment
        FROM {sql.live("orders")} o WHERE order_id IS NOT NULL
    )
    SELECT * EXCLUDE (has_payment), CAST(items_amount - total_amount AS DECIMAL(22,2)) AS items_gap,
        CAST(paid_amount - total_amount AS DECIMAL(22,2)) AS paid_gap,
        CASE WHEN total_amount IS NULL THEN 'no_total' WHEN NOT has_payment THEN 'unpaid'
            WHEN paid_gap < 0 THEN 'underpaid' WHEN paid_gap > 0 THEN 'overpaid' ELSE 'paid' END AS payment_status
    FROM sums WHERE NOT (payment_status = 'paid' AND items_gap = 0)
"""


def audit_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out inflates naive monthly sums over the gold table."""
    return table_audits.join_fanout(
        Dataset(spark, data_dir).silver("orders", *ORDER_CHILDREN)
    )


AUDIT_JOIN_FANOUT_SQL = f"""
    WITH g AS (
        SELECT *, count(*) OVER (PARTITION BY order_id) AS order_rows,
            row_number() OVER (PARTITION BY order_id) = 1 AS first_of_order,
            row_number() OVER (PARTITION BY order_id, item_id) = 1 AS first_of_item,
            row_number() OVER (PARTITION BY order_id, payment_id) = 1 AS first_of_payment
        FROM {sql.gold_orders_query(sql.silver, keys=True)}
    )
    SELECT {sql.month("order_date")} AS order_month, count(DISTINCT order_id) AS order_count, count(*) AS gold_rows,
        max(order_rows) AS max_rows_per_order,
        {sql.total("order_total_amount")} AS naive_order_amount,
        {sql.total("CASE WHEN first_of_order THEN order_total_amount END")} AS true_order_amount,
        {sql.total("item_price")} AS naive_item_amount,
        {sql.total("CASE WHEN first_of_item THEN item_price END")} AS true_item_amount,
        {sql.total("payment_amount")} AS naive_paid_amount,
        {sql.total("CASE WHEN first_of_payment THEN payment_amount END")} AS true_paid_amount
    FROM g GROUP BY order_month
"""


def audit_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that an incremental load leaves missing or stale after a full load in June 2024."""
    return table_audits.missed_changes(Dataset(spark, data_dir).logs(), FIRST_LOAD)


def _denormalized_order_sql(where: str) -> str:
    """Build SQL for each order ID's row image, customer and sorted child rows, using events matching ``where``."""

    def build_struct_sql(table: str) -> str:
        return f"struct_pack({', '.join(f'{name} := {table}.{name}' for name in get_column_names(table))})"

    child_subqueries = [
        f"""(SELECT list_sort(list({build_struct_sql(table)})) FROM {sql.silver(table, where)} {table}
             WHERE {table}.order_id = ids.order_id) AS {table}"""
        for table in ORDER_CHILDREN
    ]
    return f"""(
        SELECT ids.order_id, event_ts_ms, CASE WHEN orders.order_id IS NOT NULL THEN {build_struct_sql("orders")} END AS own,
            {", ".join(child_subqueries)},
            (SELECT {build_struct_sql("customers")} FROM {sql.silver("customers", where)} customers
             WHERE customers.customer_id = orders.customer_id) AS customer
        FROM (SELECT order_id FROM {sql.silver("orders")}) ids
        LEFT JOIN {sql.silver("orders", where)} orders ON orders.order_id = ids.order_id
    )"""


AUDIT_MISSED_CHANGES_SQL = f"""
    WITH new AS {_denormalized_order_sql("true")},
    old AS (
        SELECT *, own IS NOT NULL AND items IS NOT NULL AS was_loaded
        FROM {_denormalized_order_sql(sql.arrived_before(FIRST_LOAD))}
    )
    SELECT order_id, CASE WHEN was_loaded THEN 'stale' ELSE 'missing' END AS problem,
        old.own IS DISTINCT FROM new.own AS order_changed,
        old.customer IS DISTINCT FROM new.customer AS customer_changed,
        {", ".join(f"old.{table} IS DISTINCT FROM new.{table} AS {table}_changed" for table in ORDER_CHILDREN)}
    FROM new JOIN old USING (order_id)
    JOIN (SELECT max(event_ts_ms) AS mark FROM old WHERE was_loaded)
        ON mark IS NOT NULL AND (new.event_ts_ms IS NULL OR new.event_ts_ms <= mark)
    WHERE (was_loaded OR new.items IS NOT NULL)
        AND (order_changed OR customer_changed OR items_changed OR payments_changed OR shippings_changed)
"""


def audit_warehouse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing, obsolete or incorrect in the existing warehouse table."""
    dataset = Dataset(spark, data_dir)
    return table_audits.warehouse_drift(
        dataset.read("warehouse_rows"), build_gold(dataset.silver(deletes="apply"))
    )


AUDIT_WAREHOUSE_DRIFT_SQL = f"""
    WITH w AS (SELECT * EXCLUDE (updated_at) FROM ({WAREHOUSE_NEWEST_VERSIONS_SQL})),
    g AS (SELECT * EXCLUDE (updated_at) FROM {sql.gold_orders_query(sql.live)}),
    lacking AS (SELECT order_id, count(*) AS n FROM (FROM g EXCEPT ALL FROM w) GROUP BY order_id),
    surplus AS (SELECT order_id, count(*) AS n FROM (FROM w EXCEPT ALL FROM g) GROUP BY order_id)
    SELECT order_id,
        CASE WHEN order_id NOT IN (SELECT order_id FROM w) THEN 'missing'
            WHEN order_id NOT IN (SELECT order_id FROM g) THEN 'obsolete'
            WHEN lacking.n > 0 OR order_id IN (SELECT order_id FROM (FROM w EXCEPT FROM g)) THEN 'different'
            ELSE 'repeated_rows' END AS problem,
        coalesce(lacking.n, 0) AS rows_lacking, coalesce(surplus.n, 0) AS rows_surplus
    FROM lacking FULL JOIN surplus USING (order_id)
"""


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every silver column: null count, distinct count and most frequent value."""
    silver = Dataset(spark, data_dir).silver()
    return table_audits.profile_columns(
        {table: silver[table].select(get_column_names(table)) for table in TABLES}
    )


def _profile_sql(table: str) -> str:
    column_queries = [f"""
        SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
            count(DISTINCT {name}) AS distinct_count,
            (SELECT CAST({name} AS VARCHAR) AS text FROM s WHERE text IS NOT NULL
             GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS top_value,
            (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM s GROUP BY {name})) AS top_count
        FROM s
        """ for name in get_column_names(table)]
    return f"WITH s AS {sql.silver(table)} {' UNION ALL '.join(column_queries)}"


SILVER_PROFILE_SQL = f"SELECT * FROM {sql.each_table(_profile_sql)}"
