"""Identity resolution plans that link the IDs and accounts belonging to the same customer."""

from pyspark.sql import DataFrame, SparkSession

from tidewake.analytics import identity
from tidewake.sources.dataset import Dataset


def customer_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each former customer ID to its final ID."""
    return identity.build_key_lineage(
        Dataset(spark, data_dir).log("customers"), "customer_id"
    )


CUSTOMER_KEY_LINEAGE_SQL = """
    WITH RECURSIVE links AS (
        SELECT d.before.customer_id AS id, c.after.customer_id AS next_id
        FROM bronze_customers d JOIN bronze_customers c ON c.source.lsn = d.source.lsn
        WHERE d.op = 'd' AND c.op = 'c' AND id <> next_id
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY d.source.lsn DESC, next_id DESC) = 1
    ),
    walks AS (
        SELECT id, next_id AS reached, [id] AS visited FROM links
        UNION ALL
        SELECT walks.id, links.next_id, list_append(visited, reached)
        FROM walks JOIN links ON links.id = reached WHERE NOT list_contains(visited, reached)
    )
    SELECT links.id AS customer_id, next_id, reached AS final_id, len(visited) AS hops
    FROM links LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT id FROM links)) USING (id)
"""


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by reassigned orders, which suggest one customer with multiple accounts."""
    return identity.account_groups(Dataset(spark, data_dir).log("orders"))


CUSTOMER_ACCOUNT_GROUPS_SQL = """
    WITH RECURSIVE owners AS (SELECT DISTINCT after.order_id, after.customer_id FROM bronze_orders),
    links AS (
        SELECT DISTINCT a.customer_id AS id, b.customer_id AS other
        FROM owners a JOIN owners b ON a.order_id = b.order_id AND a.customer_id <> b.customer_id
    ),
    reach AS (
        SELECT id, other FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
    )
    SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
"""


def customer_duplicate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate silver customers by fuzzy matching on name and location, and group them by person.

    Silver retains a customer's former IDs alongside the current one, so these also appear as duplicates.
    """
    return identity.duplicate_customers(
        Dataset(spark, data_dir).silver("customers")["customers"]
    )
