"""Log compaction and PII erasure. Each job writes to a new directory; removing the old one is up to the caller."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    row_number,
    trim,
    when,
)

from tidewake.analytics.identity import build_key_lineage
from tidewake.functions.columns import Keys, serialize_columns, to_key_list
from tidewake.functions.events import arrived_before, get_ordering_columns
from tidewake.functions.instants import utc_month
from tidewake.operators.joins import lookup_join
from tidewake.operators.star import SILVER_NAMES
from tidewake.operators.state import (
    first_per_key,
    key_status,
    with_key_columns,
    last_per_key,
)

# PII columns in the customers table.
PII_FIELDS = ("customer_name", "city", "state", "country", "registration_date")


def compact_log(events: DataFrame, keys: Keys, cutoff: datetime) -> DataFrame:
    """Compact the events that arrived before ``cutoff`` and retain the rest.

    Compaction keeps each key's latest event and latest ``after`` image, so the current state is preserved whether
    deletes are ignored or applied. Duplicate events are dropped on both sides of the cutoff.
    """
    keys = to_key_list(keys)
    order_by = get_ordering_columns(events)
    old_events = with_key_columns(
        events.where(arrived_before(cutoff)), keys
    ).withColumn("_is_image", col("after").isNotNull())
    latest_events = last_per_key(old_events, [*keys, "_is_image"], order_by)
    is_latest = (
        row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, order_by))) == 1
    )
    retained_events = latest_events.withColumn(
        "_needed", col("_is_image") | is_latest
    ).where("_needed")
    # Position alone isn't a unique key: snapshot and repair events have none, and an archive has its own positions.
    dedup_keys = [*keys, *order_by, "kafka_ts", "op"]
    recent_events = first_per_key(
        with_key_columns(events.where(~arrived_before(cutoff)), keys),
        dedup_keys,
        ["kafka_ts"],
    )
    return retained_events.select(events.columns).unionByName(
        recent_events.select(events.columns)
    )


def compact_bronze(
    events: DataFrame, keys: Keys, cutoff: datetime, output_path: str
) -> DataFrame:
    """Write the :func:`compact_log` result to a new directory, partitioned by ``arrival_month``, and read it back."""
    compacted = compact_log(events, keys, cutoff).withColumn(
        "arrival_month", utc_month("kafka_ts")
    )
    # Rebalancing merges small streaming files and splits any month that is too large for one task.
    compacted.hint("rebalance", "arrival_month").write.partitionBy(
        "arrival_month"
    ).parquet(output_path)
    return events.sparkSession.read.schema(compacted.schema).parquet(output_path)


def mark_deleted(events: DataFrame, keys: Keys) -> DataFrame:
    """Add top-level key columns and a ``deleted`` flag that is true if the key's latest event is a delete."""
    deleted_keys = (
        key_status(events, keys)
        .where("NOT is_live")
        .select(*to_key_list(keys), lit(True).alias("deleted"))
    )
    return lookup_join(with_key_columns(events, keys), deleted_keys, keys).fillna(
        {"deleted": False}
    )


def erase_deleted(
    events: DataFrame, keys: Keys, fields: Sequence[str], output_path: str
) -> DataFrame:
    """Copy a change log to a new directory, nulling ``fields`` in every row image of currently deleted keys.

    Returns the copy, read back from ``output_path``.
    """

    def redact_image(image: str) -> Column:
        redacted = col(image)
        for name in fields:
            redacted = redacted.withField(
                name, lit(None).cast(events.schema[image].dataType[name].dataType)
            )
        return when(col("deleted"), redacted).otherwise(col(image))

    redacted_df = mark_deleted(events, keys).withColumns(
        {image: redact_image(image) for image in ("before", "after")}
    )
    redacted_df.select(events.columns).write.parquet(output_path)
    return events.sparkSession.read.schema(events.schema).parquet(output_path)


def erase_from_gold(
    gold_df: DataFrame,
    customer_events: DataFrame,
    order_events: DataFrame,
    output_path: str,
) -> DataFrame:
    """Copy gold rows to a new directory with deleted customers' PII set to null, and read the copy back.

    An id change alone doesn't count as a deletion. The warehouse has no customer id and may lag behind the logs, so a
    row is redacted if at least two of these three signals link it to a deleted customer:

    - Its name and registration date match a historical row image of a deleted customer.
    - Its name and registration date match no row image of an active customer.
    - Its order has been associated with a deleted customer in the change log.
    """
    status = key_status(customer_events, "customer_id")
    active_ids = status.where("is_live").selectExpr("customer_id AS final_id")
    rekeyed = lookup_join(
        build_key_lineage(customer_events, "customer_id"),
        active_ids,
        "final_id",
        "semi",
    )
    deletion_flags = status.join(rekeyed, "customer_id", "left").selectExpr(
        "customer_id", "NOT is_live AND hops IS NULL AS gone"
    )

    images = customer_events.selectExpr("inline(array(before, after))")
    natural_keys = (
        images.select(
            "customer_id",
            _customer_natural_key("customer_name", "city", "registration_date"),
        )
        .dropna()
        .distinct()
    )
    identity_flags = lookup_join(natural_keys, deletion_flags, "customer_id").groupBy(
        "_identity"
    )
    identity_flags = identity_flags.agg(
        bool_or("gone").alias("_of_deleted"), bool_or(~col("gone")).alias("_of_living")
    )
    order_customers = order_events.selectExpr("inline(array(before, after))").select(
        "order_id", "customer_id"
    )
    deleted_customer_orders = lookup_join(
        order_customers, deletion_flags.where("gone"), "customer_id", "semi"
    )
    order_flags = deleted_customer_orders.selectExpr(
        "order_id", "true AS _owned"
    ).distinct()

    keyed_df = gold_df.select(
        "*",
        _customer_natural_key(
            "customer_name", "customer_city", "customer_registration_date"
        ),
    )
    flagged_df = lookup_join(
        lookup_join(keyed_df, identity_flags, "_identity"),
        order_flags,
        "order_id",
        sample_from=gold_df,
    )
    signal_count = expr(
        "int(_of_deleted IS TRUE) + int(_of_living IS NOT TRUE) + int(_owned IS TRUE)"
    )
    pii_cols = [
        name for name in gold_df.columns if SILVER_NAMES.get(name, name) in PII_FIELDS
    ]
    redacted_cols = {name: when(signal_count < 2, col(name)) for name in pii_cols}
    flagged_df.withColumns(redacted_cols).select(gold_df.columns).write.parquet(
        output_path
    )
    return gold_df.sparkSession.read.schema(gold_df.schema).parquet(output_path)


def _customer_natural_key(
    name_col: str, city_col: str, registration_col: str
) -> Column:
    """Build a natural key from the customer's name and registration date.

    The city can change over time, so it is included only when the registration date is null.
    """
    fallback_city = when(isnull(registration_col), lower(trim(city_col)))
    key_parts = (
        lower(trim(name_col)).alias("name"),
        col(registration_col).alias("registered"),
        fallback_city.alias("city"),
    )
    return when(isnotnull(name_col), serialize_columns(*key_parts)).alias("_identity")
