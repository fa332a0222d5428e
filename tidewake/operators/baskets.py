"""Market basket analysis: exact frequent pair counts without enumerating every pair in very large baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tidewake.operators.joins import lookup_join
from tidewake.operators.narrowing import SmallSide
from tidewake.session import materialize, materialize_with_metrics, shuffle_partitions

# Baskets with more products than this are considered large and are split into tiles of about this size.
TILE_SIZE = 64

# Number of largest baskets whose membership is tracked in a 64-bit mask per product.
MASKED_BASKETS = 63


def frequent_pairs(items: DataFrame, min_support: int) -> DataFrame:
    """Find the ``product`` pairs that co-occur in at least ``min_support`` distinct ``basket`` values.

    Returns ``product_a`` < ``product_b``, their co-occurrence count as ``together``, each product's basket count as
    ``baskets_a`` and ``baskets_b``, and the total basket count as ``baskets``.

    Candidates are found with a prefix filter (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006).
    Infrequent products can't be in a frequent pair. A frequent pair must also co-occur outside the ``min_support - 1``
    largest baskets of either product, so candidate generation skips those baskets and the bitmasks add them back to
    the counts afterwards.
    """
    items = materialize(items.select("basket", "product").distinct(), "baskets")
    sizes, num_baskets = materialize_with_metrics(
        items.groupBy("basket").count(), "basket-sizes", count("*")
    )
    large_baskets = sizes.where(col("count") > TILE_SIZE)
    bit = _basket_bit(
        [
            row.basket
            for row in large_baskets.orderBy(desc("count"), "basket").take(
                MASKED_BASKETS
            )
        ]
    )

    products = items.groupBy("product").agg(
        count("*").alias("baskets"), bit_or(bit).alias("mask")
    )
    frequent = lookup_join(
        items, products.where(col("baskets") >= min_support), "product", "inner"
    )
    candidates = frequent.where(
        (bit == 0) | (bit_count(col("mask").bitwiseAND(bit - 1)) >= min_support - 1)
    )

    tile_counts = large_baskets.selectExpr(
        "basket", f"ceil(count / {TILE_SIZE}) AS tiles"
    )
    tiled = SmallSide.measure(tile_counts, "basket").join_to(candidates)
    counts = (
        _pairs_by_tile(tiled.fillna({"tiles": 1}))
        .groupBy("a", "b")
        .agg(count_if(bit == 0).alias("unmasked"))
    )
    return counts.selectExpr(
        "a.product AS product_a",
        "b.product AS product_b",
        "unmasked + bit_count(a.mask & b.mask) AS together",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        f"{num_baskets}L AS baskets",
    ).where(col("together") >= min_support)


def _basket_bit(largest_baskets: list) -> Column:
    """Return a basket's mask bit, or 0 if it isn't tracked. The largest basket gets the lowest bit."""
    bit = when(lit(False), 0)
    for rank, basket in enumerate(largest_baskets):
        bit = bit.when(col("basket") == basket, 1 << rank)
    return bit.otherwise(0).cast("long")


def _pairs_by_tile(items: DataFrame) -> DataFrame:
    """Generate candidate pairs ``a`` and ``b`` per basket, distributing the tiles of large baskets across all tasks."""
    # An explicit partition count stops AQE from coalescing small partitions that are about to be exploded.
    num_partitions = shuffle_partitions(items.sparkSession)
    tiles = (
        items.withColumn("tile", pmod(xxhash64("product"), "tiles"))
        .repartition(num_partitions, "basket", "tile")
        .groupBy("basket", "tiles", "tile")
        .agg(collect_list(struct("product", "baskets", "mask")).alias("held"))
    )
    same_tile = tiles.selectExpr("basket", "held AS firsts", "held AS seconds")

    other_tile = "explode(array_remove(sequence(0, tiles - 1), tile))"
    left = tiles.where("tiles > 1").selectExpr(
        "basket", "tile AS first", f"{other_tile} AS second", "held AS firsts"
    )
    right = tiles.where("tiles > 1").selectExpr(
        "basket", f"{other_tile} AS first", "tile AS second", "held AS seconds"
    )
    join_keys = ["basket", "first", "second"]
    cross_tile = left.repartition(num_partitions, *join_keys).join(right, join_keys)
    return (
        same_tile.unionByName(cross_tile.drop("first", "second"))
        .selectExpr("basket", "explode(firsts) AS a", "seconds")
        .selectExpr("basket", "a", "explode(seconds) AS b")
        .where("a.product < b.product")
    )
