"""Shared helpers for near-duplicate detection: exact deduplication, tiling of large groups, and clustering."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tidewake.operators.graph import connected_components
from tidewake.operators.joins import lookup_join
from tidewake.session import materialize


def collapse_exact_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``digest``, returning a unique ``node`` id, the minimum ``key`` and the number of ``copies``.

    ``columns`` are carried through and must be identical for all rows with the same digest.
    """
    first_values = [first(name).alias(name) for name in columns]
    nodes = df.groupBy("digest").agg(
        F.min("key").alias("key"), count("*").alias("copies"), *first_values
    )
    # Materialize the ids before they are used so that a task retry can't change them.
    return materialize(nodes.withColumn("node", monotonically_increasing_id()), "nodes")


def block_count(size: Column | str, block_size: int) -> Column:
    return ceil((col(size) if isinstance(size, str) else size) / block_size)


def node_block_id(num_blocks: Column) -> Column:
    """Hash ``node`` to one of its group's ``num_blocks`` blocks."""
    return pmod(xxhash64("node"), num_blocks)


def block_pair_tile_id(group_col: str) -> Column:
    """Return the tile id for the unordered pair of blocks ``block`` and ``partner`` within a group."""
    return xxhash64(group_col, least("block", "partner"), greatest("block", "partner"))


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the sets connected by the given edges (union-find), labelling each element with its set's minimum."""
    while (is_unmerged := labels[src] != labels[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        roots = labels[src], labels[dst]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def assign_clusters(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each row's ``key`` with its node's other columns and its cluster's ``leader`` and ``size``.

    A cluster is a connected component of the ``node``-``other`` edges in ``links``. Its leader is its minimum key.
    """
    edges = links.where("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    components = connected_components(edges).select("node", "component")
    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled_nodes = materialize(labelled_nodes, "classes")
    clusters = labelled_nodes.groupBy("component").agg(
        F.min("key").alias("leader"), F.sum("copies").alias("size")
    )
    clustered_nodes = lookup_join(
        labelled_nodes.drop("key", "node"), clusters, "component"
    ).drop("component")
    return lookup_join(df.select("key", "digest"), clustered_nodes, "digest").drop(
        "digest"
    )
