"""Chain resolution and connected components, in a number of iterations logarithmic in the path length.

Each iteration is materialized to shared scratch storage, which truncates the lineage and survives executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tidewake.functions.columns import Keys, to_key_list
from tidewake.operators.joins import lookup_join
from tidewake.operators.tables import union_all
from tidewake.session import materialize, materialize_with_metrics


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node by following ``next``. Expects one outgoing edge per ``node``.

    Adds the terminal node as ``final`` and the path length as ``hops``; both are null if the chain reaches a cycle.
    Uses pointer jumping: each iteration replaces a node's target with its target's target, doubling the distance.
    """
    initial = edges.selectExpr(
        "node", "next", "next AS final", "1L AS hops", "false AS ended"
    )
    unresolved, num_remaining = materialize_with_metrics(initial, "chains", count("*"))
    resolved: list[DataFrame] = []
    while num_remaining:
        targets = union_all([unresolved, *resolved]).selectExpr(
            "node AS final", "struct(final, hops, ended) AS onward"
        )
        advanced = lookup_join(unresolved, targets, "final").selectExpr(
            "node",
            "next",
            "coalesce(onward.final, final) AS final",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        advanced, num_resolved = materialize_with_metrics(
            advanced, "chains", count_if("ended")
        )
        resolved.append(advanced.where("ended"))
        unresolved = advanced.where("NOT ended")
        # Each iteration resolves at least one node per acyclic chain, so no progress means that only cycles remain.
        num_remaining = num_remaining - num_resolved if num_resolved else 0
    return union_all([*resolved, unresolved]).selectExpr(
        "node",
        "next",
        "if(ended, final, NULL) AS final",
        "if(ended, hops, NULL) AS hops",
    )


def build_group_edges(df: DataFrame, group_keys: Keys, node_col: str) -> DataFrame:
    """Build an edge from each group member (``high``) to the group's minimum (``low``), rather than all pairs."""
    groups = df.groupBy(*to_key_list(group_keys)).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_greatest")
    )
    joined = lookup_join(df, groups.where("low < _greatest"), group_keys, "inner")
    return joined.select(col(node_col).alias("high"), "low").where("high > low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``high`` to ``low`` edges with its ``component`` (minimum node) and component ``size``.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
    rewires edges towards the minimum node until each component is a star. The edge count never exceeds the input's.
    """
    edges = materialize(edges.select("high", "low").distinct(), "components")
    changed = True
    while changed:
        # Large-star: replace each edge's lower endpoint with that endpoint's minimum neighbour.
        large_star = lookup_join(
            edges, _min_neighbours(edges).toDF("low", "least"), "low"
        ).selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        # Small-star: keep each node's edge to its minimum neighbour and reattach its other lower neighbours there.
        small_star = lookup_join(
            large_star, _min_neighbours(large_star), "high", sample_from=edges
        ).selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges, changed = materialize_with_metrics(
            deduplicated, "components", count_if("moved")
        )
        edges = edges.drop("moved")

    sizes = edges.groupBy("low").agg((count("*") + 1).alias("size"))
    members = lookup_join(edges, sizes, "low").selectExpr(
        "high AS node", "low AS component", "size"
    )
    return members.unionByName(
        sizes.selectExpr("low AS node", "low AS component", "size")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
