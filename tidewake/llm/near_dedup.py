"""Cluster near-duplicate documents using LSH over ProbMinHash signatures, followed by exact verification.

Texts that share a signature band form a *bucket*. A bucket's candidate pairs are never materialized. Instead, texts are
assigned to bounded-size *comparison groups* (the ``panel`` column), and each group returns a spanning forest of its
verified edges:

1. Each text is compared with the best centre among its buckets. This resolves nearly all duplicate clusters in linear
   time.
2. A bucket that still spans several connected components is split into tiles, so that each text outside its largest
   component is compared with all others.

Boilerplate creates large buckets of dissimilar texts. The weight of the shingles unique to a text gives an upper bound
on its similarity to any other text, which is used to prune these buckets without losing any edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tidewake.llm.arrays import (
    lengths_to_offsets,
    combine,
    list_array,
    offsets_to_segment_ids,
    find_run_offsets,
)
from tidewake.llm.linking import (
    block_count,
    node_block_id,
    assign_clusters,
    collapse_exact_duplicates,
    block_pair_tile_id,
)
from tidewake.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from tidewake.llm.rows import KEY_TYPE, row_key, sanitized_text
from tidewake.llm.workers import (
    Batches,
    Columns,
    iter_block_slices,
    grouped,
    map_batches,
    iter_text_blocks,
    rebatch_by_key,
)
from tidewake.operators.joins import lookup_join
from tidewake.session import materialize, materialize_with_metrics

# Ensures that pairs exactly at the similarity threshold match despite floating-point rounding.
_TOLERANCE = 1e-9

# Buckets with more blocks than this are worth pruning before verification.
_LARGE_BUCKET_BLOCKS = 8

# Maximum number of cells of a comparison group's text-by-shingle matrix held in memory at once.
_MAX_MATRIX_CELLS = 1 << 20

_SKETCHES_SCHEMA = f"key {KEY_TYPE}, digest BINARY, buckets ARRAY<BIGINT>"
_SHINGLES_SCHEMA = "node BIGINT, shingle BIGINT, weight DOUBLE"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 6,
    block_size: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its cluster), ``class_size`` and ``kept`` flag.

    A cluster is a connected component of texts with similarity at or above ``threshold``. Every edge is verified, and
    the default bands miss 6 in 100,000 pairs at exactly 0.8 and fewer above. Texts without words match only identical
    texts, and null is treated as empty. Ids may be null or non-unique: the kept row has the smallest id (nulls last),
    with ties broken by the smallest text hash, and exact duplicate rows get the same result. Other columns are ignored.
    Each comparison group holds two blocks of ``block_size`` texts.
    """
    clusters = _build_clusters(
        docs, threshold, shingle_words, bands, band_rows, block_size
    )
    return clusters.selectExpr(
        "key.id AS doc_id",
        "leader.id AS class_id",
        "size AS class_size",
        "key = leader AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return exactly one kept row per cluster, with all its columns. See :func:`cluster_near_duplicates`."""
    keep_flags = materialize(
        _build_clusters(docs, **options).selectExpr("key", "key = leader AS kept"),
        "verdicts",
    )
    duplicate_keys = (
        keep_flags.groupBy("key", "kept")
        .count()
        .where("count > 1 OR NOT kept")
        .drop("count")
    )
    duplicate_keys, num_duplicated_leaders = materialize_with_metrics(
        duplicate_keys, "surplus", count_if("kept")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), row_key("doc_id", sanitized_text())
    )
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys.select("key"), "key", "anti", sample_from=keep_flags
    )
    if num_duplicated_leaders:
        # Only kept rows that occur more than once need the dropDuplicates shuffle.
        exact_duplicates = lookup_join(
            keyed_docs,
            duplicate_keys.where("kept").select("key"),
            "key",
            "semi",
            sample_from=keep_flags,
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _build_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 6,
    block_size: int = 128,
) -> DataFrame:
    texts = docs.select(row_key("doc_id", sanitized_text()), sanitized_text())
    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    sketch_fn = partial(_compute_sketches, shingle_words, bands, band_rows)
    sketches = materialize(
        map_batches(hashed_texts, sketch_fn, _SKETCHES_SCHEMA), "sketches"
    )
    nodes = collapse_exact_duplicates(sketches, "buckets")

    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    members, max_bucket_size = materialize_with_metrics(
        lookup_join(node_buckets, bucket_sizes, "bucket", "inner"),
        "buckets",
        F.max("size"),
    )
    candidates = nodes.select("key", "node").join(
        members.select("node").distinct(), "node", "semi"
    )
    candidates = materialize(
        texts.join(candidates, "key").dropDuplicates(["key"]).select("node", "text"),
        "candidates",
    )

    members = members.withColumn("shared", lit(1.0))
    if (max_bucket_size or 0) > _LARGE_BUCKET_BLOCKS * block_size:
        is_large_bucket = col("size") > _LARGE_BUCKET_BLOCKS * block_size
        pruned = _prune_candidates(
            members.where(is_large_bucket).drop("shared"),
            candidates,
            shingle_words,
            threshold,
        )
        members = members.where(~is_large_bucket).unionByName(pruned)

    def verify_groups(assignments: DataFrame) -> DataFrame:
        # Join each text to its list of groups before exploding, so the join shuffles the text only once.
        assigned_texts = candidates.join(
            assignments.groupBy("node").agg(collect_set("panel").alias("panels")),
            "node",
        )
        groups = grouped(
            assigned_texts.select(explode("panels").alias("panel"), "node", "text"),
            "panel",
        )
        verified_edges = map_batches(
            groups,
            partial(_link_within_groups, shingle_words, threshold),
            "node BIGINT, other BIGINT",
        )
        return materialize(verified_edges, "links")

    first_pass_edges = verify_groups(_group_by_centre(members, block_size))
    edges = first_pass_edges.unionByName(
        verify_groups(_group_across_components(members, first_pass_edges, block_size))
    )
    return assign_clusters(sketches, nodes.drop("buckets"), edges)


def _similarity_upper_bound[Share: (Column, np.ndarray)](
    left: Share, right: Share
) -> Share:
    """Return an upper bound on two texts' similarity, given the fraction of each one's weight on shared shingles."""
    return left * right / (left + right - left * right + _TOLERANCE**2)


def _prune_candidates(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Keep members that could have a match in their bucket, adding ``shared``: their weight on non-unique shingles."""
    member_texts = texts.join(members.select("node").distinct(), "node", "semi")
    shingles = map_batches(
        member_texts, partial(_extract_shingles, shingle_words), _SHINGLES_SCHEMA
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in ("node", "weight"))
    )
    shared_weights = (
        shingle_stats.where("n = 1")
        .groupBy("node")
        .agg(greatest(1 - F.sum("weight"), lit(0.0)).alias("shared"))
    )
    weighted = materialize(
        members.join(shared_weights, "node", "left").fillna(1.0, "shared"), "buckets"
    )
    with_bucket_max = lookup_join(
        weighted,
        weighted.groupBy("bucket").agg(F.max("shared").alias("best")),
        "bucket",
    )
    candidates = with_bucket_max.where(
        _similarity_upper_bound(col("shared"), col("best")) >= threshold - _TOLERANCE
    )
    return materialize(candidates.drop("best"), "buckets")


def _group_by_centre(members: DataFrame, block_size: int) -> DataFrame:
    """Group each text with its best bucket centre, chosen by highest shared weight, then smallest node id."""
    centres = members.groupBy("bucket").agg(
        F.min(struct((-col("shared")).alias("own"), "node")).alias("centre")
    )
    assignments = (
        lookup_join(members, centres, "bucket")
        .groupBy("node")
        .agg(F.min("centre")["node"].alias("centre"))
    )
    assignments = materialize(assignments.where("node != centre"), "followers")
    with_counts = lookup_join(
        assignments, assignments.groupBy("centre").count(), "centre"
    )
    group_id = xxhash64(
        "centre", node_block_id(block_count("count", 2 * block_size))
    ).alias("panel")
    return with_counts.select(group_id, explode(array("node", "centre")).alias("node"))


def _group_across_components(
    members: DataFrame, edges: DataFrame, block_size: int
) -> DataFrame:
    """Assign comparison groups covering every pair in a bucket, except pairs within its largest connected component."""
    labels = edges.groupBy("node").agg(F.min("other").alias("part"))
    labelled = members.join(labels, "node", "left").select(
        "bucket", "node", coalesce("part", "node").alias("part")
    )
    component_sizes = labelled.groupBy("bucket", "part").count()
    split_buckets = component_sizes.groupBy("bucket").agg(
        max_by("part", "count").alias("main"),
        block_count(F.max("count"), block_size).alias("main_blocks"),
        block_count(F.sum("count") - F.max("count"), block_size).alias("other_blocks"),
    )
    split_buckets = materialize(split_buckets.where("other_blocks > 0"), "parts")
    unresolved = lookup_join(
        labelled, split_buckets, "bucket", "inner", sample_from=members
    )
    is_main = col("part") == col("main")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block_id = when(is_main, other_blocks + node_block_id(main_blocks)).otherwise(
        node_block_id(other_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    tiled = unresolved.select(
        "bucket",
        "node",
        block_id.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    return tiled.select(block_pair_tile_id("bucket").alias("panel"), "node")


def _compute_sketches(
    shingle_words: int, bands: int, band_rows: int, batches: Batches
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        shingles = Shingles.of(block["text"], shingle_words)
        has_words = np.diff(shingles.bounds) > 0
        signatures = compute_signatures(shingles, bands * band_rows)[has_words].reshape(
            -1, bands, band_rows
        )
        buckets = combine(signatures.transpose(2, 0, 1)) + np.arange(
            bands, dtype=np.uint64
        )
        buckets = list_array(
            buckets.ravel().view(np.int64), lengths_to_offsets(has_words * bands)
        )
        yield {"key": block["key"], "digest": block["digest"], "buckets": buckets}


def _extract_shingles(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        shingles = Shingles.of(block["text"], shingle_words)
        nodes = block["node"].take(offsets_to_segment_ids(shingles.bounds))
        yield {"node": nodes, "shingle": shingles.hashes, "weight": shingles.weights}


def _link_within_groups(
    shingle_words: int, threshold: float, batches: Batches
) -> Iterator[Columns]:
    """Link each node to the smallest node in its connected component within each comparison group."""
    for batch in rebatch_by_key(batches, "panel"):
        nodes = batch["node"].to_numpy()
        _, first_indices, inverse = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        texts = batch["text"].take(first_indices)
        shingles = [
            text_shingles
            for block in iter_block_slices(texts)
            for text_shingles in Shingles.of(texts[block], shingle_words)
        ]
        roots = nodes.copy()
        for start, end in pairwise(find_run_offsets(batch["panel"].to_numpy())):
            indices = start + np.argsort(nodes[start:end])
            roots[indices] = nodes[indices][
                _label_components([shingles[i] for i in inverse[indices]], threshold)
            ]
        yield {"node": nodes[roots < nodes], "other": roots[roots < nodes]}


def _label_components(
    shingles: list[tuple[np.ndarray, np.ndarray]], threshold: float
) -> np.ndarray:
    """Label each text in a comparison group with the smallest index in its connected component."""
    shared_weights = _shared_weight_matrix(shingles)
    labels = np.arange(len(shingles))
    is_candidate = (
        _similarity_upper_bound(shared_weights, shared_weights.T)
        >= threshold - _TOLERANCE
    )
    for i in range(1, len(shingles)):
        candidates = np.flatnonzero(is_candidate[i, :i])
        while (candidates := candidates[labels[candidates] != labels[i]]).size:
            if (
                probability_jaccard(shingles[i], shingles[candidates[0]])
                >= threshold - _TOLERANCE
            ):
                min_label, max_label = sorted(labels[[i, candidates[0]]])
                labels[labels == max_label] = min_label
            candidates = candidates[1:]
    return labels


def _shared_weight_matrix(shingles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Return a matrix of the total weight that each text (row) has on shingles shared with each other text (column)."""
    hashes, weights = (np.concatenate(arrays) for arrays in zip(*shingles))
    order = np.argsort(hashes, kind="stable")
    doc_freqs = np.diff(find_run_offsets(hashes[order]))
    order = order[np.repeat(doc_freqs > 1, doc_freqs)]
    columns = offsets_to_segment_ids(lengths_to_offsets(doc_freqs[doc_freqs > 1]))
    rows = offsets_to_segment_ids(
        lengths_to_offsets([len(text_hashes) for text_hashes, _ in shingles])
    )[order]
    weights = weights[order]
    chunk_width = max(
        min(_MAX_MATRIX_CELLS // len(shingles), int((doc_freqs > 1).sum())), 1
    )
    shared_weights = np.zeros((len(shingles), len(shingles)))
    for start, end in pairwise(find_run_offsets(columns // chunk_width)):
        matrix = np.zeros((len(shingles), chunk_width))
        matrix[rows[start:end], columns[start:end] % chunk_width] = weights[start:end]
        shared_weights += matrix @ np.sign(matrix).T
    return shared_weights
