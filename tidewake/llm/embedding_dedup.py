"""Near-duplicate embedding detection by LSH collision counting (Huang et al., "Query-Aware LSH", 2015).

Two vectors collide in a projection if one falls within a window centred on the other. Pairs with enough collisions are
verified by exact cosine similarity. Since any two vectors can collide by chance, counting collisions over a whole table
would be quadratic. Vectors are therefore first bucketed into *cells* by the signs of additional projections, over
several hashing rounds (``deals``), and collisions are counted per cell. Cells too large for one task are split into
tiles.

Only a vector's *sketch*, one byte per projection, is replicated to all its tiles. The full vector is sent only to tiles
where it has a candidate pair, so the vector shuffle doesn't grow with the number of rounds.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sign,
    struct,
    try_element_at,
    xxhash64,
)

from tidewake.llm.arrays import get_binary_buffers, find_run_offsets
from tidewake.llm.linking import (
    block_count,
    node_block_id,
    assign_clusters,
    collapse_exact_duplicates,
    merge_labels,
    block_pair_tile_id,
)
from tidewake.llm.rows import KEY_TYPE, row_key
from tidewake.llm.workers import Batches, Columns, grouped, map_batches, rebatch_by_key
from tidewake.operators.joins import lookup_join
from tidewake.session import materialize

# Half-width of the collision window, as a multiple of the distance between unit vectors at the threshold.
_WINDOW = 1.75

# Quantization step for projections of unit vectors, chosen so that a sketch byte spans four standard deviations.
_STEP = 1 / 32

# Number of query vectors per collision-counting chunk.
_QUERIES_AT_ONCE = 64

_MAX_SIGN_BITS = 31

_SKETCHES = (
    f"key {KEY_TYPE}, digest BINARY, dimensions INT, signs ARRAY<INT>, sketch BINARY"
)
_SEATS = "tile BIGINT, side INT, node BIGINT, earlier ARRAY<INT>"
_LINKS = "node BIGINT, other BIGINT, links BIGINT"


@dataclass(frozen=True)
class SearchParams:
    """LSH parameters that achieve a target recall for pairs at the threshold. Widths are in quantization steps."""

    threshold: float
    sign_bits: int
    deals: int
    projections: int
    half_width: float
    min_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        projections: int,
        cell_size: int,
        seed: int,
    ) -> Self:
        """Derive parameters, splitting the false-negative budget evenly between bucketing and collision counting."""
        if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < projections < 256):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and 1 to 255 projections"
            )
        miss_budget = (1 - recall) / 2
        sign_bits = min(
            math.ceil(math.log2(max(num_vectors / cell_size, 1))), _MAX_SIGN_BITS
        )
        round_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** sign_bits
        num_rounds = (
            math.ceil(math.log(miss_budget, round_miss_prob)) if round_miss_prob else 1
        )
        hit_prob = math.erf(_WINDOW / math.sqrt(2))
        pmf = [
            math.comb(projections, n)
            * hit_prob**n
            * (1 - hit_prob) ** (projections - n)
            for n in range(projections + 1)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_budget, "right"))
        # Round the window up to whole steps so that quantization never drops a collision of the exact projections.
        half_width = math.ceil(_WINDOW * math.sqrt(2 - 2 * threshold) / _STEP) + 0.5
        return cls(
            threshold,
            sign_bits,
            num_rounds,
            projections,
            half_width,
            min_collisions,
            seed,
        )


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    projections: int = 32,
    cell_size: int = 2_000,
    seed: int = 1,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether that is its own id). A pair at the threshold is found
    with probability ``recall``, more similar pairs with higher probability, and identical vectors always.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked, nor are vectors
    of different lengths. Duplicate rows link to each other. A null id is used as the component id only if the component
    has no other id. Other columns are ignored.
    """
    search = SearchParams.calibrated(
        embeddings.count(), threshold, recall, projections, cell_size, seed
    )
    vector_type = (
        "ARRAY<FLOAT>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "ARRAY<DOUBLE>"
    )
    vector = col("embedding").cast(vector_type)
    vectors = embeddings.select(row_key("vec_id", vector), vector.alias("vector"))
    sketches = materialize(
        map_batches(vectors, partial(_sketch_vectors, search), _SKETCHES), "sketches"
    )
    nodes = collapse_exact_duplicates(sketches, "dimensions", "signs", "sketch")
    candidates = map_batches(
        grouped(_assign_tiles(nodes, 2 * cell_size), "tile"),
        partial(_find_candidate_members, search),
        _SEATS,
    )
    candidates = materialize(candidates, "seats").join(
        nodes.select("node", "key", "copies", "sketch"), "node"
    )
    candidates = materialize(candidates, "candidates")
    candidate_vectors = (
        vectors.join(candidates, "key", "semi")
        .dropDuplicates(["key"])
        .join(candidates, "key")
        .drop("key")
    )
    links = materialize(
        map_batches(
            grouped(candidate_vectors, "tile"),
            partial(_compute_tile_components, search),
            _LINKS,
        ),
        "links",
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_attrs = nodes.select(
        "digest", "key", "copies", "node", isnotnull("signs").alias("can_link")
    )
    return assign_clusters(
        sketches, node_attrs.join(degrees, "node", "left"), links
    ).selectExpr(
        "key.id AS vec_id",
        "coalesce(links, 0) + if(can_link, copies - 1, 0) AS n_links",
        "leader.id AS component_id",
        "key.id <=> leader.id AS kept",
    )


def _assign_tiles(nodes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each node to every ``tile`` it belongs to, with its cell codes from previous rounds in ``earlier``.

    ``side`` is 0 when a block is paired with itself, and -1 or 1 otherwise.
    """

    def explode_cells(df: DataFrame) -> DataFrame:
        exploded = df.select("*", posexplode("signs").alias("deal", "code"))
        return exploded.withColumn("cell", xxhash64("deal", "code", "dimensions"))

    # Detect oversized cells without shuffling the sketches, which are replicated only when sent to their tiles.
    members = explode_cells(nodes).select("node", "deal", "cell")
    cell_blocks = members.groupBy("cell").agg(
        block_count(F.count("*"), block_size).alias("blocks")
    )
    oversized = lookup_join(members, cell_blocks.where("blocks > 1"), "cell", "inner")
    splits = oversized.groupBy("node").agg(
        map_from_entries(collect_list(struct("deal", "blocks"))).alias("cuts")
    )
    num_blocks = coalesce(try_element_at("cuts", "deal"), lit(1))
    with_block = explode_cells(nodes.join(splits, "node", "left")).withColumn(
        "block", node_block_id(num_blocks)
    )
    with_partner = with_block.withColumn(
        "partner", explode(sequence(lit(0), num_blocks - 1))
    )
    side = sign(col("block") - col("partner")).cast("int").alias("side")
    prev_codes = F.slice("signs", 1, "deal").alias("earlier")
    return with_partner.select(
        block_pair_tile_id("cell").alias("tile"), side, "node", prev_codes, "sketch"
    )


@lru_cache(maxsize=8)
def _generate_projections(
    search: SearchParams, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate Gaussian projection matrices for sign bits and sketches, seeded to be identical in every task."""
    rng = np.random.default_rng([search.seed, dimensions])
    counts = search.deals * search.sign_bits, search.projections
    return tuple(rng.standard_normal((dimensions, count)) for count in counts)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two to avoid overflow or underflow when squared."""
    values = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _sketch_vectors(search: SearchParams, batches: Batches) -> Iterator[Columns]:
    """Compute each vector's digest, cell codes and sketch. Invalid vectors get only a digest based on the row key."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
        digests, signs, sketches = ([None] * len(lengths) for _ in range(3))
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            matrix = _to_scaled_matrix(batch["vector"].take(rows))
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            rows, matrix = rows[is_valid], matrix[is_valid]
            sign_projections, sketch_projections = _generate_projections(search, length)
            bits = (matrix @ sign_projections > 0).reshape(
                len(rows), search.deals, search.sign_bits
            )
            codes = (bits @ (1 << np.arange(search.sign_bits))).tolist()
            projected = (
                matrix
                @ sketch_projections
                / np.linalg.norm(matrix, axis=1, keepdims=True)
            )
            quantized = np.floor(projected / _STEP).clip(-128, 127).astype(np.int8)
            for row, vector, row_codes, sketch in zip(rows, matrix, codes, quantized):
                digests[row] = hashlib.blake2b(vector, digest_size=16).digest()
                signs[row], sketches[row] = row_codes, sketch.tobytes()
        digests = [
            digest or repr(batch["key"][row].as_py()).encode()
            for row, digest in enumerate(digests)
        ]
        yield {
            "key": batch["key"],
            "digest": digests,
            "dimensions": lengths,
            "signs": signs,
            "sketch": sketches,
        }


def _iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy())):
            yield batch[start:end]


def _find_candidate_members(
    search: SearchParams, batches: Batches
) -> Iterator[Columns]:
    """Yield the members of each tile that appear in a candidate pair. The pairs themselves stay local to the task."""
    for tile in _iter_tiles(batches):
        is_candidate = np.zeros(tile.num_rows, bool)
        for query, other, _ in _candidates(search, tile):
            is_candidate[query] = is_candidate[other] = True
        yield {
            name: tile[name].filter(is_candidate)
            for name in ("tile", "side", "node", "earlier")
        }


def _compute_tile_components(
    search: SearchParams, batches: Batches
) -> Iterator[Columns]:
    """Yield each linked node in a tile with its component's representative and the number of rows it links to."""
    for tile in _iter_tiles(batches):
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        labels = np.arange(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        for src, dst in _find_similar_pairs(search, tile):
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])
            labels = merge_labels(labels, src, dst)
        yield {
            "node": nodes[degrees > 0],
            "other": nodes[labels][degrees > 0],
            "links": degrees[degrees > 0],
        }


def _find_similar_pairs(
    search: SearchParams, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs in a tile whose exact cosine similarity meets the threshold."""
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query, other, is_candidate in _candidates(search, tile):
        cosines = (
            vectors[query] @ vectors[other].T / np.outer(norms[query], norms[other])
        )
        rows, columns = np.nonzero(is_candidate & (cosines >= search.threshold))
        yield query[rows], other[columns]


def _candidates(
    search: SearchParams, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield two arrays of tile row indices and a mask of the pairs between them that have enough collisions.

    Pairs that shared a cell in a previous round are excluded, so each pair is counted once.
    """
    sides = tile["side"].to_numpy()
    sketches = (
        get_binary_buffers(tile["sketch"])[0]
        .view(np.int8)
        .reshape(len(sides), -1)
        .T.astype(np.float32)
    )
    prev_codes = (
        tile["earlier"]
        .flatten()
        .to_numpy()
        .reshape(len(sides), len(tile["earlier"][0]))
        .T
    )
    queries = np.flatnonzero(sides <= 0)
    others = np.flatnonzero(sides >= 0)
    for offset, is_candidate in _find_lsh_candidates(
        search, sketches[:, queries], sketches[:, others], is_same=not sides[0]
    ):
        query, other, is_new = _drop_unpaired(queries[offset:], others, is_candidate)
        for codes in prev_codes:
            is_new &= codes[query, None] != codes[other]
        yield _drop_unpaired(query, other, is_new)


def _drop_unpaired(
    query: np.ndarray, other: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop all-false rows and columns from a pair mask, along with their entries in the two index arrays."""
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    return query[rows], other[columns], mask[np.ix_(rows, columns)]


def _find_lsh_candidates(
    search: SearchParams, queries: np.ndarray, others: np.ndarray, is_same: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query chunk's offset and a mask of pairs with enough collisions (lower triangle if ``is_same``)."""
    order = np.argsort(others, axis=1)
    rank_type = np.min_scalar_type(others.shape[1])
    ranks = np.argsort(order, axis=1).astype(rank_type)
    sorted_others = np.take_along_axis(others, order, axis=1)
    low, high = (
        np.array(
            [
                np.searchsorted(values, centres + delta)
                for values, centres in zip(sorted_others, queries)
            ],
            rank_type,
        )
        for delta in (-search.half_width, search.half_width)
    )
    for offset in range(0, queries.shape[1], _QUERIES_AT_ONCE):
        chunk = slice(offset, offset + _QUERIES_AT_ONCE)
        other_ranks = ranks[:, : chunk.stop] if is_same else ranks
        collisions = np.zeros((low[:, chunk].shape[1], other_ranks.shape[1]), np.uint8)
        for rank, start, width in zip(
            other_ranks,
            low[:, chunk, None],
            (high[:, chunk] - low[:, chunk])[..., None],
        ):
            # The subtraction is unsigned, so ranks below the window wrap around to large values.
            collisions += (rank - start < width).view(np.uint8)
        is_candidate = collisions >= search.min_collisions
        yield offset, np.tril(is_candidate, offset - 1) if is_same else is_candidate
