"""Exact substring deduplication: remove all long repeated substrings using a distributed sparse suffix array.

1. Each window of ``min_length`` bytes has an *anchor* (a minimizer): its short substring with the smallest hash. Equal
   windows have equal anchors at the same offset. Consecutive windows that share an anchor form a *segment*.
2. Only the anchor hashes are counted. A segment with a unique anchor contains no duplicate and is never extracted.
3. The remaining segments are grouped by anchor. Their suffixes at the anchor are sorted, as are the reversed prefixes
   before it. Two segments share a window if their longest common extensions on both sides add up to the window length.
4. A hot anchor (one with too many segments, as in boilerplate) is never sent to a single task. Identical segments are
   deduplicated by an aggregation, and the rest are split into shorter runs of windows, which share longer substrings to
   group by. Hot anchors are few, so their segments come from a second scan that filters on them, and the texts are
   shuffled once with or without boilerplate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, struct

from tidewake.llm.arrays import (
    PrefixHashes,
    binary_array,
    lengths_to_offsets,
    get_binary_buffers,
    search_sorted,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    shift_array,
    sliding_argmin,
)
from tidewake.llm.rows import KEY_TYPE, row_key
from tidewake.llm.suffix_sort import SuffixArray, sort_suffixes
from tidewake.llm.workers import (
    BLOCK_BYTES,
    Batches,
    Columns,
    grouped,
    map_batches,
    iter_text_blocks,
    rebatch_by_key,
)
from tidewake.operators.joins import lookup_join
from tidewake.operators.tables import union_all
from tidewake.session import materialize, materialize_with_metrics

# Ratio of window length to anchor length, and the number of bands that a hot anchor's segments are split into.
_FAN_OUT = 8

# Number of (segment, window offset) pairs checked per batch.
_COMPARISON_BATCH_SIZE = 1 << 18

_ANCHORS_SCHEMA = f"key {KEY_TYPE}, start INT, length INT, at INT, anchor BIGINT"
_SEGMENTS_SCHEMA = f"key {KEY_TYPE}, start INT, at INT, anchor BIGINT, piece BINARY"
_SPANS_SCHEMA = f"key {KEY_TYPE}, start INT, length INT"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 400, max_group: int = 10_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs elsewhere in the input.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges as byte offsets, and the
    ``kept`` bytes. Texts are UTF-8, and a range boundary may split a character. Duplicates may overlap or occur within
    one document, but never span documents. All occurrences are removed, including the first, so duplicate rows remove
    each other. Null, empty and short texts have nothing removed, ids may be null or non-unique, and other columns are
    ignored. ``max_group`` is the maximum number of segments sorted together; it affects the plan but never the result.
    """
    if min_length < 1 or max_group < 1:
        raise ValueError("min_length and max_group must be positive")
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(row_key("doc_id", text_bytes), text_bytes.alias("text"))
    offsets = min_length - max(min_length // _FAN_OUT, 1) + 1

    anchors = materialize(
        map_batches(
            texts, partial(_find_anchors, min_length, offsets), _ANCHORS_SCHEMA
        ),
        "anchors",
    )
    candidates, largest_group_size = _filter_shared_anchors(
        anchors.where("anchor IS NOT NULL")
    )
    span_dfs = [anchors.where("anchor IS NULL").select("key", "start", "length")]
    segment_dfs = [_extract_segments(texts, candidates.where(col("size") <= max_group))]
    if largest_group_size > max_group:
        rescanned = _scan_hot_anchors(
            texts, candidates.where(col("size") > max_group), min_length, offsets
        )
        span_dfs.append(
            rescanned.where("anchor IS NULL").select("key", "start", "length")
        )
        hot_segments = rescanned.where("anchor IS NOT NULL").drop("length")
    while largest_group_size > max_group:
        duplicate_spans, distinct_segments = _deduplicate_segments(hot_segments)
        span_dfs.append(duplicate_spans)
        if offsets == 1:
            break
        offsets = max(offsets // _FAN_OUT, 1)
        candidates, largest_group_size = _filter_shared_anchors(
            _split_into_bands(distinct_segments, min_length, offsets)
        )
        segment_dfs.append(candidates.where(col("size") <= max_group).drop("size"))
        hot_segments = candidates.where(col("size") > max_group).drop("size")

    span_dfs.append(
        map_batches(
            grouped(union_all(segment_dfs), "anchor"),
            partial(_find_duplicate_spans, min_length),
            _SPANS_SCHEMA,
        )
    )
    spans_by_key = (
        union_all(span_dfs)
        .groupBy("key")
        .agg(collect_set(struct("start", "length")).alias("spans"))
    )
    # Both joins with the texts are in the same plan, so Spark shuffles the texts only once.
    return map_batches(
        texts.join(spans_by_key, "key", "left"), _remove_spans, _RESULT_SCHEMA
    )


def _filter_shared_anchors(segments: DataFrame) -> tuple[DataFrame, int]:
    """Return the segments whose anchor occurs more than once, with their group ``size``, and the largest group size."""
    group_sizes = (
        segments.groupBy("anchor").agg(count("*").alias("size")).where("size > 1")
    )
    candidates, largest_group_size = materialize_with_metrics(
        lookup_join(segments, group_sizes, "anchor", "inner"), "shared", F.max("size")
    )
    return candidates, largest_group_size or 0


def _extract_segments(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    anchors_by_key = anchors.groupBy("key").agg(
        collect_set(struct("start", "length", "at", "anchor")).alias("wanted")
    )
    return map_batches(
        texts.join(anchors_by_key, "key"), _extract_segment_batches, _SEGMENTS_SCHEMA
    )


def _scan_hot_anchors(
    texts: DataFrame, hot_anchors: DataFrame, window: int, offsets: int
) -> DataFrame:
    """Rescan the texts for the segments of hot anchors, including their bytes. The driver holds 8 bytes per hot anchor.

    Row order may differ from the first scan. A window then has the same anchor but may fall in a different segment, so
    the periodic spans from this scan must be included too.
    """
    hot_hashes = np.sort(
        hot_anchors.select("anchor").distinct().toArrow()["anchor"].to_numpy()
    )
    scan = partial(_find_anchors, window, offsets, wanted=hot_hashes)
    return materialize(
        map_batches(texts, scan, f"{_ANCHORS_SCHEMA}, piece BINARY"), "pieces"
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all duplicated segments, and one occurrence of each distinct segment."""
    first_occurrence = F.min(struct("key", "start")).alias("one")
    segment_counts = materialize(
        segments.groupBy("piece", "at").agg(
            count("*").alias("copies"), first_occurrence
        ),
        "kinds",
    )
    duplicates = lookup_join(
        segments,
        segment_counts.where("copies > 1").select("piece", "at"),
        ["piece", "at"],
        "semi",
    )
    return duplicates.selectExpr(
        "key", "start", "length(piece) AS length"
    ), segment_counts.select("one.*", "at", "piece")


def _split_into_bands(segments: DataFrame, window: int, offsets: int) -> DataFrame:
    """Split segments into bands of windows by distance to the anchor, keying each on the bytes its windows share."""
    max_distance = window - max(window // _FAN_OUT, 1)
    min_distance = f"(at + {window} - length(piece))"
    bands = segments.selectExpr(
        "*",
        f"explode(sequence({min_distance} - {min_distance} % {offsets}, at, {offsets})) AS near",
    )
    band_max = f"least(near + {offsets - 1}, {max_distance})"
    anchor_offset = f"least({band_max}, at)"
    return bands.selectExpr(
        "key",
        f"start + at - {anchor_offset} AS start",
        f"{anchor_offset} AS at",
        f"xxhash64({offsets}, near, substring(piece, at - near + 1, {window} - {band_max} + near)) AS anchor",
        f"substring(piece, at - {anchor_offset} + 1, {anchor_offset} - near + {window}) AS piece",
    )


def _find_anchors(
    window: int, offsets: int, batches: Batches, wanted: np.ndarray | None = None
) -> Iterator[Columns]:
    """Locate each text's segments and anchors. Bytes are read in overlapping blocks, regardless of text length.

    If ``wanted`` (anchor hashes in ascending order) is given, yield only the matching segments, and include the bytes
    of those that aren't periodic.
    """
    anchor_length = window - offsets + 1
    for batch in batches:
        batch_data, text_bounds = get_binary_buffers(batch["text"])
        for block_start in range(0, len(batch_data) - window + 1, BLOCK_BYTES // 8):
            data = batch_data[block_start : block_start + BLOCK_BYTES // 8 + window - 1]
            bounds = text_bounds - block_start
            hashes = PrefixHashes(data)
            ngram_hashes = hashes.of(
                slice(len(data) - anchor_length + 1), slice(anchor_length, None)
            )
            min_positions = sliding_argmin(ngram_hashes, offsets)
            local_bounds = bounds[slice(*np.searchsorted(bounds, [0, len(data) + 1]))]
            split_points = np.union1d(
                find_run_offsets(min_positions),
                np.clip(
                    [local_bounds, local_bounds - window + 1], 0, len(min_positions)
                ),
            )
            rows = np.searchsorted(bounds, split_points[:-1], "right") - 1
            is_within_text = split_points[:-1] + window <= bounds[rows + 1]
            rows = rows[is_within_text]
            starts = split_points[:-1][is_within_text]
            ends = split_points[1:][is_within_text] + window - 1
            anchor_positions = min_positions[starts]
            keep_mask, is_periodic = _collapse_periodic_repeats(
                data, hashes.of(starts, ends), rows, starts, ends
            )
            if wanted is not None:
                keep_mask &= search_sorted(
                    wanted, ngram_hashes[anchor_positions].view(np.int64)
                )[1]
            columns = {
                "key": batch["key"].take(rows[keep_mask]),
                "start": (starts - bounds[rows])[keep_mask],
                "length": (ends - starts)[keep_mask],
                "at": (anchor_positions - starts)[keep_mask],
                "anchor": np.ma.array(
                    ngram_hashes[anchor_positions].view(np.int64), mask=is_periodic
                )[keep_mask],
            }
            if wanted is not None:
                lengths = np.where(is_periodic, 0, ends - starts)[keep_mask]
                columns["piece"] = binary_array(
                    data[concat_ranges(starts[keep_mask], lengths)],
                    lengths_to_offsets(lengths),
                )
            yield columns


def _collapse_periodic_repeats(
    data: np.ndarray,
    hashes: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse runs of identical segments in periodic text: keep the first and extend the second over the whole run.

    Modifies ``starts`` and ``ends`` in place, and returns masks of the segments to keep and of the extended segments.
    """
    keep_mask = np.ones(len(rows), bool)
    is_periodic = np.zeros(len(rows), bool)
    lengths = ends - starts
    matches_previous = (
        (hashes == shift_array(hashes, 1))
        & (lengths == shift_array(lengths, 1))
        & (rows == shift_array(rows, 1, -1))
    )
    for second, end in np.flatnonzero(
        np.diff(matches_previous, prepend=False, append=False)
    ).reshape(-1, 2):
        if np.array_equal(
            data[starts[second - 1] : ends[end - 2]],
            data[starts[second] : ends[end - 1]],
        ):
            starts[second], ends[second], is_periodic[second] = (
                starts[second - 1],
                ends[end - 1],
                True,
            )
            keep_mask[second + 1 : end] = False
    return keep_mask, is_periodic


def _extract_segment_batches(batches: Batches) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        texts, rows = block["text"].to_pylist(), block["wanted"].value_parent_indices()
        starts, lengths, anchor_offsets, anchors = block["wanted"].flatten().flatten()
        spans = zip(
            rows.to_numpy().tolist(),
            starts.to_numpy().tolist(),
            lengths.to_numpy().tolist(),
        )
        segments = [texts[row][start : start + length] for row, start, length in spans]
        yield {
            "key": block["key"].take(rows),
            "start": starts,
            "at": anchor_offsets,
            "anchor": anchors,
            "piece": segments,
        }


def _find_duplicate_spans(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield each segment's duplicate span, if any. All its windows contain the anchor, so there is at most one."""
    for segments in rebatch_by_key(batches, "anchor", 4 * BLOCK_BYTES):
        data, bounds = get_binary_buffers(segments["piece"])
        group_bounds = find_run_offsets(segments["anchor"].to_numpy())
        anchor_offsets = segments["at"].to_numpy().astype(np.int64)
        anchor_positions = bounds[:-1] + anchor_offsets
        forward = sort_suffixes(
            data, anchor_positions, bounds[1:] - anchor_positions, group_bounds
        )
        backward = sort_suffixes(
            data[::-1], len(data) - anchor_positions, anchor_offsets, group_bounds
        )
        min_distances = np.full(len(anchor_offsets), window)
        max_distances = np.full(len(anchor_offsets), -1)
        for segment_indices, distances in _find_duplicate_windows(
            backward, forward, group_bounds, window
        ):
            np.minimum.at(min_distances, segment_indices, distances)
            np.maximum.at(max_distances, segment_indices, distances)
        matched = np.flatnonzero(max_distances >= 0)
        yield {
            "key": segments["key"].take(matched),
            "start": (segments["start"].to_numpy() + anchor_offsets - max_distances)[
                matched
            ],
            "length": (max_distances - min_distances + window)[matched],
        }


def _find_duplicate_windows(
    backward: SuffixArray, forward: SuffixArray, group_bounds: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield segment indices and distances before the anchor where duplicate windows start, including the min and max.

    Two segments share the window at distance ``d`` if they are in the same run of ``backward`` with a longest common
    prefix (LCP) of at least ``d``, and in the same run of ``forward`` with an LCP of at least ``window - d``. Runs
    change only at the distances given by the LCP values.
    """
    group_ids = np.tile(offsets_to_segment_ids(group_bounds), 2)
    lcp_distances = np.concatenate([backward.common, window - forward.common])
    is_feasible = (lcp_distances >= 0) & (
        lcp_distances
        <= np.maximum.reduceat(backward.common, group_bounds[:-1])[group_ids]
    )
    candidate_groups, candidate_distances = np.divmod(
        np.unique((group_ids * window + lcp_distances)[is_feasible]), window
    )
    group_sizes = np.diff(group_bounds)[candidate_groups]
    rank_deltas = np.argsort(forward.order)[backward.order] - np.arange(
        len(backward.order)
    )
    batch_bounds = find_run_offsets(
        lengths_to_offsets(group_sizes)[:-1] // _COMPARISON_BATCH_SIZE
    )
    for batch_slice in map(slice, batch_bounds[:-1], batch_bounds[1:]):
        positions = concat_ranges(
            group_bounds[candidate_groups[batch_slice]], group_sizes[batch_slice]
        )
        distances = np.repeat(
            candidate_distances[batch_slice], group_sizes[batch_slice]
        )
        backward_run_ids = np.cumsum(backward.common[positions] < distances)
        forward_run_ids = np.cumsum(forward.common[positions] < window - distances)[
            np.arange(len(positions)) + rank_deltas[positions]
        ]
        _, pair_ids, counts = np.unique(
            backward_run_ids << 32 | forward_run_ids,
            return_inverse=True,
            return_counts=True,
        )
        is_duplicate = counts[pair_ids] > 1
        yield backward.order[positions[is_duplicate]], distances[is_duplicate]


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        texts = block["text"].to_pylist()
        removed: list[list[dict[str, int]]] = [[] for _ in texts]
        columns = (
            block["spans"].value_parent_indices(),
            *block["spans"].flatten().flatten(),
        )
        for row, start, length in sorted(
            zip(*(column.to_numpy().tolist() for column in columns))
        ):
            ranges = removed[row]
            if ranges and start <= ranges[-1]["end"]:
                ranges[-1]["end"] = max(ranges[-1]["end"], start + length)
            else:
                ranges.append({"start": start, "end": start + length})
        yield {
            "doc_id": block["key"].field("id"),
            "n_bytes": [len(text) for text in texts],
            "removed": removed,
            "kept": [
                _remove_byte_ranges(text, ranges)
                for text, ranges in zip(texts, removed)
            ],
        }


def _remove_byte_ranges(text: bytes, ranges: list[dict[str, int]]) -> bytes:
    gaps = zip(
        [0, *(span["end"] for span in ranges)],
        [*(span["start"] for span in ranges), len(text)],
    )
    return b"".join(text[start:end] for start, end in gaps)
