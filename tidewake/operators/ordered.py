"""Skew-aware window functions for keys that have too many rows for one task.

A standard window sorts all rows of a key in a single task. This module splits each hot key into slices at sampled
boundaries in the sort order. Window functions run within each slice, and a small table of per-slice summaries
propagates counts, sums and adjacent values across boundaries. Results are exact regardless of the boundaries chosen.
Without hot keys, the plan uses a standard window.

    order_within(events, "order_id", ["event_ts_ms"]).scan(rank=row_number(), previous=lag("after")).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tidewake.functions.columns import Keys, exact_json, to_key_list
from tidewake.operators.joins import (
    PIECES_PER_TASK,
    SAMPLE_SEED,
    find_hot_keys,
    is_hot_key_sql,
    join_on,
    key_hash,
)
from tidewake.session import materialize, shuffle_partitions

MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 8

_IS_HOT = "_is_hot"
_SLICE = "_slice"
_TASK = "_task"


@dataclass(frozen=True)
class SliceBoundaryAggregates:
    """Aggregates for the first and the last non-null value of a slice."""

    position: Column
    descending: bool

    def first(self, value: Column | str) -> Column:
        return replace(self, descending=not self.descending).last(value)

    def last(self, value: Column | str) -> Column:
        return (min_by if self.descending else max_by)(
            value, when(isnotnull(value), self.position)
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into a slice-local result and a carry-over from other slices."""

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[SliceBoundaryAggregates], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the cumulative sum up to and including the current row, treating nulls as 0."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        summarize=lambda boundary_aggs: F.sum(value),
        carry=lambda summary, summary_window: F.sum(summary).over(
            _cumulative_window(summary_window, -1)
        ),
        combine=lambda local, carried: coalesce(local, lit(0))
        + coalesce(carried, lit(0)),
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number as a 64-bit integer."""
    return running_sum(lit(1))


def max_before(value: Column | str) -> WindowMeasure:
    """Compute the maximum over all preceding rows."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_cumulative_window(window, -1)),
        summarize=lambda boundary_aggs: F.max(value),
        carry=lambda summary, summary_window: F.max(summary).over(
            _cumulative_window(summary_window, -1)
        ),
        combine=greatest,
    )


def last_non_null(value: Column | str) -> WindowMeasure:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summarize=lambda boundary_aggs: boundary_aggs.last(value),
        carry=lambda summary, summary_window: F.last(summary, ignorenulls=True).over(
            _cumulative_window(summary_window, -1)
        ),
        combine=coalesce,
    )


def lag(value: str) -> WindowMeasure:
    """Get the previous row's value, or null for the first row."""
    return _offset_measure(value, F.lag, SliceBoundaryAggregates.last)


def lead(value: str) -> WindowMeasure:
    """Get the next row's value, or null for the last row."""
    return _offset_measure(value, F.lead, SliceBoundaryAggregates.first)


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame with a sort order per key; see :func:`order_within`. Successive scans share one shuffle."""

    frame: DataFrame
    keys: list[str]
    order: list[str]
    descending: bool

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_IS_HOT, _SLICE, _TASK, *self.order)

    def where(self, condition: Column) -> "OrderedRows":
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **measures: WindowMeasure) -> "OrderedRows":
        """Add a column for each measure."""
        is_sliced = _SLICE in self.frame.columns
        group_keys = [*self.keys, _SLICE] if is_sliced else self.keys
        df = self._dealt_out() if is_sliced else self.frame
        window = Window.partitionBy(
            [_TASK, *group_keys] if is_sliced else group_keys
        ).orderBy(*self._directed(self.order))
        df = df.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )
        carried = {
            name: col(f"_carried_{name}") if is_sliced else lit(None)
            for name in measures
        }
        if is_sliced:
            # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
            df = join_on(
                df,
                broadcast(self._carried(measures)),
                group_keys,
                "left",
                null_safe=True,
            )
        df = df.withColumns(
            {name: m.combine(col(name), carried[name]) for name, m in measures.items()}
        )
        return replace(self, frame=df.drop(*[f"_carried_{name}" for name in measures]))

    def _dealt_out(self) -> DataFrame:
        """Repartition slices round-robin; hash partitioning would give some tasks twice the average load."""
        if _TASK in self.frame.columns:
            return self.frame
        task_id = when(col(_IS_HOT), col(_SLICE)).otherwise(F.hash(*self.keys, _SLICE))
        return self.frame.withColumn(_TASK, task_id).repartitionById(
            shuffle_partitions(self.frame.sparkSession), _TASK
        )

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        boundary_aggs = SliceBoundaryAggregates(struct(*self.order), self.descending)
        summary_df = (
            self.frame.where(_IS_HOT)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[
                    measure.summarize(boundary_aggs).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(
            *self._directed([_SLICE])
        )
        carried = [
            measure.carry(col(name), summary_window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ]
        return summary_df.select(*self.keys, _SLICE, *carried)

    def _directed(self, columns: Sequence[str]) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in columns]


def order_within(
    df: DataFrame,
    keys: Keys,
    order: Sequence[Column | str],
    *,
    descending: bool = False,
    sample_from: DataFrame | None = None,
) -> OrderedRows:
    """Order rows within each key, or globally if there are no keys. Nulls sort lowest; null keys form their own group.

    If given, ``sample_from`` is sampled instead of ``df`` to choose slice boundaries. Pass a plain scan with the same
    columns when ``df`` is expensive to compute.
    """
    keys = to_key_list(keys)
    sort_exprs = {
        f"_order_{i}": col(expr) if isinstance(expr, str) else expr
        for i, expr in enumerate(order)
    }
    prepared_df = df.withColumns(sort_exprs)
    sort_keys = list(sort_exprs)
    sample_df = (
        prepared_df if sample_from is None else sample_from.withColumns(sort_exprs)
    )
    if (skew := _detect_skew(sample_df, keys)) is None:
        return OrderedRows(prepared_df, keys, sort_keys, descending)
    is_hot, sample_rate = skew
    bounds = _sample_slice_boundaries(
        sample_df.where(is_hot), [*keys, *sort_keys], sample_rate
    )
    if len(set(bounds)) < len(bounds):
        # Too many tied rows for one slice. Add row IDs as a tiebreaker, materialized so they are stable across passes.
        prepared_df = materialize(
            prepared_df.withColumn("_serial", monotonically_increasing_id()),
            "tied-rows",
        )
        sort_keys.append("_serial")
        bounds = _sample_slice_boundaries(
            prepared_df.where(is_hot), [*keys, *sort_keys], sample_rate
        )
    return OrderedRows(
        _with_slices(
            prepared_df.withColumn(_IS_HOT, is_hot), [*keys, *sort_keys], bounds
        ),
        keys,
        sort_keys,
        descending,
    )


def _detect_skew(df: DataFrame, keys: list[str]) -> tuple[Column, float] | None:
    """Return a predicate for the rows that need slicing and their boundary sampling rate, or None if no key is hot."""
    if keys:
        hash_expr = key_hash(df, keys)
        if not (hot_keys := find_hot_keys([df], hash_expr)):
            return None
        is_hot = F.expr(is_hot_key_sql(hash_expr, hot_keys))
        num_hot_rows = sum(key.rows for key in hot_keys)
        num_slices = sum(key.pieces for key in hot_keys)
    else:
        is_hot = lit(True)
        num_hot_rows = df.count()
        num_slices = PIECES_PER_TASK * shuffle_partitions(df.sparkSession)
    return is_hot, min(
        1.0, SAMPLES_PER_SLICE * min(num_slices, MAX_SLICES) / max(num_hot_rows, 1)
    )


def _sample_slice_boundaries(
    df: DataFrame, order: list[str], sample_rate: float
) -> list[str]:
    """Sample the lower bounds of the slices and return them as JSON strings in ascending order."""
    # The rate limits the sample to about ``SAMPLES_PER_SLICE`` rows for each of at most ``MAX_SLICES`` slices.
    sorted_samples = sort_array(collect_list(struct(*order)))
    bounds = F.filter(
        sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    return (
        df.select(order)
        .sample(sample_rate, SAMPLE_SEED)
        .select(transform(bounds, exact_json))
        .first()[0]
    )


def _with_slices(df: DataFrame, order: list[str], bounds: list[str]) -> DataFrame:
    """Add a slice index: the number of bounds at or below the row's sort key for hot keys, and 0 otherwise.

    The binary search is unrolled into one projection per step, since Spark compiles those but would interpret a loop.
    """
    df = df.withColumns({"_point": when(col(_IS_HOT), struct(*order)), _SLICE: lit(0)})
    bounds_type = ArrayType(df.schema["_point"].dataType)
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        midpoints = from_json(
            lit(f"[{','.join(bounds[step - 1 :: 2 * step])}]"), bounds_type
        )
        in_upper_half = get(midpoints, _SLICE) <= col("_point")
        df = df.withColumn(
            _SLICE, 2 * col(_SLICE) + when(in_upper_half, 1).otherwise(0)
        )
    return df.drop("_point")


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _offset_measure(
    value: str,
    offset_fn: Callable[[Column], Column],
    boundary_fn: Callable[[SliceBoundaryAggregates, Column], Column],
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row in this slice.
    wrapped_value = struct(col(value).alias("value"))
    return WindowMeasure(
        within=lambda window: offset_fn(wrapped_value).over(window),
        summarize=lambda boundary_aggs: boundary_fn(boundary_aggs, wrapped_value),
        carry=lambda summary, summary_window: offset_fn(summary).over(summary_window),
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )
