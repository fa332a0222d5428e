"""Roll back the changes made by a faulty bulk update or release while preserving later edits."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tidewake.functions.columns import Keys, to_key_list
from tidewake.functions.events import (
    get_ordering_columns,
    last_where,
    infer_op_from_images,
)
from tidewake.functions.instants import to_epoch_ms
from tidewake.operators.state import with_key_columns
from tidewake.session import materialize


@dataclass(frozen=True)
class UndoResult:
    """The full corrected ``table`` and the ``corrections`` that produce it from the current table.

    There is one correction per key whose row changed during the window. It has the current row as ``before``, the
    corrected row as ``after``, the ``op`` to apply (``c``, ``u``, ``d`` or ``none``), and an ``edited_since`` flag for
    rows modified after the window.
    """

    table: DataFrame
    corrections: DataFrame


def undo_window(
    events: DataFrame, keys: Keys, start: datetime, end: datetime, output_path: str
) -> UndoResult:
    """Roll back the changes committed in ``[start, end)``. The change log is read once and never modified.

    A row with no later edits is restored to its state before the window, which may reinsert or delete it. In an edited
    row, only the fields that still hold their faulty value are reverted. An edited row is left unchanged if it was
    absent at the start or end of the window, or is absent now. Events without a commit time are treated as preceding
    the window.

    Results are written to new ``table`` and ``corrections`` directories under ``output_path``.
    """
    if end <= start:
        raise ValueError("the window must end after it starts")
    order_by = get_ordering_columns(events)
    keys = to_key_list(keys)

    def last_image_before(cutoff: datetime) -> Column:
        return last_where(
            "after",
            order_by,
            expr(f"source.ts_ms IS NULL OR source.ts_ms < {to_epoch_ms(cutoff)}"),
        )

    states = (
        with_key_columns(events, keys)
        .groupBy(*keys)
        .agg(
            last_image_before(start).alias("_earlier"),
            last_image_before(end).alias("_faulty"),
            last_where("after", order_by).alias("_current"),
        )
    )
    original = col("_earlier")
    faulty = col("_faulty")
    current = col("_current")
    is_affected = ~original.eqNullSafe(faulty)
    is_edited = ~current.eqNullSafe(faulty)
    merged_fields = [
        when(current[name].eqNullSafe(faulty[name]), original[name])
        .otherwise(current[name])
        .alias(name)
        for name in events.schema["after"].dataType.names
    ]
    corrected = (
        when(~is_edited, original)
        .when(
            original.isNotNull() & faulty.isNotNull() & current.isNotNull(),
            struct(*merged_fields),
        )
        .otherwise(current)
    )
    resolved_df = states.select(
        *keys,
        when(is_affected, is_edited).alias("edited_since"),
        when(is_affected, current).alias("before"),
        corrected.alias("after"),
    )
    resolved_df = materialize(resolved_df, "undo")
    op = (
        when(expr("before <=> after"), "none")
        .otherwise(infer_op_from_images())
        .alias("op")
    )
    corrections = resolved_df.where("edited_since IS NOT NULL").select(
        *keys, op, "edited_since", "before", "after"
    )
    return UndoResult(
        materialize(
            resolved_df.where("after IS NOT NULL").select("after.*"),
            "table",
            f"{output_path}/table",
        ),
        materialize(corrections, "corrections", f"{output_path}/corrections"),
    )
