"""Tests for rolling back a time window of commits, with hand-computed expected results."""

import pytest

from tests.support.compare import assert_rows
from tests.support.events import ms_to_datetime, make_event, log
from tidewake.jobs.undo import undo_window

# Events per shipping_id as (op, order_id, shipping_method, commit time). The undo window is [10, 20).
HISTORIES = {
    1: [("c", 1, "air", 9), ("u", 1, "bad", 10)],
    2: [("c", 2, "air", None), ("u", 0, "bad", 19), ("u", 0, "sea", 20)],
    3: [("c", 3, "air", 1), ("d", 3, "air", 15)],
    4: [("c", 4, "bad", 15)],
    5: [("c", 5, "bad", 15), ("u", 5, "sea", 25)],
    6: [("c", 6, "air", 1), ("u", 6, "bad", 15), ("d", 6, "bad", 25)],
    7: [
        ("c", 7, "air", 1),
        ("u", 7, "bad", 12),
        ("u", 7, "air", 13),
        ("u", 7, "sea", 25),
    ],
    None: [("c", 8, "air", 1), ("u", 8, None, 15), ("u", 9, None, 25)],
}


@pytest.fixture
def events(spark):
    changes = [
        make_event(op, (key, *row), ms, commit_ms=ms)
        for key, history in HISTORIES.items()
        for op, *row, ms in history
    ]
    return log(spark, "shippings", *changes)


def test_reverts_bad_values_and_preserves_later_edits(spark, events, tmp_path):
    result = undo_window(
        events, "shipping_id", ms_to_datetime(10), ms_to_datetime(20), str(tmp_path)
    )
    assert_rows(
        result.corrections.select("shipping_id", "op", "edited_since"),
        [(1, "u", False), (3, "c", False), (4, "d", False)]
        + [(2, "u", True), (5, "none", True), (6, "none", True), (None, "u", True)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "table")),
        [
            (1, 1, "air"),
            (2, 2, "sea"),
            (3, 3, "air"),
            (5, 5, "sea"),
            (7, 7, "sea"),
            (None, 9, "air"),
        ],
    )


def test_rejects_window_with_end_before_start(events, tmp_path):
    with pytest.raises(ValueError):
        undo_window(
            events, "shipping_id", ms_to_datetime(20), ms_to_datetime(10), str(tmp_path)
        )
