"""Bronze to silver: rebuild the current state of every table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from tidewake.functions.columns import Keys, to_key_list
from tidewake.functions.events import arrived_before
from tidewake.operators.state import (
    DeleteMode,
    current_state,
    to_silver_rows,
    filter_has_after_image,
)
from tidewake.operators.tables import has_rows
from tidewake.session import run_concurrently
from tidewake.shop import KEYS
from tidewake.sources.files import MissingTableError, exists, write_parquet
from tidewake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableResult:
    """Result of a table refresh. If skipped, ``reason`` is ``missing``, ``no_after_images`` or ``missing_key``."""

    table: str
    rows_written: int = 0
    reason: str | None = None

    @property
    def status(self) -> str:
        return "skipped" if self.reason else "refreshed"


def refresh_silver(
    lake: Lake,
    keys: Mapping[str, Keys] = KEYS,
    deletes: DeleteMode = "ignore",
    until: datetime | None = None,
) -> list[TableResult]:
    """Overwrite each silver table in ``keys`` with the current state computed from its full bronze history.

    Events that arrived at or after ``until`` are excluded, giving all tables a consistent cutoff while their streams
    keep running. A table with unusable bronze data is skipped and keeps its existing silver data. Any other error is
    raised.
    """
    results = run_concurrently(
        lake.spark,
        lambda table: _refresh_table(lake, table, keys[table], deletes, until),
        keys,
    )
    for result in results.values():
        if result.reason:
            log.warning("skipped silver %s: %s", result.table, result.reason)
    return list(results.values())


def _refresh_table(
    lake: Lake, table: str, keys: Keys, deletes: DeleteMode, until: datetime | None
) -> TableResult:
    try:
        events = lake.bronze(table).read()
    except MissingTableError as exc:
        return TableResult(
            table,
            reason="no_after_images" if exists(lake.spark, exc.path) else "missing",
        )
    if until is not None:
        events = events.where(arrived_before(until))

    path = lake.silver_path(table)
    if not has_rows(filter_has_after_image(events)):
        lake.note_empty(table, to_silver_rows(events).schema)
        return TableResult(table, reason="no_after_images")
    if not set(to_key_list(keys)) <= set(events.schema["after"].dataType.names):
        return TableResult(table, reason="missing_key")
    return TableResult(
        table, write_parquet(current_state(events, keys, deletes), path, "overwrite")
    )
