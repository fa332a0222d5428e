"""Commands that move data from the topics through bronze and silver to the warehouse."""

from dataclasses import asdict

from tidewake.cli.options import (
    TRIGGER_OPTIONS,
    FEED_OPTIONS,
    KEY_MAP_OPTIONS,
    LAKE_OPTIONS,
    OUTPUT_OPTIONS,
    REGISTRY_OPTIONS,
    RESULT_OPTIONS,
    WAREHOUSE_OPTIONS,
    Command,
    Run,
)
from tidewake.functions.instants import utc
from tidewake.jobs.dimensional import SOURCE_TABLES, StarSchema
from tidewake.jobs.gold import load_gold, nightly_refresh
from tidewake.jobs.silver import TableResult, refresh_silver
from tidewake.operators.star import build_gold_as_of
from tidewake.operators.versions import newest_versions
from tidewake.sources.csv import export_csv
from tidewake.sources.warehouse import VERSION_COLUMN
from tidewake.streaming.ingest import ingest_tables

_STATE_OPTIONS = {
    "--deletes": {
        "choices": ["ignore", "apply"],
        "default": "ignore",
        "help": "whether a deleted row keeps its last image or leaves silver (default: %(default)s)",
    },
    "--until": {
        "type": utc,
        "help": "leave out the events that arrived from this UTC time on",
    },
}

_KEEP_KEYS_OPTIONS = {
    "--keep-keys": {
        "action": "store_true",
        "help": "add the ids of customer, item, payment and shipping",
    }
}

_NEWEST_OPTIONS = {
    "--newest": {
        "action": "store_true",
        "help": "only the newest loaded version of each order",
    }
}

_INSTANT_OPTIONS = {"instant": {"type": utc, "help": "a UTC date or time"}}

_STAR_OPTIONS = {
    "--star": {"help": "folder of the facts and dimensions, if not <lake>/star"},
    "--output": {"help": "a new folder for plain Parquet copies of the three tables"},
}

_INGEST_OPTIONS = {
    "tables": {"nargs": "+", "metavar": "table", "help": "names of the source tables"},
    "--strict": {
        "action": "store_true",
        "help": "stop at a bad message instead of quarantining it",
    },
}


def ingest(run: Run) -> dict:
    """Ingest the topics of the given tables into bronze, each with its own stream and checkpoint."""
    args = run.args
    topics = {table: run.topic(table) for table in run.args.tables}
    options = {"strict": args.strict, "interval": args.every}
    ingest_tables(run.lake, run.feed, run.registry, topics, topics=topics, **options)
    return {table: run.lake.bronze(table).path for table in topics}


def silver(run: Run) -> dict:
    """Rebuild the current state of each table from its full bronze history."""
    return _summarize_results(
        refresh_silver(run.lake, run.keys, run.args.deletes, run.args.until)
    )


def gold(run: Run) -> dict:
    """Join the silver tables and append orders newer than the warehouse's high watermark."""
    return asdict(load_gold(run.lake, run.warehouse, run.args.keep_keys))


def refresh(run: Run) -> dict:
    """Run the nightly job: refresh silver, then load gold."""
    result = nightly_refresh(
        run.lake, run.warehouse, run.args.until, run.args.deletes, run.args.keep_keys
    )
    return {"silver": _summarize_results(result.tables), "gold": asdict(result.load)}


def star(run: Run) -> dict:
    """Load the silver tables into an item fact table and customer and product dimensions with stable keys."""
    star_schema = StarSchema(run.spark, run.args.star or run.lake.path("star"))
    row_counts = star_schema.load(run.lake.read_silver(SOURCE_TABLES))
    if run.args.output:
        for name, table in star_schema.tables.items():
            table.read().write.parquet(f"{run.args.output}/{name}")
    return row_counts


def export(run: Run) -> dict:
    """Write the warehouse table as CSV with headers."""
    df = run.warehouse_rows()
    export_csv(
        newest_versions(df, "order_id", VERSION_COLUMN) if run.args.newest else df,
        run.args.output,
    )
    return {"output": run.args.output}


def gold_as_of(run: Run) -> dict:
    """Write a point-in-time snapshot of the gold order table, based on the source database's state at that time."""
    return run.deliver(build_gold_as_of(run.lake.read_logs(), run.args.instant))


def _summarize_results(results: list[TableResult]) -> dict:
    return {
        r.table: {"status": r.status, "reason": r.reason, "rows": r.rows_written}
        for r in results
    }


COMMANDS = [
    Command(
        ingest,
        _INGEST_OPTIONS
        | LAKE_OPTIONS
        | FEED_OPTIONS
        | REGISTRY_OPTIONS
        | TRIGGER_OPTIONS,
    ),
    Command(silver, LAKE_OPTIONS | KEY_MAP_OPTIONS | _STATE_OPTIONS),
    Command(gold, LAKE_OPTIONS | WAREHOUSE_OPTIONS | _KEEP_KEYS_OPTIONS),
    Command(
        refresh, LAKE_OPTIONS | WAREHOUSE_OPTIONS | _STATE_OPTIONS | _KEEP_KEYS_OPTIONS
    ),
    Command(star, LAKE_OPTIONS | _STAR_OPTIONS),
    Command(export, WAREHOUSE_OPTIONS | _NEWEST_OPTIONS | OUTPUT_OPTIONS),
    Command(gold_as_of, _INSTANT_OPTIONS | LAKE_OPTIONS | RESULT_OPTIONS),
]
