"""Maintenance commands that repair, compact and validate a lake."""

from tidewake.cli.options import (
    KEY_MAP_OPTIONS,
    LAKE_OPTIONS,
    OUTPUT_OPTIONS,
    REGISTRY_OPTIONS,
    TABLE_OPTIONS,
    WAREHOUSE_OPTIONS,
    Command,
    Run,
)
from tidewake.functions.instants import utc
from tidewake.jobs.retention import (
    PII_FIELDS,
    compact_bronze,
    erase_deleted,
    erase_from_gold,
)
from tidewake.jobs.undo import undo_window
from tidewake.jobs.validation import validate_silver
from tidewake.operators.capture import (
    capture_changes,
    latest_snapshot,
    build_repair_events,
    snapshot_as_changes,
)
from tidewake.operators.wire import to_messages
from tidewake.sources.committed import AtomicParquetTable
from tidewake.sources.registry import key_subject, value_subject
from tidewake.streaming.ingest import replay_quarantine

_DUMP_OPTIONS = {
    "--dumps": {
        "required": True,
        "help": "Parquet path with full dumps of the table and their dumped_at",
    }
}

_KEEP_FROM_OPTIONS = {
    "--keep-from": {
        "required": True,
        "type": utc,
        "help": "keep all that arrived from this UTC time on",
    }
}

_FIELD_OPTIONS = {
    "--fields": {
        "nargs": "+",
        "default": PII_FIELDS,
        "help": "default: the personal data of customers",
    }
}

_WINDOW_OPTIONS = {
    "--start": {
        "required": True,
        "type": utc,
        "help": "undo what was committed from this UTC time on",
    },
    "--end": {"required": True, "type": utc, "help": "and before this one"},
}

_PARTITION_OPTIONS = {
    "--partitions": {
        "type": int,
        "default": 4,
        "help": "partitions of the topic (default: %(default)s)",
    }
}


def replay(run: Run) -> dict:
    """Replay quarantined messages into bronze if they can now be decoded."""
    return {
        "recovered": replay_quarantine(
            run.lake, run.registry, run.args.table, run.topic(run.args.table)
        )
    }


def snapshot(run: Run) -> dict:
    """Bootstrap a table's change log by appending its latest dump as snapshot read events."""
    table = run.args.table
    latest_dump = latest_snapshot(run.spark.read.parquet(run.args.dumps))
    return {
        "events": run.lake.bronze(table).append(snapshot_as_changes(latest_dump, table))
    }


def repair(run: Run) -> dict:
    """Append repair events that reconcile a table's change log with its latest dump."""
    table = run.args.table
    dumps = run.spark.read.parquet(run.args.dumps)
    repair_events = build_repair_events(
        run.lake.bronze(table).read(), dumps, run.keys[table], table
    )
    return {"repairs": run.lake.bronze(table).append(repair_events)}


def undo(run: Run) -> dict:
    """Write a copy of a table with the commits in a time window rolled back, along with the compensating events."""
    args = run.args
    result = undo_window(
        run.lake.bronze(args.table).read(),
        run.keys[args.table],
        args.start,
        args.end,
        args.output,
    )
    return {
        "output": args.output,
        "corrections": dict(result.corrections.groupBy("op").count().collect()),
    }


def publish(run: Run) -> dict:
    """Convert table dumps into a feed of CDC messages: a snapshot, then inserts, updates and deletes."""
    table = run.args.table
    topic = run.topic(run.args.table)
    schemas = [
        run.registry.subject(get_subject(topic)).newest
        for get_subject in (key_subject, value_subject)
    ]
    events = capture_changes(
        run.spark.read.parquet(run.args.dumps),
        run.keys[table],
        table,
        with_snapshot=True,
    )
    to_messages(events, topic, *schemas, run.args.partitions).write.parquet(
        run.args.output
    )
    return {"output": run.args.output}


def compact(run: Run) -> dict:
    """Write a compacted copy of a table's change log, dropping old events not needed for its current state."""
    table = run.args.table
    compacted_log = compact_bronze(
        run.lake.bronze(table).read(),
        run.keys[table],
        run.args.keep_from,
        run.args.output,
    )
    return {"output": run.args.output, "events": compacted_log.count()}


def erase(run: Run) -> dict:
    """Copy a table's change log, erasing the PII of deleted rows."""
    erase_deleted(
        run.lake.bronze(run.args.table).read(),
        run.keys[run.args.table],
        run.args.fields,
        run.args.output,
    )
    return {"output": run.args.output}


def erase_warehouse(run: Run) -> dict:
    """Copy the warehouse table, erasing the PII of deleted customers."""
    logs = run.lake.read_logs(["customers", "orders"])
    erase_from_gold(
        run.warehouse_rows(), logs["customers"], logs["orders"], run.args.output
    )
    return {"output": run.args.output}


def validate(run: Run) -> dict:
    """Validate the silver tables, splitting them into valid and quarantined rows."""
    validated_tables = validate_silver(
        run.spark, run.lake.read_silver(), run.args.output
    )
    return {
        table: dict(df.groupBy("verdict").count().collect())
        for table, df in validated_tables.items()
    }


def unused(run: Run) -> dict:
    """List orphaned subdirectories left in a stream's table by failed or superseded writes. Nothing is deleted."""
    return {"folders": AtomicParquetTable(run.spark, run.args.folder).unused_folders()}


COMMANDS = [
    Command(replay, TABLE_OPTIONS | LAKE_OPTIONS | REGISTRY_OPTIONS),
    Command(snapshot, TABLE_OPTIONS | LAKE_OPTIONS | _DUMP_OPTIONS),
    Command(repair, TABLE_OPTIONS | LAKE_OPTIONS | KEY_MAP_OPTIONS | _DUMP_OPTIONS),
    Command(
        undo,
        TABLE_OPTIONS
        | LAKE_OPTIONS
        | KEY_MAP_OPTIONS
        | _WINDOW_OPTIONS
        | OUTPUT_OPTIONS,
    ),
    Command(
        publish,
        TABLE_OPTIONS
        | KEY_MAP_OPTIONS
        | _DUMP_OPTIONS
        | REGISTRY_OPTIONS
        | _PARTITION_OPTIONS
        | OUTPUT_OPTIONS,
    ),
    Command(
        compact,
        TABLE_OPTIONS
        | LAKE_OPTIONS
        | KEY_MAP_OPTIONS
        | _KEEP_FROM_OPTIONS
        | OUTPUT_OPTIONS,
    ),
    Command(
        erase,
        TABLE_OPTIONS
        | LAKE_OPTIONS
        | KEY_MAP_OPTIONS
        | _FIELD_OPTIONS
        | OUTPUT_OPTIONS,
    ),
    Command(erase_warehouse, LAKE_OPTIONS | WAREHOUSE_OPTIONS | OUTPUT_OPTIONS),
    Command(validate, LAKE_OPTIONS | OUTPUT_OPTIONS),
    Command(unused, {"folder": {"help": "folder of the table"}}),
]
