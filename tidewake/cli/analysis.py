"""Commands that compute reports, audits, histories and models from a lake."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidewake.analytics import estimates, log_audits, reports, table_audits
from tidewake.analytics.customer_models import (
    predict_repeat_purchases,
    segment_customers,
)
from tidewake.analytics.product_models import (
    Recommender,
    forecast_demand,
    get_purchases,
)
from tidewake.analytics.schema_drift import schema_drift
from tidewake.cli.options import (
    FEED_OPTIONS,
    KEY_MAP_OPTIONS,
    LAKE_OPTIONS,
    REGISTRY_OPTIONS,
    RESULT_OPTIONS,
    TABLE_OPTIONS,
    TABLE_LIST_OPTIONS,
    Command,
    Options,
    Run,
    command_name,
    format_command_list,
)
from tidewake.operators.allocation import item_facts
from tidewake.operators.history import clean_changelog, field_changes, version_history
from tidewake.operators.star import order_summary
from tidewake.operators.state import state_by_log_position, state_with_deleted
from tidewake.operators.wire import route_topics
from tidewake.plans.catalog import all_plans


def _index_by_command_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {command_name(function): function for function in functions}


SILVER_REPORTS = _index_by_command_name(
    reports.executive_overview,
    reports.product_analytics,
    reports.customer_geography,
    reports.payment_and_shipping_mix,
    reports.daily_trend,
    reports.cohorts,
    reports.customer_growth,
    reports.customer_value,
    reports.product_pairs,
    estimates.category_reach,
    order_summary,
    item_facts,
    table_audits.amount_mismatches,
    table_audits.join_fanout,
)

LOG_REPORTS = _index_by_command_name(
    reports.fulfilment_times,
    reports.order_backlog,
    estimates.lag_percentiles,
    log_audits.redeliveries,
    log_audits.late_arrivals,
    log_audits.change_volume,
    log_audits.sequence_breaks,
    log_audits.summarize_transactions,
    table_audits.orphans,
)

TOPIC_REPORTS = _index_by_command_name(
    log_audits.reconcile_ingest,
    log_audits.offset_gaps,
    log_audits.split_keys,
    estimates.dominant_keys,
)

HISTORY_VIEWS = _index_by_command_name(
    version_history,
    field_changes,
    clean_changelog,
    state_with_deleted,
    state_by_log_position,
)

PLANS = all_plans()


def report(run: Run) -> dict:
    """Compute a report or an audit from the silver tables or the change logs."""
    name = run.args.name
    if name in SILVER_REPORTS:
        return run.deliver(SILVER_REPORTS[name](run.lake.read_silver()))
    return run.deliver(LOG_REPORTS[name](run.lake.read_logs()))


def inspect(run: Run) -> dict:
    """Audit the messages currently retained in the topics."""
    tables = run.args.tables
    messages = run.feed.read(run.spark, [run.topic(table) for table in tables])
    if (audit := TOPIC_REPORTS[run.args.name]) is not log_audits.reconcile_ingest:
        return run.deliver(audit(messages))
    routed = route_topics(
        messages, tables, run.args.topic_prefix, run.args.source_schema
    )
    return run.deliver(
        audit(routed, run.lake.read_logs(tables), run.lake.read_quarantines(tables))
    )


def drift(run: Run) -> dict:
    """Report which schema versions contain each source column, and how often messages include and populate it."""
    topics = {table: run.topic(table) for table in run.args.tables}
    return run.deliver(
        schema_drift(
            run.feed.read(run.spark, list(topics.values())), run.registry, topics
        )
    )


def history(run: Run) -> dict:
    """Compute a history view from a table's change log."""
    table = run.args.table
    return run.deliver(
        HISTORY_VIEWS[run.args.name](run.lake.bronze(table).read(), run.keys[table])
    )


def predict(run: Run) -> dict:
    """Train a model on the silver tables, save it and write its predictions."""
    silver = run.lake.read_silver(["orders", "items"])
    as_of = run.args.as_of
    model_path = run.args.model or run.lake.path("models", f"{run.args.name}-{as_of}")
    is_before_cutoff = col("order_date") < as_of
    models = {
        "segments": lambda: segment_customers(
            silver["orders"].where(is_before_cutoff), model_path
        ),
        "repeat-purchases": lambda: predict_repeat_purchases(
            silver["orders"], as_of, model_path
        ),
        "demand": lambda: forecast_demand(get_purchases(silver), as_of),
        "recommendations": lambda: Recommender.fit(
            get_purchases(silver).where(is_before_cutoff), model_path
        ).recommend(),
    }
    return run.deliver(models[run.args.name]())


def query(run: Run) -> dict:
    """Run a predefined query against a dataset directory."""
    return run.deliver(PLANS[run.args.name](run.spark, run.args.dataset))


def _make_name_argument(functions: Mapping[str, Callable]) -> Options:
    return {
        "name": {
            "choices": functions,
            "metavar": "name",
            "help": "one of the names below",
        }
    }


_MODEL_OPTIONS = {
    "name": {"choices": ["segments", "repeat-purchases", "demand", "recommendations"]},
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "learn from the orders before this date",
    },
    "--model": {
        "help": "a new folder for the model, if not <lake>/models/<name>-<date>"
    },
}

_DATASET_OPTIONS = {
    "--dataset": {
        "required": True,
        "help": "a folder with one Parquet file or folder per table",
    }
}

COMMANDS = [
    Command(
        report,
        _make_name_argument(SILVER_REPORTS | LOG_REPORTS)
        | LAKE_OPTIONS
        | RESULT_OPTIONS,
        format_command_list(SILVER_REPORTS | LOG_REPORTS),
    ),
    Command(
        inspect,
        _make_name_argument(TOPIC_REPORTS)
        | TABLE_LIST_OPTIONS
        | LAKE_OPTIONS
        | FEED_OPTIONS
        | RESULT_OPTIONS,
        format_command_list(TOPIC_REPORTS),
    ),
    Command(
        drift, TABLE_LIST_OPTIONS | FEED_OPTIONS | REGISTRY_OPTIONS | RESULT_OPTIONS
    ),
    Command(
        history,
        _make_name_argument(HISTORY_VIEWS)
        | TABLE_OPTIONS
        | LAKE_OPTIONS
        | KEY_MAP_OPTIONS
        | RESULT_OPTIONS,
        format_command_list(HISTORY_VIEWS),
    ),
    Command(predict, _MODEL_OPTIONS | LAKE_OPTIONS | RESULT_OPTIONS),
    Command(
        query,
        _make_name_argument(PLANS) | _DATASET_OPTIONS | RESULT_OPTIONS,
        format_command_list(PLANS),
    ),
]
