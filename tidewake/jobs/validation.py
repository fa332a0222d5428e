"""Data quality validation between the silver and gold layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when

from tidewake.operators.star import Silver
from tidewake.operators.tables import Tables
from tidewake.session import run_concurrently
from tidewake.shop import KEYS, PARENTS

_AMOUNT_COLUMNS = {
    "orders": "total_amount",
    "items": "price",
    "payments": "payment_amount",
}
_TEXT_COLUMNS = {
    "customers": "customer_name",
    "items": "item_name",
    "payments": "payment_method",
    "shippings": "shipping_method",
}


def get_validation_rules(table: str) -> dict[str, str]:
    """Return a shop table's rules, mapping each rule name to a SQL predicate that matches violating rows."""
    rules = {"null_id": f"{KEYS[table]} IS NULL", "null_time": "event_ts_ms IS NULL"}
    if parent := PARENTS.get(table):
        rules["null_reference"] = f"{KEYS[parent]} IS NULL"
    if amount_col := _AMOUNT_COLUMNS.get(table):
        rules.update(
            null_amount=f"{amount_col} IS NULL", negative_amount=f"{amount_col} < 0"
        )
    if text_col := _TEXT_COLUMNS.get(table):
        rules["blank_text"] = f"{text_col} IS NULL OR trim({text_col}) = ''"
    return rules


def validate_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``violations`` (failed rules in alphabetical order) and ``verdict`` (``valid`` or ``quarantine``)."""
    violations = concat_ws(
        ",", *[when(expr(rules[name]), name) for name in sorted(rules)]
    )
    verdict = when(violations == "", "valid").otherwise("quarantine")
    return df.withColumns({"violations": violations, "verdict": verdict})


def validate_silver(
    spark: SparkSession, silver: Silver, output_dir: str
) -> dict[str, DataFrame]:
    """Validate each table and write it to a new directory, partitioned by ``verdict``.

    A single write produces both ``<table>/verdict=valid`` and ``<table>/verdict=quarantine``, so every row lands in
    exactly one partition. Returns the validated tables, read back from storage.
    """

    def validate_table(table: str) -> DataFrame:
        validated_df = validate_rows(silver[table], get_validation_rules(table))
        path = f"{output_dir}/{table}"
        validated_df.write.partitionBy("verdict").parquet(path)
        return spark.read.schema(validated_df.schema).parquet(path)

    return run_concurrently(spark, validate_table, silver.tables)


def get_valid_rows(validated: Tables) -> Silver:
    """Return the rows that passed validation, as input for the gold layer."""
    is_valid = col("verdict") == "valid"
    return Silver(
        {
            table: df.where(is_valid).drop("violations", "verdict")
            for table, df in validated.items()
        }
    )
