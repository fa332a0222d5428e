"""Monetary amount expressions. Amounts stay decimal, so sums are exact regardless of aggregation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

TOTAL_TYPE = "decimal(22,2)"


def cast_to_total_type(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return cast_to_total_type(F.sum(amount))
