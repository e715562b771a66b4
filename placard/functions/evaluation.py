"""Helpers that control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, and only for rows that reach this step.

    Spark inlines a regular column's expression into every downstream filter on it and pushes those filters
    towards the scan. A generator acts as an optimization barrier, even when it yields a single row.
    """
    return explode(array(expr))
