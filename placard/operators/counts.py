"""Grouped row counts, with ranks, totals and proportions.

These window functions are intended for aggregated counts, where a group has one row per code, grade or season
regardless of input size. To number raw rows, see ``operators.numbering``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    rank,
    struct,
)


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row ``count`` per combination of ``keys``, including null keys and duplicate rows."""
    return df.groupBy(*keys).count()


def rank_within(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add each row's ``rank`` within its group by descending ``count``. Ties share a rank and leave gaps."""
    return counts.withColumn(
        "rank", rank().over(Window.partitionBy(*group_cols).orderBy(desc("count")))
    )


def top_k_with_ties(ranked: DataFrame, k: int) -> DataFrame:
    """Return rows with ``rank`` <= ``k``. Ties at the cutoff can yield more than ``k`` rows per group."""
    return ranked.filter(col("rank") <= k)


def total_within(value_col: str | Column, *group_cols: str) -> Column:
    """Return the sum of ``value_col`` over each row's group."""
    return F.sum(value_col).over(Window.partitionBy(*group_cols))


def share_within(value_col: str, *group_cols: str, whole: float = 1.0) -> Column:
    """Return ``value_col`` as a proportion of its group total, scaled so that each group sums to ``whole``."""
    return whole * col(value_col) / total_within(value_col, *group_cols)


def as_map(key_col: str, value_col: str = "count") -> Column:
    """Aggregate a group into a map of ``key_col`` to ``value_col``. Expects one row per key, e.g. year or season."""
    return map_from_entries(collect_list(struct(key_col, value_col)))


def explode_with_total(array_col: str) -> Column:
    """Explode ``array_col`` into one row per element, plus an extra null row.

    Grouping by this column gives the per-element counts and, under the null key, the total row count in one pass.
    """
    return explode(array_append(array_col, lit(None).cast("string")))
