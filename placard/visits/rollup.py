"""Aggregation of violation-level rows into visits.

A *visit* is keyed by location, day and inspection type. The source table repeats a visit's score and outcome
on every violation row, so visit counts and score averages should be computed from this rollup.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    isnotnull,
    size,
    sort_array,
    when,
)

from placard.functions.dates import inspection_day, is_inspected
from placard.functions.grading import is_critical

VISIT_KEY = ("camis", "visit_day", "inspection_type")


def filter_visit_rows(inspections: DataFrame) -> DataFrame:
    """Keep the rows of actual inspections with a non-null location ID, and add ``visit_day``."""
    return inspections.filter(isnotnull("camis") & is_inspected()).withColumn(
        "visit_day", inspection_day()
    )


def visits_with_codes(inspections: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one row per visit, with its sorted distinct ``codes`` (bounded by the number of defined codes).

    This is a single aggregation, so Spark can prune the columns and aggregates that the caller doesn't use.
    ``per`` lists extra grouping columns, such as ``snapshot_date``.
    """
    codes = collect_set("violation_code")
    critical_codes = collect_set(when(is_critical(), col("violation_code")))
    visits = filter_visit_rows(inspections).groupBy(*per, *VISIT_KEY)
    return visits.agg(
        *[F.min(name).alias(name) for name in ("dba", "boro", "cuisine_description")],
        F.max("score").alias("score"),
        F.min("grade").alias("grade"),
        size(codes).cast("bigint").alias("code_count"),
        size(critical_codes).cast("bigint").alias("critical_count"),
        bool_or(col("action").eqNullSafe("Closed")).alias("closed"),
        sort_array(codes).alias("codes"),
    )


def inspection_visits(inspections: DataFrame) -> DataFrame:
    """Return one row per visit, with its score, grade, code counts and closure flag."""
    return visits_with_codes(inspections).drop("codes")


def get_visit_citations(inspections: DataFrame) -> DataFrame:
    """Return one row per visit and cited violation code."""
    citations = filter_visit_rows(inspections).filter(isnotnull("violation_code"))
    return citations.select(*VISIT_KEY, "violation_code").distinct()
