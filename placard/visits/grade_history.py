"""Grade changes over time. Per-location window partitions hold one row per graded day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    datediff,
    explode,
    isnotnull,
    isnull,
    last_day,
    lead,
)

from placard.grades.latest import filter_graded, aggregate_gradable_days
from placard.operators.counts import count_by, share_within
from placard.runtime.scratch import materialize


def _get_graded_days(inspections: DataFrame) -> DataFrame:
    """Return each location's graded days, with the ``next_day`` and ``next_grade`` that followed."""
    window = Window.partitionBy("camis").orderBy("day")
    graded_days = aggregate_gradable_days(
        filter_graded(inspections), boro=F.min("boro")
    )
    return graded_days.withColumns(
        {f"next_{name}": lead(name).over(window) for name in ("day", "grade")}
    )


def grade_transitions(inspections: DataFrame) -> DataFrame:
    """Compute the count, share and mean interval in days of each grade-to-grade transition."""
    transitions = (
        _get_graded_days(inspections)
        .filter(isnotnull("next_day"))
        .groupBy(col("grade").alias("from_grade"), col("next_grade").alias("to_grade"))
        .agg(
            count("*").alias("moves"),
            avg(datediff("next_day", "day")).alias("mean_days"),
        )
    )
    share = share_within("moves", "from_grade")
    return transitions.select(
        "from_grade", "to_grade", "moves", share.alias("share"), "mean_days"
    )


def count_grades_at_month_end(inspections: DataFrame) -> DataFrame:
    """Count locations per borough and grade at the end of every month in which a grade was issued.

    Grades in effect for the same range of months are pre-aggregated, so only those counts, not the
    individual locations, are exploded into one row per month.
    """
    span_columns = [last_day("day").alias("start"), last_day("next_day").alias("end")]
    span_counts = materialize(
        count_by(_get_graded_days(inspections), "boro", "grade", *span_columns)
    )
    month_end = col("month_end")
    monthly_counts = (
        span_counts.withColumn(
            "month_ends", span_counts.agg(collect_set("start")).scalar()
        )
        .withColumn("month_end", explode("month_ends"))
        .filter(
            (col("start") <= month_end) & (isnull("end") | (month_end < col("end")))
        )
        .groupBy("month_end", "boro", "grade")
        .agg(F.sum("count").alias("location_count"))
    )
    return monthly_counts.withColumn(
        "share", share_within("location_count", "month_end", "boro")
    )
