"""Find each location's most recent graded inspection.

A location (``camis``) is inspected many times, but its current status comes from the latest visit with a
posted grade. The grade is only used to select the date: every gradable row on that date is included in the
result, regardless of its own grade.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, month, struct, year

from placard.functions.dates import inspection_day, parse_date
from placard.functions.grading import (
    MAX_A_SCORE,
    best_posted_grade,
    is_gradable,
    is_graded,
)
from placard.operators.joins import join_on, apply_bloom_filter


def with_calendar_columns(inspections: DataFrame) -> DataFrame:
    """Truncate ``inspection_date`` to a date and add year and month columns. Unparseable strings become null."""
    is_string = dict(inspections.dtypes)["inspection_date"] == "string"
    day = parse_date(col("inspection_date")) if is_string else inspection_day()
    calendar_columns = {
        "inspection_date": day,
        "inspection_year": year(day),
        "inspection_month": month(day),
    }
    return inspections.withColumns(calendar_columns)


def filter_gradable(
    inspections: DataFrame, max_initial_score: int = MAX_A_SCORE
) -> DataFrame:
    """Keep rows that are eligible for a grade and have a non-null location and date."""
    has_location_and_date = (
        col("camis").isNotNull() & col("inspection_date").isNotNull()
    )
    return inspections.filter(has_location_and_date & is_gradable(max_initial_score))


def filter_graded(inspections: DataFrame) -> DataFrame:
    """Keep gradable rows that have a posted grade."""
    return filter_gradable(inspections).filter(is_graded())


def latest_graded_date(inspections: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each location's latest graded date as ``inspection_date``."""
    graded = filter_graded(with_calendar_columns(inspections))
    return graded.groupBy(*per, "camis").agg(
        F.max("inspection_date").alias("inspection_date")
    )


def filter_latest_candidates(inspections: DataFrame) -> DataFrame:
    """Use a Bloom filter to select a superset of the ``latest_grade`` rows without shuffling full rows.

    This prefilter does not change the result of ``latest_grade``. It is worthwhile when most columns are needed.
    """
    gradable = filter_gradable(with_calendar_columns(inspections))
    return apply_bloom_filter(
        gradable, latest_graded_date(inspections), ["camis", "inspection_date"]
    )


def latest_grade(inspections: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return all gradable rows on each location's latest graded date, with year and month columns.

    Duplicates are preserved, and locations that were never graded are excluded. ``per`` lists additional
    grouping columns, such as ``snapshot_date``; each group is processed independently.

    A window over ``camis`` would save a narrow scan, but would put all rows of a location into one task.
    The aggregation combines them before the shuffle, and the join can be split across tasks.
    """
    gradable = filter_gradable(with_calendar_columns(inspections))
    latest_dates = latest_graded_date(inspections, per)
    return join_on(
        gradable, latest_dates, [*per, "camis", "inspection_date"], "left_semi"
    )


def aggregate_gradable_days(
    inspections: DataFrame, per: Sequence[str] = (), **metrics: Column
) -> DataFrame:
    """Aggregate gradable rows by location and ``day``, computing the ``grade`` (if any) and ``metrics``."""
    grouped = filter_gradable(inspections).groupBy(
        *per, "camis", inspection_day().alias("day")
    )
    return grouped.agg(
        best_posted_grade().alias("grade"),
        *[expr.alias(name) for name, expr in metrics.items()]
    )


def select_latest_graded_day(
    daily_grades: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Select each location's latest graded row from ``aggregate_gradable_days``, with ``day`` as ``latest_day``."""
    metric_columns = daily_grades.drop(*per, "camis", "day").columns
    latest_record = max_by(
        struct(col("day").alias("latest_day"), *metric_columns), "day"
    )
    by_location = daily_grades.filter(col("grade").isNotNull()).groupBy(*per, "camis")
    return by_location.agg(latest_record.alias("newest")).select(
        *per, "camis", "newest.*"
    )


def aggregate_location_grades(
    inspections: DataFrame, per: Sequence[str] = (), **metrics: Column
) -> DataFrame:
    """Return ``latest_day``, ``grade`` and ``metrics`` over the latest-grade rows of each graded location.

    Equivalent to grouping ``latest_grade`` by location, but uses a single scan and no join.
    """
    return select_latest_graded_day(
        aggregate_gradable_days(inspections, per, **metrics), per
    )
