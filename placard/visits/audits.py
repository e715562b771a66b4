"""Audits for potentially misleading published data: stale grades, lenient scores and reworded codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from placard.functions.grading import (
    MAX_A_SCORE,
    MAX_B_SCORE,
    best_posted_grade,
    is_gradable,
)
from placard.visits.rollup import filter_visit_rows


def overtaken_grades(inspections: DataFrame) -> DataFrame:
    """Return the locations that scored above the A cutoff or were closed after their latest graded visit.

    A failed initial inspection posts no grade, so the map keeps showing the old one until the re-inspection.
    """
    daily_results = (
        filter_visit_rows(inspections)
        .withColumn("grade", when(is_gradable(), col("grade")))
        .groupBy("camis", "visit_day")
        .agg(
            best_posted_grade().alias("grade"),
            F.max("score").alias("score"),
            bool_or(col("action").eqNullSafe("Closed")).alias("closed"),
        )
    )
    latest_grade = F.max(
        when(isnotnull("grade"), struct(col("visit_day").alias("graded_day"), "grade"))
    )
    is_failed_or_closed = (col("score") > MAX_A_SCORE) | col("closed")
    return (
        daily_results.withColumn(
            "posted", latest_grade.over(Window.partitionBy("camis"))
        )
        .filter((col("visit_day") > col("posted.graded_day")) & is_failed_or_closed)
        .groupBy("camis", "posted.graded_day", "posted.grade")
        .agg(
            F.min("visit_day").alias("overtaken_on"),
            F.max("score").alias("worst_score"),
            bool_or("closed").alias("was_closed"),
        )
    )


def grade_cutoff_bunching(visits: DataFrame, margin: int = 2) -> DataFrame:
    """Compare the number of visits that narrowly met and narrowly missed each cutoff, per borough and year.

    Only scores within ``margin`` points of a cutoff count. The score distribution should decline smoothly,
    so a ``ratio`` far above 1 suggests that inspectors reduce scores to avoid giving the lower grade.
    """
    above_cutoff = col("score") > col("cutoff")
    num_met = count_if(~above_cutoff)
    num_missed = count_if(above_cutoff)
    return (
        visits.withColumn("cutoff", explode(lit([MAX_A_SCORE, MAX_B_SCORE])))
        .filter(
            col("score").between(col("cutoff") - margin + 1, col("cutoff") + margin)
        )
        .groupBy("boro", year("visit_day").alias("inspection_year"), "cutoff")
        .agg(
            num_met.alias("just_made"),
            num_missed.alias("just_missed"),
            try_divide(num_met, num_missed).alias("ratio"),
        )
    )


def violation_wording_history(inspections: DataFrame) -> DataFrame:
    """Return the date range of each description of each code, to help trace trend breaks to rule changes.

    The current description is the most recently cited; ties go to the most cited, then the first in sort order.
    """
    descriptions = (
        filter_visit_rows(inspections)
        .dropna(subset=["violation_code", "violation_description"])
        .groupBy("violation_code", "violation_description")
        .agg(
            F.min("visit_day").alias("first_day"),
            F.max("visit_day").alias("last_day"),
            count("*").alias("count"),
        )
    )
    recency_window = Window.partitionBy("violation_code").orderBy(
        desc("last_day"), desc("count"), "violation_description"
    )
    return descriptions.withColumn("is_current", row_number().over(recency_window) == 1)
