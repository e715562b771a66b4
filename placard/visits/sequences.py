"""Event sequence analyses per location.

Rows are aggregated by day before any window function, so the number of calendar days bounds partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    last,
    row_number,
    struct,
    substring_index,
    when,
)

from placard.functions.grading import (
    INITIAL_INSPECTION,
    MAX_A_SCORE,
    REINSPECTION,
    is_inspection_kind,
)
from placard.visits.rollup import filter_visit_rows, visits_with_codes


def find_reinspection_outcomes(inspections: DataFrame) -> DataFrame:
    """Match each failed initial inspection to its programme's next re-inspection on a later day, if any."""
    visits = visits_with_codes(
        inspections.filter(is_inspection_kind(INITIAL_INSPECTION, REINSPECTION))
    ).withColumns(
        {
            "programme": substring_index("inspection_type", " / ", 1),
            "is_followup": is_inspection_kind(REINSPECTION),
        }
    )
    # Sort by day descending, initial visits first, so the frame's last follow-up is the earliest on a later day.
    descending_window = Window.partitionBy("camis", "programme").orderBy(
        desc("visit_day"), "is_followup"
    )
    followup_struct = when(col("is_followup"), struct("visit_day", "score", "codes"))
    paired = visits.withColumn(
        "followup", last(followup_struct, ignorenulls=True).over(descending_window)
    )
    return paired.filter(~col("is_followup") & (col("score") > MAX_A_SCORE)).select(
        "camis",
        "programme",
        col("visit_day").alias("initial_day"),
        col("score").alias("initial_score"),
        col("followup.visit_day").alias("followup_day"),
        col("followup.score").alias("followup_score"),
        datediff("followup.visit_day", "visit_day").alias("wait_days"),
        array_size(array_intersect("codes", "followup.codes"))
        .cast("bigint")
        .alias("repeated_codes"),
    )


def find_repeat_violation_streaks(
    inspections: DataFrame, min_length: int = 2
) -> DataFrame:
    """Find the streaks of consecutive scored days on which a location was cited for the same code."""
    scored_days = (
        filter_visit_rows(inspections)
        .filter(isnotnull("score"))
        .groupBy("camis", "visit_day")
        .agg(collect_set("violation_code").alias("codes"))
        .withColumn(
            "day_number",
            row_number().over(Window.partitionBy("camis").orderBy("visit_day")),
        )
    )
    # Gaps and islands: the number of earlier scored days without the code is constant within a streak.
    citation_number = row_number().over(
        Window.partitionBy("camis", "violation_code").orderBy("visit_day")
    )
    streaks = (
        scored_days.withColumn("violation_code", explode("codes"))
        .withColumn("days_without", col("day_number") - citation_number)
        .groupBy("camis", "violation_code", "days_without")
        .agg(
            F.min("visit_day").alias("first_day"),
            F.max("visit_day").alias("last_day"),
            count("*").alias("streak_length"),
        )
    )
    return streaks.filter(col("streak_length") >= min_length).drop("days_without")


def find_closure_episodes(inspections: DataFrame) -> DataFrame:
    """Find each period from a location's closure to its reopening, if any. Within a day, closures sort first."""
    events = (
        filter_visit_rows(inspections)
        .filter(col("action").isin("Closed", "Reopened"))
        .select("camis", "visit_day", (col("action") == "Reopened").alias("reopens"))
        .distinct()
    )
    # Each reopening ends a group of events; a group that contains a closure is an episode.
    window = (
        Window.partitionBy("camis")
        .orderBy("visit_day", "reopens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closed_day = F.min("visit_day")
    reopened_day = F.max(when(col("reopens"), col("visit_day")))
    event_groups = (
        events.withColumn("stretch", count_if("reopens").over(window))
        .groupBy("camis", "stretch")
        .agg(
            closed_day.alias("closed_day"),
            reopened_day.alias("reopened_day"),
            datediff(reopened_day, closed_day).alias("days_closed"),
            count_if(~col("reopens")).alias("closed_events"),
        )
    )
    return event_groups.filter(col("closed_events") > 0).drop("stretch")
