"""Compute the latest grades and their summaries as of each snapshot."""

import datetime as dt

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
    lag,
    lead,
    lit,
    size,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.types import StructType

from placard.functions.dates import date_literal
from placard.functions.grading import PENDING_GRADES, best_posted_grade, is_graded
from placard.grades.latest import latest_grade, aggregate_location_grades
from placard.grades.summaries import TOP_K
from placard.history.timeline import Timeline
from placard.operators.counts import count_by, rank_within, top_k_with_ties
from placard.runtime.scratch import delete_materialized, materialize
from placard.sources.snapshots import (
    read_snapshots,
    list_snapshot_dates,
    filter_snapshots_by_date,
    filter_snapshots_after,
    write_snapshots,
)
from placard.sources.warehouse import KeyedTable, Warehouse
from placard.visits.rollup import VISIT_KEY, filter_visit_rows

_RESULT_COLUMNS = ("latest_day", "grade", "score", "code_count")

BORO_TOP_BY_DATE = "boro_top_by_date"
_BORO_TOP_SCHEMA = (
    "snapshot_date date, boro string, violation_code string, count bigint, rank int"
)


def current_grades(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each location's latest grade and the snapshot date on which it last changed."""
    schema = "camis string, latest_day date, grade string, score bigint, code_count bigint, updated_on date"
    return KeyedTable(warehouse, "current_grades", schema, ["camis"])


def _compute_grade_changes(grades: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the inserts, updates and deletes between consecutive snapshots of ``grades``."""
    window = Window.partitionBy("camis").orderBy("snapshot_date")
    previous_record = lag(struct("snapshot_date", *_RESULT_COLUMNS)).over(window)
    expected_if_unchanged = struct(
        timeline.previous().alias("snapshot_date"), *_RESULT_COLUMNS
    )
    flagged = grades.withColumns(
        {
            "differs": ~previous_record.eqNullSafe(expected_if_unchanged),
            "leaves": ~timeline.following().eqNullSafe(
                lead("snapshot_date").over(window)
            ),
        }
    )
    is_deleted = col("deleted")
    return (
        flagged.withColumn("deleted", explode(lit([False, True])))
        .filter(when(is_deleted, col("leaves")).otherwise(col("differs")))
        .withColumn(
            "snapshot_date",
            when(is_deleted, timeline.following()).otherwise(col("snapshot_date")),
        )
        .drop("differs", "leaves")
    )


def latest_grade_upsert(snapshots: DataFrame, warehouse: Warehouse) -> KeyedTable:
    """Upsert new snapshots into ``current_grades`` in date order, writing only changed rows.

    Changes for all snapshots are computed in one pass but committed one date at a time, so a restart resumes
    after the last committed date.
    """
    table = current_grades(warehouse)
    last_applied_date = table.progress()
    unapplied = filter_snapshots_after(snapshots, last_applied_date)
    new_dates = list_snapshot_dates(unapplied)
    if not new_dates:
        return table

    code_count = size(collect_set("violation_code")).cast("bigint")
    grades = aggregate_location_grades(
        unapplied, per=["snapshot_date"], score=F.max("score"), code_count=code_count
    )
    dates = list(new_dates)
    if last_applied_date:
        dates.append(dt.date.fromisoformat(last_applied_date))
        stored = table.read().select(
            date_literal(dates[-1]).alias("snapshot_date"), "camis", *_RESULT_COLUMNS
        )
        grades = grades.unionByName(stored)

    changes = materialize(
        _compute_grade_changes(grades, Timeline(dates)).sortWithinPartitions(
            "snapshot_date"
        )
    )
    for day in new_dates:
        table.upsert(
            filter_snapshots_by_date(changes, day).withColumnRenamed(
                "snapshot_date", "updated_on"
            ),
            day.isoformat(),
        )
    delete_materialized(changes)
    return table


def yearly_count_deltas(snapshots: DataFrame) -> DataFrame:
    """Compute count deltas by code and year between consecutive snapshots. The first has a baseline of zero."""
    group_columns = ["snapshot_date", "violation_code", "inspection_year"]
    counts = count_by(latest_grade(snapshots, per=["snapshot_date"]), *group_columns)
    aligned_counts = Timeline.of(snapshots).before_and_after(counts)
    compared = aligned_counts.groupBy(*group_columns).agg(
        F.sum(when(col("is_after"), 0).otherwise(col("count"))).alias("count_before"),
        F.sum(when(col("is_after"), col("count")).otherwise(0)).alias("count_after"),
    )
    return compared.withColumn(
        "delta", col("count_after") - col("count_before")
    ).filter(col("delta") != 0)


def backfill_boro_top(
    snapshots: DataFrame, warehouse: Warehouse, k: int = TOP_K
) -> None:
    """Backfill each borough's top codes, overwriting only the partitions for the dates in ``snapshots``."""
    counts = count_by(
        latest_grade(snapshots, per=["snapshot_date"]),
        "snapshot_date",
        "boro",
        "violation_code",
    )
    top_codes = materialize(
        top_k_with_ties(rank_within(counts, "snapshot_date", "boro"), k)
    )
    write_snapshots(
        top_codes, warehouse.path(BORO_TOP_BY_DATE), list_snapshot_dates(snapshots)
    )
    delete_materialized(top_codes)


def get_boro_rank_changes(warehouse: Warehouse, timeline: Timeline) -> DataFrame:
    """Return the stored top codes with their rank in the previous snapshot, or null if not a top code then.

    The previous rank is computed on read, so rebuilding one partition cannot leave the next one stale.
    """
    top_codes = read_snapshots(
        warehouse.spark,
        warehouse.path(BORO_TOP_BY_DATE),
        StructType.fromDDL(_BORO_TOP_SCHEMA),
    )
    window = Window.partitionBy("boro", "violation_code").orderBy("snapshot_date")
    was_top_code = lag("snapshot_date").over(window) == timeline.previous()
    return top_codes.withColumn(
        "previous_rank", when(was_top_code, lag("rank").over(window))
    )


def pending_grade_outcomes(snapshots: DataFrame) -> DataFrame:
    """Summarize the final grade, time to resolution and score change of visits published as "grade pending".

    ``final_grade`` is the first letter grade in a later snapshot, or null if the visit never received one.
    """
    record = struct("snapshot_date", "grade", "score")
    grouped = (
        filter_visit_rows(snapshots)
        .filter(is_graded())
        .groupBy(*VISIT_KEY, "snapshot_date")
    )
    is_pending = col("grade").isin(*PENDING_GRADES)
    is_resolved = ~is_pending & (col("snapshot_date") > col("pending.snapshot_date"))
    return (
        grouped.agg(best_posted_grade().alias("grade"), F.max("score").alias("score"))
        .withColumn(
            "pending",
            F.min(when(is_pending, record)).over(Window.partitionBy(*VISIT_KEY)),
        )
        .filter(isnotnull("pending"))
        .groupBy(*VISIT_KEY, "pending")
        .agg(F.min(when(is_resolved, record)).alias("final"))
        .groupBy(
            col("pending.grade").alias("pending_grade"),
            col("final.grade").alias("final_grade"),
        )
        .agg(
            count("*").alias("visits"),
            avg(datediff("final.snapshot_date", "visit_day")).alias(
                "mean_days_to_settle"
            ),
            avg(try_subtract("final.score", "pending.score")).alias(
                "mean_score_change"
            ),
        )
    )
