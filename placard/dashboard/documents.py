"""One denormalized document per location, so that a public portal can serve a restaurant with a single lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    sort_array,
    struct,
    unix_date,
    when,
)

from placard.functions.grading import is_critical
from placard.grades.latest import aggregate_location_grades
from placard.locations.directory import location_directory
from placard.sources.warehouse import Table, Warehouse
from placard.visits.rollup import VISIT_KEY, filter_visit_rows

_DETAIL_COLUMNS = (
    "dba",
    "boro",
    "phone",
    "cuisine_description",
    "latitude",
    "longitude",
)


def _collect_visits(inspections: DataFrame) -> DataFrame:
    """Build each location's ``visits`` array. Pre-aggregation bounds array sizes by the distinct dates and codes."""
    score = F.max("score").alias("score")
    grade = F.min("grade").alias("grade")
    visit_violations = (
        filter_visit_rows(inspections)
        .groupBy(*VISIT_KEY, "violation_code")
        .agg(
            score,
            grade,
            bool_or(col("action").eqNullSafe("Closed")).alias("closed"),
            F.min("violation_description").alias("description"),
            bool_or(is_critical().eqNullSafe(True)).alias("critical"),
        )
    )
    violation = when(
        isnotnull("violation_code"), struct("violation_code", "description", "critical")
    )
    violations = sort_array(collect_list(violation)).alias("violations")
    # Repartition by location so that both remaining aggregations share one shuffle.
    by_visit = visit_violations.repartition("camis").groupBy(*VISIT_KEY)
    visits = by_visit.agg(score, grade, bool_or("closed").alias("closed"), violations)

    visit = struct(*visits.drop("camis").columns).alias("visit")
    sortable_visit = struct(
        -unix_date("visit_day"), isnull("inspection_type"), "inspection_type", visit
    )
    return visits.groupBy("camis").agg(
        sort_array(collect_list(sortable_visit))["visit"].alias("visits")
    )


def location_documents(inspections: DataFrame) -> DataFrame:
    """Return each location's details, posted grade and visits (newest first) with nested violations."""
    return (
        location_directory(inspections)
        .join(aggregate_location_grades(inspections), "camis", "left")
        .join(_collect_visits(inspections), "camis", "left")
        .select(
            "camis",
            *_DETAIL_COLUMNS,
            "grade",
            coalesce("visits", array()).alias("visits")
        )
    )


def export_location_documents(inspections: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the export in the returned table's directory with UTF-8 JSON Lines, one location per line."""
    return warehouse.table("location_documents", file_format="json").replace(
        location_documents(inspections)
    )
