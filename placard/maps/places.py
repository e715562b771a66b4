"""Grid aggregation and nearest-neighbour search for graded locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
)

from placard.functions.display import GRADE_COLORS, OTHER_COLOR, grade_color
from placard.functions.grading import LOW_GRADES
from placard.grades.latest import aggregate_location_grades
from placard.locations.directory import location_directory
from placard.operators.proximity import find_nearest_targets, site
from placard.runtime.scratch import materialize


def graded_places(inspections: DataFrame) -> DataFrame:
    """Return the cuisine, numeric coordinates and latest ``grade`` of each graded location that has coordinates."""
    directory = location_directory(inspections).select(
        "camis", "cuisine_description", "latitude", "longitude"
    )
    grades = aggregate_location_grades(inspections).select("camis", "grade")
    return directory.filter(isnotnull("latitude")).join(grades, "camis")


def map_grid_cells(
    locations: DataFrame, cells_per_degree: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compute location counts by marker colour and mean coordinates for each cell at each grid resolution."""
    resolution = col("cells_per_degree")
    cells = locations.withColumn(
        "cells_per_degree", explode(lit(list(cells_per_degree)))
    ).groupBy(
        resolution,
        floor(col("latitude") * resolution).cast("int").alias("cell_y"),
        floor(col("longitude") * resolution).cast("int").alias("cell_x"),
    )
    colors = [*GRADE_COLORS.values(), OTHER_COLOR]
    return cells.agg(
        count("*").alias("locations"),
        *[
            count_if(grade_color(col("grade")) == color).alias(color)
            for color in colors
        ],
        avg("latitude").alias("latitude"),
        avg("longitude").alias("longitude"),
    )


def find_nearest_a_grade(
    locations: DataFrame, k: int = 3, radius_m: float = 1000.0
) -> DataFrame:
    """For each location graded B or C, find the ``k`` nearest A-graded ones of the same cuisine within ``radius_m``."""
    cuisine_col = "cuisine_description"
    locations = materialize(locations.filter(isnotnull(cuisine_col)))

    def select_by_grade(role: str, *grades: str) -> DataFrame:
        filtered = locations.filter(col("grade").isin(*grades))
        return filtered.select(
            cuisine_col, col("camis").alias(f"{role}_id"), site().alias(role)
        )

    nearest = find_nearest_targets(
        select_by_grade("seeker", *LOW_GRADES),
        select_by_grade("target", "A"),
        k,
        radius_m,
        [cuisine_col],
    )
    return nearest.withColumnsRenamed(
        {"seeker_id": "camis", "target_id": "nearby_camis"}
    )
