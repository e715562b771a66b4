"""Hotspot detection for low-grade locations using DBSCAN (Ester, Kriegel, Sander and Xu, 1996)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from placard.functions.grading import LOW_GRADES
from placard.operators.components import with_component
from placard.operators.joins import join_on
from placard.operators.proximity import (
    find_neighbours_within_radius,
    grid_cell_key,
    site,
)
from placard.runtime.scratch import materialize


def find_low_grade_hotspots(
    locations: DataFrame, radius_m: float = 200.0, min_points: int = 4
) -> DataFrame:
    """Return each location graded B or C with its hotspot ID and count of B or C ``neighbours`` within ``radius_m``.

    A location with at least ``min_points`` neighbours, including itself, is a core point. A hotspot is a
    connected component of core points, identified by their smallest location ID. Non-core points get the
    smallest hotspot ID among their core neighbours, or null if they have none.
    """
    points = materialize(
        locations.filter(col("grade").isin(*LOW_GRADES)).select(
            "camis", site().alias("site")
        )
    )
    sites = materialize(
        points.groupBy("site").agg(
            count("*").alias("weight"), F.min("camis").alias("first_camis")
        )
    )
    # A group of min_points mutual neighbours contains only core points, so one site can represent the group.
    neighbour_pairs = materialize(
        find_neighbours_within_radius(
            sites, radius_m, min_bundle=min_points
        ).withColumnRenamed("seeker", "site")
    )
    neighbour_counts = neighbour_pairs.groupBy("site").agg(
        F.sum("weight").alias("neighbours")
    )
    sites = materialize(
        sites.join(neighbour_counts, "site").withColumn(
            "is_core", col("neighbours") >= min_points
        )
    )

    # Core points in the same grid cell are all neighbours, so the graph needs only one node per cell.
    core_sites = sites.filter("is_core").select(
        "site", "first_camis", grid_cell_key(col("site"), radius_m).alias("patch")
    )
    core_neighbours = join_on(
        neighbour_pairs,
        core_sites.select(col("site").alias("target"), "patch"),
        ["target"],
    )
    reachable_cells = materialize(core_neighbours.select("site", "patch").distinct())
    edges = reachable_cells.withColumnRenamed("patch", "a").join(
        core_sites.withColumnRenamed("patch", "b"), "site"
    )

    cell_components = with_component(
        core_sites.groupBy("patch").agg(F.min("first_camis").alias("first_camis")),
        "patch",
        edges,
    )
    hotspots = cell_components.groupBy("component").agg(
        F.min("first_camis").alias("hotspot_id")
    )
    site_hotspots = (
        join_on(
            reachable_cells,
            join_on(cell_components, hotspots, ["component"]),
            ["patch"],
        )
        .groupBy("site")
        .agg(F.min("hotspot_id").alias("hotspot_id"))
    )
    labelled = join_on(points, sites.join(site_hotspots, "site", "left"), ["site"])
    return labelled.select("camis", "neighbours", "is_core", "hotspot_id")
