"""Entry points that run the map jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placard.locations.directory import location_directory
from placard.maps.hotspots import find_low_grade_hotspots
from placard.maps.placement import missing_position_fill
from placard.maps.places import graded_places, map_grid_cells, find_nearest_a_grade
from placard.sources.inputs import read_inspections


def run_map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin graded locations into grid cells of 1, 0.1 and 0.01 degrees and count them by marker colour.

    Zoomed-out maps render these cells instead of one marker per location.
    """
    return map_grid_cells(graded_places(read_inspections(spark, data_dir)))


def run_nearest_a_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three A-graded alternatives of the same cuisine within 1 km of each location graded B or C."""
    return find_nearest_a_grade(graded_places(read_inspections(spark, data_dir)))


def run_low_grade_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations graded B or C using DBSCAN with a 200-metre radius.

    A cluster suggests a shared cause, such as a pest infestation across a block.
    """
    return find_low_grade_hotspots(graded_places(read_inspections(spark, data_dir)))


def run_missing_position_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates with the median of locations sharing the same address, street or zip code.

    Locations without coordinates would otherwise be silently dropped from the map.
    """
    return missing_position_fill(location_directory(read_inspections(spark, data_dir)))
