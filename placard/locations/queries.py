"""Entry points that run the location and trade name jobs on a directory of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from placard.grades.queries import read_latest_grade
from placard.locations import chains, names
from placard.locations.brands import resolve_brands
from placard.locations.directory import location_directory, overdue_locations
from placard.locations.duplicates import find_duplicate_locations
from placard.sources.inputs import read_input, read_inspections


def _read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "name_stop_words")


def run_location_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per location with its latest known attributes and valid coordinates."""
    return location_directory(read_inspections(spark, data_dir))


def run_overdue_locations(
    spark: SparkSession, data_dir: str, today: str = "2024-10-01", max_days: int = 365
) -> DataFrame:
    """List each borough's locations that were never inspected or not inspected within ``max_days``."""
    return overdue_locations(
        read_inspections(spark, data_dir), dt.date.fromisoformat(today), max_days
    )


def run_trade_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw trade name to a normalized form shared by its spelling variants."""
    return names.trade_name_cleanup(
        read_inspections(spark, data_dir), _read_stop_words(spark, data_dir)
    )


def run_clean_chain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chain violations by normalized name, so spelling variants don't split a chain."""
    return names.clean_chain_violations(
        read_latest_grade(spark, data_dir), _read_stop_words(spark, data_dir)
    )


def run_trade_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster normalized names linked by single edits, using the most common spelling as the canonical name."""
    return names.cluster_trade_names(
        read_inspections(spark, data_dir), _read_stop_words(spark, data_dir)
    )


def run_chain_cuisine_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag locations whose cuisine is missing or differs from their chain's majority cuisine.

    These are most likely data entry errors, which distort the cuisine rankings.
    """
    return chains.chain_cuisine_mismatch(run_location_directory(spark, data_dir))


def run_operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations that are transitively linked by shared trade names or phone numbers.

    One owner often runs several brands, which the chain summaries don't capture.
    """
    return chains.find_operator_groups(run_location_directory(spark, data_dir))


def run_duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of location IDs with the same address and nearly identical names.

    Each pair is probably a single business that is double-counted in its chain.
    """
    return find_duplicate_locations(
        run_location_directory(spark, data_dir), _read_stop_words(spark, data_dir)
    )


def run_brand_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location to a brand, using match weights learned from the data.

    Shared phone numbers, addresses and cuisines determine whether similar names belong to the same brand.
    """
    return resolve_brands(
        run_location_directory(spark, data_dir), _read_stop_words(spark, data_dir)
    )
