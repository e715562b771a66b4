"""Entry points that run the approximate queries on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placard.sketches import distinct_locations, distributions
from placard.sketches.similar_chains import approx_similar_chains
from placard.sources.inputs import read_inspections
from placard.sources.warehouse import Warehouse
from placard.visits.queries import read_visits


def run_approx_chain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each chain's locations were cited for each code across all years, using sketches."""
    return distinct_locations.approx_chain_violations(read_inspections(spark, data_dir))


def run_approx_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store location sketches per code and month, and merge them into yearly and overall estimates.

    Later queries over a range of months only need to read the sketches.
    """
    table = distinct_locations.store_monthly_sketches(
        read_inspections(spark, data_dir), Warehouse.temporary(spark)
    )
    return distinct_locations.approx_location_rollup(table.read())


def run_approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of visit scores for each cuisine and year."""
    return distributions.approx_score_quantiles(read_visits(spark, data_dir))


def run_approx_frequent_chain_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (trade name, code) pairs that account for at least 0.1% of rows where both are non-null."""
    return distributions.approx_frequent_chain_codes(read_inspections(spark, data_dir))


def run_approx_similar_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each chain to its approximate nearest neighbor by overlap of recurring violation codes.

    Corrective actions that worked for one chain may also work for the other.
    """
    return approx_similar_chains(read_inspections(spark, data_dir))
