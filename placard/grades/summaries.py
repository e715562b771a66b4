"""Build the five summary tables. Each reads only the latest-grade table.

They therefore describe the current status of locations, not their history; ``visits.trends`` covers all visits.
Counts are row counts, and a null code, cuisine or borough forms its own group.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, grouping

from placard.functions.dates import season_of
from placard.operators.counts import count_by, rank_within, top_k_with_ties

TOP_K = 5
MIN_CHAIN_LOCATIONS = 2


def with_season(latest: DataFrame) -> DataFrame:
    """Add a ``season`` column derived from the inspection month."""
    return latest.withColumn("season", season_of(col("inspection_month")))


def cuisine_violation_rank(latest: DataFrame) -> DataFrame:
    """Count and rank violation codes within each cuisine."""
    return rank_within(
        count_by(latest, "cuisine_description", "violation_code"), "cuisine_description"
    )


def violations_per_year(latest: DataFrame) -> DataFrame:
    """Count rows by violation code and year. Missing combinations are not zero-filled."""
    return count_by(latest, "violation_code", "inspection_year")


def violations_per_season(latest: DataFrame) -> DataFrame:
    """Count rows by violation code and season, across all years."""
    return count_by(with_season(latest), "violation_code", "season")


def top_violations_per_boro(latest: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most frequent violation codes in each borough, including ties."""
    return top_k_with_ties(
        rank_within(count_by(latest, "violation_code", "boro"), "boro"), k
    )


def find_shared_violations(
    df: DataFrame, chain_column: str, min_locations: int, **totals: str
) -> DataFrame:
    """Return codes cited at ``min_locations`` or more locations of a chain, with the count as ``cited_locations``.

    ``totals`` maps output names to columns whose distinct values are counted over the whole chain. Both levels
    come from one grouping-sets aggregation, so the window that combines them processes one row per code.
    """
    grouped = df.filter(col(chain_column).isNotNull()).groupingSets(
        [[chain_column, "violation_code"], [chain_column]],
        chain_column,
        "violation_code",
    )
    counts = grouped.agg(
        (grouping("violation_code") == 1).alias("is_total"),
        count_distinct("camis").alias("cited_locations"),
        *[count_distinct(column).alias(name) for name, column in totals.items()],
    )
    chain_totals = {
        name: F.max(name).over(Window.partitionBy(chain_column)) for name in totals
    }
    is_shared = ~col("is_total") & (col("cited_locations") >= min_locations)
    return counts.withColumns(chain_totals).filter(is_shared).drop("is_total")


def chain_violations(
    latest: DataFrame, min_locations: int = MIN_CHAIN_LOCATIONS
) -> DataFrame:
    """Return codes shared across a chain (matched on exact trade name), with the chain's location count."""
    shared = find_shared_violations(
        latest, "dba", min_locations, TotalLocations="camis"
    )
    return shared.withColumnRenamed("cited_locations", "DistinctCount")


SUMMARY_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "cuisine_violation_rank": cuisine_violation_rank,
    "violations_per_year": violations_per_year,
    "violations_per_season": violations_per_season,
    "top_violations_per_boro": top_violations_per_boro,
    "chain_violations": chain_violations,
}
