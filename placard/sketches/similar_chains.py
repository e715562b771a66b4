"""Similarity search for chains with the same recurring violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size, sort_array, when

from placard.operators.joins import join_on
from placard.operators.similar_sets import find_similar_sets
from placard.runtime.scratch import materialize


def build_chain_patterns(inspections: DataFrame, min_codes: int = 5) -> DataFrame:
    """Build each trade name's ``pattern``: the sorted codes cited at two or more of its locations.

    Patterns with fewer than ``min_codes`` codes are dropped.
    """
    shared_codes = (
        inspections.select("dba", "violation_code", "camis")
        .dropna()
        .groupBy("dba", "violation_code")
        .agg((F.min("camis") != F.max("camis")).alias("is_shared"))
        .filter("is_shared")
    )
    patterns = shared_codes.groupBy("dba").agg(
        sort_array(collect_list("violation_code")).alias("pattern")
    )
    return patterns.filter(size("pattern") >= min_codes)


def approx_similar_chains(inspections: DataFrame) -> DataFrame:
    """Return each chain's approximate nearest neighbor by pattern, with the exact similarity of the pair.

    Chains with identical patterns are paired directly, and patterns are deduplicated before the search.
    """
    chains = materialize(build_chain_patterns(inspections))
    patterns = chains.groupBy("pattern").agg(
        F.min("dba").alias("name"), F.max("dba").alias("last_name")
    )
    matches = patterns.join(
        find_similar_sets(patterns.select("name", col("pattern").alias("items"))),
        "name",
        "left",
    )

    has_exact_match = col("name") != col("last_name")
    exact_match = when(col("dba") == col("name"), col("last_name")).otherwise(
        col("name")
    )
    return join_on(chains, matches, ["pattern"]).select(
        "dba",
        when(has_exact_match, exact_match)
        .otherwise(col("similar"))
        .alias("similar_dba"),
        when(has_exact_match, 1.0).otherwise(col("similarity")).alias("similarity"),
    )
