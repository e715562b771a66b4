"""Comparisons of chains and individual locations by their latest scores. Scores are penalties: lower is better."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    median,
    sqrt,
    struct,
    try_divide,
    when,
)

from placard.functions.grading import is_critical
from placard.grades.latest import aggregate_location_grades
from placard.grades.summaries import MIN_CHAIN_LOCATIONS
from placard.operators.counts import count_by, explode_with_total, total_within
from placard.operators.joins import join_on
from placard.runtime.scratch import materialize


def chain_scorecard(
    latest_grades: DataFrame, min_locations: int = MIN_CHAIN_LOCATIONS
) -> DataFrame:
    """Return each chain's A-grade share, critical violation share, mean and median score, and worst branch.

    Branches are weighted equally, regardless of their violation count.
    """
    branches = (
        latest_grades.filter(col("dba").isNotNull())
        .groupBy("dba", "camis")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("grade") == "A").alias("has_a"),
            bool_or(is_critical()).alias("has_critical"),
        )
    )
    # Bitwise NOT reverses the score order like negation, but cannot overflow.
    score_desc_key = when(
        col("score").isNotNull(), struct(bitwise_not("score"), "camis")
    )
    chains = branches.groupBy("dba").agg(
        count("*").alias("locations"),
        (count_if("has_a") / count("*")).alias("a_share"),
        (count_if("has_critical") / count("*")).alias("critical_share"),
        avg("score").alias("mean_score"),
        # The median's aggregation buffer holds one counter per distinct score, not one entry per branch.
        median("score").alias("median_score"),
        F.min(score_desc_key)["camis"].alias("worst_camis"),
    )
    return chains.filter(col("locations") >= min_locations)


def peer_score_rank(inspections: DataFrame) -> DataFrame:
    """Rank each location's latest score among locations with the same borough and cuisine.

    A peer group can be very large but has few distinct scores. Ranks are therefore computed on the group's
    score histogram and joined back, which avoids sorting the full group.
    """
    peer_keys = ("boro", "cuisine_description")
    location_grades = aggregate_location_grades(
        inspections, score=F.max("score"), **{name: F.min(name) for name in peer_keys}
    )
    locations = materialize(
        location_grades.select("camis", *peer_keys, "score").filter(
            col("score").isNotNull()
        )
    )

    peer_count = total_within("count", *peer_keys)
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*peer_keys).orderBy("score")
    )
    score_ranks = count_by(locations, *peer_keys, "score").select(
        *peer_keys,
        "score",
        peer_count.alias("peer_count"),
        (cumulative_count - col("count") + 1).cast("int").alias("rank"),
        ((peer_count - cumulative_count) / peer_count).alias("worse_share"),
        (
            total_within(col("score").cast("double") * col("count"), *peer_keys)
            / peer_count
        ).alias("peer_mean"),
    )
    return join_on(locations, score_ranks, [*peer_keys, "score"])


def chain_excess_violations(
    latest_grades: DataFrame, min_locations: int = MIN_CHAIN_LOCATIONS
) -> DataFrame:
    """Compare the citation rate of each code shared by a chain's branches with its rate at all other locations.

    A large chain shares every common code by chance alone. ``z_score`` is the two-proportion z-test
    statistic, so values above about 3 suggest a chain-specific cause. It is null if there is no variance.
    """
    branches = latest_grades.groupBy("dba", "camis").agg(
        collect_set("violation_code").alias("codes")
    )
    exploded = branches.withColumn("violation_code", explode_with_total("codes"))
    counts = materialize(count_by(exploded, "dba", "violation_code"))
    overall_counts = counts.groupBy("violation_code").agg(
        F.sum("count").alias("all_cited")
    )

    is_total_row = isnull("violation_code")
    chain_cited, chain_size, all_cited, all_size = map(
        col, ("count", "size", "all_cited", "all_size")
    )
    shared_codes = (
        counts.withColumn("size", F.max("count").over(Window.partitionBy("dba")))
        .filter(isnotnull("dba") & ~is_total_row & (chain_cited >= min_locations))
        .withColumn(
            "all_size", counts.filter(is_total_row).agg(F.sum("count")).scalar()
        )
    )
    chain_rate = chain_cited / chain_size
    other_rate = try_divide(all_cited - chain_cited, all_size - chain_size)
    pooled_rate = all_cited / all_size
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / chain_size + try_divide(lit(1), all_size - chain_size))
    )
    return join_on(shared_codes, overall_counts, ["violation_code"]).select(
        "dba",
        "violation_code",
        chain_cited.alias("cited_locations"),
        chain_size.alias("total_locations"),
        other_rate.alias("rate_elsewhere"),
        try_divide(chain_rate - other_rate, sqrt(variance)).alias("z_score"),
    )
