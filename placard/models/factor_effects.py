"""Effects of chain, cuisine, borough, season and year on inspection scores, each controlling for the others.

This is a ridge regression with one coefficient per factor level. The number of chains grows with the data, but every
visit has exactly one, so their block of the normal equations is diagonal and can be eliminated per chain (the Schur
complement). This leaves a small system over the levels of the other factors, which is solved exactly without iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    month,
    struct,
    when,
    year,
)

from placard.functions.dates import season_of
from placard.functions.grading import INITIAL_INSPECTION, is_inspection_kind
from placard.runtime.scratch import materialize

_LOW_CARDINALITY_FACTORS = ["cuisine", "boro", "season", "year"]
MAX_LOW_CARDINALITY_LEVELS = 3000


def _sum_visits_and_points() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("visits", "points")]


def _term_key(factor: Column, level: Column) -> Column:
    """Build a ``factor=level`` key, or just the factor name if the level is null."""
    return concat_ws("=", factor, level).alias("term")


def _aggregate_by_levels(visits: DataFrame) -> DataFrame:
    """Count scored initial inspections and sum their scores for each combination of factor levels."""
    factor_columns = {
        "chain": col("dba"),
        "cuisine": col("cuisine_description"),
        "boro": col("boro"),
        "season": season_of(month("visit_day")),
        "year": year("visit_day").cast("string"),
    }
    scored_visits = visits.filter(
        is_inspection_kind(INITIAL_INSPECTION) & isnotnull("score")
    ).withColumns(factor_columns)
    total_points = F.sum(col("score").cast("double")).alias("points")
    return scored_visits.groupBy(*factor_columns).agg(
        count("*").alias("visits"), total_points
    )


def _solve_ridge(contributions: DataFrame, penalty: float) -> Column:
    """Solve the ridge normal equations on the driver and return a map column from term to effect.

    Each row adds its ``terms`` vector times ``target`` to the right-hand side, and the vector's outer product
    times ``weight`` to the matrix.
    """
    entries = contributions.select("*", inline("terms"))
    targets = materialize(
        entries.groupBy("term").agg(F.sum(col("target") * col("uses")).alias("target"))
    )
    if targets.count() > MAX_LOW_CARDINALITY_LEVELS:
        raise ValueError(
            f"{', '.join(_LOW_CARDINALITY_FACTORS)} have more than {MAX_LOW_CARDINALITY_LEVELS} levels together"
        )
    rhs = dict(targets.collect())
    term_indices = {term: index for index, term in enumerate(rhs)}

    term_pairs = entries.withColumn("other", explode("terms")).groupBy(
        "term", col("other.term").alias("other_term")
    )
    matrix = penalty * np.eye(len(term_indices))
    for term, other_term, total in term_pairs.agg(
        F.sum(col("weight") * col("uses") * col("other.uses"))
    ).collect():
        matrix[term_indices[term], term_indices[other_term]] += total
    effects = np.linalg.solve(matrix, list(rhs.values())).tolist()
    return map_from_arrays(
        lit(list(term_indices)).cast("array<string>"),
        lit(effects).cast("array<double>"),
    )


def estimate_score_factor_effects(
    visits: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return each factor level's initial inspection count, mean score and estimated ``effect``.

    Effects are in points relative to the global mean. The L2 ``penalty`` is equivalent to adding that many
    average visits to each level, so it shrinks the effects of rare levels towards zero.
    """
    cells = materialize(_aggregate_by_levels(visits))
    global_mean = cells.agg(F.sum("points") / F.sum("visits")).first()[0] or 0.0
    centered_points = col("points") - global_mean * col("visits")
    regularized_count = col("visits") + penalty

    unpivoted = cells.unpivot(
        ["chain", "visits", "points"], _LOW_CARDINALITY_FACTORS, "factor", "level"
    )
    term = _term_key(col("factor"), col("level"))
    is_first_factor = col("factor") == _LOW_CARDINALITY_FACTORS[0]
    chains = materialize(
        unpivoted.groupBy("chain", "factor", "level")
        .agg(*_sum_visits_and_points())
        .groupBy("chain")
        .agg(
            *[
                F.sum(when(is_first_factor, col(name))).alias(name)
                for name in ("visits", "points")
            ],
            collect_list(struct(term, col("visits").alias("uses"))).alias("terms"),
        )
    )
    cell_terms = array(
        *[
            struct(_term_key(lit(name), col(name)), lit(1).alias("uses"))
            for name in _LOW_CARDINALITY_FACTORS
        ]
    )
    cell_contributions = cells.select(
        cell_terms.alias("terms"),
        col("visits").alias("weight"),
        centered_points.alias("target"),
    )
    effects = _solve_ridge(
        cell_contributions.union(
            chains.select(
                "terms", -1 / regularized_count, -centered_points / regularized_count
            )
        ),
        penalty,
    )

    explained_points = aggregate(
        "terms", lit(0.0), lambda acc, entry: acc + entry.uses * effects[entry.term]
    )
    metric_columns = ["visits", (col("points") / col("visits")).alias("mean_score")]
    level_totals = unpivoted.groupBy("factor", "level").agg(*_sum_visits_and_points())
    low_cardinality_effects = level_totals.select(
        "factor", "level", *metric_columns, effects[term].alias("effect")
    )
    return low_cardinality_effects.union(
        chains.select(
            lit("chain"),
            "chain",
            *metric_columns,
            (centered_points - explained_points) / regularized_count,
        )
    )
