"""Entry points that run the models on a directory of input tables.

Models that take a ``cutoff`` are trained only on data before that date.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from placard.locations.directory import location_directory
from placard.models.cuisine import predict_cuisine_from_name
from placard.models.factor_effects import estimate_score_factor_effects
from placard.models.forecast import forecast_monthly_violations
from placard.models.next_violations import predict_next_violations
from placard.models.segments import cluster_violation_profiles
from placard.models.visit_outcomes import (
    predict_failed_inspection,
    predict_reinspection_score,
)
from placard.sources.inputs import read_inspections
from placard.visits.queries import read_visits
from placard.visits.rollup import get_visit_citations

DEFAULT_CUTOFF = "2024-01-01"


def _read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_visit_citations(read_inspections(spark, data_dir))


def run_predict_failed_inspection(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each initial inspection on or after ``cutoff`` scores more than 13 points.

    This lets inspectors prioritize the highest-risk locations.
    """
    return predict_failed_inspection(
        read_visits(spark, data_dir), dt.date.fromisoformat(cutoff)
    )


def run_predict_reinspection_score(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the score of each re-inspection on or after ``cutoff``, which indicates its likely grade."""
    return predict_reinspection_score(
        read_visits(spark, data_dir), dt.date.fromisoformat(cutoff)
    )


def run_predict_next_violations(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each location's five most likely violation codes and flag those cited on or after ``cutoff``."""
    return predict_next_violations(
        _read_citations(spark, data_dir), dt.date.fromisoformat(cutoff)
    )


def run_cuisine_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each location's cuisine from the words in its trade name.

    Predictions can be used to impute missing labels and flag potentially incorrect ones.
    """
    return predict_cuisine_from_name(
        location_directory(read_inspections(spark, data_dir))
    )


def run_violation_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into six segments with similar violation profiles.

    Each segment can then be offered targeted training.
    """
    return cluster_violation_profiles(_read_citations(spark, data_dir))


def run_monthly_violation_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, months: int = 9
) -> DataFrame:
    """Forecast each code's monthly citation counts from ``cutoff`` onwards, alongside the actual counts."""
    return forecast_monthly_violations(
        _read_citations(spark, data_dir), dt.date.fromisoformat(cutoff), months
    )


def run_score_factor_effects(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Decompose initial inspection scores into chain, cuisine, borough, season and year effects.

    A simple mean would confound a cuisine's effect with that of the borough where it is common.
    """
    return estimate_score_factor_effects(read_visits(spark, data_dir), penalty)
