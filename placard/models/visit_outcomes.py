"""Prediction of inspection outcomes using only data available before the visit date.

Both models are linear, trained with Spark MLlib on all examples before a cutoff date and applied to all
examples on or after it. Scores are uncapped by default. To limit the influence of outliers such as data entry
errors, set ``max_score`` to cap the scores used in features and training.
"""

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    cos,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    log1p,
    month,
    sin,
    struct,
    unix_date,
    when,
)

from placard.functions.dates import date_literal
from placard.functions.grading import (
    INITIAL_INSPECTION,
    MAX_A_SCORE,
    REINSPECTION,
    is_inspection_kind,
)
from placard.runtime.scratch import materialize
from placard.visits.rollup import VISIT_KEY

_CATEGORICAL_COLUMNS = ["inspection_type", "cuisine_description", "boro"]
_NUM_HASH_FEATURES = 512
# Scores are divided by this factor so that all features have a similar scale.
_POINTS_PER_UNIT = 10
# Ridge penalty as an equivalent sample size, so it regularizes rare cuisines but weakens as the data grows.
_PRIOR_EXAMPLES = 30
_MAX_ITERATIONS = 25


def _excess_score(max_score: int | None) -> Column:
    """Return the capped score minus ``MAX_A_SCORE``, divided by ``_POINTS_PER_UNIT``; null for unscored visits."""
    capped_score = when(col("score") > max_score, max_score).otherwise(col("score"))
    return (capped_score.cast("double") - MAX_A_SCORE) / _POINTS_PER_UNIT


def _build_features(excess_score: Column) -> dict[str, Column]:
    """Build seasonality and location history features. History uses strictly earlier dates and defaults to 0."""
    history_window = (
        Window.partitionBy("camis")
        .orderBy(unix_date("visit_day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def smoothed_mean(value: Column) -> Column:
        """Compute the mean with one pseudo-observation of 0, shrinking short histories towards zero."""
        return F.sum(value).over(history_window) / (
            count(value).over(history_window) + 1
        )

    outcome = struct("visit_day", excess_score.alias("excess"), "critical_count")
    last_outcome = F.max(when(isnotnull("score"), outcome)).over(history_window)
    month_angle = month("visit_day") * math.tau / 12
    features = {
        "spring_lean": sin(month_angle),
        "winter_lean": cos(month_angle),
        "is_first_visit": isnull(last_outcome),
        "earlier_visits": log1p(count("score").over(history_window)),
        "mean_excess": smoothed_mean(excess_score),
        "mean_initial_excess": smoothed_mean(
            when(is_inspection_kind(INITIAL_INSPECTION), excess_score)
        ),
        "failure_lean": smoothed_mean(2 * (excess_score > 0).cast("int") - 1),
        "was_closed": bool_or("closed").over(history_window),
        "last_excess": last_outcome["excess"],
        "last_critical_count": last_outcome["critical_count"],
        "days_since_last": log1p(datediff("visit_day", last_outcome["visit_day"])),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _build_train_test_sets(
    visits: DataFrame,
    inspection_kind: str,
    label: Column,
    cutoff: dt.date,
    max_score: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``features`` and ``label`` to scored visits of one kind and split into train (before ``cutoff``) and test."""
    features = _build_features(_excess_score(max_score))
    scored_visits = visits.withColumns(features).filter(
        is_inspection_kind(inspection_kind) & isnotnull("score")
    )
    examples = materialize(
        scored_visits.select(
            "camis", "visit_day", "score", *_CATEGORICAL_COLUMNS, *features
        )
    )

    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="categories",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*features, "categories"], outputCol="features"
    )
    examples = assembler.transform(hasher.transform(examples)).withColumn(
        "label", label.cast("double")
    )
    is_train = col("visit_day") < date_literal(cutoff)
    return examples.filter(is_train), examples.filter(~is_train)


def _ridge_params(num_examples: int) -> dict:
    return {"regParam": _PRIOR_EXAMPLES / num_examples, "standardization": False}


def predict_failed_inspection(
    visits: DataFrame, cutoff: dt.date, max_score: int | None = None
) -> DataFrame:
    """Predict the ``probability`` that each initial inspection on or after ``cutoff`` fails to earn an A.

    Defaults to 0.5 if the training set is empty.
    """
    failed = col("score") > MAX_A_SCORE
    train_df, test_df = _build_train_test_sets(
        visits, INITIAL_INSPECTION, failed, cutoff, max_score
    )
    probability = lit(0.5)
    if num_examples := train_df.count():
        model = LogisticRegression(
            family="binomial", maxIter=_MAX_ITERATIONS, **_ridge_params(num_examples)
        ).fit(train_df)
        test_df = model.transform(test_df)
        probability = vector_to_array(col("probability"))[1]
    return test_df.select(
        *VISIT_KEY, failed.alias("failed"), probability.alias("probability")
    )


def predict_reinspection_score(
    visits: DataFrame, cutoff: dt.date, max_score: int | None = None
) -> DataFrame:
    """Return the actual and predicted score of each re-inspection on or after ``cutoff``.

    The prediction defaults to 0 if the training set is empty.
    """
    train_df, test_df = _build_train_test_sets(
        visits, REINSPECTION, _excess_score(max_score), cutoff, max_score
    )
    predicted_score = lit(0.0)
    if num_examples := train_df.count():
        model = LinearRegression(solver="normal", **_ridge_params(num_examples)).fit(
            train_df
        )
        test_df = model.transform(test_df)
        predicted_score = MAX_A_SCORE + _POINTS_PER_UNIT * col("prediction")
    return test_df.select(*VISIT_KEY, "score", predicted_score.alias("predicted_score"))
