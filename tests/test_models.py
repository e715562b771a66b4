"""Check that each model beats a naive baseline on the holdout period, with no data leakage from that period."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from placard.locations.directory import location_directory
from placard.models import queries
from placard.models.cuisine import predict_cuisine_from_name
from placard.models.forecast import forecast_monthly_violations
from placard.models.next_violations import predict_next_violations
from placard.models.segments import cluster_violation_profiles
from placard.models.visit_outcomes import (
    predict_failed_inspection,
    predict_reinspection_score,
)
from placard.sources.inputs import read_inspections
from placard.visits.rollup import get_visit_citations, visits_with_codes
from tests.support.compare import run_sql, assert_rows_equal, collect_tuples
from tests.support.rows import INITIAL, day, make_df, inspection
from tests.support.shuffles import shuffled

CUTOFF = day("2024-01-01")


def load_historical_scores(data_dir, inspection_subtype):
    query = f"""
        SELECT score FROM inspection_visits
        WHERE visit_day < '{CUTOFF}' AND score IS NOT NULL
          AND inspection_type IN ('Cycle Inspection / {inspection_subtype}', 'Pre-permit (Operational) / {inspection_subtype}')
    """
    return np.array(
        [score for (score,) in run_sql(data_dir, query, "inspection_visits")]
    )


def load_citations(data_dir):
    return run_sql(
        data_dir,
        "SELECT camis, visit_day, unnest(codes) FROM visits_with_codes",
        "visits_with_codes",
    )


def replace_outcomes_since(inspections_df, start_date):
    """Replace the outcomes of inspections on or after ``start_date`` with synthetic values."""
    outcomes = {
        "score": col("score") + 20,
        "action": "Closed",
        "critical_flag": "Critical",
        "violation_code": "06C",
    }
    should_replace = col("inspection_date") >= start_date
    replacements = {
        name: when(should_replace, value).otherwise(col(name))
        for name, value in outcomes.items()
    }
    return inspections_df.withColumns(replacements)


def test_failure_model_beats_base_rate_on_auc_and_brier_score(spark, sample_dir):
    result = queries.run_predict_failed_inspection(spark, sample_dir).toPandas()
    failed_probs, passed_probs = (
        result.probability[result.failed == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert (failed_probs[:, None] > passed_probs).mean() >= 0.6
    base_rate = (load_historical_scores(sample_dir, "Initial Inspection") > 13).mean()
    assert ((result.probability - result.failed) ** 2).mean() < (
        (base_rate - result.failed) ** 2
    ).mean()


def test_reinspection_score_model_beats_mean_baseline(spark, sample_dir):
    result = queries.run_predict_reinspection_score(spark, sample_dir).toPandas()
    mean = load_historical_scores(sample_dir, "Re-inspection").mean()
    assert np.linalg.norm(
        result.predicted_score - result.score
    ) <= 0.99 * np.linalg.norm(mean - result.score)


@pytest.mark.parametrize(
    "predict", [predict_failed_inspection, predict_reinspection_score]
)
def test_same_day_and_future_outcomes_do_not_leak_into_predictions(
    spark, odd_dir, predict
):
    inspections_df = read_inspections(spark, odd_dir)
    original, perturbed = (
        collect_tuples(
            predict(visits_with_codes(df), CUTOFF)
            .where("visit_day <= '2024-02-29'")
            .drop("failed", "score")
        )
        for df in (inspections_df, replace_outcomes_since(inspections_df, "2024-02-29"))
    )
    assert {row[1] for row in original} == {CUTOFF, day("2024-02-29")}
    assert all(np.isfinite(row[-1]) for row in original)
    assert_rows_equal(perturbed, original)


@pytest.mark.parametrize(
    ("past", "probability", "score"), [([], 0.5, 0.0), (["2023-05-05"], 1.0, 20.0)]
)
def test_predictions_with_zero_or_one_training_example(spark, past, probability, score):
    dates = [*past, "2024-05-05"]
    rows = [
        inspection(when=date, score=20, **fields)
        for date in dates
        for fields in ({}, {"inspection_type": INITIAL})
    ]
    visits_df = visits_with_codes(make_df(spark, rows))
    assert_rows_equal(
        predict_failed_inspection(visits_df, CUTOFF).select("probability"),
        [(probability,)],
    )
    assert_rows_equal(
        predict_reinspection_score(visits_df, CUTOFF).select("predicted_score"),
        [(score,)],
    )


def test_checklist_hit_rate_beats_most_frequent_codes_baseline(spark, sample_dir):
    citations = load_citations(sample_dir)
    train = [(camis, code) for camis, date, code in citations if date < CUTOFF]
    holdout = {(camis, code) for camis, date, code in citations if date >= CUTOFF}
    train_ids = {camis for camis, _ in train}
    checklists = collect_tuples(queries.run_predict_next_violations(spark, sample_dir))

    assert_rows_equal(
        [row[:2] for row in checklists],
        [(camis, rank) for camis in train_ids for rank in range(1, 6)],
    )
    assert len({(camis, code) for camis, _, code, _ in checklists}) == len(checklists)
    assert all(hit == ((camis, code) in holdout) for camis, _, code, hit in checklists)
    top_codes = [code for code, _ in Counter(code for _, code in train).most_common(5)]
    assert sum(hit for *_, hit in checklists) > sum(
        (camis, code) in holdout for camis in train_ids for code in top_codes
    )


def test_checklists_contain_only_codes_seen_before_cutoff(spark):
    rows = [inspection("1", violation_code="a"), inspection("2", violation_code="b")]
    rows += [
        inspection(camis, "2024-05-05", violation_code=code)
        for camis in "13"
        for code in "bc"
    ]
    checklists_df = predict_next_violations(
        get_visit_citations(make_df(spark, rows)), CUTOFF
    )
    assert_rows_equal(
        checklists_df,
        [
            ("1", 1, "a", False),
            ("1", 2, "b", True),
            ("2", 1, "b", False),
            ("2", 2, "a", False),
        ],
    )


def test_holdout_data_does_not_leak_into_checklists_or_forecasts(spark, odd_dir):
    inspections_df = read_inspections(spark, odd_dir)
    original_df = get_visit_citations(inspections_df)
    perturbed_df = get_visit_citations(
        replace_outcomes_since(inspections_df, "2024-01-01")
    )
    assert_rows_equal(
        *[
            predict_next_violations(df, CUTOFF).drop("hit")
            for df in (original_df, perturbed_df)
        ]
    )
    assert_rows_equal(
        *[
            forecast_monthly_violations(df, CUTOFF, 9).drop("actual")
            for df in (original_df, perturbed_df)
        ]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = Counter(
        (code, date.replace(day=1)) for _, date, code in load_citations(sample_dir)
    )
    result = collect_tuples(queries.run_monthly_violation_forecast(spark, sample_dir))

    train_codes = {code for code, month in counts if month < CUTOFF}
    months = [CUTOFF.replace(month=month_number) for month_number in range(1, 10)]
    assert_rows_equal(
        [row[:3] for row in result],
        [
            (code, month, counts[code, month])
            for code in train_codes
            for month in months
        ],
    )
    naive_error = sum(
        abs(actual - counts[code, month.replace(year=2023)])
        for code, month, actual, _ in result
    )
    assert sum(abs(actual - forecast) for *_, actual, forecast in result) < naive_error


@pytest.mark.parametrize("only_visit", ["1950-01-01", "2022-06-01", "2023-12-31"])
def test_forecast_from_single_citation_is_finite(spark, only_visit):
    citations_df = get_visit_citations(make_df(spark, [inspection(when=only_visit)]))
    forecasts = [
        forecast
        for *_, forecast in collect_tuples(
            forecast_monthly_violations(citations_df, CUTOFF, 14)
        )
    ]
    assert len(forecasts) == 14 and all(0 <= forecast <= 2 for forecast in forecasts)


def test_cuisine_model_beats_majority_class_baseline(spark, sample_dir):
    result = queries.run_cuisine_from_name(spark, sample_dir).toPandas()
    assert result.predicted_cuisine.isin(result.cuisine_description.dropna()).all()
    labelled = result.dropna()
    baseline_accuracy = labelled.cuisine_description.value_counts(normalize=True).max()
    assert (
        labelled.predicted_cuisine == labelled.cuisine_description
    ).mean() >= baseline_accuracy + 0.25


@pytest.mark.parametrize(
    "named",
    [
        [
            ("A PIZZA", "Pizza", "Pizza"),
            ("B PIZZA", "Pizza", "Pizza"),
            *[("C PIZZA", "Thai", "Pizza")] * 9,
        ],
        [
            ("ONLY", "Thai", None),
            ("ONLY", "Pizza", None),
            ("", None, "Pizza"),
            ("UNSEEN", None, "Pizza"),
        ],
    ],
)
def test_cuisine_prediction_excludes_labels_of_same_name_locations(spark, named):
    rows = [
        inspection(str(camis), dba=dba, cuisine_description=label)
        for camis, (dba, label, _) in enumerate(named)
    ]
    assert_rows_equal(
        predict_cuisine_from_name(location_directory(make_df(spark, rows))).drop(
            "camis"
        ),
        named,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_segments_have_low_inertia_and_exact_centroid_distances(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    citations = pd.DataFrame(load_citations(data_dir), columns=["camis", "day", "code"])
    counts = pd.crosstab(citations.camis, citations.code.str[:2])
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        queries.run_violation_profile_segments(spark, data_dir)
        .toPandas()
        .set_index("camis")
        .loc[counts.index]
    )

    assert sorted(result.segment.unique()) == list(range(6))
    assert (result.citations == counts.sum(axis=1)).all()
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.segment]
    )
    assert np.isclose(result.distance, distances.min(axis=1)).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.55 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_equal_profiles_share_a_segment(spark):
    rows = [inspection("1"), inspection("2"), inspection("2", violation_code="04A")]
    assert_rows_equal(
        cluster_violation_profiles(get_visit_citations(make_df(spark, rows))),
        [("1", 1, 0, 0.0), ("2", 2, 0, 0.0)],
    )


def test_checklist_ranking_does_not_shuffle_candidates(spark):
    codes = ["02A", "02B", "04A", "04B", "06A", "06B"]
    rows = [inspection(str(i), violation_code=codes[i % 6]) for i in range(300)]
    checklists_df = predict_next_violations(
        get_visit_citations(make_df(spark, rows)), CUTOFF
    )
    assert shuffled(checklists_df)["rows"] < 300
    ranked_codes_df = checklists_df.where("camis = '3'").select(
        "position", "violation_code"
    )
    assert_rows_equal(
        ranked_codes_df, enumerate(["04B", "04A", "02A", "02B", "06A"], 1)
    )
