import numpy as np
import pytest

from placard.functions.dates import SEASON_MONTHS
from placard.models.queries import run_score_factor_effects
from tests.support.compare import run_sql, assert_rows_equal


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_effects_match_closed_form_ridge_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT dba, cuisine_description, boro, visit_day, score FROM inspection_visits
        WHERE score IS NOT NULL
          AND inspection_type IN ('Cycle Inspection / Initial Inspection',
                                  'Pre-permit (Operational) / Initial Inspection')
    """
    season_by_month = {
        month: season for season, months in SEASON_MONTHS.items() for month in months
    }
    visits = run_sql(data_dir, query, "inspection_visits")
    factors = ("chain", "cuisine", "boro", "season", "year")
    visit_features = [
        set(zip(factors, (*names, season_by_month[date.month], str(date.year))))
        for *names, date, _ in visits
    ]
    levels = list(set.union(*visit_features))
    design = np.array(
        [[level in features for level in levels] for features in visit_features], float
    )
    scores = np.array([score for *_, score in visits], float)

    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (scores - scores.mean()),
    )
    level_stats = zip(
        design.sum(axis=0).astype(int).tolist(),
        scores @ design / design.sum(axis=0),
        effects,
    )
    assert_rows_equal(
        run_score_factor_effects(spark, data_dir),
        [(*level, *stats) for level, stats in zip(levels, level_stats)],
    )
