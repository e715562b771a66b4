from placard.visits.grade_history import count_grades_at_month_end
from placard.visits.rollup import visits_with_codes
from placard.visits.sequences import (
    find_closure_episodes,
    find_reinspection_outcomes,
    find_repeat_violation_streaks,
)
from placard.visits.trends import compute_rolling_critical_rate
from tests.support.compare import assert_rows_equal
from tests.support.rows import INITIAL, day, make_df, inspection


def test_reinspection_match_requires_later_day_and_same_programme(spark):
    rows = [
        *[
            inspection(
                when="2023-01-01",
                inspection_type=INITIAL,
                score=20,
                violation_code=code,
            )
            for code in "ab"
        ],
        inspection(when="2023-01-01T15:00"),
        inspection(
            when="2023-01-05",
            inspection_type="Pre-permit (Operational) / Re-inspection",
        ),
        *[
            inspection(when="2023-01-11", score=None, violation_code=code)
            for code in "bc"
        ],
        inspection(when="2023-02-01"),
        inspection(when="2023-06-01", inspection_type=INITIAL, score=14),
    ]
    outcomes_df = find_reinspection_outcomes(make_df(spark, rows)).drop(
        "camis", "programme"
    )
    matched_row = (day("2023-01-01"), 20, day("2023-01-11"), None, 10, 1)
    assert_rows_equal(
        outcomes_df, [matched_row, (day("2023-06-01"), 14, None, None, None, None)]
    )


def test_streak_ends_on_scored_day_without_code_and_skips_unscored_days(spark):
    visits = [("04L", 9), (None, None), ("04L", 9), (None, 0), ("04L", 9)]
    rows = [
        inspection(when=f"2023-0{month}-01", violation_code=code, score=score)
        for month, (code, score) in enumerate(visits, start=1)
    ]
    assert_rows_equal(
        find_repeat_violation_streaks(make_df(spark, rows)),
        [("1", "04L", day("2023-01-01"), day("2023-03-01"), 2)],
    )


def test_closure_episodes(spark):
    days_by_action = {"Reopened": [1, 5, 7], "Closed": [2, 3, 7, 9]}
    rows = [
        inspection(when=f"2023-01-0{date}", action=action)
        for action in days_by_action
        for date in days_by_action[action]
    ]
    episodes_df = find_closure_episodes(make_df(spark, rows)).select(
        "closed_day", "days_closed", "closed_events"
    )
    assert_rows_equal(
        episodes_df,
        [
            (day("2023-01-02"), 3, 2),
            (day("2023-01-07"), 0, 1),
            (day("2023-01-09"), None, 1),
        ],
    )


def test_rolling_critical_rate_uses_90_day_window(spark):
    rows = [
        inspection("1", "2023-01-01", dba="ALPHA", critical_flag="Critical"),
        inspection("2", "2023-03-31", dba="ALPHA"),
        inspection("2", "2023-04-01", dba="ALPHA"),
        inspection("3", "2023-04-01", dba="NO CHAIN"),
    ]
    rates_df = compute_rolling_critical_rate(
        visits_with_codes(make_df(spark, rows))
    ).select("visit_day", "critical_rate")
    assert_rows_equal(
        rates_df,
        [(day("2023-01-01"), 1.0), (day("2023-03-31"), 0.5), (day("2023-04-01"), 0.0)],
    )


def test_grade_is_forward_filled_until_next_grade(spark):
    rows = [
        inspection("1", "2023-01-02", grade="C"),
        inspection("1", "2023-01-31", grade="A"),
        inspection("2", "2023-04-01", grade="B"),
    ]
    shares_df = count_grades_at_month_end(make_df(spark, rows)).select(
        "month_end", "grade", "share"
    )
    assert_rows_equal(
        shares_df,
        [
            (day("2023-01-31"), "A", 1.0),
            (day("2023-04-30"), "A", 0.5),
            (day("2023-04-30"), "B", 0.5),
        ],
    )
