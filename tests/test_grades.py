import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placard.grades import summaries
from placard.grades.breakdowns import violation_factor_association
from placard.grades.latest import (
    latest_grade,
    aggregate_location_grades,
    with_calendar_columns,
)
from placard.grades.queries import run_latest_graded_date_sql
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.rows import INITIAL, REINSPECTION, day, make_df, inspection

REOPENING = "Cycle Inspection / Reopening Inspection"
PRE_PERMIT_PREFIX = "Pre-permit (Operational) / "
FIELDS = (
    "dba",
    "boro",
    "cuisine_description",
    "inspection_type",
    "score",
    "grade",
    "violation_code",
)

# Each tuple holds: whether latest_grade should keep the row, camis, inspection_date, then the FIELDS values.
EXAMPLE_INSPECTIONS = [
    (False, "1", "2022-03-10", "ALPHA", "North", "Pizza", INITIAL, 10, "A", "02B"),
    (True, "1", "2023-01-15", "ALPHA", "North", "Pizza", INITIAL, 13, "A", "04L"),
    (True, "1", "2023-01-15", "ALPHA", "North", "Pizza", INITIAL, 13, "A", "10F"),
    (False, "1", "2023-06-01", "ALPHA", "North", "Pizza", INITIAL, 14, "B", "06C"),
    (
        True,
        "2",
        "2023-04-02T09:00",
        "ALPHA",
        "South",
        "Pizza",
        REINSPECTION,
        30,
        "C",
        "04L",
    ),
    (
        True,
        "2",
        "2023-04-02T15:00",
        "ALPHA",
        "South",
        "Pizza",
        REOPENING,
        None,
        None,
        "08A",
    ),
    (
        False,
        "2",
        "2023-04-02",
        "ALPHA",
        "South",
        "Pizza",
        "Other / Re-inspection",
        5,
        "A",
        "20D",
    ),
    (
        False,
        "3",
        "2023-05-05",
        "ALPHA",
        "South",
        "Pizza",
        PRE_PERMIT_PREFIX + "Initial Inspection",
        None,
        "A",
        "04L",
    ),
    (
        True,
        "4",
        "2022-07-04",
        None,
        "North",
        "Thai",
        PRE_PERMIT_PREFIX + "Re-inspection",
        20,
        "B",
        "04L",
    ),
    (
        True,
        "5",
        "2022-12-31",
        None,
        "North",
        "Thai",
        PRE_PERMIT_PREFIX + "Reopening Inspection",
        0,
        "P",
        "04L",
    ),
    (
        True,
        "6",
        "2023-09-09",
        "BETA",
        "North",
        "Thai",
        PRE_PERMIT_PREFIX + "Initial Inspection",
        0,
        "A",
        None,
    ),
    (True, "7", "2023-10-10", "BETA", "North", "Thai", INITIAL, 0, "A", None),
    (False, "7", "2023-11-11", "BETA", "North", "Thai", REINSPECTION, 9, "N", "02B"),
    (True, "8", "2023-08-08", "Alpha", "North", "Pizza", REINSPECTION, 25, "Z", "10F"),
    (True, "8", "2023-08-08", "Alpha", "North", "Pizza", REINSPECTION, 25, "Z", "10F"),
    (False, None, "2023-02-02", "GAMMA", "South", "Thai", REINSPECTION, 5, "A", "02B"),
    (False, "9", None, "DELTA", "South", "Thai", REINSPECTION, 5, "A", "02B"),
    (False, "10", "1900-01-01", "EPSILON", "South", None, None, None, None, None),
]
EXPECTED_SUMMARIES = {
    "cuisine_violation_rank": [
        *[("Pizza", "10F", 3, 1), ("Pizza", "04L", 2, 2), ("Pizza", "08A", 1, 3)],
        *[("Thai", "04L", 2, 1), ("Thai", None, 2, 1)],
    ],
    "violations_per_year": [
        ("04L", 2022, 2),
        ("04L", 2023, 2),
        ("08A", 2023, 1),
        ("10F", 2023, 3),
        (None, 2023, 2),
    ],
    "violations_per_season": [
        *[
            ("04L", "Winter", 2),
            ("04L", "Spring", 1),
            ("04L", "Summer", 1),
            ("08A", "Spring", 1),
        ],
        *[("10F", "Winter", 1), ("10F", "Summer", 2), (None, "Autumn", 2)],
    ],
    "top_violations_per_boro": [
        *[("04L", "North", 3, 1), ("10F", "North", 3, 1), (None, "North", 2, 3)],
        *[("04L", "South", 1, 1), ("08A", "South", 1, 1)],
    ],
    "chain_violations": [("ALPHA", "04L", 2, 2), ("BETA", None, 2, 2)],
}


@pytest.fixture(scope="module")
def latest(spark):
    rows = [
        inspection(camis, timestamp, bin=str(index), **dict(zip(FIELDS, values)))
        for index, (_, camis, timestamp, *values) in enumerate(EXAMPLE_INSPECTIONS)
    ]
    return latest_grade(make_df(spark, rows))


def test_latest_grade_returns_expected_rows(latest):
    assert_rows_equal(
        latest.select("bin"),
        [(str(index),) for index, row in enumerate(EXAMPLE_INSPECTIONS) if row[0]],
    )


@pytest.mark.parametrize("name", summaries.SUMMARY_BUILDERS)
def test_summaries_return_expected_rows(latest, name):
    assert_rows_equal(
        summaries.SUMMARY_BUILDERS[name](latest), EXPECTED_SUMMARIES[name]
    )


def test_top_violations_include_ties_at_rank_five(spark):
    counts = dict(zip("abcdefg", [9, 8, 7, 6, 5, 5, 4]))
    rows = [
        inspection(violation_code=code)
        for code, count in counts.items()
        for _ in range(count)
    ]
    top_violations_df = summaries.top_violations_per_boro(make_df(spark, rows))
    assert_rows_equal(
        top_violations_df.select("violation_code", "rank"),
        zip("abcdef", [1, 2, 3, 4, 5, 5]),
    )


def test_with_calendar_columns_accepts_string_dates(spark):
    input_df = make_df(
        spark, [("2023-12-31T23:59:59.000",), ("31/12/2023",)], "inspection_date string"
    )
    assert_rows_equal(
        with_calendar_columns(input_df),
        [(day("2023-12-31"), 2023, 12), (None, None, None)],
    )


def test_chi_square_for_two_by_two_contingency_table(spark):
    cells = {("North", "04L"): 3, ("North", "02B"): 1, ("South", "02B"): 4}
    rows = [
        inspection(boro=boro, violation_code=code)
        for (boro, code), count in cells.items()
        for _ in range(count)
    ]
    association_df = violation_factor_association(
        latest_grade(make_df(spark, rows))
    ).filter("violation_code = '04L'")
    assert_rows_equal(
        association_df,
        [("boro", "04L", 3, 2, 4.8, 0.6**0.5), ("season", "04L", 3, 1, None, None)],
    )


def test_latest_graded_date_sql_accepts_custom_table_name_and_query(spark, empty_dir):
    result_df = run_latest_graded_date_sql(
        spark, empty_dir, table="kitchens", question="SELECT count(*) FROM kitchens"
    )
    assert collect_tuples(result_df) == [(0,)]


INSPECTION_ROW_STRATEGY = st.builds(
    inspection,
    camis=st.sampled_from(["1", "2", None]),
    when=st.sampled_from(["2023-01-01", "2023-01-01T18:00", "2023-07-01", None]),
    inspection_type=st.sampled_from([INITIAL, REINSPECTION, None]),
    score=st.sampled_from([13, 14, None]),
    grade=st.sampled_from(["A", "Z", "N", None]),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(INSPECTION_ROW_STRATEGY, min_size=12, max_size=30))
def test_latest_grade_is_idempotent_and_matches_location_grades(spark, rows):
    latest_df = latest_grade(make_df(spark, rows))
    assert_rows_equal(latest_grade(latest_df), latest_grade(make_df(spark, rows[::-1])))
    location_grades_df = aggregate_location_grades(
        make_df(spark, rows), rows=F.count("*")
    ).drop("grade")
    assert_rows_equal(
        location_grades_df, latest_df.groupBy("camis", "inspection_date").count()
    )
