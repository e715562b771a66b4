import pytest

from placard.dashboard.stored import Dashboard
from placard.plans.refresh import analysis_refresh
from placard.sources.inputs import read_inspections
from placard.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_rows_equal,
    run_sql_definition,
    get_executed_plan,
    collect_tuples,
)


@pytest.fixture(scope="module")
def dashboard(spark, odd_dir):
    warehouse = Warehouse.temporary(spark)
    analysis_refresh(read_inspections(spark, odd_dir), warehouse)
    return Dashboard(warehouse)


def test_panels_from_stored_tables_match_sql_definitions(dashboard, odd_dir):
    assert_rows_equal(
        dashboard.map_markers("Brindlemere", "Coffee House"),
        run_sql_definition(odd_dir, "map_markers"),
    )
    assert_rows_equal(
        dashboard.chain_profile("QUILLOBY'S COFFEE"),
        run_sql_definition(odd_dir, "chain_profile"),
    )
    assert_rows_equal(
        dashboard.choices(), run_sql_definition(odd_dir, "dashboard_choices")
    )


@pytest.mark.parametrize(
    ("panel", "choice"),
    [
        ("cuisine_top_violations", "Thai"),
        ("boro_violation_share", "Corvathe"),
        ("violation_description", "04L"),
    ],
)
def test_panel_filter_returns_only_exact_matches(dashboard, odd_dir, panel, choice):
    expected = [row for row in run_sql_definition(odd_dir, panel) if row[0] == choice]
    assert expected
    assert_rows_equal(getattr(dashboard, panel)(choice), expected)


def test_trends_are_sorted_in_chart_order(dashboard):
    years = [
        year for _, year, _, _ in collect_tuples(dashboard.violation_year_trend("10F"))
    ]
    assert len(years) > 2 and years == sorted(years)
    seasons_df = dashboard.violation_season_trend("10F").select("position", "season")
    assert collect_tuples(seasons_df) == [
        (1, "Autumn"),
        (2, "Spring"),
        (3, "Summer"),
        (4, "Winter"),
    ]


@pytest.mark.parametrize("choice", ["", None, "unheard of"])
def test_empty_or_unknown_filter_value_returns_no_rows(dashboard, choice):
    assert dashboard.violation_season_trend(choice).isEmpty()
    assert dashboard.chain_profile(choice).isEmpty()


def test_panel_filter_is_pushed_down_to_scan(dashboard):
    assert "EqualTo(violation_code,10F)" in get_executed_plan(
        dashboard.violation_year_trend("10F")
    )
