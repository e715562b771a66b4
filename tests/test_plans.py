import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from placard.grades import store
from placard.grades.latest import latest_grade
from placard.grades.summaries import SUMMARY_BUILDERS
from placard.ingest.load import INSPECTIONS
from placard.plans.publish import PUBLISHED_TABLES
from placard.plans.queries import run_named_table_publish, run_refresh_restart
from placard.plans.refresh import analysis_refresh
from placard.plans.releases import RELEASE_TABLES, ReleaseManager
from placard.plans.steps import Retry
from placard.schema import SNAPSHOT_SCHEMA
from placard.sql_definitions import build_sql_definition
from tests.support.compare import assert_rows_equal, connect_duckdb
from tests.support.rows import day, make_df, inspection, make_snapshot_rows

NO_WAIT_RETRY = Retry(times=1, wait_s=0)


class SimulatedStepError(Exception):
    """Raised to simulate a pipeline step failure."""


def make_flaky_step(step, times):
    """Wrap ``step`` so that its first ``times`` calls raise ``SimulatedStepError``."""
    errors = iter([SimulatedStepError()] * times)

    def flaky_step(*args):
        for error in errors:
            raise error
        return step(*args)

    return flaky_step


def test_published_schemas_and_column_stats_match_sql_definitions(spark, odd_dir):
    connection, expected = connect_duckdb(odd_dir), []
    for name in PUBLISHED_TABLES:
        table = connection.sql(
            f"FROM {name}" if name == INSPECTIONS else build_sql_definition(name)
        ).to_arrow_table()
        for field, column in zip(
            from_arrow_schema(table.schema, prefer_timestamp_ntz=True), table.columns
        ):
            stats = len(column), column.null_count, len(column.drop_null().unique())
            expected.append((name, field.name, field.dataType.simpleString(), *stats))
    assert len(expected) == 74
    assert_rows_equal(run_named_table_publish(spark, odd_dir), expected)


def test_summaries_are_skipped_when_latest_grade_step_fails(
    spark, warehouse, monkeypatch
):
    analysis_refresh(make_df(spark, [inspection()]), warehouse)
    monkeypatch.setattr(store, "latest_grade", make_flaky_step(latest_grade, times=1))
    with pytest.raises(SimulatedStepError):
        analysis_refresh(make_df(spark, []), warehouse)
    assert {warehouse.table(name).version() for name in RELEASE_TABLES} == {1}


def test_readers_see_previous_release_until_failed_refresh_is_resumed(
    spark, warehouse, monkeypatch
):
    old_date = day("2024-09-01")
    new_date = day("2024-09-02")
    rows = make_snapshot_rows("2024-09-01", inspection()) + make_snapshot_rows(
        "2024-09-02", inspection(), inspection("2")
    )
    snapshots_df = make_df(spark, rows, SNAPSHOT_SCHEMA)
    ReleaseManager(warehouse).refresh(snapshots_df, old_date)

    monkeypatch.setitem(
        SUMMARY_BUILDERS,
        "chain_violations",
        make_flaky_step(SUMMARY_BUILDERS["chain_violations"], times=1),
    )
    with pytest.raises(SimulatedStepError):
        ReleaseManager(warehouse).refresh(snapshots_df, new_date)
    release = ReleaseManager(warehouse).current()
    assert (release.snapshot_date, release.missing()) == (old_date, [])
    assert_rows_equal(release.tables.read("violations_per_year"), [("04L", 2023, 1)])

    ReleaseManager(warehouse).refresh(snapshots_df, new_date)
    release = ReleaseManager(warehouse).current()
    assert release.snapshot_date == new_date
    assert_rows_equal(release.tables.read("violations_per_year"), [("04L", 2023, 2)])
    assert {release.tables.table(name).version() for name in RELEASE_TABLES} == {
        1
    }, "a finished step was done again"


def test_refresh_restart_reports_stats_for_last_two_snapshots(spark, odd_dir):
    connection = connect_duckdb(odd_dir)
    sum_exprs = {"latest_grade": "1", "chain_violations": "DistinctCount"}
    expected = []
    for phase, date in [("stopped", "2024-03-31"), ("resumed", "2024-09-27")]:
        snapshot_query = f"FROM inspection_snapshots WHERE snapshot_date = '{date}'"
        connection.execute(f"CREATE OR REPLACE VIEW inspections AS {snapshot_query}")
        for name in RELEASE_TABLES:
            stats_query = f"SELECT count(*), sum({sum_exprs.get(name, 'count')}) FROM ({build_sql_definition(name)})"
            expected.append(
                (phase, name, day(date), *connection.sql(stats_query).fetchall()[0])
            )
    assert_rows_equal(run_refresh_restart(spark, odd_dir), expected)
