"""Dashboard views computed from a directory of input tables. Defaults match the dashboard's initial filters."""

from pyspark.sql import DataFrame, SparkSession

from placard.dashboard import views
from placard.dashboard.documents import export_location_documents
from placard.grades import summaries
from placard.grades.queries import read_latest_grade
from placard.runtime.scratch import materialize
from placard.sources.inputs import read_inspections
from placard.sources.warehouse import Warehouse


def run_map_markers(
    spark: SparkSession,
    data_dir: str,
    boro: str = "Brindlemere",
    cuisine: str = "Coffee House",
) -> DataFrame:
    """Return the map markers (coordinates, colour and tooltip) for one borough and cuisine."""
    return views.map_markers(read_latest_grade(spark, data_dir), boro, cuisine)


def run_cuisine_top_violations(
    spark: SparkSession, data_dir: str, cuisine: str = views.ALL
) -> DataFrame:
    """Return the top five violation codes per cuisine, optionally filtered to one cuisine."""
    ranks = summaries.cuisine_violation_rank(read_latest_grade(spark, data_dir))
    return views.cuisine_top_violations(ranks, cuisine)


def run_violation_year_trend(
    spark: SparkSession, data_dir: str, code: str = "04L"
) -> DataFrame:
    """Return yearly counts for one violation code, with their x-axis positions."""
    return views.violation_year_trend(
        summaries.violations_per_year(read_latest_grade(spark, data_dir)), code
    )


def run_violation_season_trend(
    spark: SparkSession, data_dir: str, code: str = "02B"
) -> DataFrame:
    """Return seasonal counts for one violation code, with their x-axis positions."""
    seasonal_counts = summaries.violations_per_season(
        read_latest_grade(spark, data_dir)
    )
    return views.violation_season_trend(seasonal_counts, code)


def run_boro_violation_share(
    spark: SparkSession, data_dir: str, boro: str | None = None
) -> DataFrame:
    """Return labelled pie chart shares of the top codes per borough, optionally filtered to one borough."""
    top_violations = summaries.top_violations_per_boro(
        read_latest_grade(spark, data_dir)
    )
    return views.boro_violation_share(top_violations, boro)


def run_chain_profile(
    spark: SparkSession, data_dir: str, dba: str = "QUILLOBY'S COFFEE"
) -> DataFrame:
    """Return one chain's graded branch count and the violation codes its branches share."""
    # Spark cannot push a predicate down through grouping sets, so filter to the chain first.
    branches = views.filter_equals(read_latest_grade(spark, data_dir), dba=dba)
    return views.chain_profile(summaries.chain_violations(branches), dba)


def run_violation_description(
    spark: SparkSession, data_dir: str, code: str | None = None
) -> DataFrame:
    """Return a single display description per violation code, optionally filtered to one code."""
    return views.violation_description(read_latest_grade(spark, data_dir), code)


def run_violation_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct violation code and description pairs in the latest grades."""
    return views.violation_dictionary(read_latest_grade(spark, data_dir))


def run_dashboard_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for each dashboard drop-down, taken from its panel's source table."""
    required_cols = [
        "camis",
        "dba",
        "boro",
        "cuisine_description",
        "violation_code",
        "inspection_year",
        "latitude",
        "longitude",
    ]
    latest_grades = materialize(
        read_latest_grade(spark, data_dir).select(*required_cols)
    )
    return views.dashboard_choices(
        latest_grades,
        summaries.cuisine_violation_rank(latest_grades),
        summaries.violations_per_year(latest_grades),
        summaries.top_violations_per_boro(latest_grades),
        summaries.chain_violations(latest_grades),
    )


def run_location_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each location's grade, visits and violations as JSON Lines, and read the export back.

    ``folder`` is the target warehouse directory. Any previous export there is overwritten.
    """
    warehouse = Warehouse(spark, folder) if folder else Warehouse.temporary(spark)
    return export_location_documents(
        read_inspections(spark, data_dir), warehouse
    ).read()
