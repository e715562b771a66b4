"""Entry points that run the grade analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placard.functions.grading import (
    INITIAL_INSPECTION,
    MAX_A_SCORE,
    POSTED_GRADES,
    REINSPECTION,
    REOPENING_INSPECTION,
    inspection_types,
)
from placard.grades import breakdowns, comparisons
from placard.grades.latest import latest_grade
from placard.grades.store import store_latest_grade, store_summary
from placard.sources.inputs import query_as_view, read_input, read_inspections
from placard.sources.warehouse import Warehouse

LATEST_GRADED_DAY_SQL = f"""
SELECT camis, max(date(inspection_date)) AS latest_day, count(DISTINCT date(inspection_date)) AS graded_days
FROM inspections
WHERE camis IS NOT NULL
  AND inspection_date IS NOT NULL
  AND grade IN {POSTED_GRADES}
  AND inspection_type IN {inspection_types(INITIAL_INSPECTION, REINSPECTION, REOPENING_INSPECTION)}
  AND (score <= {MAX_A_SCORE} OR inspection_type NOT IN {inspection_types(INITIAL_INSPECTION)})
GROUP BY camis
"""


def read_latest_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest-grade rows as a lazy DataFrame, so that queries benefit from column pruning."""
    return latest_grade(read_inspections(spark, data_dir))


def _materialize_summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    store_latest_grade(read_inspections(spark, data_dir), warehouse)
    return store_summary(name, warehouse).read()


def run_latest_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the table of inspection rows for each location's latest posted grade.

    This is the source table for every summary and dashboard panel.
    """
    return store_latest_grade(
        read_inspections(spark, data_dir), Warehouse.temporary(spark)
    ).read()


def run_cuisine_violation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each cuisine's full ranking of violation codes among the latest grades.

    The ranking shows which violations are typical of each cuisine.
    """
    return _materialize_summary(spark, data_dir, "cuisine_violation_rank")


def run_violations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store latest-grade row counts by violation code and year."""
    return _materialize_summary(spark, data_dir, "violations_per_year")


def run_violations_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store latest-grade row counts by violation code and season, across all years."""
    return _materialize_summary(spark, data_dir, "violations_per_season")


def run_top_violations_per_boro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each borough's top five violation codes among the latest grades, including ties."""
    return _materialize_summary(spark, data_dir, "top_violations_per_boro")


def run_chain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the violation codes shared by the latest grades of two or more locations of a chain.

    A violation that recurs across locations suggests a chain-wide problem rather than a local one.
    """
    return _materialize_summary(spark, data_dir, "chain_violations")


def run_latest_graded_date_sql(
    spark: SparkSession,
    data_dir: str,
    table: str = "inspections",
    question: str = LATEST_GRADED_DAY_SQL,
) -> DataFrame:
    """Run the SQL query ``question`` against the inspections, registered as a view named ``table``.

    The default query returns each location's latest graded date and its number of graded days.
    """
    return query_as_view(read_inspections(spark, data_dir), table, question)


def run_cuisine_remap_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the cuisine ranking with the manually maintained aliases applied, e.g. Pizza mapped to Italian."""
    aliases = read_input(spark, data_dir, "cuisine_aliases")
    return breakdowns.cuisine_remap_rank(read_latest_grade(spark, data_dir), aliases)


def run_violation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of the latest violations by borough, cuisine, season and code.

    Distinct location counts are not additive, so each drill-down level must be computed in advance.
    """
    return breakdowns.violation_cube(read_latest_grade(spark, data_dir))


def run_violation_factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each violation code's association with cuisine, borough and season using a chi-square test.

    The test distinguishes significant differences between groups from small-sample noise.
    """
    return breakdowns.violation_factor_association(read_latest_grade(spark, data_dir))


def run_chain_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each chain's latest grades in one row, including its worst-scoring location."""
    return comparisons.chain_scorecard(read_latest_grade(spark, data_dir))


def run_peer_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each location's latest score among peers with the same cuisine and borough.

    A raw score is hard for an owner to interpret without a peer comparison.
    """
    return comparisons.peer_score_rank(read_inspections(spark, data_dir))


def run_chain_excess_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which of a chain's shared violation codes are cited more often there than at other locations."""
    return comparisons.chain_excess_violations(read_latest_grade(spark, data_dir))
