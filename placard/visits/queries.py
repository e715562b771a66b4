"""Entry points that run the visit history analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placard.sources.inputs import read_inspections
from placard.visits import audits, cooccurrence, grade_history, sequences, trends
from placard.visits.rollup import inspection_visits, visits_with_codes


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazily evaluated DataFrame of all visits with their violation codes."""
    return visits_with_codes(read_inspections(spark, data_dir))


def run_inspection_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visit, with its score, grade and code counts.

    Averages over the raw rows would weight each visit by its number of violations.
    """
    return inspection_visits(read_inspections(spark, data_dir))


def run_violation_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's annual citation rate and year-over-year growth."""
    return trends.violation_history_trend(read_visits(spark, data_dir))


def run_seasonal_violation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's rate per borough and season, relative to its year-round rate in that borough.

    Raw counts would make every code look seasonal, because visit volume is itself seasonal.
    """
    return trends.seasonal_violation_index(read_visits(spark, data_dir))


def run_rolling_critical_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's rolling 90-day share of visits with a critical violation."""
    return trends.compute_rolling_critical_rate(read_visits(spark, data_dir))


def run_grades_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's distribution of posted grades at every month end."""
    return grade_history.count_grades_at_month_end(read_inspections(spark, data_dir))


def run_grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between consecutive grades at a location, with the mean days between them."""
    return grade_history.grade_transitions(read_inspections(spark, data_dir))


def run_reinspection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the re-inspection wait, score and repeated codes for each initial inspection above the A cutoff."""
    return sequences.find_reinspection_outcomes(read_inspections(spark, data_dir))


def run_repeat_violation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the streaks of consecutive scored visits at which a location was cited for the same code.

    A long streak indicates a problem that citations alone don't fix.
    """
    return sequences.find_repeat_violation_streaks(read_inspections(spark, data_dir))


def run_closure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each forced closure with its reopening, if any, and its duration in days."""
    return sequences.find_closure_episodes(read_inspections(spark, data_dir))


def run_violation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for each pair of codes cited at the same visit."""
    return cooccurrence.violation_pairs(read_visits(spark, data_dir))


def run_frequent_violation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of violation codes, of any size, with a minimum support of 0.1%."""
    return cooccurrence.find_frequent_violation_sets(read_visits(spark, data_dir))


def run_overtaken_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations that scored above the A cutoff or were closed after their latest grade was posted."""
    return audits.overtaken_grades(read_inspections(spark, data_dir))


def run_grade_cutoff_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of visits that narrowly met and narrowly missed each cutoff, per borough and year."""
    return audits.grade_cutoff_bunching(read_visits(spark, data_dir))


def run_violation_wording_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range in which each description of each violation code was in use."""
    return audits.violation_wording_history(read_inspections(spark, data_dir))
