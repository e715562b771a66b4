"""Entry points that run each streaming job over all available files of an input table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placard.sources.inputs import stream_input
from placard.sources.warehouse import Warehouse
from placard.streaming import citations, followups, grades, pages


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    start_query(stream_input(spark, data_dir, table_name), warehouse).awaitTermination()
    return warehouse


def run_stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file exactly once as it arrives, and return the per-file summary."""
    return pages.page_log(
        _run_stream_to_completion(
            spark, data_dir, "landing_files", pages.stream_page_ingest
        )
    ).read()


def run_stream_latest_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current grades from rows that may arrive out of order."""
    return grades.live_grades(
        _run_stream_to_completion(
            spark, data_dir, "inspections", grades.stream_latest_grade
        )
    ).read()


def run_stream_boro_top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each borough's top five violations, retracting the counts of superseded grades."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "inspections", grades.stream_boro_top_violations
    )
    return grades.live_boro_top(warehouse).read()


def run_stream_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of full snapshots to the first occurrence of each citation, score and grade."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "inspection_snapshots", citations.stream_history_dedup
    )
    return citations.citation_versions(warehouse).read()


def run_stream_four_week_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain violation counts per borough and code over 28-day sliding windows starting every Monday."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "inspections", citations.stream_four_week_violations
    )
    return citations.moving_counts(warehouse).read()


def run_stream_inspection_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each location's visits into inspection rounds, with at most 90 days between visits."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "inspections", followups.stream_inspection_rounds
    )
    return followups.inspection_rounds(warehouse).read()


def run_stream_reinspection_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one alert whenever a re-inspection repeats a code from an initial inspection in the prior 90 days."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "inspections", followups.stream_reinspection_match
    )
    return followups.repeat_alerts(warehouse).read()
