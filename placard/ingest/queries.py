"""Entry points that run the ingest jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placard.ingest import audits, compaction, download, export, load, reconcile
from placard.operators.partitioning import ensure_min_partitions
from placard.runtime.scratch import new_scratch_path
from placard.sources.inputs import read_input, read_inspections
from placard.sources.warehouse import Warehouse


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing area as one row per file."""
    return ensure_min_partitions(
        read_input(spark, data_dir, "landing_files"), "feed_id", "file_path"
    )


def run_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed records from all landed files, each with its source position and rejection reason.

    Use the result to report data quality issues to the source's publisher.
    """
    return load.csv_quarantine(
        read_landing_files(spark, data_dir), Warehouse.temporary(spark)
    ).read()


def run_page_edge_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each landed page and the previous page.

    The source's sort order is nondeterministic within a location, so rows can be duplicated at page boundaries.
    """
    return audits.page_edge_repeats(read_landing_files(spark, data_dir))


def run_text_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed records by inspection month and season, reporting unparseable dates separately.

    A change in the source's date format shows up as a spike in unparseable dates.
    """
    return audits.text_date_calendar(read_landing_files(spark, data_dir))


def run_backup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact landed pages into one Parquet snapshot per scrape date, and return a summary of each date.

    Parquet is a fraction of the size of the CSV and can be queried without parsing it again.
    """
    return compaction.compact_backups(
        read_landing_files(spark, data_dir), Warehouse.temporary(spark)
    )


def run_paged_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the inspection table as CSV files of 50,000 rows, and return each row with its offsets.

    The sort key includes all columns, so a client paging through the export gets every row exactly once.
    """
    return export.paged_export(
        read_inspections(spark, data_dir),
        output_dir or new_scratch_path(spark, "export"),
    )
