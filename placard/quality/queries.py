"""Entry points that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placard.quality.profile import compute_column_profile
from placard.quality.validation import validate_rows
from placard.sources.inputs import input_path, read_inspections
from placard.sources.warehouse import Warehouse


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each inspection column: null and distinct counts, plus the maximum length and mode for strings."""
    return compute_column_profile(read_inspections(spark, data_dir))


def run_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the inspection rows into clean and suspect tables, and count each combination of validation errors.

    The analyses silently skip invalid rows, so this shows how much data they exclude.
    """
    # Read the schema from the files, because applying the declared schema would hide a mismatch.
    inspections = spark.read.parquet(input_path(data_dir, "inspections"))
    return validate_rows(inspections, Warehouse.temporary(spark))
