"""Summary statistics for a snapshot archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from placard.functions.dates import date_literal
from placard.sources.snapshots import ACTIVE, BACKUP, get_latest_snapshot_date


def describe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's zone, row count, location count, and first and last inspection dates."""
    is_latest = col("snapshot_date") == date_literal(
        get_latest_snapshot_date(snapshots)
    )
    return snapshots.groupBy("snapshot_date").agg(
        when(is_latest, ACTIVE).otherwise(BACKUP).alias("zone"),
        count("*").alias("row_count"),
        count_distinct("camis").alias("location_count"),
        F.min("inspection_date").alias("first_inspection"),
        F.max("inspection_date").alias("last_inspection"),
    )
