"""Snapshot archives stored as Parquet and partitioned by ``snapshot_date``."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from placard.functions.dates import date_literal
from placard.runtime.session import temporary_settings
from placard.schema import SNAPSHOT_SCHEMA

ACTIVE = "active"
BACKUP = "backup"

# Maximum number of date partitions a task writes concurrently. Without concurrent writers, Spark sorts by date first.
_MAX_OPEN_PARTITIONS = 16


def write_snapshots(df: DataFrame, root: str, days: Collection[dt.date] = ()) -> None:
    """Overwrite the ``snapshot_date`` partitions present in ``df``, leaving other partitions unchanged.

    Pass the ``days`` being written if some may have no rows, so that those partitions are cleared too.
    Rows are written without a shuffle unless there are many dates, in which case they are rebalanced by date.
    """
    days_with_data = {day for (day,) in df.select("snapshot_date").distinct().collect()}
    output_df = (
        df.hint("rebalance", "snapshot_date")
        if len(days_with_data) > _MAX_OPEN_PARTITIONS
        else df
    )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    # Spark falls back to sorting as soon as it reaches the writer limit, so set the limit one higher than needed.
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_PARTITIONS + 1)},
    ):
        writer.partitionBy("snapshot_date").parquet(str(root))
    for day in set(days) - days_with_data:
        df.drop("snapshot_date").limit(0).write.parquet(
            f"{root}/snapshot_date={day.isoformat()}", "overwrite"
        )


def write_snapshot(extract: DataFrame, root: str, day: dt.date) -> None:
    """Overwrite the partition for ``day`` with a full extract, even if the extract is empty."""
    write_snapshots(extract.withColumn("snapshot_date", date_literal(day)), root, [day])


def read_snapshots(
    spark: SparkSession, root: str, schema: StructType = SNAPSHOT_SCHEMA
) -> DataFrame:
    """Read all snapshots in an archive. Filtering on ``snapshot_date`` enables partition pruning."""
    return spark.read.schema(schema).parquet(str(root)).select(*schema.names)


def list_snapshot_dates(snapshots: DataFrame) -> list[dt.date]:
    """Return the distinct snapshot dates, oldest first. At most one per day, so they are safe to collect."""
    return sorted(
        row.snapshot_date
        for row in snapshots.select("snapshot_date").distinct().collect()
    )


def get_latest_snapshot_date(snapshots: DataFrame) -> dt.date | None:
    """Return the date of the latest (active) snapshot, or None if the archive is empty."""
    return snapshots.agg(F.max("snapshot_date")).first()[0]


def filter_snapshots_by_date(snapshots: DataFrame, day: dt.date | None) -> DataFrame:
    """Return the rows for a single snapshot date."""
    return snapshots.filter(col("snapshot_date") == date_literal(day))


def filter_snapshots_by_zone(snapshots: DataFrame, zone: str = ACTIVE) -> DataFrame:
    """Return the latest snapshot (zone ``active``) or all earlier snapshots (zone ``backup``).

    The latest date is collected first, so the filter uses a literal and the scan can prune partitions.
    """
    if zone not in (ACTIVE, BACKUP):
        raise ValueError(f"zone must be {ACTIVE!r} or {BACKUP!r}, not {zone!r}")
    snapshot_date = col("snapshot_date")
    latest_date = date_literal(get_latest_snapshot_date(snapshots))
    return snapshots.filter(
        snapshot_date == latest_date if zone == ACTIVE else snapshot_date < latest_date
    )


def filter_snapshots_after(snapshots: DataFrame, day: str | None) -> DataFrame:
    """Return the rows with a snapshot date after ``day`` (yyyy-MM-dd), or all rows if no day is given."""
    return (
        snapshots.filter(col("snapshot_date") > lit(day).cast("date"))
        if day
        else snapshots
    )
