"""Compact the archive of raw CSV pages into typed Parquet snapshots partitioned by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
    translate,
    when,
)

from placard.ingest.records import QUARANTINE_COLUMNS, is_good, parse_records
from placard.runtime.scratch import delete_materialized, materialize
from placard.schema import SNAPSHOT_SCHEMA
from placard.sources.snapshots import (
    ACTIVE,
    BACKUP,
    read_snapshots,
    list_snapshot_dates,
    write_snapshots,
)
from placard.sources.warehouse import Warehouse

SNAPSHOTS = "snapshots"
SNAPSHOT_BAD_RECORDS = "snapshot_bad_records"

_DATED_PAGE_PATTERN = (
    rf"\A({ACTIVE}|{BACKUP})/([1-9]\d{{3}}/[1-9]\d?/[1-9]\d?)/data_(0|[1-9]\d*)\.csv\z"
)


def select_dated_pages(files: DataFrame) -> DataFrame:
    """Select the page files and extract ``snapshot_date`` from their paths.

    A page present in both zones was downloaded twice, so only the newer copy in the active zone is kept.
    """
    zone, date_path, offset = (
        regexp_extract("file_path", _DATED_PAGE_PATTERN, group) for group in (1, 2, 3)
    )
    snapshot_date = translate(date_path, "/", "-").try_cast("date")
    pages = files.withColumns(
        {"zone": zone, "snapshot_date": snapshot_date, "offset": offset}
    )
    pages = pages.filter(col("snapshot_date").isNotNull())

    page_key = ["feed_id", "snapshot_date", "offset"]
    duplicate_keys = pages.groupBy(*page_key).count().filter(col("count") > 1)
    # Materialize so Spark knows this table is small and can broadcast it instead of shuffling the page bodies.
    stale_keys = materialize(
        duplicate_keys.select(*page_key, lit(BACKUP).alias("zone"))
    )
    deduplicated = pages.join(stale_keys, [*page_key, "zone"], "left_anti")
    return deduplicated.select("snapshot_date", "feed_id", "file_path", "body")


def compact_backups(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the valid records in ``files`` as one snapshot per date, and return statistics for each date.

    Invalid records are quarantined, also by date. Only partitions with at least one input page are overwritten.
    """
    pages = select_dated_pages(files)
    dates = list_snapshot_dates(pages)
    records = parse_records(pages).withColumn(
        "raw_record", when(~is_good(), col("raw_record"))
    )
    records = materialize(records)
    write_snapshots(
        records.filter(is_good()).select(*SNAPSHOT_SCHEMA.names),
        warehouse.path(SNAPSHOTS),
        dates,
    )
    bad_records = records.filter(~is_good()).select(
        "snapshot_date", *QUARANTINE_COLUMNS
    )
    write_snapshots(bad_records, warehouse.path(SNAPSHOT_BAD_RECORDS), dates)
    delete_materialized(records)

    quarantined = read_snapshots(
        warehouse.spark, warehouse.path(SNAPSHOT_BAD_RECORDS), bad_records.schema
    )
    snapshots = read_snapshots(warehouse.spark, warehouse.path(SNAPSHOTS))
    snapshot_stats = snapshots.groupBy("snapshot_date").agg(
        count("*").alias("row_count"),
        count_distinct("camis").alias("location_count"),
        F.max("inspection_date").alias("last_inspection"),
    )
    bad_counts = quarantined.groupBy("snapshot_date").agg(
        count("*").alias("bad_records")
    )
    count_columns = ["row_count", "bad_records", "location_count"]
    return (
        pages.groupBy("snapshot_date")
        .agg(count("*").alias("page_count"))
        .join(snapshot_stats, "snapshot_date", "left")
        .join(bad_counts, "snapshot_date", "left")
        .fillna(0, count_columns)
        .select("snapshot_date", "page_count", *count_columns, "last_inspection")
    )
