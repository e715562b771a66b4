"""Entry points that run the snapshot jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from placard.history import citations, dimensions, grades, locations
from placard.history.archive import describe_snapshots
from placard.history.timeline import Timeline
from placard.runtime.scratch import new_scratch_path
from placard.sources.inputs import read_input
from placard.sources.snapshots import (
    ACTIVE,
    BACKUP,
    read_snapshots,
    filter_snapshots_by_zone,
    write_snapshots,
)
from placard.sources.warehouse import Warehouse


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "inspection_snapshots")


def run_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots partitioned by date, rewrite the latest date, and summarize the resulting archive.

    The second write demonstrates idempotency: a rerun neither duplicates rows nor affects other partitions.
    """
    snapshots = _read_snapshots(spark, data_dir)
    root = new_scratch_path(spark, "snapshots")
    write_snapshots(snapshots, root)
    write_snapshots(filter_snapshots_by_zone(snapshots, ACTIVE), root)
    return describe_snapshots(read_snapshots(spark, root))


def run_active_snapshot_scan(
    spark: SparkSession, data_dir: str, zone: str = ACTIVE
) -> DataFrame:
    """Return the rows of the latest snapshot, or of all earlier snapshots if ``zone`` is ``backup``."""
    return filter_snapshots_by_zone(_read_snapshots(spark, data_dir), zone)


def run_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find citations that were added, removed or changed between consecutive snapshots.

    The source has no change feed, so diffing snapshots is the only way to detect changes.
    """
    return citations.diff_snapshots(_read_snapshots(spark, data_dir))


def run_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the citation history from older snapshots, then merge the latest as a daily run would.

    The history retains old and withdrawn citations that the source deletes.
    """
    snapshots = _read_snapshots(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    citations.history_merge(filter_snapshots_by_zone(snapshots, BACKUP), warehouse)
    return citations.history_merge(
        filter_snapshots_by_zone(snapshots, ACTIVE), warehouse
    ).read()


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publication lag, in days, of each snapshot's new visits.

    Counts for dates within that lag are still provisional.
    """
    return citations.late_arrivals(_read_snapshots(spark, data_dir))


def run_location_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of each location's name, phone, cuisine and borough, with validity dates."""
    versions = locations.location_versions(_read_snapshots(spark, data_dir))
    return (
        Warehouse.temporary(spark).table("location_versions").replace(versions).read()
    )


def run_history_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location version, visit and citation tables, and join each visit to its version.

    If a restaurant changes its name or cuisine, earlier visits remain attributed to the old values.
    """
    warehouse = Warehouse.temporary(spark)
    dimensions.build_history_warehouse(_read_snapshots(spark, data_dir), warehouse)
    return dimensions.join_visits_to_versions(warehouse)


def run_location_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each location was added to or removed from the source.

    The source lists only open businesses, so these events are a proxy for openings and closings.
    """
    return locations.location_churn(_read_snapshots(spark, data_dir))


def run_latest_grade_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert each snapshot into the current grades table, writing only changed rows.

    Each row records the snapshot date on which it last changed.
    """
    return grades.latest_grade_upsert(
        _read_snapshots(spark, data_dir), Warehouse.temporary(spark)
    ).read()


def run_yearly_count_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's count deltas by violation code and year.

    A new grade supersedes an older one, so published counts keep changing even for past years.
    """
    return grades.yearly_count_deltas(_read_snapshots(spark, data_dir))


def run_boro_top_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each borough's top five codes for every snapshot, and return them with their previous ranks."""
    snapshots = _read_snapshots(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    grades.backfill_boro_top(snapshots, warehouse)
    return grades.get_boro_rank_changes(warehouse, Timeline.of(snapshots))


def run_pending_grade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which letter grades pending grades resolve to, and how long that takes."""
    return grades.pending_grade_outcomes(_read_snapshots(spark, data_dir))
