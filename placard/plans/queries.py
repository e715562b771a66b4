"""Entry points that run the multi-step pipelines on a directory of input tables."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placard.ingest.load import INSPECTIONS
from placard.plans.daily import daily_ingest, daily_refresh
from placard.plans.publish import PUBLISHED_TABLES, profile_columns, publish_tables
from placard.plans.refresh import analysis_refresh, union_summaries
from placard.plans.releases import ReleaseManager
from placard.runtime.scratch import new_scratch_path
from placard.schema import INSPECTION_SCHEMA
from placard.sources.inputs import read_input, read_inspections
from placard.sources.published import PublishedWarehouse
from placard.sources.snapshots import list_snapshot_dates
from placard.sources.warehouse import Warehouse

_RESTART_SCHEMA = "phase string, table_name string, snapshot_date date, row_count bigint, count_sum bigint"


def run_analysis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six dashboard tables from the loaded inspections, and return the union of the five summaries.

    The expensive latest-grade step runs once and is shared by all of them.
    """
    warehouse = Warehouse.temporary(spark)
    analysis_refresh(read_inspections(spark, data_dir), warehouse)
    return union_summaries(warehouse)


def run_named_table_publish(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Register the inspections and their six analyses in the catalog, and profile every published column.

    With a ``namespace``, tables are stored in the session's warehouse directory. Without one, this is a trial run
    that uses a generated namespace in the scratch directory.
    """
    persistent_root = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace}.published"
    )
    root = persistent_root if namespace else new_scratch_path(spark, "trial")
    warehouse = PublishedWarehouse(
        spark, root, namespace or f"trial_{uuid.uuid4().hex}"
    )
    publish_tables(read_inspections(spark, data_dir), warehouse)
    return profile_columns(
        {
            name: spark.table(f"{warehouse.namespace}.{name}")
            for name in PUBLISHED_TABLES
        }
    )


def run_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted refresh and report the tables visible to readers before and after the restart.

    Readers must see the previous snapshot's tables until every table for the latest snapshot is complete.
    """
    snapshots = read_input(spark, data_dir, "inspection_snapshots")
    latest_dates = list_snapshot_dates(snapshots)[-2:]
    if not latest_dates:
        return spark.createDataFrame([], _RESTART_SCHEMA)
    releases = ReleaseManager(Warehouse.temporary(spark))

    def describe_current_release(phase: str) -> DataFrame:
        return releases.current().describe().select(lit(phase).alias("phase"), "*")

    releases.refresh(snapshots, latest_dates[0])
    releases.build(snapshots, latest_dates[-1], summaries=["cuisine_violation_rank"])
    stopped_stats = describe_current_release("stopped")
    releases.refresh(snapshots, latest_dates[-1])
    return stopped_stats.unionByName(describe_current_release("resumed"))
