"""Reconcile each run's records against the source row count, and load only the runs that pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from placard.ingest.download import DownloadResult, fetch_pages
from placard.ingest.records import is_good, parse_records
from placard.operators.joins import join_on
from placard.runtime.scratch import delete_materialized, materialize
from placard.schema import INSPECTION_COLUMNS
from placard.sources.feeds import RUN_KEY, Feeds
from placard.sources.warehouse import KeyedTable, Warehouse

FEED_INSPECTIONS = "feed_inspections"
FEED_RUNS = "feed_runs"


def _reconcile_download(download: DownloadResult, records: DataFrame) -> DataFrame:
    record_counts = records.groupBy(*RUN_KEY).agg(
        count_if(is_good()).alias("good_records"), count("reason").alias("bad_records")
    )
    count_columns = ["pages_requested", "pages_landed", "good_records", "bad_records"]
    status = (
        when(col("source_count").isNull(), "no_count")
        .when(col("pages_landed") < col("pages_requested"), "pages_missing")
        .when(col("good_records") != col("source_count"), "count_differs")
        .otherwise("ok")
    )
    totals = (
        download.run_totals()
        .join(record_counts, RUN_KEY, "left")
        .fillna(0, count_columns)
    )
    return totals.select(
        *RUN_KEY, "source_count", *count_columns, status.alias("status")
    )


def reconcile_row_counts(feeds: Feeds) -> DataFrame:
    """Compare each run's source row count with the pages and records actually received.

    ``status`` is the first match among ``no_count``, ``pages_missing``, ``count_differs`` and ``ok``.
    """
    download = fetch_pages(feeds)
    return _reconcile_download(download, parse_records(download.pages))


def _get_run_log(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse,
        FEED_RUNS,
        "feed_id bigint, scrape_date date, failure string",
        RUN_KEY,
    )


def reload_feeds_atomically(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Reload each feed atomically, and return the failed runs with their ``failure`` reason.

    A feed's rows in ``feed_inspections`` are replaced by its latest successful run. A run with a missing
    page, an invalid record or a count mismatch is not loaded. Run outcomes are logged to ``feed_runs``
    as the final step, so an interrupted reload is safe to retry.
    """
    download = fetch_pages(feeds)
    records = materialize(
        parse_records(download.pages).select(*RUN_KEY, *INSPECTION_COLUMNS, "reason")
    )
    failure = when(col("status") != "ok", col("status")).when(
        col("bad_records") > 0, "bad_records"
    )
    outcomes = materialize(
        _reconcile_download(download, records).select(
            *RUN_KEY, failure.alias("failure")
        )
    )

    run_log = _get_run_log(warehouse)
    table = warehouse.table(FEED_INSPECTIONS)
    succeeded = col("failure").isNull()
    all_outcomes = outcomes.unionByName(run_log.read())
    latest_success = (
        all_outcomes.filter(succeeded)
        .groupBy("feed_id")
        .agg(F.max("scrape_date").alias("scrape_date"))
    )
    runs_to_load = materialize(
        latest_success.join(outcomes.filter(succeeded), RUN_KEY, "left_semi")
    )

    rows = join_on(records, runs_to_load, RUN_KEY, "left_semi").drop("reason")
    if table.exists():
        rows = rows.unionByName(
            join_on(
                table.read(), runs_to_load.select("feed_id"), ["feed_id"], "left_anti"
            )
        )
    table.replace(rows)
    delete_materialized(records, runs_to_load)

    # A failed rerun must not overwrite an earlier success in the log, since that run's rows were loaded.
    failures = outcomes.filter(~succeeded)
    failures_to_log = failures.join(
        all_outcomes.filter(succeeded), RUN_KEY, "left_anti"
    )
    run_log.upsert(outcomes.filter(succeeded).unionByName(failures_to_log))
    return failures


def feed_load_status(warehouse: Warehouse) -> DataFrame:
    """Return each feed's loaded date, load size and failed run count after ``reload_feeds_atomically``."""
    outcomes = _get_run_log(warehouse).read()
    inspections = warehouse.read(FEED_INSPECTIONS)
    run_stats = outcomes.groupBy("feed_id").agg(
        F.max(when(col("failure").isNull(), col("scrape_date"))).alias("loaded_date"),
        count("failure").alias("failed_runs"),
    )
    load_stats = inspections.groupBy("feed_id").agg(
        count("*").alias("row_count"), count_distinct("camis").alias("location_count")
    )
    status = run_stats.join(load_stats, "feed_id", "left").fillna(
        0, ["row_count", "location_count"]
    )
    return status.select(
        "feed_id", "loaded_date", "row_count", "location_count", "failed_runs"
    )
