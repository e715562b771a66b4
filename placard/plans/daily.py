"""The daily pipeline: archive, download, load and analyse.

Every step is idempotent, so a run that was interrupted at any point can simply be rerun.
"""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from placard.ingest.download import paged_download
from placard.ingest.load import INSPECTIONS, LoadReport, csv_load
from placard.plans.refresh import analysis_refresh
from placard.plans.steps import NO_RETRY, Retry
from placard.sources.feeds import PAGE_KEY, Feeds
from placard.sources.landing import LandingArea
from placard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIPPED_PAGES = "skipped_pages"
RETRY_ONCE = Retry(times=1)


@dataclass(frozen=True)
class IngestReport:
    """Source-reported and loaded counts for one run date. See the ``skipped_pages`` table for details.

    If ``failed`` is set, nothing was loaded and the inspection table is unchanged.
    """

    run_date: str
    source_count: int
    loaded_rows: int
    bad_records: int
    skipped_pages: int
    skipped_feeds: int
    failed: bool = False


def daily_ingest(
    feeds: Feeds,
    landing: LandingArea,
    warehouse: Warehouse,
    run_date: str,
    retry: Retry = NO_RETRY,
    allow_gaps: bool = True,
) -> IngestReport:
    """Archive the active pages, download the pages for ``run_date`` (yyyy-MM-dd) and reload the table from them.

    Failed pages and feeds without a valid source count are skipped and reported; the rest is still loaded. The run
    fails if no feed has a valid count, or if anything was skipped and ``allow_gaps`` is false. For per-feed
    handling, see ``ingest.reconcile.reload_feeds_atomically``.
    """
    feeds = feeds.on(dt.date.fromisoformat(run_date))
    retry.run(landing.archive)
    download = retry.run(paged_download, feeds, landing)

    skipped_table = warehouse.table(SKIPPED_PAGES)
    retry.run(
        skipped_table.replace,
        download.requests.filter(~col("landed")).select(*PAGE_KEY),
    )
    source_count, valid_runs, total_runs = download.runs.agg(
        F.sum("source_count"), count("source_count"), count("*")
    ).first()
    skipped_counts = skipped_table.read().count(), total_runs - valid_runs
    failed = not valid_runs or (any(skipped_counts) and not allow_gaps)
    # The active zone was just emptied, so the download's requests list every file in it.
    load = (
        LoadReport(0, 0)
        if failed
        else retry.run(csv_load, landing, warehouse, download.requests.filter("landed"))
    )

    report = IngestReport(
        run_date,
        source_count or 0,
        load.loaded_rows,
        load.bad_records,
        *skipped_counts,
        failed
    )
    log.log(
        logging.ERROR if failed else logging.INFO, "Finished the ingest: %s", report
    )
    return report


def daily_refresh(
    feeds: Feeds,
    landing: LandingArea,
    warehouse: Warehouse,
    run_date: str,
    retry: Retry = RETRY_ONCE,
    allow_gaps: bool = True,
) -> IngestReport:
    """Ingest ``run_date``, then rebuild the six analyses. Stop if the ingest fails or a step exhausts its retries."""
    report = daily_ingest(feeds, landing, warehouse, run_date, retry, allow_gaps)
    if not report.failed:
        analysis_refresh(warehouse.read(INSPECTIONS), warehouse, retry)
    return report
