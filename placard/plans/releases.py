"""Resumable refreshes that are published atomically.

``analysis_refresh`` replaces six tables individually, so readers can temporarily see a mix of old and new tables.
A release is a separate warehouse that becomes visible to readers only once all six tables are complete.
"""

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from placard.functions.dates import date_literal
from placard.grades.store import LATEST_GRADE, store_latest_grade, store_summary
from placard.grades.summaries import SUMMARY_BUILDERS
from placard.operators.partitioning import create_single_row_df
from placard.plans.steps import run_concurrently
from placard.sources.snapshots import filter_snapshots_by_date
from placard.sources.warehouse import Warehouse

RELEASE_TABLES = (LATEST_GRADE, *SUMMARY_BUILDERS)


@dataclass(frozen=True)
class Release:
    """The six tables built from one snapshot."""

    snapshot_date: dt.date
    tables: Warehouse

    def missing(self, table_names: Iterable[str] = RELEASE_TABLES) -> list[str]:
        """Return the ``table_names`` that have not been built yet."""
        return [name for name in table_names if not self.tables.table(name).exists()]

    def describe(self) -> DataFrame:
        """Return each table's row count and the sum of its counts, as a sanity check on the release."""
        count_exprs = {LATEST_GRADE: lit(1), "chain_violations": col("DistinctCount")}
        table_stats = [
            self.tables.read(name).select(
                lit(name).alias("table_name"),
                date_literal(self.snapshot_date).alias("snapshot_date"),
                count("*").alias("row_count"),
                coalesce(F.sum(count_exprs.get(name, "count")), lit(0)).alias(
                    "count_sum"
                ),
            )
            for name in RELEASE_TABLES
        ]
        return reduce(DataFrame.unionByName, table_stats)


class ReleaseManager:
    """Manages a warehouse's releases, of which one is published at a time."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._published = warehouse.table("published_release")

    def current(self) -> Release:
        """Return the currently published release."""
        published = self._published.read().first()
        return self._release(published.number, published.snapshot_date)

    def build(
        self,
        snapshots: DataFrame,
        date: dt.date,
        summaries: Iterable[str] = SUMMARY_BUILDERS,
    ) -> Release:
        """Build the next release without publishing it, skipping tables that are already complete."""
        release = self._release(self._published.version() + 1, date)
        if release.missing([LATEST_GRADE]):
            store_latest_grade(
                filter_snapshots_by_date(snapshots, date).drop("snapshot_date"),
                release.tables,
            )
        run_concurrently(
            snapshots.sparkSession,
            lambda name: store_summary(name, release.tables),
            release.missing(summaries),
        )
        return release

    def refresh(self, snapshots: DataFrame, date: dt.date) -> Release:
        """Build or resume the release for the snapshot taken on ``date``, then publish it."""
        version = self._published.version() + 1
        release = self.build(snapshots, date)
        self._published.replace(
            create_single_row_df(
                snapshots.sparkSession, number=version, snapshot_date=date_literal(date)
            )
        )
        return release

    def _release(self, version: int, date: dt.date) -> Release:
        root = self._warehouse.path(f"releases/{version:06d}-{date.isoformat()}")
        return Release(date, Warehouse(self._warehouse.spark, root))
