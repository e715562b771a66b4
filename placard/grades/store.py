"""Write the latest-grade table and its summaries. Each step can run independently."""

from pyspark.sql import DataFrame

from placard.grades.latest import filter_latest_candidates, latest_grade
from placard.grades.summaries import SUMMARY_BUILDERS
from placard.sources.warehouse import Table, Warehouse

LATEST_GRADE = "latest_grade"


def store_latest_grade(inspections: DataFrame, warehouse: Warehouse) -> Table:
    """Compute the latest grades from ``inspections`` and overwrite the warehouse's latest-grade table."""
    return warehouse.table(LATEST_GRADE).replace(
        latest_grade(filter_latest_candidates(inspections))
    )


def store_summary(name: str, warehouse: Warehouse) -> Table:
    """Rebuild and overwrite the named summary table from the stored latest-grade table."""
    return warehouse.table(name).replace(
        SUMMARY_BUILDERS[name](warehouse.read(LATEST_GRADE))
    )
