"""Rebuild the latest-grade table and its five summaries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from placard.grades.store import store_latest_grade, store_summary
from placard.grades.summaries import SUMMARY_BUILDERS
from placard.plans.steps import NO_RETRY, Retry, run_concurrently
from placard.sources.warehouse import Warehouse

# Maps the columns of the five summaries to a common schema for the union.
_SUMMARY_COLUMN_RENAMES = {
    "cuisine_description": "group_value",
    "inspection_year": "group_value",
    "season": "group_value",
    "boro": "group_value",
    "dba": "group_value",
    "DistinctCount": "count",
    "TotalLocations": "total_locations",
}


def analysis_refresh(
    inspections: DataFrame, warehouse: Warehouse, retry: Retry = NO_RETRY
) -> None:
    """Replace the latest-grade table and then, only if that succeeds, its five downstream summaries."""
    retry.run(store_latest_grade, inspections, warehouse)
    run_concurrently(
        warehouse.spark,
        lambda name: retry.run(store_summary, name, warehouse),
        SUMMARY_BUILDERS,
    )


def union_summaries(warehouse: Warehouse) -> DataFrame:
    """Union the five stored summaries, tagging each row with its ``summary`` name."""
    summary_dfs = [
        warehouse.read(name)
        .withColumnsRenamed(_SUMMARY_COLUMN_RENAMES)
        .withColumns(
            {"summary": lit(name), "group_value": col("group_value").cast("string")}
        )
        for name in SUMMARY_BUILDERS
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summary_dfs
    )
    return combined.select(
        "summary", "group_value", "violation_code", "count", "rank", "total_locations"
    )
