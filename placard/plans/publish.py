"""Publish the inspection table and its six analyses to the catalog, and profile the published tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from placard.grades.store import LATEST_GRADE
from placard.grades.summaries import SUMMARY_BUILDERS
from placard.ingest.load import INSPECTIONS
from placard.operators.counts import count_by
from placard.plans.refresh import analysis_refresh
from placard.sources.published import PublishedWarehouse

PUBLISHED_TABLES = (INSPECTIONS, LATEST_GRADE, *SUMMARY_BUILDERS)
_COLUMN_KEY = ["table_name", "column_name"]


def publish_tables(inspections: DataFrame, warehouse: PublishedWarehouse) -> None:
    """Replace all seven tables. Each analysis reads its input by its published name."""
    warehouse.table(INSPECTIONS).replace(inspections)
    analysis_refresh(warehouse.read(INSPECTIONS), warehouse)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type and exact row, null and distinct counts, scanning each table once."""
    unpivoted = [
        df.select(
            lit(name).alias("table_name"),
            *[df[column].cast("string") for column in df.columns]
        ).unpivot("table_name", df.columns, "column_name", "value")
        for name, df in tables.items()
    ]
    stats = (
        count_by(reduce(DataFrame.union, unpivoted), *_COLUMN_KEY, "value")
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    dtypes = [(name, *column) for name, df in tables.items() for column in df.dtypes]
    columns_df = stats.sparkSession.createDataFrame(
        dtypes, "table_name string, column_name string, data_type string"
    )
    return columns_df.join(stats, _COLUMN_KEY, "left").fillna(0)
