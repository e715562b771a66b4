"""Build one canonical record per location.

The inspection table repeats a location's attributes on every row, and the values can conflict.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
)

from placard.functions.dates import (
    UNINSPECTED_SENTINEL_DATE,
    date_literal,
    inspection_day,
    is_inspected,
)
from placard.functions.geo import coordinate, is_valid_coordinate
from placard.operators.numbering import number_rows

DIRECTORY_FIELDS = (
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
)

# Sentinel age that makes rows with a null date rank as older than any dated row.
_UNDATED_AGE_DAYS = 10_000_000


def _group_by_location(inspections: DataFrame) -> GroupedData:
    age = date_literal(UNINSPECTED_SENTINEL_DATE).cast("timestamp_ntz") - col(
        "inspection_date"
    )
    inspections_with_age = inspections.withColumn(
        "age", coalesce(age, make_dt_interval(lit(_UNDATED_AGE_DAYS)))
    )
    return inspections_with_age.filter(col("camis").isNotNull()).groupBy("camis")


def _latest_record(condition: Column, *fields: str) -> Column:
    """Aggregate to the ``fields`` of the latest row matching ``condition``, breaking ties by smallest value."""
    return F.min(when(condition, struct("age", *fields)))


def _latest_non_null(field: str) -> Column:
    return _latest_record(isnotnull(field), field)[field].alias(field)


def location_directory(inspections: DataFrame) -> DataFrame:
    """Return each location's latest non-null attributes, numeric coordinates and last inspection date.

    This is a single aggregation, so Spark can prune any columns that the caller does not use.
    """
    coordinate_columns = ("latitude", "longitude")
    parsed_inspections = inspections.withColumns(
        {column: coordinate(col(column)) for column in coordinate_columns}
    )
    latest_coordinates = _latest_record(
        is_valid_coordinate(col("latitude"), col("longitude")), *coordinate_columns
    )
    return _group_by_location(parsed_inspections).agg(
        *map(_latest_non_null, DIRECTORY_FIELDS),
        *[latest_coordinates[column].alias(column) for column in coordinate_columns],
        F.max(when(is_inspected(), inspection_day())).alias("last_visit"),
    )


def overdue_locations(
    inspections: DataFrame, today: dt.date, max_days: int = 365
) -> DataFrame:
    """Return locations never inspected or not inspected within ``max_days``, ranked per borough by longest wait."""
    is_completed = is_inspected() & (inspection_day() <= date_literal(today))
    overdue = (
        _group_by_location(inspections)
        .agg(
            _latest_non_null("boro"),
            F.max(when(is_completed, inspection_day())).alias("last_visit"),
        )
        .withColumn("days_waiting", datediff(date_literal(today), "last_visit"))
        .filter(isnull("last_visit") | (col("days_waiting") > max_days))
    )
    return number_rows(
        overdue, "queue_position", order=["last_visit", "camis"], group=["boro"]
    )
