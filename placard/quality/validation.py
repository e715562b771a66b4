"""Row-level validation for records that the analyses would silently drop or miscount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from placard.functions.dates import is_inspected
from placard.functions.geo import coordinate, is_valid_coordinate
from placard.functions.grading import KNOWN_GRADES, MAX_A_SCORE
from placard.schema import INSPECTION_COLUMNS, INSPECTION_SCHEMA, require_schema
from placard.sources.warehouse import Warehouse

CLEAN_ROWS = "clean_rows"
SUSPECT_ROWS = "suspect_rows"
NO_FAULTS = "none"


def row_validation_errors() -> Column:
    """Return the comma-separated names of a row's failed checks, or an empty string for a valid row."""
    checks = {
        "no_camis": isnull("camis"),
        "no_date": isnull("inspection_date") | ~is_inspected(),
        "negative_score": col("score") < 0,
        "unknown_grade": ~col("grade").isin(*KNOWN_GRADES),
        "grade_a_over_13": (col("grade") == "A") & (col("score") > MAX_A_SCORE),
        "no_description": isnotnull("violation_code") & isnull("violation_description"),
        "no_position": ~is_valid_coordinate(
            coordinate(col("latitude")), coordinate(col("longitude"))
        ),
    }
    return concat_ws(
        ",", *[when(is_invalid, name) for name, is_invalid in checks.items()]
    )


def validate_rows(inspections: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split the rows into clean and suspect tables, and count rows and locations per combination of errors.

    Raises ``SchemaMismatch`` before anything is written if the columns do not match the declared schema.
    """
    require_schema(inspections, INSPECTION_SCHEMA)
    validated = inspections.withColumn("faults", row_validation_errors())
    target_table = when(col("faults") == "", CLEAN_ROWS).otherwise(SUSPECT_ROWS)
    columns_by_table = {CLEAN_ROWS: INSPECTION_COLUMNS, SUSPECT_ROWS: validated.columns}
    for name, df in warehouse.write_split(
        validated, target_table, columns_by_table
    ).items():
        warehouse.table(name).replace(df)

    clean = warehouse.read(CLEAN_ROWS).withColumn("faults", lit(NO_FAULTS))
    combined = clean.unionByName(warehouse.read(SUSPECT_ROWS))
    return combined.groupBy("faults").agg(
        count("*").alias("row_count"), count_distinct("camis").alias("location_count")
    )
