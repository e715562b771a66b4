"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_STRING = StringType()
# Timestamps have no time zone, so the session time zone cannot shift an inspection to another date.
_TIMESTAMP = TimestampNTZType()

# Columns of the published inspection data, in the same order as in the CSV pages.
INSPECTION_SCHEMA = _columns(
    camis=_STRING,
    dba=_STRING,
    boro=_STRING,
    building=_STRING,
    street=_STRING,
    zipcode=_STRING,
    phone=_STRING,
    cuisine_description=_STRING,
    inspection_date=_TIMESTAMP,
    action=_STRING,
    violation_code=_STRING,
    violation_description=_STRING,
    critical_flag=_STRING,
    score=LongType(),
    grade=_STRING,
    grade_date=_TIMESTAMP,
    record_date=_TIMESTAMP,
    inspection_type=_STRING,
    latitude=_STRING,
    longitude=_STRING,
    community_board=_STRING,
    council_district=_STRING,
    census_tract=_STRING,
    bin=_STRING,
    bbl=_STRING,
    nta=_STRING,
    location_point1=_STRING,
)
INSPECTION_COLUMNS = tuple(INSPECTION_SCHEMA.names)

SNAPSHOT_SCHEMA = StructType(
    [StructField("snapshot_date", DateType()), *INSPECTION_SCHEMA.fields]
)

TABLE_SCHEMAS = {
    "inspections": INSPECTION_SCHEMA,
    "inspection_snapshots": SNAPSHOT_SCHEMA,
    "landing_files": _columns(
        feed_id=LongType(), file_path=_STRING, stored_at=_TIMESTAMP, body=_STRING
    ),
    "source_counts": _columns(
        feed_id=LongType(),
        scrape_date=DateType(),
        page_limit=IntegerType(),
        http_status=IntegerType(),
        body=_STRING,
    ),
    "source_pages": _columns(
        feed_id=LongType(),
        scrape_date=DateType(),
        page_offset=LongType(),
        attempt=IntegerType(),
        http_status=IntegerType(),
        body=_STRING,
    ),
    "cuisine_aliases": _columns(cuisine_description=_STRING, mapped_cuisine=_STRING),
    "name_stop_words": _columns(word=_STRING),
}


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` listing any columns that are missing, unexpected or of the wrong type."""
    expected = {field.name: field.dataType.simpleString() for field in expected_schema}
    actual = dict(df.dtypes)
    mismatches = [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'nothing')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
