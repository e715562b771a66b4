"""Builders for small test inputs. All names, numbers and places in the tests are fictional."""

import datetime as dt
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placard.schema import INSPECTION_COLUMNS, INSPECTION_SCHEMA, TABLE_SCHEMAS

INITIAL = "Cycle Inspection / Initial Inspection"
REINSPECTION = "Cycle Inspection / Re-inspection"
HEADER = ",".join(INSPECTION_COLUMNS)

day = dt.date.fromisoformat


def inspection(camis="1", when="2023-01-15", **fields):
    """Build an inspection row, defaulting to a re-inspection with grade A."""
    defaults = {
        "inspection_type": REINSPECTION,
        "score": 10,
        "grade": "A",
        "violation_code": "04L",
    }
    date = when and dt.datetime.fromisoformat(when)
    return (
        dict.fromkeys(INSPECTION_COLUMNS)
        | defaults
        | {"camis": camis, "inspection_date": date}
        | fields
    )


def make_snapshot_rows(date, *rows):
    return [{"snapshot_date": day(date)} | row for row in rows]


def make_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=INSPECTION_SCHEMA):
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def csv_line(row):
    def format_field(value):
        text = (
            value.isoformat(timespec="milliseconds")
            if isinstance(value, dt.datetime)
            else str(value)
        )
        return "" if value is None else '"' + text.replace('"', '""') + '"'

    return ",".join(format_field(row[name]) for name in INSPECTION_COLUMNS)


def page(*records):
    """Build a CSV page from inspection rows. Strings are treated as preformatted lines."""
    return "".join(
        f"{line if isinstance(line, str) else csv_line(line)}\n"
        for line in (HEADER, *records)
    )


def make_landing_files_df(spark, files, feed_id=1):
    """Create a DataFrame of one feed's landing files from a mapping of path to content."""
    rows = [(feed_id, path, body) for path, body in files.items()]
    return make_df(spark, rows, "feed_id bigint, file_path string, body string")


def make_source_responses(
    feed_id, date, rows, page_limit=5, count=None, failing_offsets=()
):
    """Build the count response and page responses for one run. Pages at ``failing_offsets`` return HTTP 503."""
    key = (feed_id, day(date))
    count_response = (
        *key,
        page_limit,
        200,
        f'[{{"count":"{len(rows) if count is None else count}"}}]',
    )
    page_responses = [
        (
            *key,
            offset,
            1,
            503 if offset in failing_offsets else 200,
            page(*rows[offset : offset + page_limit]),
        )
        for offset in range(0, len(rows), page_limit)
    ]
    return count_response, page_responses


@contextmanager
def session_settings(spark, settings):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
