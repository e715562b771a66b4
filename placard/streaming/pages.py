"""Streaming ingestion of CSV pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from placard.ingest.load import write_records
from placard.operators.partitioning import ensure_min_partitions
from placard.schema import INSPECTION_COLUMNS
from placard.sources.warehouse import Table, Warehouse
from placard.streaming.runner import is_batch_pending, start_stream

PAGE_RECORDS = "page_records"
PAGE_BAD_RECORDS = "page_bad_records"

_FILE_KEY = ["feed_id", "file_path"]
_PAGE_LOG_SCHEMA = """
    feed_id bigint, file_path string, good_records bigint, bad_records bigint, location_count bigint,
    last_inspection timestamp_ntz
"""


def page_log(warehouse: Warehouse) -> Table:
    """Return the ingestion log table, which has one summary row per ingested file."""
    return warehouse.table("page_log", _PAGE_LOG_SCHEMA)


def _summarize_files(
    files: DataFrame, valid: DataFrame, invalid: DataFrame
) -> DataFrame:
    loaded = valid.select(
        *_FILE_KEY, "camis", "inspection_date", lit(True).alias("is_good")
    )
    quarantined = invalid.select(*_FILE_KEY, lit(False).alias("is_good"))
    # Union in the file keys so that files with no records also get a summary row.
    return (
        loaded.unionByName(quarantined, allowMissingColumns=True)
        .unionByName(files.select(*_FILE_KEY), allowMissingColumns=True)
        .groupBy(*_FILE_KEY)
        .agg(
            count_if("is_good").alias("good_records"),
            count_if(~col("is_good")).alias("bad_records"),
            count_distinct("camis").alias("location_count"),
            F.max("inspection_date").alias("last_inspection"),
        )
    )


def stream_page_ingest(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming file's valid records to ``page_records`` and quarantine its invalid records.

    ``files`` is a stream of ``feed_id``, ``file_path`` and ``body``, such as ``LandingArea.arriving_pages``.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        pages = ensure_min_partitions(batch.select(*_FILE_KEY, "body"), *_FILE_KEY)
        valid, invalid = write_records(
            pages,
            warehouse,
            PAGE_RECORDS,
            PAGE_BAD_RECORDS,
            [*_FILE_KEY, *INSPECTION_COLUMNS],
        )
        outputs = [
            (warehouse.table(PAGE_RECORDS), valid),
            (warehouse.table(PAGE_BAD_RECORDS), invalid),
            (
                page_log(warehouse),
                _summarize_files(batch, warehouse.scan(valid), warehouse.scan(invalid)),
            ),
        ]
        for table, rows in outputs:
            if is_batch_pending(table, batch_id):
                table.append(rows, batch_id)

    return start_stream(files, warehouse, "page_ingest", apply_batch, interval)
