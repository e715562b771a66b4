"""Load landed pages into the inspection table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from placard.ingest.records import QUARANTINE_COLUMNS, is_good, parse_records
from placard.schema import INSPECTION_COLUMNS
from placard.sources.landing import LandingArea
from placard.sources.warehouse import Table, Warehouse, StagedFiles

log = logging.getLogger(__name__)

INSPECTIONS = "inspections"
BAD_RECORDS = "bad_records"


@dataclass(frozen=True)
class LoadReport:
    loaded_rows: int
    bad_records: int


def write_records(
    pages: DataFrame,
    warehouse: Warehouse,
    valid_table: str,
    invalid_table: str,
    valid_columns: Sequence[str],
) -> tuple[StagedFiles, StagedFiles]:
    """Parse ``pages`` once and stage the valid and invalid records for their respective tables."""
    records = parse_records(pages).withColumn(
        "raw_record", when(~is_good(), col("raw_record"))
    )
    target = when(is_good(), valid_table).otherwise(invalid_table)
    staged = warehouse.write_split(
        records, target, {valid_table: valid_columns, invalid_table: QUARANTINE_COLUMNS}
    )
    return staged[valid_table], staged[invalid_table]


def csv_load(
    landing: LandingArea, warehouse: Warehouse, manifest: DataFrame | None = None
) -> LoadReport:
    """Overwrite the inspection table with the valid records from all active pages, and quarantine the rest.

    Pass a ``manifest`` with the ``feed_id`` and ``file_path`` of all active pages to skip the file listing.
    """
    pages = landing.active_pages() if manifest is None else landing.read(manifest)
    valid_files, invalid_files = write_records(
        pages, warehouse, INSPECTIONS, BAD_RECORDS, INSPECTION_COLUMNS
    )
    quarantined = warehouse.table(BAD_RECORDS).replace(invalid_files)
    loaded = warehouse.table(INSPECTIONS).replace(valid_files)
    report = LoadReport(loaded.read().count(), quarantined.read().count())
    log.info("Replaced the inspection table: %s", report)
    return report


def csv_quarantine(files: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the quarantine table with the records in ``files`` that fail schema validation."""
    records = parse_records(files.select("feed_id", "file_path", "body"))
    return warehouse.table(BAD_RECORDS).replace(
        records.filter(~is_good()).select(*QUARANTINE_COLUMNS)
    )
