"""Export the inspection table as paginated CSV, with no duplicated or dropped rows at page boundaries."""

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_name,
    lit,
    regexp_extract,
    spark_partition_id,
)

from placard.ingest.records import CSV_DIALECT
from placard.operators.counts import count_by
from placard.operators.numbering import number_rows
from placard.runtime.session import temporary_settings
from placard.runtime.shared_path import SharedPath
from placard.schema import INSPECTION_COLUMNS
from placard.sources.feeds import PAGE_SIZE
from placard.sources.files import list_files, move_files
from placard.sources.landing import page_file_name

_MIN_RANGES = 32
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def with_row_offset(inspections: DataFrame, start: int = 0) -> DataFrame:
    """Add a ``row_offset`` counting from ``start``, ordered by location and then by all other columns."""
    numbered = number_rows(
        inspections, "row_offset", order=INSPECTION_COLUMNS, start=start
    )
    return numbered.select("row_offset", *INSPECTION_COLUMNS)


def _compute_location_ranges(inspections: DataFrame) -> list[Row]:
    """Split ``camis`` into one range per shuffle partition and return each range's id, maximum and row count."""
    num_ranges = max(
        _MIN_RANGES,
        int(inspections.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    counts = count_by(inspections, "camis").repartitionByRange(num_ranges, "camis")
    stats = (
        counts.withColumn("range_id", spark_partition_id())
        .groupBy("range_id")
        .agg(F.max("camis"), F.sum("count"))
    )
    return sorted(stats.collect())


def get_ordered_page(
    inspections: DataFrame, offset: int, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of ``with_row_offset``. Only the location ranges it overlaps are fully read and sorted."""
    camis = col("camis")
    range_filter = lit(True)
    rows_before = 0
    cumulative_rows = 0
    for _, max_camis, row_count in _compute_location_ranges(inspections):
        cumulative_rows += row_count
        if cumulative_rows <= offset:
            range_filter = camis.isNotNull() if max_camis is None else camis > max_camis
            rows_before = cumulative_rows
        elif cumulative_rows >= offset + limit:
            range_filter &= camis.isNull() | (camis <= max_camis)
            break
    ordered = with_row_offset(inspections.filter(range_filter), rows_before)
    return ordered.filter(
        col("row_offset").between(offset, offset + limit - 1)
    ).orderBy("row_offset")


def _colocate_pages(paged: DataFrame) -> DataFrame:
    """Colocate each page's materialized rows in one partition. Assumes no input file is split across tasks.

    Each file holds one sorted range, so only pages that span a file boundary need a shuffle.
    """
    by_file = paged.withColumn("file", input_file_name()).groupBy("file")
    file_starts = by_file.agg(F.min("row_offset"), F.min("page_offset")).collect()
    spans_files = col("page_offset").isin(
        [page for _, row, page in file_starts if row != page]
    )
    return paged.filter(~spans_files).union(
        paged.filter(spans_files).repartition("page_offset")
    )


def _write_pages(paged: DataFrame, output_dir: str, page_size: int) -> None:
    """Write each page to its own staging partition directory, then move the file to its final path."""
    spark = paged.sparkSession
    staging_dir = f"_pages-{uuid.uuid4().hex}"
    sorted_rows = (
        _colocate_pages(paged)
        .sortWithinPartitions("page_offset", "row_offset")
        .drop("row_offset")
    )
    writer = sorted_rows.write.partitionBy("page_offset").options(
        header=True, maxRecordsPerFile=0, **CSV_DIALECT
    )
    with temporary_settings(spark, _ONE_TASK_PER_FILE_CONF):
        writer.csv(f"{output_dir}/{staging_dir}")

    offsets = spark.range(0, paged.count(), page_size)
    page_dirs = offsets.select(
        format_string(f"{staging_dir}/page_offset=%d", "id").alias("path")
    )
    part_files = list_files(page_dirs, output_dir).filter(col("path").endswith(".csv"))
    if part_files.count() != offsets.count():
        raise RuntimeError(
            f"{output_dir}/{staging_dir} does not hold exactly one file per page"
        )
    page_offset = regexp_extract("path", r"page_offset=(\d+)/", 1).cast("bigint")
    move_files(part_files.withColumn("target", page_file_name(page_offset)), output_dir)


def paged_export(
    inspections: DataFrame, output_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write each page as ``data_OFFSET.csv`` with a header, and return all rows with their row and page offsets.

    ``output_dir`` must be new or empty, because stale pages from a larger export would look like part of this one.
    """
    if not SharedPath(inspections.sparkSession, output_dir).is_empty():
        raise FileExistsError(f"{output_dir} is not empty")
    page_offset = (col("row_offset") - col("row_offset") % page_size).alias(
        "page_offset"
    )
    paged = with_row_offset(inspections).select(
        "row_offset", page_offset, *INSPECTION_COLUMNS
    )
    _write_pages(paged, output_dir, page_size)
    return paged
