"""Data quality audits of raw CSV pages. Each takes files as rows of ``feed_id``, ``file_path`` and ``body``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    month,
    regexp_extract,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    year,
)

from placard.functions.dates import parse_date, season_of
from placard.ingest.records import is_complete, is_good, parse_records, text_records
from placard.schema import INSPECTION_COLUMNS

_PAGE_PATH_PATTERN = r"(?s)\A(.*)/data_(0|[1-9]\d{0,17})\.csv\z"
_OFFSETS_PER_BLOCK = 1_000_000


def _pair_adjacent_pages(pages: DataFrame) -> DataFrame:
    """Pair each page after the first in its folder with the previous page's offset and path.

    Offsets are bucketed into blocks so that no single task has to sort all pages of a large feed.
    """
    offset = regexp_extract("file_path", _PAGE_PATH_PATTERN, 2).try_cast("bigint")
    folder_key = ["feed_id", "folder"]
    bucketed_pages = pages.select(
        "feed_id",
        "file_path",
        regexp_extract("file_path", _PAGE_PATH_PATTERN, 1).alias("folder"),
        (offset - offset % _OFFSETS_PER_BLOCK).alias("block"),
        struct(
            offset.alias("previous_offset"), col("file_path").alias("previous_path")
        ).alias("page"),
    )
    block_ends = bucketed_pages.groupBy(*folder_key, "block").agg(
        F.max("page").alias("last")
    )
    previous_block_end = lag("last").over(
        Window.partitionBy(*folder_key).orderBy("block")
    )
    blocks = block_ends.select(
        *folder_key, "block", previous_block_end.alias("before_block")
    )
    previous_in_block = lag("page").over(
        Window.partitionBy(*folder_key, "block").orderBy("page")
    )
    return (
        bucketed_pages.join(blocks, [*folder_key, "block"])
        .withColumn("previous", coalesce(previous_in_block, "before_block"))
        .filter(col("previous").isNotNull())
        .select("feed_id", "file_path", "previous.*")
    )


def page_edge_repeats(files: DataFrame) -> DataFrame:
    """Count the locations and records that each page shares with the previous page.

    The source sorts by location only, so the order of a location's rows is not stable between paginated
    requests. A record duplicated across pages usually means that another record was skipped.
    """
    pages = files.filter(col("file_path").rlike(_PAGE_PATH_PATTERN))
    paired_pages = _pair_adjacent_pages(pages).select(
        "feed_id",
        "file_path",
        "previous_offset",
        explode(array("previous_path", "file_path")).alias("side"),
    )
    # Replace each record's 27 values with a SHA-256 hash, which cuts the shuffle to about a tenth of the size.
    digest = unhex(sha2(to_json(struct(*INSPECTION_COLUMNS)), 256))
    records = (
        parse_records(pages.select("feed_id", col("file_path").alias("side"), "body"))
        .filter(is_good())
        .select("feed_id", "side", "camis", digest.alias("digest"))
    )

    pair_key = ["feed_id", "file_path", "previous_offset"]
    is_later_page = col("side") == col("file_path")
    presence_flags = [
        bool_or("in_earlier").alias("in_earlier"),
        bool_or("in_later").alias("in_later"),
    ]
    in_both_pages = col("in_earlier") & col("in_later")
    return (
        paired_pages.join(records.hint("merge"), ["feed_id", "side"], "left")
        .withColumns({"in_earlier": ~is_later_page, "in_later": is_later_page})
        # Each key has at most two pages of records, and all three aggregations reuse this shuffle.
        .repartition(*pair_key)
        .groupBy(*pair_key, "camis", "digest")
        .agg(*presence_flags)
        .groupBy(*pair_key, "camis")
        .agg(
            count_if(in_both_pages & col("digest").isNotNull()).alias("shared_records"),
            *presence_flags,
        )
        .groupBy(*pair_key)
        .agg(
            count_if(in_both_pages & col("camis").isNotNull()).alias(
                "shared_locations"
            ),
            F.sum("shared_records").alias("shared_records"),
        )
    )


def text_date_calendar(files: DataFrame) -> DataFrame:
    """Count complete records by inspection month, labeling null dates ``missing`` and unparseable ones ``junk``."""
    date_counts = (
        text_records(files.select("body"))
        .filter(is_complete())
        .groupBy("inspection_date")
        .count()
    )
    raw_date = col("inspection_date")
    day = parse_date(raw_date)
    return date_counts.groupBy(
        when(raw_date.isNull(), "missing")
        .when(day.isNull(), "junk")
        .otherwise("ok")
        .alias("date_status"),
        year(day).alias("inspection_year"),
        month(day).alias("inspection_month"),
        season_of(month(day)).alias("season"),
    ).agg(F.sum("count").alias("record_count"))
