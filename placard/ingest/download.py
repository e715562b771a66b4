"""Paginated feed download: query each feed's row count, then fetch the pages needed to cover it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    sequence,
    sha2,
    to_json,
    try_divide,
    when,
)

from placard.functions.evaluation import evaluate_once
from placard.ingest.records import is_good, parse_records
from placard.operators.joins import join_on
from placard.operators.partitioning import (
    ensure_min_partitions,
    repartition_across_cores,
)
from placard.runtime.scratch import materialize
from placard.schema import INSPECTION_COLUMNS
from placard.sources.feeds import OK, PAGE_KEY, RUN_KEY, Feeds
from placard.sources.landing import LandingArea, active_page_path

_REQUESTS_PER_BLOCK = 10_000
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class IncompleteSourceError(RuntimeError):
    """Raised when a feed returns no valid row count or a page cannot be fetched."""


def _parse_source_count(body: Column) -> Column:
    """Parse the row count from a response like ``[{"count":"652"}]``. Return null for anything else."""
    # The JSON parser ignores content after the first value. To detect it, wrap the body in an array followed by
    # its own digest, which it cannot contain. The body is one complete value only if the digest is parsed second.
    digest = sha2(body, 256)
    wrapped = from_json(
        format_string('[%s,"%s"]', body, digest), "array<string>", _STRICT_JSON_OPTIONS
    )
    is_list_of_objects = (get(wrapped, 1) == digest) & body.rlike(r"\A\s*\[\s*\{")
    first_object = get(from_json(body, "array<string>"), 0)
    count_json = to_json(from_json(first_object, "count variant")["count"])
    return when(
        is_list_of_objects,
        regexp_extract(count_json, r'\A"(\d{1,9})"\z', 1).try_cast("bigint"),
    )


def plan_source_runs(feeds: Feeds) -> DataFrame:
    """Return each run's ``page_limit``, ``source_count`` and the ``pages_requested`` to cover that count.

    A run without a valid count response has a null count and requests no pages.
    """
    count = when(
        (col("http_status") == OK) & (col("page_limit") > 0),
        _parse_source_count(col("body")),
    )
    runs = feeds.count_answers().select(
        *RUN_KEY, "page_limit", evaluate_once(count).alias("source_count")
    )
    return runs.withColumn(
        "pages_requested",
        coalesce(ceil(try_divide("source_count", "page_limit")), lit(0)),
    )


def build_page_requests(runs: DataFrame) -> DataFrame:
    """Expand ``runs`` into one row per page request. Large runs are split into blocks and expanded in parallel."""
    last_page = col("pages_requested") - 1
    block_starts = sequence(lit(0), last_page, lit(_REQUESTS_PER_BLOCK))
    blocks = runs.filter(last_page >= 0).withColumn("first_page", explode(block_starts))
    block_pages = sequence(
        "first_page", least(col("first_page") + _REQUESTS_PER_BLOCK - 1, last_page)
    )
    pages = repartition_across_cores(blocks, *RUN_KEY, "first_page").withColumn(
        "page", explode(block_pages)
    )
    return pages.select(
        *RUN_KEY, (col("page") * col("page_limit")).alias("page_offset")
    )


@dataclass(frozen=True)
class DownloadResult:
    """The ``runs`` from ``plan_source_runs``, the ``requests`` with outcomes, and the ``pages`` with their bodies."""

    runs: DataFrame
    requests: DataFrame
    pages: DataFrame

    def run_totals(self) -> DataFrame:
        """Return the runs with a ``pages_landed`` count added."""
        landed_counts = self.requests.groupBy(*RUN_KEY).agg(
            count_if("landed").alias("pages_landed")
        )
        return self.runs.join(landed_counts, RUN_KEY, "left").fillna(
            0, ["pages_landed"]
        )


def fetch_pages(feeds: Feeds) -> DownloadResult:
    """Request every page of every run and keep the first successful response for each.

    Duplicates are detected on metadata columns. Nearly all pages have one successful response, and their bodies
    are not shuffled.
    """
    runs = materialize(plan_source_runs(feeds))
    requests = build_page_requests(runs)
    successes = feeds.page_answers(requests).filter(
        (col("http_status") == OK) & col("body").isNotNull()
    )
    response_stats = successes.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("answers"),
        F.min("attempt").alias("attempt"),
        min_by(octet_length("body").cast("bigint"), "attempt").alias("body_bytes"),
    )
    outcomes = materialize(
        requests.withColumn("requested", lit(True)).join(
            response_stats, PAGE_KEY, "full"
        )
    )

    # Materialize the duplicate and unrequested pages so Spark knows the table is small and can broadcast it.
    anomalies = materialize(outcomes.filter((col("answers") > 1) | isnull("requested")))
    unique = (
        ensure_min_partitions(successes, *PAGE_KEY)
        .join(anomalies, PAGE_KEY, "left_anti")
        .select(*PAGE_KEY, "body")
    )
    duplicates = successes.join(anomalies.filter("requested"), PAGE_KEY, "left_semi")
    pages = unique.union(duplicates.groupBy(*PAGE_KEY).agg(min_by("body", "attempt")))

    path = active_page_path(col("scrape_date"), col("page_offset"))
    is_landed = isnotnull("attempt")
    request_outcomes = outcomes.filter("requested").select(
        *PAGE_KEY,
        is_landed.alias("landed"),
        "attempt",
        when(is_landed, path).alias("file_path"),
        "body_bytes",
    )
    return DownloadResult(runs, request_outcomes, pages.withColumn("file_path", path))


def scan_feeds(feeds: Feeds, skip_missing: bool = False) -> DataFrame:
    """Read the feeds into a typed DataFrame of valid records, each with its run key.

    Raises ``IncompleteSourceError`` if a page or count is missing. With ``skip_missing``, the available pages are
    read instead, and ``missing_pages`` holds the number of pages missing from each record's run.
    """
    download = fetch_pages(feeds)
    runs = download.run_totals().withColumn(
        "missing_pages", col("pages_requested") - col("pages_landed")
    )
    if not skip_missing:
        missing_counts, missing_pages = runs.agg(
            count_if(isnull("source_count")), F.sum("missing_pages")
        ).first()
        if missing_counts or missing_pages:
            raise IncompleteSourceError(
                f"{missing_counts} runs gave no usable count, and {missing_pages} pages could not be fetched"
            )
    pages = join_on(
        download.pages, materialize(runs.select(*RUN_KEY, "missing_pages")), RUN_KEY
    )
    return (
        parse_records(pages)
        .filter(is_good())
        .select(*RUN_KEY, "missing_pages", *INSPECTION_COLUMNS)
    )


def paged_download(feeds: Feeds, landing: LandingArea) -> DownloadResult:
    """Download each run's raw pages to its feed's active zone. A failed page does not block the others."""
    download = fetch_pages(feeds)
    landing.store(download.pages)
    return download
