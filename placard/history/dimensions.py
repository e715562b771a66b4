"""A historical warehouse that links each visit to its location's point-in-time name, cuisine and borough.

Each snapshot puts a location's current attributes on all its rows, so a renamed restaurant's entire history would
be attributed to its new chain. Here a visit references an SCD Type 2 location version by ``camis`` and ``version``,
and a citation references its visit by ``camis``, ``visit_day`` and ``inspection_type``, using null-safe equality.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, max_by, struct

from placard.history.locations import location_versions
from placard.operators.counts import count_by
from placard.operators.joins import join_on
from placard.runtime.scratch import delete_materialized, materialize
from placard.sources.warehouse import Warehouse
from placard.visits.rollup import VISIT_KEY, visits_with_codes

VERSIONS = "location_versions"
VISITS = "historical_visits"
CITATIONS = "historical_citations"


def _get_latest_visit_records(snapshots: DataFrame) -> DataFrame:
    record = struct("score", "grade", "codes", col("snapshot_date").alias("last_seen"))
    by_visit = visits_with_codes(snapshots, per=["snapshot_date"]).groupBy(*VISIT_KEY)
    return by_visit.agg(max_by(record, "snapshot_date").alias("newest")).select(
        *VISIT_KEY, "newest.*"
    )


def build_history_warehouse(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the version, visit and citation tables, taking each visit from the latest snapshot containing it."""
    versions = warehouse.table(VERSIONS).replace(location_versions(snapshots)).read()
    visits = materialize(_get_latest_visit_records(snapshots))
    day = col("visit_day")
    # The first version also covers visits that predate the archive.
    has_started = (col("version") == 1) | (col("valid_from") <= day)
    matched = visits.join(versions, "camis").filter(
        has_started & (isnull("valid_to") | (day < col("valid_to")))
    )
    warehouse.table(VISITS).replace(
        matched.select(*VISIT_KEY, "version", "score", "grade", "last_seen")
    )
    warehouse.table(CITATIONS).replace(
        visits.select(*VISIT_KEY, explode("codes").alias("violation_code"))
    )
    delete_materialized(visits)


def join_visits_to_versions(warehouse: Warehouse) -> DataFrame:
    """Join each stored visit to its location version's attributes and its citation count."""
    visits = join_on(
        warehouse.read(VISITS),
        count_by(warehouse.read(CITATIONS), *VISIT_KEY),
        VISIT_KEY,
        "left",
    )
    code_count = coalesce("count", lit(0)).alias("code_count")
    return visits.join(warehouse.read(VERSIONS), ["camis", "version"]).select(
        *VISIT_KEY,
        "version",
        "dba",
        "boro",
        "cuisine_description",
        "score",
        "grade",
        code_count,
        "last_seen"
    )
