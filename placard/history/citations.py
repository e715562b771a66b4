"""Track citations and visits across snapshots.

The source publishes only full snapshots: it updates rows in place and deletes old ones without notice. A
*citation* is one violation code at one visit, identified by ``CITATION_KEY`` using null-safe equality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    unix_date,
    when,
)

from placard.functions.dates import inspection_day, is_inspected
from placard.history.timeline import Timeline
from placard.sources.snapshots import list_snapshot_dates
from placard.sources.warehouse import Table, Warehouse

CITATION_KEY = ("camis", "inspection_date", "inspection_type", "violation_code")
_CONTENT_COLUMNS = (
    "action",
    "violation_description",
    "critical_flag",
    "score",
    "grade",
    "grade_date",
)

_DETAIL_COLUMNS = ("score", "grade", "action", "dba")
_HISTORY_SCHEMA = """
    camis string, inspection_date timestamp_ntz, inspection_type string, violation_code string,
    score bigint, grade string, action string, dba string,
    first_seen date, last_seen date, snapshot_count bigint, is_current boolean
"""


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return a change feed of citations ``added``, ``removed`` or ``changed`` since the previous snapshot.

    A citation has changed if any version of its content appears in only one of the two snapshots. A
    different number of duplicates does not count as a change.
    """
    timeline = Timeline.of(snapshots)
    # Hash the content, since the descriptions would otherwise dominate the shuffle size.
    digest = unhex(
        sha2(
            to_json(array(*[col(name).cast("string") for name in _CONTENT_COLUMNS])),
            256,
        )
    )
    versions = (
        timeline.before_and_after(
            snapshots.select("snapshot_date", *CITATION_KEY, digest.alias("content"))
        )
        .filter(timeline.previous().isNotNull())
        .groupBy("snapshot_date", *CITATION_KEY, "content")
        .agg(
            count_if(~col("is_after")).alias("before"),
            count_if("is_after").alias("after"),
        )
    )
    citations = versions.groupBy("snapshot_date", *CITATION_KEY).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        bool_or(least("before", "after") == 0).alias("differs"),
    )
    change = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return citations.filter("differs").select(
        "snapshot_date",
        *CITATION_KEY,
        change.alias("change"),
        "rows_before",
        "rows_after",
    )


def citation_history(warehouse: Warehouse) -> Table:
    """Return the history table of every citation ever seen."""
    return warehouse.table("citation_history", _HISTORY_SCHEMA)


def history_merge(snapshots: DataFrame, warehouse: Warehouse) -> Table:
    """Upsert the citations from one or more snapshots into the history table.

    The table tracks which snapshot dates have been merged, and only those are skipped. The merge is therefore
    idempotent, accepts snapshots in any order, and never needs to reread a merged snapshot.
    """
    history = citation_history(warehouse)
    merged_dates = history.progress() or []
    unmerged = snapshots.filter(
        ~col("snapshot_date").isin([lit(day).cast("date") for day in merged_dates])
    )
    all_dates = sorted(
        merged_dates + [day.isoformat() for day in list_snapshot_dates(unmerged)]
    )
    if all_dates == merged_dates:
        return history

    date_columns = [
        col("snapshot_date").alias(name)
        for name in ("first_seen", "last_seen", "new_date")
    ]
    updates = unmerged.select(
        *CITATION_KEY, *_DETAIL_COLUMNS, *date_columns, lit(0).alias("snapshot_count")
    )
    # Take all details from one row: latest snapshot, then highest score, then strings ascending, nulls last.
    sort_key = struct(
        -unix_date("last_seen"),
        isnull("score"),
        bitwise_not("score"),
        *[expr for name in _DETAIL_COLUMNS for expr in (isnull(name), col(name))],
    )
    merged = (
        updates.unionByName(history.read(), allowMissingColumns=True)
        .groupBy(*CITATION_KEY)
        .agg(
            *[F.min(sort_key)[name].alias(name) for name in _DETAIL_COLUMNS],
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            (F.sum("snapshot_count") + size(collect_set("new_date"))).alias(
                "snapshot_count"
            ),
            (F.max("last_seen") == lit(all_dates[-1]).cast("date")).alias("is_current"),
        )
    )
    return history.replace(merged, progress=all_dates)


def late_arrivals(snapshots: DataFrame) -> DataFrame:
    """Compute the publication lag of the visits that first appear in each snapshot.

    A visit is late-arriving if it predates the previous snapshot, which should already have included it.
    """
    previous_snapshot = Timeline.of(snapshots).previous("first_seen")
    visits = (
        snapshots.filter(col("camis").isNotNull() & is_inspected())
        .groupBy("camis", inspection_day().alias("day"))
        .agg(F.min("snapshot_date").alias("first_seen"))
    )
    lag_days = datediff("first_seen", "day")
    return (
        visits.filter(previous_snapshot.isNotNull())
        .groupBy("first_seen")
        .agg(
            count("*").alias("new_visits"),
            count_if(col("day") < previous_snapshot).alias("late_visits"),
            avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
