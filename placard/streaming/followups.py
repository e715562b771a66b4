"""Streaming jobs that match inspections to their follow-ups, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from placard.functions.grading import INITIAL_INSPECTION, REINSPECTION
from placard.runtime.scratch import staged
from placard.sources.warehouse import KeyedTable, Table, Warehouse
from placard.streaming.runner import is_batch_pending, start_stream
from placard.visits.rollup import filter_visit_rows

FOLLOWUP_DAYS = 90


def inspection_rounds(warehouse: Warehouse) -> KeyedTable:
    """Return the table of inspection rounds: each location's visits, sessionized by the gap between them."""
    schema = "camis string, first_day date, last_day date, row_count bigint, worst_score bigint"
    return KeyedTable(
        warehouse,
        "inspection_rounds",
        schema,
        ["camis", "first_day"],
        bucket_by="camis",
    )


def _merge_spans(
    existing: DataFrame, incoming: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the upserts and deletes that merge the ``incoming`` date ranges into the ``existing`` ones."""
    spans = existing.join(incoming, "camis", "left_semi").withColumn(
        "is_new", lit(False)
    )
    spans = spans.unionByName(incoming.withColumn("is_new", lit(True)))

    location_window = Window.partitionBy("camis").orderBy("first_day", "is_new")
    previous_end = F.max("last_day").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        datediff("first_day", previous_end) > max_gap_days, lit(True)
    )
    session_start = F.max(when(col("opens"), col("first_day"))).over(location_window)
    sessionized = spans.withColumn("opens", is_session_start).withColumn(
        "start", session_start
    )

    session_window = Window.partitionBy("camis", "start")
    merged = sessionized.withColumns(
        {
            "last_day": F.max("last_day").over(session_window),
            "row_count": F.sum("row_count").over(session_window),
            "worst_score": F.max("worst_score").over(session_window),
            "is_touched": bool_or("is_new").over(session_window),
            "deleted": ~col("opens"),
        }
    )
    # The first span of a session holds the session totals; existing spans merged into it are deleted.
    return merged.filter(col("is_touched") & (col("opens") | ~col("is_new")))


def stream_inspection_rounds(
    inspections: DataFrame,
    warehouse: Warehouse,
    max_gap_days: int = FOLLOWUP_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``inspection_rounds``. A late-arriving visit can extend a round or merge two.

    Spark's session windows either wait for a watermark or emit all sessions with every batch. This job
    uses the target table as its state, so each batch updates only the affected rounds.
    """
    table = inspection_rounds(warehouse)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(table, batch_id):
            return
        daily_spans = batch.groupBy("camis", col("visit_day").alias("first_day")).agg(
            F.max("visit_day").alias("last_day"),
            count("*").alias("row_count"),
            F.max("score").alias("worst_score"),
        )
        with staged(daily_spans, warehouse.spark) as incoming:
            table.upsert(
                _merge_spans(
                    table.read(table.buckets_of(incoming)), incoming, max_gap_days
                ),
                batch_id,
            )

    rows = filter_visit_rows(inspections).select("camis", "visit_day", "score")
    return start_stream(rows, warehouse, "inspection_rounds", apply_batch, interval)


def repeat_alerts(warehouse: Warehouse) -> Table:
    """Return the table of violations that were cited again at a re-inspection."""
    schema = "camis string, violation_code string, initial_day date, followup_day date, gap_days int"
    return warehouse.table("repeat_alerts", schema, bucket_by="camis")


def stream_reinspection_match(
    inspections: DataFrame,
    warehouse: Warehouse,
    max_gap_days: int = FOLLOWUP_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert when a code from an initial inspection recurs at a re-inspection within ``max_gap_days``.

    A stream-stream join would keep every row in state, including duplicates. This job keeps only two sets
    of dates per location and code, each bounded by the number of calendar days.
    """
    table = repeat_alerts(warehouse)

    def is_within_max_gap(initial_day: Column) -> Column:
        return datediff("followup_day", initial_day).between(1, max_gap_days)

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        join_keys = ["camis", "violation_code", "initial_day", "followup_day"]
        matches = (
            updates.withColumn("followup_day", explode("followup_days"))
            .withColumn(
                "initial_day", explode(F.filter("initial_days", is_within_max_gap))
            )
            .select(
                *join_keys, datediff("followup_day", "initial_day").alias("gap_days")
            )
        )
        with staged(matches, warehouse.spark) as alerts:
            table.append(
                alerts.join(
                    table.read(table.buckets_of(alerts)), join_keys, "left_anti"
                ),
                batch_id,
            )

    is_initial, is_followup = (
        col("inspection_type").endswith(f" / {kind}")
        for kind in (INITIAL_INSPECTION, REINSPECTION)
    )
    citation_days = (
        filter_visit_rows(inspections)
        .filter(isnotnull("violation_code") & (is_initial | is_followup))
        .groupBy("camis", "violation_code")
        .agg(
            collect_set(when(is_initial, col("visit_day"))).alias("initial_days"),
            collect_set(when(is_followup, col("visit_day"))).alias("followup_days"),
        )
    )
    return start_stream(
        citation_days,
        warehouse,
        "reinspection_match",
        apply_batch,
        interval,
        output_mode="update",
    )
