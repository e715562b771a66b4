"""Streaming jobs that maintain the latest grades and each borough's top five violations among them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from placard.functions.dates import inspection_day
from placard.functions.grading import is_graded
from placard.grades.latest import (
    filter_gradable,
    aggregate_gradable_days,
    select_latest_graded_day,
)
from placard.grades.summaries import TOP_K
from placard.operators.counts import rank_within, top_k_with_ties
from placard.runtime.scratch import staged
from placard.sources.warehouse import KeyedTable, Table, Warehouse
from placard.streaming.runner import is_batch_pending, start_stream

_TALLY_KEY = ["camis", "day", "boro", "violation_code"]
_COUNTS_SCHEMA = "violation_code string, boro string, count bigint"


def live_grades(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each location's latest grade."""
    schema = (
        "camis string, latest_day date, grade string, score bigint, row_count bigint"
    )
    return KeyedTable(warehouse, "live_grades", schema, ["camis"], bucket_by="camis")


def stream_latest_grade(
    inspections: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert changes to each location's latest grade into ``live_grades``.

    Spark's state holds running aggregates per location and day, including ungraded days, because the row
    containing the grade may arrive last.
    """
    table = live_grades(warehouse)

    def apply_batch(updated_days: DataFrame, batch_id: int) -> None:
        with staged(select_latest_graded_day(updated_days), warehouse.spark) as latest:
            existing = table.read(table.buckets_of(latest)).select(
                "camis", col("latest_day").alias("stored_day")
            )
            should_upsert = isnull("stored_day") | (
                col("latest_day") >= col("stored_day")
            )
            # The aggregates are totals, not increments, so the upsert is idempotent.
            table.upsert(
                latest.join(existing, "camis", "left").filter(should_upsert), batch_id
            )

    daily_stats = aggregate_gradable_days(
        inspections, score=F.max("score"), row_count=count("*")
    )
    return start_stream(
        daily_stats,
        warehouse,
        "latest_grade",
        apply_batch,
        interval,
        output_mode="update",
    )


def live_boro_top(warehouse: Warehouse) -> Table:
    """Return the table of each borough's top violation codes among the latest grades."""
    return warehouse.table("live_boro_top", f"{_COUNTS_SCHEMA}, rank int")


def _compute_tally_changes(tallies: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Return the updated tallies of the locations in ``incoming``, each with its delta to the borough totals."""
    existing = tallies.read(tallies.buckets_of(incoming)).join(
        incoming, "camis", "left_semi"
    )
    previous = existing.withColumns(
        {"old_count": col("count"), "was_graded": col("graded")}
    )
    merged = (
        previous.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*_TALLY_KEY)
        .agg(
            F.sum("count").alias("count"),
            bool_or("graded").alias("graded"),
            coalesce(F.sum("old_count"), lit(0)).alias("old_count"),
            bool_or("was_graded").alias("was_graded"),
        )
    )
    day = col("day")
    latest_day, old_latest_day = (
        F.max(when(col(flag), day)).over(Window.partitionBy("camis"))
        for flag in ("graded", "was_graded")
    )
    new_count = when(day == latest_day, col("count")).otherwise(0)
    prev_count = when(day == old_latest_day, col("old_count")).otherwise(0)
    return merged.withColumns(
        {
            "delta": new_count - prev_count,
            "deleted": coalesce(day < latest_day, lit(False)),
        }
    )


def stream_boro_top_violations(
    inspections: DataFrame,
    warehouse: Warehouse,
    k: int = TOP_K,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``live_boro_top`` after every batch, retracting a location's old counts when it is regraded.

    Tallies are stored for each location's latest graded day and for later days that may still get a grade.
    Each batch recomputes only the tallies of its own locations and applies the deltas to the borough totals.
    """
    tally_schema = f"camis string, day date, {_COUNTS_SCHEMA}, graded boolean"
    tallies = KeyedTable(
        warehouse, "live_boro_tallies", tally_schema, _TALLY_KEY, bucket_by="camis"
    )
    totals = warehouse.table("live_boro_totals", _COUNTS_SCHEMA)

    def apply_deltas(changes: DataFrame, batch_id: int) -> None:
        # Write the totals first: a retry can recompute the deltas only while the tallies are unchanged.
        if is_batch_pending(totals, batch_id):
            new_totals = totals.read().union(
                changes.select("violation_code", "boro", "delta")
            )
            new_totals = new_totals.groupBy("violation_code", "boro").agg(
                F.sum("count").alias("count")
            )
            totals.replace(new_totals.filter(col("count") > 0), batch_id)
        count_to_store = when(col("deleted"), 0).otherwise(col("count"))
        tallies.upsert(changes.filter(count_to_store != col("old_count")), batch_id)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(tallies, batch_id):
            counts = batch.groupBy(*_TALLY_KEY).agg(
                count("*").alias("count"), bool_or("graded").alias("graded")
            )
            with (
                staged(counts, warehouse.spark) as incoming,
                staged(
                    _compute_tally_changes(tallies, incoming), warehouse.spark
                ) as changes,
            ):
                apply_deltas(changes, batch_id)
        live_boro_top(warehouse).replace(
            top_k_with_ties(rank_within(totals.read(), "boro"), k), batch_id
        )

    rows = filter_gradable(inspections).withColumns(
        {"day": inspection_day(), "graded": is_graded()}
    )
    return start_stream(
        rows.select(*_TALLY_KEY, "graded"), warehouse, "boro_top", apply_batch, interval
    )
