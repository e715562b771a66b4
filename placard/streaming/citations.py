"""Streaming deduplication and sliding-window counts of citations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from placard.functions.dates import inspection_day, is_inspected
from placard.functions.grading import is_critical
from placard.history.citations import CITATION_KEY
from placard.operators.joins import join_on
from placard.runtime.scratch import staged
from placard.schema import INSPECTION_SCHEMA
from placard.sources.warehouse import Table, Warehouse
from placard.streaming.runner import start_stream

_CITATION_VERSION_KEY = (*CITATION_KEY, "score", "grade")
_DAYS_PER_WEEK = 7


def citation_versions(warehouse: Warehouse) -> Table:
    """Return the table of distinct (score, grade) versions of each citation."""
    schema = StructType([INSPECTION_SCHEMA[name] for name in _CITATION_VERSION_KEY])
    return warehouse.table("citation_versions", schema, bucket_by="camis")


def stream_history_dedup(
    snapshots: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of full snapshots and append only new versions to ``citation_versions``.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task and keep a second copy of the table in the
    state store. Instead, each micro-batch is deduplicated and then anti-joined against the target table, which also
    makes batch replays idempotent.
    """
    table = citation_versions(warehouse)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(batch.distinct(), warehouse.spark) as deduped:
            table.append(
                join_on(
                    deduped,
                    table.read(table.buckets_of(deduped)),
                    _CITATION_VERSION_KEY,
                    "left_anti",
                ),
                batch_id,
            )

    return start_stream(
        snapshots.select(*_CITATION_VERSION_KEY),
        warehouse,
        "history_dedup",
        apply_batch,
        interval,
    )


def moving_counts(warehouse: Warehouse) -> Table:
    """Return the table of violation counts per sliding window, borough and code."""
    schema = "period_start date, boro string, violation_code string, count bigint, critical_count bigint"
    return warehouse.table("moving_counts", schema)


def stream_four_week_violations(
    inspections: DataFrame,
    warehouse: Warehouse,
    weeks: int = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``moving_counts`` over sliding windows of ``weeks`` weeks, starting every Monday.

    The streaming state counts each row once, in its week, and the overlapping windows are summed from those counts.
    Weeks, boroughs and codes have low cardinality, so the table is small enough to overwrite on every micro-batch.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        starts = array(
            *[date_sub("week", _DAYS_PER_WEEK * offset) for offset in range(weeks)]
        )
        windows = batch.withColumn("period_start", explode(starts)).groupBy(
            "period_start", "boro", "violation_code"
        )
        sums = [F.sum(name).alias(name) for name in ("count", "critical_count")]
        moving_counts(warehouse).replace(windows.agg(*sums), batch_id)

    weekly_counts = (
        inspections.filter(isnotnull("violation_code") & is_inspected())
        .groupBy(
            trunc(inspection_day(), "week").alias("week"), "boro", "violation_code"
        )
        .agg(count("*").alias("count"), count_if(is_critical()).alias("critical_count"))
    )
    return start_stream(
        weekly_counts,
        warehouse,
        "moving_counts",
        apply_batch,
        interval,
        output_mode="complete",
    )
