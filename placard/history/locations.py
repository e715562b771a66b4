"""Track locations across snapshots. Each window partition in this module has one row per snapshot date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    lead,
    lit,
    nvl2,
    row_number,
    struct,
    when,
)

from placard.history.timeline import Timeline

_VERSIONED_COLUMNS = ("dba", "phone", "cuisine_description", "boro")


def _aggregate_location_states(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Aggregate to one row per location and snapshot, taking the minimum of each of ``columns``."""
    location_rows = snapshots.filter(col("camis").isNotNull())
    return location_rows.groupBy("camis", "snapshot_date").agg(
        *[F.min(name).alias(name) for name in columns]
    )


def location_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location's name, phone, cuisine and borough.

    Snapshots that lack the location are ignored, and reverting to an earlier state creates a new version.
    """
    window = Window.partitionBy("camis").orderBy("snapshot_date")
    state = struct(*_VERSIONED_COLUMNS)
    states = _aggregate_location_states(snapshots, *_VERSIONED_COLUMNS)
    version_starts = states.withColumn(
        "is_start", ~state.eqNullSafe(lag(state).over(window))
    ).filter("is_start")
    return version_starts.select(
        "camis",
        row_number().over(window).alias("version"),
        *_VERSIONED_COLUMNS,
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(window).alias("valid_to"),
    )


def location_churn(snapshots: DataFrame) -> DataFrame:
    """Return the ``new``, ``gone`` and ``returned`` location events for each snapshot after the first."""
    timeline = Timeline.of(snapshots)
    window = Window.partitionBy("camis").orderBy("snapshot_date")
    presence = _aggregate_location_states(snapshots, "dba").withColumns(
        {
            "seen_before": lag("snapshot_date").over(window),
            "seen_next": lead("snapshot_date").over(window),
        }
    )
    added_event = struct(
        "snapshot_date", nvl2("seen_before", lit("returned"), lit("new")).alias("event")
    )
    removed_event = struct(
        timeline.following().alias("snapshot_date"), lit("gone").alias("event")
    )
    events = array(
        when(~timeline.previous().eqNullSafe(col("seen_before")), added_event),
        when(~timeline.following().eqNullSafe(col("seen_next")), removed_event),
    )
    event_rows = presence.select("camis", "dba", inline(events)).filter(
        col("event").isNotNull()
    )
    return event_rows.select("snapshot_date", "camis", "event", "dba")
