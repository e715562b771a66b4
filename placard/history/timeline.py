"""Chronological ordering of an archive's snapshots, which may be irregularly spaced."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, explode, get, lit, when

from placard.sources.snapshots import list_snapshot_dates


class Timeline:
    """Looks up the previous or next snapshot date without a join."""

    def __init__(self, dates: Sequence[dt.date]):
        self._dates = lit([day.isoformat() for day in sorted(dates)]).cast(
            "array<date>"
        )

    @classmethod
    def of(cls, snapshots: DataFrame) -> "Timeline":
        return cls(list_snapshot_dates(snapshots))

    def previous(self, date_column: str = "snapshot_date") -> Column:
        """Return the previous snapshot date, or null for the earliest snapshot."""
        return self._shifted(date_column, -1)

    def following(self, date_column: str = "snapshot_date") -> Column:
        """Return the next snapshot date, or null for the latest snapshot."""
        return self._shifted(date_column, 1)

    def before_and_after(self, df: DataFrame) -> DataFrame:
        """Emit each row under its own snapshot date (``is_after`` true) and again under the next date, if any.

        Grouping by date then compares each snapshot with the previous one without a self-join.
        """
        day = when(col("is_after"), col("snapshot_date")).otherwise(self.following())
        exploded = df.withColumn("is_after", explode(lit([True, False]))).withColumn(
            "snapshot_date", day
        )
        return exploded.filter(col("snapshot_date").isNotNull())

    def _shifted(self, date_column: str, offset: int) -> Column:
        return get(
            self._dates,
            (array_position(self._dates, col(date_column)) - 1 + offset).cast("int"),
        )
