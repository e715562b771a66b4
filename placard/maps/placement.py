"""Imputation of missing coordinates from other locations in the same area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from placard.functions.text import ascii_upper
from placard.operators.counts import count_by
from placard.operators.joins import join_on
from placard.operators.numbering import number_rows
from placard.runtime.scratch import materialize

# Address columns that form the join key at each area level, ordered from most to least specific.
_AREA_KEY_COLUMNS = {
    "address": ("zipcode", "street", "building"),
    "street": ("zipcode", "street"),
    "zipcode": ("zipcode",),
}
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def _area_key(parts: tuple[str, ...]) -> Column:
    """Build a space-delimited join key from ``parts``, ignoring ASCII case and spaces; null if any is null or blank."""
    normalized_parts = [
        nullif(ascii_upper(col(part), delete=" "), lit("")) for part in parts
    ]
    return concat(*[concat(part, lit(" ")) for part in normalized_parts])


def _compute_median_positions(donors: DataFrame) -> DataFrame:
    """Compute exact median coordinates per ``area``, given its row count in the ``donors`` column.

    The sort is distributed across tasks, so it scales to areas of any size.
    """
    coordinates = donors.unpivot(
        ["area", "donors"], _COORDINATE_COLUMNS, "axis", "degrees"
    )
    ranked = number_rows(
        coordinates, "place", order=["degrees"], group=["area", "axis"]
    )
    median_rows = ranked.filter((2 * col("place") - col("donors")).between(0, 2))
    return median_rows.groupBy("area").pivot("axis", _COORDINATE_COLUMNS).avg("degrees")


def missing_position_fill(directory: DataFrame) -> DataFrame:
    """Return each location's coordinates, imputing missing ones with the median of the most specific area with data."""
    area_keys = array(*map(_area_key, _AREA_KEY_COLUMNS.values())).alias("areas")
    locations = materialize(directory.select("camis", *_COORDINATE_COLUMNS, area_keys))
    location_areas = locations.select("*", posexplode("areas").alias("level", "area"))
    has_position = isnotnull("latitude")
    donors = location_areas.filter(has_position & isnotnull("area")).select(
        "area", *_COORDINATE_COLUMNS
    )

    candidate_areas = join_on(
        location_areas.filter(~has_position), count_by(donors, "area"), ["area"]
    )
    most_specific_area = F.min(
        struct("level", "area", col("count").alias("donors"))
    ).alias("offer")
    selected_areas = materialize(
        candidate_areas.groupBy("camis")
        .agg(most_specific_area)
        .select("camis", "offer.*")
    )
    medians = _compute_median_positions(
        join_on(donors, selected_areas.select("area", "donors").distinct(), ["area"])
    )
    imputed_positions = join_on(
        selected_areas,
        medians.select("area", struct(*_COORDINATE_COLUMNS).alias("median")),
        ["area"],
    )

    imputation_level = coalesce(get(lit(list(_AREA_KEY_COLUMNS)), "level"), lit("none"))
    return locations.join(imputed_positions, "camis", "left").select(
        "camis",
        when(has_position, "own").otherwise(imputation_level).alias("placed_by"),
        coalesce("donors", lit(0)).alias("donors"),
        *[coalesce(axis, f"median.{axis}").alias(axis) for axis in _COORDINATE_COLUMNS],
    )
