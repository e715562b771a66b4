"""Breakdowns of the latest violations by borough, cuisine and season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    dense_rank,
    first,
    grouping,
    grouping_id,
    isnull,
    last,
    row_number,
    sqrt,
    struct,
    when,
)

from placard.grades.summaries import with_season
from placard.operators.counts import count_by, rank_within, total_within

_FACTOR_COLUMNS = ("boro", "cuisine_description", "season")
CUBE_DIMENSIONS = (*_FACTOR_COLUMNS, "violation_code")


def _build_base_cuboid(latest_grades: DataFrame) -> DataFrame:
    """Pre-aggregate counts by all four dimensions so that every subtotal can be rolled up from them.

    Nearly all locations have one borough, cuisine and season, so they fall in one cell per code and can be
    counted additively: once per code, and separately under their first code for the all-codes total. Only
    locations with conflicting values keep their id, in ``divided``, for a later distinct count.
    """
    location_window = Window.partitionBy("camis").orderBy(*CUBE_DIMENSIONS)
    unbounded_window = location_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    factors = struct(*_FACTOR_COLUMNS)
    location_counts = count_by(
        with_season(latest_grades), "camis", *CUBE_DIMENSIONS
    ).withColumns(
        {
            "is_first": row_number().over(location_window) == 1,
            "divided": when(
                first(factors).over(unbounded_window)
                != last(factors).over(unbounded_window),
                col("camis"),
            ),
        }
    )
    return location_counts.groupBy("divided", *CUBE_DIMENSIONS).agg(
        F.sum("count").alias("count"),
        count_if(isnull("divided")).alias("with_this_code"),
        count_if(isnull("divided") & col("is_first")).alias("with_any_code"),
    )


def violation_cube(latest_grades: DataFrame) -> DataFrame:
    """Count rows and distinct locations by borough, cuisine, season and code, including all subtotals.

    ``rolled_up`` is the grouping id, which distinguishes subtotal nulls from null values. Its bits mark the
    rolled-up columns: 8 for borough, 4 for cuisine, 2 for season and 1 for code. The input is pre-aggregated
    because a distinct count directly over the cube would shuffle every row sixteen times.
    """
    is_code_rolled_up = grouping("violation_code") == 1
    additive_location_count = when(is_code_rolled_up, F.sum("with_any_code")).otherwise(
        F.sum("with_this_code")
    )
    cube = _build_base_cuboid(latest_grades).cube(*CUBE_DIMENSIONS)
    cells = cube.agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("count"),
        (additive_location_count + count_distinct("divided")).alias("location_count"),
    )
    return cells.select("rolled_up", *CUBE_DIMENSIONS, "count", "location_count")


def violation_factor_association(latest_grades: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each code against cuisine, borough and season.

    Each contingency table crosses the factor's values with "this code" and "any other code". Both
    statistics are null when that table has a single row or column.
    """
    violations = with_season(latest_grades).filter(col("violation_code").isNotNull())
    cells = (
        count_by(
            violations,
            "violation_code",
            col("cuisine_description").alias("cuisine"),
            "boro",
            "season",
        )
        .unpivot(
            ["violation_code", "count"],
            ["cuisine", "boro", "season"],
            "factor",
            "value",
        )
        .filter(col("value").isNotNull())
        .groupBy("factor", "value", "violation_code")
        .agg(F.sum("count").alias("observed"))
    )
    with_marginals = cells.withColumns(
        {
            "all_rows": total_within("observed", "factor"),
            "value_rows": total_within("observed", "factor", "value"),
            "code_rows": total_within("observed", "factor", "violation_code"),
            "value_number": dense_rank().over(
                Window.partitionBy("factor").orderBy("value")
            ),
        }
    ).withColumn(
        "factor_values",
        F.max("value_number").over(Window.partitionBy("factor")).cast("bigint"),
    )

    code_rate = col("code_rows") / col("all_rows")
    expected = code_rate * col("value_rows")
    partial_stats = with_marginals.groupBy(
        "factor", "violation_code", "code_rows", "factor_values", "all_rows"
    ).agg(
        F.sum((col("observed") - expected) ** 2 / expected).alias("filled_cells"),
        F.sum("value_rows").alias("rows_of_filled_cells"),
    )
    # An empty cell contributes its expected count, so empty cells never need to be generated. Dividing by
    # 1 - code_rate accounts for the "any other code" column, whose residuals are equal and opposite.
    empty_cell_contribution = code_rate * (
        col("all_rows") - col("rows_of_filled_cells")
    )
    is_testable = (col("factor_values") > 1) & (col("code_rows") < col("all_rows"))
    chi_square = when(
        is_testable, (col("filled_cells") + empty_cell_contribution) / (1 - code_rate)
    )
    return partial_stats.select(
        "factor",
        "violation_code",
        "code_rows",
        "factor_values",
        chi_square.alias("chi_square"),
        sqrt(chi_square / col("all_rows")).alias("cramers_v"),
    )


def cuisine_remap_rank(latest_grades: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rank violation codes per cuisine after mapping the labels in ``aliases`` to their canonical cuisine.

    The mapping is applied once, not transitively, and to the aggregated counts rather than the input rows.
    """
    counts = count_by(latest_grades, "cuisine_description", "violation_code").join(
        aliases, "cuisine_description", "left"
    )
    was_remapped = col("mapped_cuisine") != col("cuisine_description")
    canonical_counts = counts.groupBy(
        coalesce("mapped_cuisine", "cuisine_description").alias("cuisine"),
        "violation_code",
    ).agg(
        F.sum("count").alias("count"),
        F.sum(when(was_remapped, col("count")).otherwise(0)).alias("remapped_count"),
    )
    return rank_within(canonical_counts, "cuisine")
