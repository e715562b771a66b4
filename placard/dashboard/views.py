"""One function per dashboard panel.

Each takes the latest-grade table or one of its summaries and is evaluated lazily, so user filters are pushed
down to the table scan. Filters use exact equality, and null matches nothing.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from placard.functions.display import grade_color, marker_tooltip, percent_label
from placard.functions.geo import coordinate
from placard.grades.summaries import TOP_K
from placard.operators.counts import share_within, top_k_with_ties
from placard.operators.partitioning import create_single_row_df

ALL = "All"


def filter_equals(rows: DataFrame, **choices: str | None) -> DataFrame:
    """Keep rows where every column in ``choices`` equals the given value."""
    for column, value in choices.items():
        rows = rows.filter(col(column) == lit(value))
    return rows


def filter_optional(rows: DataFrame, **choices: str | None) -> DataFrame:
    """Apply ``filter_equals``, skipping filters whose value is None."""
    return filter_equals(
        rows,
        **{column: value for column, value in choices.items() if value is not None}
    )


def filter_located(latest_grades: DataFrame) -> DataFrame:
    """Keep rows where both coordinates are non-null, without validating them."""
    return latest_grades.filter(
        col("latitude").isNotNull() & col("longitude").isNotNull()
    )


def filter_has_violation(latest_grades: DataFrame) -> DataFrame:
    """Keep rows with a non-null violation code."""
    return latest_grades.filter(col("violation_code").isNotNull())


def add_chart_position(counts: DataFrame, axis_col: str) -> DataFrame:
    """Sort one violation code's counts by ``axis_col`` and add a 1-based ``position`` column."""
    position = row_number().over(
        Window.partitionBy("violation_code").orderBy(asc_nulls_last(axis_col))
    )
    return counts.withColumn("position", position).orderBy("position")


def map_markers(
    latest_grades: DataFrame, boro: str | None, cuisine: str | None
) -> DataFrame:
    """Return a marker, coloured by grade, for each latest-grade row of one borough and cuisine."""
    return filter_equals(
        filter_located(latest_grades), boro=boro, cuisine_description=cuisine
    ).select(
        coordinate(col("latitude")).alias("latitude"),
        coordinate(col("longitude")).alias("longitude"),
        grade_color(col("grade")).alias("color"),
        marker_tooltip(col("dba"), col("phone"), col("grade")).alias("tooltip"),
    )


def cuisine_top_violations(
    cuisine_ranks: DataFrame, cuisine: str | None = ALL, k: int = TOP_K
) -> DataFrame:
    """Return the top violation codes for one cuisine, or per cuisine when ``cuisine`` is ``ALL``."""
    top_violations = top_k_with_ties(cuisine_ranks, k)
    return (
        top_violations
        if cuisine == ALL
        else filter_equals(top_violations, cuisine_description=cuisine)
    )


def violation_year_trend(yearly_counts: DataFrame, code: str | None) -> DataFrame:
    """Return one code's counts in ascending year order."""
    return add_chart_position(
        filter_equals(yearly_counts, violation_code=code), "inspection_year"
    )


def violation_season_trend(seasonal_counts: DataFrame, code: str | None) -> DataFrame:
    """Return one code's counts sorted alphabetically by season. An empty code returns no rows."""
    return add_chart_position(
        filter_equals(seasonal_counts, violation_code=code or None), "season"
    )


def boro_violation_share(
    top_violations: DataFrame, boro: str | None = None
) -> DataFrame:
    """Return pie chart shares for one or all boroughs, relative to the borough's top codes, not all its violations."""
    boro_counts = filter_optional(
        top_violations.filter(col("boro").isNotNull()), boro=boro
    )
    shares = boro_counts.select(
        "boro",
        "violation_code",
        "count",
        share_within("count", "boro", whole=100.0).alias("pct"),
    )
    return shares.withColumn("pct_label", percent_label(col("pct")))


def chain_profile(chains: DataFrame, dba: str | None) -> DataFrame:
    """Return one chain's shared violation codes and location count. An empty name returns no rows."""
    return filter_equals(chains, dba=dba or None).drop("dba")


def violation_dictionary(latest_grades: DataFrame) -> DataFrame:
    """Return the distinct violation code and description pairs."""
    return (
        filter_has_violation(latest_grades)
        .select("violation_code", "violation_description")
        .distinct()
    )


def violation_description(
    latest_grades: DataFrame, code: str | None = None
) -> DataFrame:
    """Return the display description for one or all codes, taking the minimum so the result is deterministic."""
    violations = filter_optional(
        filter_has_violation(latest_grades), violation_code=code
    )
    # Descriptions have low cardinality, so deduplicate before taking the minimum to avoid sorting all rows by code.
    descriptions_by_code = violation_dictionary(violations).groupBy("violation_code")
    return descriptions_by_code.agg(
        F.min("violation_description").alias("violation_description")
    )


def dashboard_choices(
    latest_grades: DataFrame,
    cuisine_ranks: DataFrame,
    yearly_counts: DataFrame,
    top_violations: DataFrame,
    chains: DataFrame,
) -> DataFrame:
    """Return the distinct options for every drop-down, plus an ``ALL`` cuisine option flagged by ``is_all``."""
    with_coordinates = filter_located(latest_grades)
    control_sources = {
        "map_boro": with_coordinates.select("boro"),
        "map_cuisine": with_coordinates.select("cuisine_description"),
        "rank_cuisine": cuisine_ranks.select("cuisine_description"),
        "year_code": yearly_counts.select("violation_code"),
        "share_boro": top_violations.select("boro"),
        "chain": chains.select("dba"),
        "description_code": filter_has_violation(latest_grades).select(
            "violation_code"
        ),
    }
    choice_dfs = [
        df.select(lit(control), "*", lit(False))
        for control, df in control_sources.items()
    ]
    all_entry = create_single_row_df(
        latest_grades.sparkSession, control="rank_cuisine", choice=ALL, is_all=True
    )
    return (
        reduce(DataFrame.union, [*choice_dfs, all_entry])
        .toDF("control", "choice", "is_all")
        .distinct()
    )
