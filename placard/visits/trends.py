"""Citation rates over time. Each job takes the output of ``visits_with_codes``.

Latest-grade summaries are biased toward recent years, because each new grade supersedes an older one.
Computing rates over all visits avoids this bias.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    month,
    try_element_at,
    unix_date,
)

from placard.functions.dates import season_of
from placard.operators.counts import as_map, count_by, explode_with_total, total_within
from placard.operators.joins import join_on
from placard.runtime.scratch import materialize


def _count_visits(
    visits: DataFrame, *keys: str | Column
) -> tuple[DataFrame, DataFrame]:
    """Return the visit ``count`` per ``keys`` and code, and the total per ``keys``, computed in one pass."""
    exploded = visits.withColumn("violation_code", explode_with_total("codes"))
    counts = materialize(count_by(exploded, "violation_code", *keys))
    is_total = isnull("violation_code")
    return counts.filter(~is_total), counts.filter(is_total).drop("violation_code")


def violation_history_trend(visits: DataFrame) -> DataFrame:
    """Compute the share of each year's visits that cited each code, and its year-over-year ``growth`` factor."""
    year = col("inspection_year")
    code_counts, totals = _count_visits(
        visits, F.year("visit_day").alias("inspection_year")
    )
    code_years = (
        code_counts.groupBy("violation_code")
        .agg(as_map("inspection_year").alias("cited"))
        .withColumn("totals", totals.agg(as_map("inspection_year")).scalar())
        .select("*", explode("totals").alias("inspection_year", "all_visits"))
    )
    cited_visits = coalesce(try_element_at("cited", year), lit(0))
    rate = cited_visits / col("all_visits")
    prior_year_rate = try_element_at("cited", year - 1) / try_element_at(
        "totals", year - 1
    )
    return code_years.select(
        "violation_code",
        year,
        cited_visits.alias("cited_visits"),
        "all_visits",
        rate.alias("rate"),
        (rate / prior_year_rate).alias("growth"),
    )


def seasonal_violation_index(visits: DataFrame) -> DataFrame:
    """Compute each code's ratio of seasonal to year-round citation rate per borough; 1 means no seasonal effect."""
    code_counts, totals = _count_visits(
        visits, "boro", season_of(month("visit_day")).alias("season")
    )
    season_counts = code_counts.groupBy("boro", "violation_code").agg(
        as_map("season").alias("cited")
    )
    # Join fan-out is at most four seasons per borough; it only fills in seasons in which a code was never cited.
    code_seasons = join_on(season_counts, totals, ["boro"]).select(
        "boro",
        "violation_code",
        "season",
        coalesce(try_element_at("cited", "season"), lit(0)).alias("cited_visits"),
        col("count").alias("season_visits"),
    )
    total_cited_visits, total_visits = (
        total_within(name, "boro", "violation_code")
        for name in ("cited_visits", "season_visits")
    )
    seasonal_index = (
        col("cited_visits") / col("season_visits") / (total_cited_visits / total_visits)
    )
    return code_seasons.withColumn("seasonal_index", seasonal_index)


def compute_rolling_critical_rate(
    visits: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compute the share of visits with a critical code over the trailing ``window_days``, per chain and visit day.

    Visits are pre-aggregated by day, so a window partition holds one row per day regardless of chain size.
    """
    named_visits = visits.filter(isnotnull("dba"))
    daily = named_visits.groupBy("dba", "visit_day").agg(
        count("*").alias("visits"),
        count_if(col("critical_count") > 0).alias("critical_visits"),
        F.min("camis").alias("first_camis"),
        F.max("camis").alias("last_camis"),
    )
    dba_window = Window.partitionBy("dba")
    trailing_window = dba_window.orderBy(unix_date("visit_day")).rangeBetween(
        1 - window_days, 0
    )
    rolling = daily.select(
        "dba",
        "visit_day",
        F.sum("visits").over(trailing_window).alias("visits"),
        F.sum("critical_visits").over(trailing_window).alias("critical_visits"),
        (
            F.min("first_camis").over(dba_window)
            != F.max("last_camis").over(dba_window)
        ).alias("is_chain"),
    )
    critical_rate = col("critical_visits") / col("visits")
    return (
        rolling.filter("is_chain")
        .drop("is_chain")
        .withColumn("critical_rate", critical_rate)
    )
