"""Monthly citation forecasts per violation code, modelled as annual level * growth * seasonal share.

Growth and seasonality estimates are noisy for rare codes, so both are shrunk towards the global estimates
across all codes. The more citations a code has, the more weight its own history gets.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    months_between,
    pmod,
    trunc,
    when,
)

from placard.functions.dates import date_literal
from placard.operators.counts import count_by
from placard.runtime.scratch import materialize

_MONTHS_PER_YEAR = 12
# Prior strengths: the citation count at which a code's own growth or seasonality has the same weight as the global one.
_GROWTH_PRIOR = 100
_SEASON_PRIOR = 600


@dataclass(frozen=True)
class _OverallPattern:
    """Growth and seasonality across all codes. Months are offsets from the cutoff; the last training month is -1."""

    first_month: int
    growth: float
    # Fraction of the last year's citations in months with prior-year data; less than 1 for a short history.
    overlap: float
    month_shares: list[float]

    @classmethod
    def of(cls, history: DataFrame) -> "_OverallPattern":
        monthly_totals = dict(history.groupBy("month").agg(F.sum("count")).collect())
        first_month = min(monthly_totals, default=0)

        def sum_citations(months: range) -> int:
            return sum(monthly_totals.get(month, 0) for month in months)

        comparable_total = sum_citations(
            range(max(first_month + _MONTHS_PER_YEAR, -_MONTHS_PER_YEAR), 0)
        )
        previous_year_total = sum_citations(
            range(-2 * _MONTHS_PER_YEAR, -_MONTHS_PER_YEAR)
        )
        seasonal_counts = [
            sum_citations(
                range(month - _MONTHS_PER_YEAR, first_month - 1, -_MONTHS_PER_YEAR)
            )
            + 1
            for month in range(_MONTHS_PER_YEAR)
        ]
        return cls(
            first_month=first_month,
            growth=(comparable_total + 1) / (previous_year_total + 1),
            overlap=(comparable_total + 1)
            / (sum_citations(range(-_MONTHS_PER_YEAR, 0)) + 1),
            month_shares=[count / sum(seasonal_counts) for count in seasonal_counts],
        )


def forecast_monthly_violations(
    citations: DataFrame, first_month: dt.date, months: int
) -> DataFrame:
    """Return ``forecast`` and ``actual`` citation counts per known code for ``months`` months from ``first_month``."""
    start_date = date_literal(first_month.replace(day=1))
    month_offset = months_between(trunc("visit_day", "month"), start_date).cast("int")
    monthly_counts = materialize(
        count_by(citations, "violation_code", month_offset.alias("month"))
    )
    month = col("month")
    history = monthly_counts.filter(month < 0)
    overall = _OverallPattern.of(history)

    def sum_citations_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    comparable_total = sum_citations_if(
        month >= max(overall.first_month + _MONTHS_PER_YEAR, -_MONTHS_PER_YEAR)
    )
    previous_year_total = sum_citations_if(
        month.between(-2 * _MONTHS_PER_YEAR, -_MONTHS_PER_YEAR - 1)
    )
    growth = (comparable_total + _GROWTH_PRIOR * overall.growth) / (
        previous_year_total + _GROWTH_PRIOR
    )
    month_shares = [
        (
            sum_citations_if(pmod(month, lit(_MONTHS_PER_YEAR)) == month_index)
            + _SEASON_PRIOR * share
        )
        / (F.sum("count") + _SEASON_PRIOR)
        for month_index, share in enumerate(overall.month_shares)
    ]
    model_params = history.groupBy("violation_code").agg(
        (
            sum_citations_if(month >= -2 * _MONTHS_PER_YEAR)
            / (1 + overall.overlap / growth)
        ).alias("level"),
        growth.alias("growth"),
        array(*month_shares).alias("month_shares"),
    )

    years_ahead = floor(month / _MONTHS_PER_YEAR) + 1
    forecast_months = model_params.withColumn(
        "month", explode(lit(list(range(months))))
    )
    return forecast_months.join(
        monthly_counts, ["violation_code", "month"], "left"
    ).select(
        "violation_code",
        add_months(start_date, month).alias("month_start"),
        coalesce("count", lit(0)).alias("actual"),
        (
            col("level")
            * col("growth") ** years_ahead
            * get("month_shares", month % _MONTHS_PER_YEAR)
        ).alias("forecast"),
    )
