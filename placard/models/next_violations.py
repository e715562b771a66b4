"""Prediction of the violation codes each location is most likely to be cited for next.

A location's citation history is too sparse to estimate each code directly, but patterns are visible at the
code family level. The model therefore uses P(code) = P(family) * P(code | family), where each factor is the
location's own share smoothed towards the share across all locations.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from placard.functions.dates import date_literal
from placard.functions.grading import code_family
from placard.operators.counts import as_map, count_by, total_within
from placard.runtime.scratch import materialize
from placard.runtime.session import temporary_settings

# Prior strengths: the citation count at which a location's own history has the same weight as the overall shares.
_FAMILY_PRIOR = 10
_CODE_PRIOR = 15
# Spark sizes partitions by compressed bytes. A citation is about 20 bytes compressed but 300 during aggregation.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def _compute_overall_shares(histories: DataFrame) -> DataFrame:
    """Compute each code's past citation count, its family's share of all citations, and its share within the family."""
    by_code = histories.select(
        explode("past").alias("violation_code", "count")
    ).groupBy("violation_code")
    code_totals = materialize(by_code.agg(F.sum("count").alias("total")))
    family_total = total_within("total", "family")
    share_columns = {
        "family_share": family_total / code_totals.agg(F.sum("total")).scalar(),
        "share_in_family": col("total") / family_total,
    }
    return materialize(
        code_totals.withColumn(
            "family", code_family(col("violation_code"))
        ).withColumns(share_columns)
    )


def _with_candidates(histories: DataFrame, shares: DataFrame, top_k: int) -> DataFrame:
    """Add ``candidates``, the codes that could rank in each location's ``top_k``.

    For codes a location has never been cited for, the model preserves the overall ranking, both within a family
    and across all families absent from the location's history. Candidates are therefore limited to its previously
    cited codes, the top codes in their families, and the top codes overall.
    """
    top_codes = F.slice(
        sort_array(collect_list(struct(-col("total"), "violation_code"))), 1, top_k
    )
    top_codes = top_codes["violation_code"].alias("codes")
    top_codes_by_family = (
        shares.groupBy("family").agg(top_codes).agg(as_map("family", "codes"))
    )
    enriched = histories.withColumns(
        {
            "leading_overall": shares.agg(top_codes).scalar(),
            "leading_in": top_codes_by_family.scalar(),
        }
    )

    cited_codes = map_keys("past")
    related_codes = flatten(
        transform(cited_codes, lambda code: col("leading_in")[code_family(code)])
    )
    candidates = array_distinct(concat(cited_codes, related_codes, "leading_overall"))
    return enriched.select(*histories.columns, candidates.alias("candidates"))


def _shares_by_code(shares: DataFrame) -> Column:
    """Map each code to its family and within-family shares. Map lookups are linear, so frequent codes come first."""
    entry = struct("violation_code", struct("family_share", "share_in_family")).alias(
        "entry"
    )
    entries = sort_array(collect_list(struct(-col("total"), entry)))["entry"]
    return shares.agg(map_from_entries(entries)).scalar()


def _with_counts(code: Column) -> Column:
    """Build a struct of the code, its ``overall`` shares, and the location's citation counts for it and its family."""
    family_counts = map_filter(
        "past", lambda other_code, _: code_family(other_code) == code_family(code)
    )
    return struct(
        code.alias("code"),
        col("shares")[code].alias("overall"),
        coalesce(try_element_at("past", code), lit(0)).alias("cited"),
        aggregate(
            map_values(family_counts),
            lit(0).cast("bigint"),
            lambda acc, count: acc + count,
        ).alias("in_family"),
    )


def _likelihood_sort_key(counted: Column) -> Column:
    """Build a key that sorts ``_with_counts`` structs by descending likelihood, then by code."""
    smoothed_family_count = (
        counted.in_family + _FAMILY_PRIOR * counted.overall.family_share
    )
    smoothed_code_count = counted.cited + _CODE_PRIOR * counted.overall.share_in_family
    probability_given_family = smoothed_code_count / (counted.in_family + _CODE_PRIOR)
    return struct(
        -(smoothed_family_count * probability_given_family), counted.code.alias("code")
    )


def predict_next_violations(
    citations: DataFrame, cutoff: dt.date, top_k: int = 5
) -> DataFrame:
    """Predict the ``top_k`` most likely codes for each location cited before ``cutoff``.

    ``hit`` indicates whether the location was cited for the code on or after ``cutoff``.
    """
    is_past = col("is_past")
    code = col("violation_code")
    counts = count_by(
        citations,
        "camis",
        code,
        (col("visit_day") < date_literal(cutoff)).alias("is_past"),
    )
    histories = counts.groupBy("camis").agg(
        map_from_entries(collect_list(when(is_past, struct(code, "count")))).alias(
            "past"
        ),
        collect_list(when(~is_past, code)).alias("later"),
    )
    with temporary_settings(citations.sparkSession, _SMALL_PARTITION_SETTINGS):
        histories = materialize(histories.filter(size("past") > 0))
    shares = _compute_overall_shares(histories)
    enriched = _with_candidates(histories, shares, top_k).withColumn(
        "shares", _shares_by_code(shares)
    )

    # The candidate array is bounded by the number of codes, so rank within each row to avoid a shuffle.
    ranked_codes = sort_array(
        transform(transform("candidates", _with_counts), _likelihood_sort_key)
    )["code"]
    predictions = enriched.select(
        "camis",
        "later",
        posexplode(F.slice(ranked_codes, 1, top_k)).alias("at", "violation_code"),
    )
    is_hit = array_contains("later", code)
    return predictions.select(
        "camis", (col("at") + 1).alias("position"), code, is_hit.alias("hit")
    )
