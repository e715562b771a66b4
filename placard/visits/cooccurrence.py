"""Co-occurrence analysis of violation codes. Both jobs take the output of ``visits_with_codes``."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnull, size, when

from placard.operators.counts import count_by, explode_with_total
from placard.operators.itemsets import find_frequent_itemsets
from placard.runtime.scratch import materialize


def _build_code_baskets(visits: DataFrame) -> DataFrame:
    """Return each distinct non-empty code set as ``items``, with the ``count`` of visits with that exact set."""
    return count_by(visits.filter(size("codes") > 0), col("codes").alias("items"))


def violation_pairs(visits: DataFrame) -> DataFrame:
    """Compute the visit count, confidence and lift for each ordered pair of codes cited at the same visit."""
    # A null sentinel meaning "any visit" is added to every basket. Pairs with it give each code's visit count,
    # and the confidence of the rule "any visit -> code b" is the base rate needed for lift.
    pair_counts = (
        _build_code_baskets(visits)
        .withColumn("code_a", explode_with_total("items"))
        .withColumn("code_b", explode_with_total("items"))
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("both_visits"))
    )
    visits_with_a = F.max("both_visits").over(Window.partitionBy("code_a"))
    base_rate_of_b = F.max(when(isnull("code_a"), col("confidence"))).over(
        Window.partitionBy("code_b")
    )
    return (
        pair_counts.withColumn("confidence", col("both_visits") / visits_with_a)
        .withColumn("lift", col("confidence") / base_rate_of_b)
        .filter(col("code_a") != col("code_b"))
    )


def find_frequent_violation_sets(
    visits: DataFrame, min_visits: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find the frequent itemsets of codes that meet both ``min_visits`` and ``min_support``.

    Support is relative to the number of visits with at least one code.
    """
    baskets = materialize(_build_code_baskets(visits))
    total = baskets.agg(F.sum("count")).first()[0] or 0
    return find_frequent_itemsets(
        baskets, max(min_visits, math.ceil(total * min_support))
    ).select(
        array_join("items", "|").alias("codes"),
        size("items").alias("set_size"),
        col("count").alias("visits"),
        (col("count") / total).alias("support"),
    )
