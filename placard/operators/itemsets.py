"""Exact frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    posexplode,
    size,
)

from placard.operators.joins import join_on
from placard.runtime.scratch import delete_materialized, materialize


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return every itemset, as sorted ``items``, with a support ``count`` of at least ``min_count``.

    ``baskets`` has a sorted, deduplicated ``items`` array and the ``count`` of such baskets. Each pass extends
    only the frequent itemsets by one item, which avoids enumerating every subset of a large basket.
    Baskets remain separate rows: unlike in FP-growth, no single task collects all baskets for an item.
    """
    frontier = baskets.select(
        F.slice("items", 1, 0).alias("items"), col("items").alias("rest"), "count"
    )
    extended_itemset = concat("items", array("item")).alias("items")
    results, materialized = [], []
    while True:
        candidates = frontier.withColumn("item", explode("rest")).groupBy(
            "items", "item"
        )
        frequent = materialize(
            candidates.agg(F.sum("count").alias("count")).filter(
                col("count") >= min_count
            )
        )
        results.append(frequent.select(extended_itemset, "count"))

        # Apriori pruning: extend an itemset only with items that are also frequent extensions of its prefix.
        extensions = (
            frequent.groupBy("items")
            .agg(collect_list("item").alias("viable"))
            .filter(size("viable") > 1)
        )
        if extensions.isEmpty():
            delete_materialized(*materialized)
            return reduce(DataFrame.unionByName, results)
        frontier = materialize(
            join_on(frontier, extensions, ["items"])
            .withColumn("rest", array_intersect("rest", "viable"))
            .select("*", posexplode("rest").alias("place", "item"))
            .select(
                extended_itemset,
                F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
                "count",
            )
            .filter(size("rest") > 0)
        )
        delete_materialized(*materialized)
        materialized = [frontier]
