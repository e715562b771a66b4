"""Quantiles and frequent items computed from bounded-size summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    year,
)

from placard.operators.counts import count_by, total_within
from placard.runtime.scratch import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_BUCKETS_PER_FREQUENT_PAIR = 16


def approx_score_quantiles(visits: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 visit scores per cuisine and year.

    Quantile q is the lowest score whose cumulative share of visits is at least q. Even very large groups have few
    distinct scores, so a histogram is as compact as a sketch and gives exact results.
    """
    group_keys = ["cuisine_description", "inspection_year"]
    scored_visits = visits.filter(isnotnull("score")).withColumn(
        "inspection_year", year("visit_day")
    )
    cdf = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("score")
    ) / total_within("count", *group_keys)
    histogram = count_by(scored_visits, *group_keys, "score").withColumn("reached", cdf)
    return histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("visits"),
        *[
            F.min(when(col("reached") >= q, col("score"))).alias(name)
            for name, q in _QUANTILES.items()
        ],
    )


def approx_frequent_chain_codes(
    inspections: DataFrame, one_in: int = 1000
) -> DataFrame:
    """Find the (trade name, code) pairs that account for at least 1/``one_in`` of rows where both are non-null.

    Counting every pair would shuffle nearly the whole table. The first pass counts only a fixed number of
    hash buckets (Fang et al., "Computing iceberg queries efficiently", 1998). A frequent pair always falls in
    a frequent bucket, so the second pass can prune all other buckets and still produce exact counts.
    """
    pair_columns = ["dba", "violation_code"]
    bucket = pmod(xxhash64(*pair_columns), lit(one_in * _BUCKETS_PER_FREQUENT_PAIR))
    pairs = inspections.select(*pair_columns).dropna().withColumn("bucket", bucket)
    bucket_counts = materialize(count_by(pairs, "bucket"))
    is_frequent = col("count") * one_in >= bucket_counts.agg(F.sum("count")).scalar()

    # At most one_in buckets can be frequent, so the broadcast size does not grow with the table.
    candidates = pairs.join(
        broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
    )
    return (
        count_by(candidates, *pair_columns)
        .filter(is_frequent)
        .withColumnRenamed("count", "approx_count")
    )
