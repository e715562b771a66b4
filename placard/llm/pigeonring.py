"""Hamming-distance self-join of 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are arranged in a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, then some segment
starts a chain in which the first ``n`` segments differ in at most ``n * d / m`` bits, for every ``n``. With
``m = d + 1`` the first segment of the chain matches exactly, which makes it a join key, and the longer chains prune
the candidate pairs before the full distance check.

Fingerprints in a bucket agree on one segment, so they can differ only in the remaining bits. An oversized bucket is
therefore split recursively by forming a new ring from those bits. No fingerprint is compared with more than
``max_bucket_size`` others per bucket, and no matching pair is missed.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    call_function,
    col,
    explode,
    floor,
    lit,
    when,
    xxhash64,
)

from placard.operators.joins import join_on
from placard.runtime.scratch import delete_materialized, materialize


def _shift_left(bits: Column, n_bits: Column) -> Column:
    return when(n_bits < 64, call_function("shiftleft", bits, n_bits)).otherwise(0)


def _shift_right(bits: Column, n_bits: Column) -> Column:
    return when(
        n_bits < 64, call_function("shiftrightunsigned", bits, n_bits)
    ).otherwise(0)


def _low_bits(bits: Column, n_bits: Column) -> Column:
    return bits.bitwiseAND(bitwise_not(_shift_left(lit(-1).cast("long"), n_bits)))


def _assign_buckets(rings: DataFrame, n_segments: int) -> DataFrame:
    """Assign each ring of ``width`` ``bits`` to one bucket per possible starting segment.

    In the output, ``bits`` holds the rest of the ring, starting at the next segment. ``chain`` lists how many of
    those bits are covered by chains of two, three and more segments.
    """
    bits, width = col("bits"), col("width")

    def boundary(segment_offset: int) -> Column:
        return floor((col("first") + segment_offset) * width / n_segments).cast("int")

    rotated = _shift_right(bits, boundary(0)).bitwiseOR(
        _shift_left(_low_bits(bits, boundary(0)), width - boundary(0))
    )
    key_width = boundary(1) - boundary(0)
    return rings.withColumn("first", explode(lit(list(range(n_segments))))).select(
        "fingerprint",
        xxhash64("bucket", "first", _low_bits(rotated, key_width)).alias("bucket"),
        _shift_right(rotated, key_width).alias("bits"),
        (width - key_width).alias("width"),
        array(*[boundary(length) - boundary(1) for length in range(2, n_segments)])
        .cast("array<int>")
        .alias("chain"),
    )


def _find_pairs_in_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    left = members.select(
        "bucket", "chain", col("fingerprint").alias("a"), col("bits").alias("a_bits")
    )
    right = members.select(
        "bucket", col("fingerprint").alias("b"), col("bits").alias("b_bits")
    )
    n_segments = max_distance + 1
    diff_bits = col("a_bits").bitwiseXOR(col("b_bits"))
    chain_filters = [
        bit_count(_low_bits(diff_bits, col("chain")[length - 2]))
        <= length * max_distance // n_segments
        for length in range(2, n_segments)
    ]
    within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    return left.join(right, "bucket").filter(
        reduce(and_, [col("a") < col("b"), *chain_filters, within_distance])
    )


def hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Find all pairs ``a`` < ``b`` within ``max_distance`` bits in a table of distinct ``fingerprint`` values."""
    if not 0 <= max_distance < 64 or max_bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 63, and max_bucket at least 2 to the power of it"
        )
    rings = fingerprints.select(
        "fingerprint",
        lit(0).alias("bucket"),
        col("fingerprint").alias("bits"),
        lit(64).alias("width"),
    )
    levels: list[DataFrame] = []
    while not levels or not rings.isEmpty():
        bucketed = _assign_buckets(rings, max_distance + 1)
        bucket_sizes = materialize(
            bucketed.groupBy("bucket").count().filter(col("count") > 1)
        )
        levels.append(materialize(join_on(bucketed, bucket_sizes, ["bucket"])))
        delete_materialized(bucket_sizes)
        rings = levels[-1].filter(col("count") > max_bucket_size)

    members = reduce(DataFrame.union, levels).filter(col("count") <= max_bucket_size)
    pairs = materialize(
        _find_pairs_in_buckets(members, max_distance).select("a", "b").distinct()
    )
    delete_materialized(*levels)
    return pairs
