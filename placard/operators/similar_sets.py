"""Approximate nearest-neighbour search by Jaccard similarity over large collections of sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_size,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from placard.operators.numbering import consecutive_pairs
from placard.operators.partitioning import repartition_across_cores
from placard.runtime.scratch import delete_materialized, materialize


def _jaccard(left: Column, right: Column) -> Column:
    intersection_size = array_size(array_intersect(left, right))
    return intersection_size / (
        array_size(left) + array_size(right) - intersection_size
    )


def _minhash_signature(num_hashes: int) -> Column:
    """Compute the MinHash signature of a row's ``items`` with ``num_hashes`` hashes seeded by its ``ordering``."""

    def min_hash(hash_index: Column) -> Column:
        return array_min(
            transform("items", lambda item: F.hash("ordering", hash_index, item))
        )

    return transform(sequence(lit(1), lit(num_hashes)), min_hash)


def find_similar_sets(
    sets: DataFrame, orderings: int = 32, signature_length: int = 10
) -> DataFrame:
    """Match each ``name`` to a ``similar`` one, with the exact Jaccard ``similarity`` of their non-empty ``items``.

    Sorting by MinHash signature makes sets adjacent with a probability that rises steeply with their
    similarity (Bawa, Condie and Ganesan, "LSH Forest", 2005). Each set is compared with its neighbours in
    several such ``orderings`` and the best match is kept. There are no buckets to overflow and no threshold
    to tune: in denser data, neighbours share a longer signature prefix. A single-set input returns no rows.
    """
    ordering = explode(sequence(lit(1), lit(orderings)))
    replicated = repartition_across_cores(
        sets.select("name", "items"), "name"
    ).withColumn("ordering", ordering)
    signatures = materialize(
        replicated.withColumn("signature", _minhash_signature(signature_length))
    )
    pairs = consecutive_pairs(
        signatures, order=["signature", "name"], group=["ordering"]
    )
    delete_materialized(signatures)

    directions = [("name", "next.name"), ("next.name", "name")]
    edges = array(
        *[
            struct(col(src).alias("name"), col(dst).alias("similar"))
            for src, dst in directions
        ]
    )
    scored = pairs.select(
        _jaccard(col("items"), col("next.items")).alias("similarity"), inline(edges)
    )
    best_match = F.max(struct("similarity", "similar")).alias("best")
    return (
        scored.groupBy("name")
        .agg(best_match)
        .select("name", "best.similar", "best.similarity")
    )
