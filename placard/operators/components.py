"""Connected components for graphs of arbitrary topology.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). Each iteration maps every node to the node with the lowest hash among itself and its neighbours. This removes
a constant fraction of the nodes on average, so even a long path takes a logarithmic number of iterations, and the
graph never grows. Skew from high-degree nodes is handled by partial aggregation and splittable joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from placard.operators.joins import join_on
from placard.runtime.scratch import delete_materialized, materialize


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(col("a") != col("b")).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("winner"),
        least(hash_a, hash_b).alias("lot"),
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("winner", "lot").alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            join_on(edges, leaders.toDF(endpoint, "leader"), [endpoint])
            .withColumn(endpoint, col("leader"))
            .drop("leader")
        )
    return _deduplicate_edges(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a neighbour, given an edge list with columns ``a`` and ``b``.

    Each component is identified by one of its nodes. The graph is contracted until no edges remain, then the
    component labels are propagated back through the iterations in reverse order.
    """
    edges = _deduplicate_edges(edges)
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(_choose_leaders(edges, seed=len(leader_mappings)))
        contracted = _contract_edges(edges, leader_mappings[-1])
        delete_materialized(edges)
        edges = contracted

    labels = leader_mappings[-1]
    for leaders in reversed(leader_mappings[:-1]):
        joined = join_on(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = joined.select("node", coalesce("component", "leader"))
    labels = materialize(labels.toDF("node", "component"))
    delete_materialized(edges, *leader_mappings)
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. Each isolated node forms its own component."""
    labelled = join_on(
        df, connected_components(edges).toDF(node_col, "component"), [node_col], "left"
    )
    return labelled.withColumn("component", coalesce("component", node_col))
