"""Chains and their operators. Both jobs take the rows of ``location_directory``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnotnull, lit, max_by, when

from placard.functions.text import phone_number
from placard.operators.components import with_component
from placard.operators.counts import count_by
from placard.operators.joins import join_on
from placard.runtime.scratch import materialize


def chain_cuisine_mismatch(directory: DataFrame) -> DataFrame:
    """Return locations whose cuisine differs from the one shared by more than half of their chain."""
    locations = materialize(
        directory.select("camis", "dba", "cuisine_description").filter(isnotnull("dba"))
    )
    cuisine_counts = count_by(locations, "dba", "cuisine_description")
    chains = cuisine_counts.groupBy("dba").agg(
        max_by("cuisine_description", "count").alias("usual_cuisine"),
        F.max("count").alias("usual_locations"),
        F.sum("count").alias("chain_locations"),
    )
    mismatch_count = col("chain_locations") - col("usual_locations")
    inconsistent_chains = chains.filter(
        isnotnull("usual_cuisine")
        & (mismatch_count > 0)
        & (col("usual_locations") > mismatch_count)
    )
    return join_on(locations, inconsistent_chains, ["dba"]).filter(
        ~col("cuisine_description").eqNullSafe(col("usual_cuisine"))
    )


def find_operator_groups(directory: DataFrame) -> DataFrame:
    """Group locations into connected components by shared trade name or phone number.

    Each chain is a single node, and names that share a phone number are all linked to one representative. The
    graph therefore has at most one edge per location, however many locations share a name or number.
    """
    node = when(col("dba") != "", concat(lit("name "), "dba")).otherwise(
        concat(lit("id "), "camis")
    )
    locations = materialize(
        directory.select(
            "camis", node.alias("node"), phone_number(col("phone")).alias("number")
        )
    )

    node_phones = locations.filter(isnotnull("number")).select(
        col("node").alias("a"), "number"
    )
    phone_groups = node_phones.groupBy("number").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    edges = join_on(
        node_phones, phone_groups.filter(col("b") != col("last")), ["number"]
    )

    location_components = with_component(locations, "node", edges)
    groups = location_components.groupBy("component").agg(
        F.min("camis").alias("group_id"), count("*").alias("group_size")
    )
    return join_on(location_components, groups, ["component"]).select(
        "camis", "group_id", "group_size"
    )
