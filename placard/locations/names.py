"""Trade name normalization and clustering of spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    isnotnull,
    length,
    lit,
    nullif,
    struct,
)

from placard.functions.evaluation import evaluate_once
from placard.functions.text import name_words
from placard.grades.summaries import MIN_CHAIN_LOCATIONS, find_shared_violations
from placard.operators.components import with_component
from placard.operators.edit_distance import find_one_edit_edges, hash_if_long
from placard.operators.joins import join_on
from placard.runtime.scratch import materialize

# Below this length, a one-character difference is more likely a different name than a typo.
MIN_TYPO_LENGTH = 8


def with_clean_name(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``clean_name``, the normalized form of ``dba``, or null if the result is empty.

    Normalizes case and removes punctuation, branch numbers and stop words. The stop word list is manually
    maintained and doesn't grow with the data, so it is collected and inlined in the expression.
    """
    stop_word_list = [row.word for row in stop_words.collect()]
    tokens = F.filter(name_words(col("dba")), lambda word: ~word.isin(stop_word_list))
    return df.withColumn(
        "clean_name", evaluate_once(nullif(array_join(tokens, " "), lit("")))
    )


def trade_name_cleanup(inspections: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each raw trade name with its normalized form and distinct location count."""
    named_inspections = inspections.filter(col("dba").isNotNull())
    name_counts = named_inspections.groupBy("dba").agg(
        count_distinct("camis").alias("location_count")
    )
    return with_clean_name(name_counts, stop_words).select(
        "dba", "clean_name", "location_count"
    )


def clean_chain_violations(
    latest_grades: DataFrame,
    stop_words: DataFrame,
    min_locations: int = MIN_CHAIN_LOCATIONS,
) -> DataFrame:
    """Return violation codes cited at multiple locations of a chain, grouping chains by normalized name."""
    citations = with_clean_name(
        latest_grades.select("dba", "camis", "violation_code"), stop_words
    )
    return find_shared_violations(
        citations, "clean_name", min_locations, total_locations="camis", spellings="dba"
    )


def most_frequent(col_name: str) -> Column:
    """Aggregate to the ``col_name`` value with the highest ``location_count``, breaking ties by smallest value."""
    return F.min(struct(-col("location_count"), col_name))[col_name]


def cluster_trade_names(inspections: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Cluster normalized names transitively linked by single edits and assign each cluster a canonical name."""
    location_names = with_clean_name(
        inspections.select("dba", "camis").distinct(), stop_words
    ).filter(isnotnull("clean_name"))
    name_counts = materialize(
        location_names.groupBy("clean_name").agg(
            count_distinct("camis").alias("location_count")
        )
    )

    long_names = name_counts.filter(length("clean_name") >= MIN_TYPO_LENGTH)
    edges = find_one_edit_edges(long_names.withColumnRenamed("clean_name", "text"))
    clustered = with_component(
        name_counts.withColumn("node", hash_if_long(col("clean_name"))), "node", edges
    )
    clusters = clustered.groupBy("component").agg(
        most_frequent("clean_name").alias("canonical_name"),
        count("*").alias("cluster_size"),
    )
    return join_on(clustered, clusters, ["component"]).drop("node", "component")
