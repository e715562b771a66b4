"""Detect businesses that are registered under more than one location id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from placard.functions.text import address_key
from placard.locations.names import with_clean_name
from placard.operators.counts import count_by
from placard.operators.edit_distance import find_two_edit_pairs
from placard.operators.joins import join_on
from placard.runtime.scratch import materialize

_IDS_PER_SALT = 64


def find_duplicate_locations(directory: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return pairs of locations at the same address whose clean names have an edit distance of at most two.

    Distinct names are matched first and only the matches are joined back to their locations, so the cost scales
    with the output size rather than quadratically with the number of locations per address.
    """
    address = address_key(col("building"), col("street"), col("zipcode"))
    cleaned_directory = with_clean_name(directory, stop_words)
    locations = materialize(
        cleaned_directory.select(
            address.alias("block"), col("clean_name").alias("text"), "camis"
        ).dropna()
    )

    name_counts = count_by(locations, "block", "text")
    exact_matches = name_counts.filter(col("count") > 1).select(
        "block", "text", "text", lit(0)
    )
    matches = find_two_edit_pairs(name_counts.drop("count")).union(exact_matches)

    # A name with many ids produces a quadratic number of pairs, so salt the join to spread the skew across tasks.
    salt_counts = name_counts.select(
        "block",
        col("text").alias("b"),
        ceil(col("count") / _IDS_PER_SALT).alias("salts"),
    )
    replicated_side = join_on(
        locations.toDF("block", "a", "one"),
        join_on(matches, salt_counts, ["block", "b"]),
        ["block", "a"],
    )
    replicated_side = replicated_side.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    ).drop("salts")
    salted_side = join_on(
        locations.toDF("block", "b", "other"), salt_counts, ["block", "b"]
    )
    salted_side = salted_side.withColumn("salt", pmod(F.hash("other"), "salts"))
    pairs = join_on(salted_side, replicated_side.hint("merge"), ["block", "b", "salt"])

    is_ordered = col("one") < col("other")
    return pairs.filter(is_ordered | (col("distance") > 0)).select(
        least("one", "other").alias("camis_a"),
        greatest("one", "other").alias("camis_b"),
        when(is_ordered, col("a")).otherwise(col("b")).alias("name_a"),
        when(is_ordered, col("b")).otherwise(col("a")).alias("name_b"),
        col("distance").alias("name_distance"),
    )
