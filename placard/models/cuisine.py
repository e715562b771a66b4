"""Cuisine prediction from a location's trade name.

The model is a decision list (Yarowsky, 1994): the word most strongly associated with a single cuisine determines
the prediction. It is count-based, so a name's own contribution can be subtracted exactly. This gives leave-one-out
predictions for every name and prevents an incorrect label from leaking into its own prediction.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    desc,
    explode,
    isnotnull,
    row_number,
    struct,
    when,
)

from placard.functions.text import name_words
from placard.operators.counts import count_by, total_within
from placard.operators.joins import join_on
from placard.runtime.scratch import materialize

# Token appended to every name, so names with no known words fall back to the most common cuisine.
_ANY_NAME = ""
# Smoothing term added to each word's total count, to reduce confidence in words seen only once or twice.
_MISMATCH_THRESHOLD = 2


def _get_cuisine_labels(locations: DataFrame) -> DataFrame:
    """Label each name with its most frequent cuisine, if any. Each name counts once, so chains don't dominate."""
    is_labelled = isnotnull("cuisine_description")
    cuisine_mode = F.min(
        when(is_labelled, struct(-col("count"), "cuisine_description"))
    )["cuisine_description"]
    return (
        count_by(locations, "dba", "cuisine_description")
        .groupBy("dba")
        .agg(cuisine_mode.alias("label"))
    )


def predict_cuisine_from_name(directory: DataFrame) -> DataFrame:
    """Each named location of ``location_directory`` with the cuisine that its name alone suggests."""
    locations = materialize(
        directory.select("camis", "dba", "cuisine_description").filter(isnotnull("dba"))
    )
    words = array_distinct(array_append(name_words(col("dba")), _ANY_NAME))
    word_occurrences = materialize(
        _get_cuisine_labels(locations).withColumn("word", explode(words))
    )

    # Leave-one-out subtracts at most one count, so only a word's top two cuisines can rank first.
    word_cuisine_counts = count_by(
        word_occurrences.filter(isnotnull("label")),
        "word",
        col("label").alias("cuisine"),
    )
    rank = row_number().over(
        Window.partitionBy("word").orderBy(desc("count"), "cuisine")
    )
    top_cuisines = word_cuisine_counts.withColumns(
        {"total": total_within("count", "word"), "place": rank}
    ).filter(col("place") <= 2)

    leave_one_out_count = col("count") - col("cuisine").eqNullSafe(col("label")).cast(
        "int"
    )
    leave_one_out_total = col("total") - isnotnull("label").cast("int")
    best_cuisine = F.min(
        struct(
            -leave_one_out_count / (leave_one_out_total + _MISMATCH_THRESHOLD),
            "cuisine",
        )
    )["cuisine"]
    candidates = join_on(word_occurrences, top_cuisines, ["word"]).filter(
        leave_one_out_count > 0
    )
    return join_on(
        locations,
        candidates.groupBy("dba").agg(best_cuisine.alias("predicted_cuisine")),
        ["dba"],
        "left",
    )
