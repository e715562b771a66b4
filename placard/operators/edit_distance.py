"""Exact similarity joins for strings within edit distance 1 or 2, without an all-pairs comparison.

An edit inserts, deletes or substitutes one code point. Join keys are generated so that strings within the
distance are guaranteed to share one, and only strings that share a key are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    log2,
    sequence,
    sha2,
    substr,
    when,
    xxhash64,
)

from placard.operators.joins import join_on
from placard.runtime.scratch import materialize

_SHA256_HEX_LENGTH = 64
_MIN_SEGMENTS, _MAX_SEGMENTS = 3, 16

# Possible alignments after two edits: the length difference in code points, and the rightward offset of
# the substring between the edits in the longer string.
_GROWTH_AND_SHIFT = [[0, -1], [0, 0], [0, 1], [1, 0], [1, 1], [2, 1]]


def hash_if_long(text: Column) -> Column:
    """Return ``text`` if it is shorter than a SHA-256 hex digest, otherwise its digest."""
    return when(F.length(text) < _SHA256_HEX_LENGTH, text).otherwise(sha2(text, 256))


def with_deletion_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one row per deletion position ``gap`` in ``text_col``, with the remaining string as ``key``.

    Position 0 deletes nothing. Long keys are hashed and ``text_col`` is dropped to avoid quadratic output size.
    """
    position = col("gap")
    exploded = df.withColumn("gap", explode(sequence(lit(0), F.length(text_col))))
    return exploded.withColumn(
        "key",
        hash_if_long(
            concat(left(text_col, position - 1), substr(text_col, position + 1))
        ),
    ).drop(text_col)


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect all distinct ``text`` values one edit apart.

    Nodes are identified by ``hash_if_long``. Strings that differ only at the same position are all one
    substitution apart, so each is linked only to the group's minimum. A string that equals the group's
    deletion variant is also linked to that minimum.
    """
    nodes = texts.select("text", hash_if_long(col("text")).alias("a"))
    deletions = with_deletion_keys(nodes, "text").filter(col("gap") > 0)
    groups = deletions.groupBy("key", "gap").agg(
        F.min("a").alias("b"), count("*").alias("size")
    )
    # Force a sort-merge join: Spark estimates the groups' size from the unexploded input and might broadcast them.
    substitution_edges = join_on(
        deletions, groups.filter(col("size") > 1).hint("merge"), ["key", "gap"]
    )
    deletion_edges = groups.withColumnRenamed("key", "a").join(nodes, "a", "left_semi")
    return substitution_edges.select("a", "b").union(deletion_edges.select("a", "b"))


def _build_segment_keys(
    texts: DataFrame, length_diff: Column, shift: Column
) -> DataFrame:
    """Build one join key per pair of segments by hashing the string with those two segments removed.

    Segment boundaries are computed for a string that is ``length_diff`` shorter. The prefix is not offset,
    the substring between the removed segments is offset by ``shift``, and the suffix is aligned to the end.
    """
    length = F.length("text") - length_diff
    first = col("first")
    second = col("second")
    num_segments = col("segments")

    def slice_segments(
        from_segment: Column, to_segment: Column, offset: Column
    ) -> Column:
        start, end = (
            floor(segment * length / num_segments)
            for segment in (from_segment, to_segment)
        )
        return substr("text", start + offset + 1, end - start)

    key = xxhash64(
        length,
        first,
        second,
        slice_segments(lit(0), first, lit(0)),
        slice_segments(first + 1, second, shift),
        slice_segments(second + 1, num_segments, length_diff),
    )
    return (
        texts.withColumn("first", explode(sequence(lit(0), num_segments - 2)))
        .withColumn("second", explode(sequence(first + 1, num_segments - 1)))
        .select("block", key.alias("key"), "text")
    )


def find_two_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all string pairs ``a`` < ``b`` in the same block with an edit ``distance`` of at most 2.

    ``texts`` must have distinct (``block``, ``text``) rows. When a string is split into segments, two edits
    change at most two of them (Li et al., "Pass-Join", 2011). Larger blocks use more segments: this generates
    more keys, but each covers more of the string and so yields fewer false positives.
    """
    num_segments = ceil(log2(count("*")) / 2).cast("int") + 1
    blocks = texts.groupBy("block").agg(
        count("*").alias("size"),
        least(greatest(num_segments, lit(_MIN_SEGMENTS)), lit(_MAX_SEGMENTS)).alias(
            "segments"
        ),
    )
    candidates = materialize(
        join_on(texts, blocks.filter(col("size") > 1).drop("size"), ["block"])
    )

    shorter_keys = _build_segment_keys(candidates, lit(0), lit(0)).withColumnRenamed(
        "text", "other"
    )
    aligned = candidates.withColumn("alignment", explode(lit(_GROWTH_AND_SHIFT)))
    longer_keys = _build_segment_keys(aligned, col("alignment")[0], col("alignment")[1])
    return (
        join_on(longer_keys, shorter_keys.hint("merge"), ["block", "key"])
        .withColumn("distance", levenshtein("text", "other", 2))
        .filter(col("distance") > 0)
        .select(
            "block",
            least("text", "other").alias("a"),
            greatest("text", "other").alias("b"),
            "distance",
        )
        .distinct()
    )
