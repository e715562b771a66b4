"""Bin packing of document pieces into training sequences with best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, which has at most
``capacity`` entries regardless of corpus size. The plan matches what a single pass over all pieces would produce.
Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from placard.runtime.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def _fill_greedily(counts: np.ndarray) -> list[int]:
    """Take the longest piece that fits until none does, decrementing the per-length ``counts`` in place."""
    lengths, free_space = [], len(counts) - 1
    while len(candidates := np.flatnonzero(counts[: free_space + 1])):
        length = int(candidates[-1])
        n_pieces = int(min(counts[length], free_space // length))
        lengths += [length] * n_pieces
        counts[length] -= n_pieces
        free_space -= length * n_pieces
    return lengths


def _find_best_fit_pair(counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two piece lengths with the largest sum within ``free_space``, or an empty list if no pair fits.

    Ties go to the most balanced pair.
    """
    lengths = np.flatnonzero(counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    totals = np.where((longer > shorter) | (counts[shorter] > 1), shorter + longer, 0)
    if not totals.any():
        return []
    best = np.flatnonzero(totals == totals.max())[-1]
    return [int(longer[best]), int(shorter[best])]


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern (a list of piece lengths) and the number of consecutive sequences that use it.

    Each sequence is filled greedily. If it holds several pieces, the smallest is replaced with the best-fitting
    pair of unpacked pieces, provided that this leaves less free space.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        remaining = counts.copy()
        lengths = considered = _fill_greedily(remaining)
        pair = (
            _find_best_fit_pair(remaining, capacity - sum(lengths[:-1]))
            if len(lengths) > 1
            else []
        )
        if sum(pair) > lengths[-1]:
            lengths, considered = lengths[:-1] + pair, lengths + pair
        # The pattern repeats as long as every piece involved in choosing it is still available.
        used, required = Counter(lengths), Counter(considered)
        repeats = (
            int(
                min(
                    (counts[length] - required[length]) // count
                    for length, count in used.items()
                )
            )
            + 1
        )
        counts[list(used)] -= repeats * np.array(list(used.values()))
        yield lengths, repeats


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table that maps each length's rank ranges to sequences and offsets.

    Each pattern repeats until some length has less than a sequence's worth of pieces left, and later patterns draw
    on that remainder. There are therefore ``O(capacity * log(capacity))`` patterns, regardless of the counts.
    """
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in Counter(lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add each piece's ``rank`` within its length. No window holds more than one input partition's pieces."""
    cumulative = (
        Window.partitionBy("length")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counts = pieces.groupBy("length", "lot").count()
    rank_offsets = counts.select(
        "length",
        "lot",
        (F.sum("count").over(cumulative) - col("count")).alias("before"),
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lot").orderBy("serial")
    )
    return pieces.join(rank_offsets, ["length", "lot"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, based on its ``length`` in tokens.

    Sequences have no gaps and hold at most ``capacity`` tokens. Every row is packed, including duplicates, and rows
    of equal length are assigned slots in input order. Other columns pass through regardless of name or value. A
    length that is null or outside 1 to ``capacity`` raises ``ValueError``. Empty input produces no sequences.
    """
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("long").alias("length"),
            spark_partition_id().alias("lot"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(indexed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slots = pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity))
    assigned = (
        _rank_within_length(indexed)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
