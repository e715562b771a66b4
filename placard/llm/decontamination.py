"""Detect documents that overlap with benchmark items, allowing for token substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes the tokens at a mask's ``#`` positions and ignores those at ``-``. The
masks are chosen so that at least one avoids the allowed substitutions, wherever they fall in a window. Documents and
items are joined on their seeds, and each hit is verified by comparing the surrounding tokens.

The implementation uses only column expressions. A fixed-size Bloom filter of the benchmark seeds rejects nearly all
corpus seeds as they are computed, so only the context tokens of likely hits are shuffled.

A common phrase such as "which of the following is the" produces a hot seed shared by many items and clean documents.
A hot seed is extended with each set of tokens that would prove an overlap, and joined on these longer keys. Each
document position therefore joins either to a bounded number of items or only to items that it actually overlaps.
"""

import json
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from placard.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    text_or_empty,
    with_struct_fields,
)
from placard.runtime.scratch import delete_materialized, materialize

# The filter is broadcast as at most this many rows of two longs. It stays selective up to about ten million
# benchmark seeds. Beyond that, more false positives reach the join, which is slower but does not affect results.
BLOOM_FILTER_BLOCKS = 1 << 20


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches. An item too short to meet the rule must match in full.
    One shorter than every mask is not evidence of leakage and never matches. The ``masks`` must detect every overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "window must be at most 32 tokens, and more than substitutions"
            )
        if any(
            mask.strip("-") != mask or set(mask) | {"-"} != {"#", "-"}
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of '#' and '-', and starts and ends with '#'"
            )
        for mismatches in combinations(range(self.window), self.substitutions):
            if self._seed_start(mismatches) is None:
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )

    def _seed_start(self, mismatches: tuple[int, ...]) -> int | None:
        """Return a window offset at which some mask avoids all positions in ``mismatches``, or None."""
        for mask in self.masks:
            for start in range(self.window - len(mask) + 1):
                if not any(
                    start + offset in mismatches for offset in _mask_offsets(mask)
                ):
                    return start
        return None

    @property
    def agreements(self) -> int:
        """The minimum number of matching tokens in a window."""
        return self.window - self.substitutions

    @property
    def reach(self) -> range:
        """The offsets, relative to a seed's first token, spanned by all windows that contain the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)

    @property
    def proofs(self) -> list[tuple[int, ...]]:
        """Offset patterns, relative to a seed's first token, such that every overlap fully matches at least one.

        There is one pattern per combination of substitutions in a window, and one per short item length.
        """
        patterns = {
            tuple(range(length))
            for length in range(min(map(len, self.masks)), self.agreements)
        }
        for mismatches in combinations(range(self.window), self.substitutions):
            start = self._seed_start(mismatches)
            patterns.add(
                tuple(
                    position - start
                    for position in range(self.window)
                    if position not in mismatches
                )
            )
        return sorted(patterns)


class BenchmarkIndex(NamedTuple):
    """Materialized tables of the benchmark ``seeds`` with their join keys, and of the hot seeds (``crowded``)."""

    seeds: DataFrame
    crowded: DataFrame


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _extract_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Split each text into ``tokens`` and return one row per ``seed`` starting at each ``position``."""
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    tokens = col("tokens")
    position = col("position")
    seeds = [
        when(
            position + len(mask) <= size(tokens),
            xxhash64(
                lit(mask_index),
                *[tokens[position + offset] for offset in _mask_offsets(mask)],
            ),
        )
        for mask_index, mask in enumerate(rule.masks)
    ]
    # With a non-outer explode, Spark would tokenize each text two more times to check for an empty array.
    return (
        texts.withColumn("tokens", transform(words, lambda word: xxhash64(word)))
        .select("*", posexplode_outer(tokens).alias("position", "token"))
        .withColumn("seed", explode(array(*seeds)))
        .filter(col("seed").isNotNull())
    )


def _context_tokens(rule: OverlapRule) -> Column:
    return array(*[get("tokens", col("position") + offset) for offset in rule.reach])


def _bloom_filter_seeds(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Keep the seeds that pass a blocked Bloom filter built from ``item_seeds``."""
    block = shiftrightunsigned("seed", 18) % BLOOM_FILTER_BLOCKS
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    blocks = item_seeds.groupBy(block.alias("block")).agg(bit_or(bits).alias("present"))
    might_contain = (block == col("block")) & (col("present").bitwiseAND(bits) == bits)
    return seeds.join(broadcast(blocks), might_contain, "left_semi")


def _with_join_keys(
    seeds: DataFrame, context_col: str, hot_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Add the join ``key``. Hot seeds get one row per ``proof`` pattern, whose tokens are hashed into the key."""
    proof_indices = [
        [offset - rule.reach.start for offset in proof] for proof in rule.proofs
    ]
    proofs = from_json(lit(json.dumps(proof_indices)), "array<array<int>>")
    tokens = [get(context_col, get("proof", i)) for i in range(rule.agreements)]
    return (
        seeds.join(hot_seeds, "seed", "left")
        .withColumn("proof", explode_outer(when(isnotnull("count"), proofs)))
        .withColumn("key", xxhash64("seed", "proof", *tokens))
    )


def index_benchmark(
    benchmark: DataFrame, rule: OverlapRule, max_bucket: int
) -> BenchmarkIndex:
    """Build the benchmark's seed index. A seed is hot if it occurs more than ``max_bucket`` times across items."""
    min_matches = least(size("tokens"), lit(rule.agreements)).alias("needed")
    items = _extract_seeds(benchmark.select("item_id", "text"), rule)
    seeds = materialize(
        items.select(
            "seed", "item_id", min_matches, _context_tokens(rule).alias("theirs")
        ).distinct()
    )
    hot_seeds = materialize(
        seeds.groupBy("seed").count().filter(col("count") > max_bucket)
    )

    within_item = (size("proof") == col("needed")) & forall(
        "proof", lambda i: col("theirs")[i].isNotNull()
    )
    keyed = _with_join_keys(seeds, "theirs", hot_seeds, rule).filter(
        isnull("proof") | within_item
    )
    index = BenchmarkIndex(
        materialize(keyed.select("seed", "key", "item_id", "needed", "theirs")),
        hot_seeds,
    )
    delete_materialized(seeds)
    return index


def find_seed_hits(
    documents: DataFrame, index: BenchmarkIndex, rule: OverlapRule
) -> DataFrame:
    """Return candidate pairs of document ``position`` and item, with context tokens in ``ours`` and ``theirs``."""
    candidates = _bloom_filter_seeds(
        _extract_seeds(documents.select(*document_key(), "text"), rule), index.seeds
    )
    contexts = candidates.select(
        *DOCUMENT_KEY, "position", "seed", _context_tokens(rule).alias("ours")
    )
    keyed = _with_join_keys(contexts, "ours", index.crowded, rule).select(
        *DOCUMENT_KEY, "position", "key", "ours"
    )
    return keyed.join(index.seeds.drop("seed"), "key")


def _verify_seed_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """For each hit, return the ``position`` of every matching token in the surrounding windows that meet the rule."""
    indices = range(len(rule.reach))
    match_bits = expr(
        " | ".join(f"if(ours[{i}] = theirs[{i}], {1 << i}L, 0L)" for i in indices)
    )
    windows = [
        col("agreeing").bitwiseAND((2**rule.window - 1) << i)
        for i in range(len(indices) - rule.window + 1)
    ]
    verified = [
        when(bit_count(window) >= col("needed"), window).otherwise(0)
        for window in windows
    ]
    return (
        hits.withColumn("agreeing", match_bits)
        .withColumn("verified", reduce(Column.bitwiseOR, verified))
        .withColumn("place", explode(when(col("verified") != 0, lit(list(indices)))))
        .filter(bit_get("verified", "place") == 1)
        .select(
            *DOCUMENT_KEY,
            "item_id",
            (col("position") + col("place") + rule.reach.start).alias("position"),
        )
    )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_bucket: int = 128,
) -> DataFrame:
    """Return ``matched_tokens``, ``first_token`` and ``last_token`` per overlapping document key and ``item_id``.

    Tokens are lowercased runs of letters and digits, so matching ignores case, whitespace and punctuation.
    ``max_bucket`` limits the false-positive comparisons per seed and does not affect results.
    """
    index = index_benchmark(benchmark, rule, max_bucket)
    overlaps = materialize(
        _verify_seed_hits(find_seed_hits(documents, index, rule), rule)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(
            count_distinct("position").alias("matched_tokens"),
            F.min("position").alias("first_token"),
            F.max("position").alias("last_token"),
        )
    )
    delete_materialized(*index)
    return overlaps


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag documents as ``contaminated`` if they overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    ``n_items`` is the number of overlapping item ids. ``item_id`` is the one with the most ``matched_tokens``, with
    ties broken by lowest id, or null for a clean document. Null and empty texts on either side never match. Items
    with the same id, including null, count as one item. With an empty benchmark, no document is flagged.
    """
    overlaps = find_benchmark_overlaps(documents, benchmark, rule)
    summary = overlaps.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("n_items"),
        F.max("matched_tokens").alias("matched_tokens"),
        F.min(struct(-col("matched_tokens"), "item_id")).item_id.alias("item_id"),
    )
    joined, result_col = join_document_results(
        documents, materialize(summary), sparse=True
    )
    delete_materialized(overlaps)
    result = col(result_col)
    flags = struct(
        result.n_items.isNotNull().alias("contaminated"),
        *[
            coalesce(result[field], lit(0)).alias(field)
            for field in ("n_items", "matched_tokens")
        ],
        result.item_id.alias("item_id"),
    )
    return with_struct_fields(joined, flags).drop(result_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that ``flag_contaminated`` would flag, leaving the schema unchanged."""
    contaminated = materialize(
        find_benchmark_overlaps(documents, benchmark, rule)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return join_document_results(documents, contaminated, "left_anti", sparse=True)[0]
