"""A skew-tolerant equi-join, and a Bloom filter that drops most unmatched rows before the join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The Bloom filter has at most 2^20 64-bit words. Each key sets three bits in a single word.
_SLOT_BITS = 20
_BITS_PER_KEY = 3


def join_on(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on ``keys`` using null-safe equality. The columns of ``rows`` come first.

    Spark's skew join optimization applies only if both sides of the join come directly from a shuffle.
    A lookup that was just aggregated by the join keys doesn't: its partitioning would be reused, and one
    task would get every row of a hot key. Null-safe equality joins on derived keys, so both sides are
    reshuffled and skewed partitions can be split. A lookup that is small enough is broadcast instead.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep every row whose ``keys`` are in ``lookup``, plus some false positives, without shuffling ``rows``.

    The keys must have the same types on both sides. Only a Bloom filter of bounded size is broadcast. The false
    positive rate grows with the number of keys, reaching about 10% at 13 million.
    """
    key_hash, mask = xxhash64(*keys), lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    slot = shiftrightunsigned(key_hash, 64 - _SLOT_BITS)
    bloom_filter = lookup.groupBy(slot.alias("lookup_slot")).agg(
        bit_or(mask).alias("lookup_bits")
    )
    might_contain = [
        slot == col("lookup_slot"),
        col("lookup_bits").bitwiseAND(mask) == mask,
    ]
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
