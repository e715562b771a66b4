"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

The similarity search runs on distinct fingerprints, so exact duplicates add nothing to its cost.
"""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from placard.llm.batches import make_text_udf
from placard.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    text_or_empty,
)
from placard.llm.pigeonring import hamming_pairs
from placard.operators.components import with_component
from placard.operators.joins import join_on
from placard.runtime.scratch import delete_materialized, materialize

SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        (
            xxhash.xxh64_intdigest(b" ".join(shingle), SHINGLE_SEED)
            for shingle in shingles
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(_compute_fingerprint(text, shingle_words) for text in texts), "<i8"
        )
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint from the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` space-joined words with ASCII letters lowercased; every occurrence is counted.
    A shorter text forms a single shingle, and a text with no words has a fingerprint of zero.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return a materialized table of each row's id, document key, ``fingerprint`` and connected ``component``."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", *document_key(), fingerprint))
    edges = hamming_pairs(
        fingerprints.select("fingerprint").distinct(),
        max_distance,
        max(256, 2**max_distance),
    )
    components = materialize(with_component(fingerprints, "fingerprint", edges))
    delete_materialized(fingerprints, edges)
    return components


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum id in
    the connected component. It is null only if every id in the component is null. Null and empty texts have a
    fingerprint of zero and are grouped like any other. Duplicate rows are preserved.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    component_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_on(components, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    The row with the smallest id is kept, with null ids ordered last. Ties between rows with the same id and text
    go to the row whose string representation sorts first.
    """
    key_counts = (
        _assign_components(documents, shingle_words, max_distance)
        .groupBy("component", *DOCUMENT_KEY)
        .count()
    )
    representatives = key_counts.groupBy("component").agg(
        F.min(struct(*DOCUMENT_KEY, "count")).alias("first")
    )
    packed = documents.select("doc_id", "text", struct("*").alias("row"))
    joined, result_col = join_document_results(
        packed, materialize(representatives.select("first.*")), "inner"
    )

    is_duplicate = col(result_col)["count"] > 1
    deduplicated = (
        joined.filter(is_duplicate)
        .groupBy(result_col)
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return (
        joined.filter(~is_duplicate).select("row.*").union(deduplicated.select("row.*"))
    )
