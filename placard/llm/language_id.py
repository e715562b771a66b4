"""Language identification with rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile lists a text's most frequent character n-grams of length one to four, with each word lowercased and padded
with spaces. A document is assigned the language whose profile has the smallest out-of-place distance to its own.

Each n-gram is packed into a 64-bit integer with 16 bits per character, so numeric order matches lexicographic order,
which breaks ties between counts. Letters outside the Basic Multilingual Plane share the 2,048 surrogate code points.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    isnull,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from placard.llm.batches import expand_ranges, make_text_udf, share, iter_text_chunks
from placard.llm.corpus import text_or_empty, with_struct_fields
from placard.runtime.scratch import delete_materialized, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")
_CHARS_PER_CHUNK = 1 << 18
_BUCKETS_PER_RANK = 2
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@cache
def character_codes() -> np.ndarray:
    """Build a lookup table that maps letters and marks to lowercase 16-bit codes, and everything else to a space."""
    codes = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for character in filter(str.isprintable, map(chr, range(len(codes)))):
        if unicodedata.category(character)[0] in "LM":
            lower = ord(character.lower()[0])
            codes[ord(character)] = lower if lower <= 0xFFFF else 0xD800 + lower % 2048
    return codes


def _extract_ngrams(codes: np.ndarray) -> np.ndarray:
    """Extract the n-grams starting at every position but the last three. Spaces are only allowed at either end."""
    size = len(codes) - _MAX_NGRAM_LENGTH + 1
    codes_u64 = codes.astype(np.uint64)
    is_letter = codes != _SPACE
    packed = codes_u64[:size] << 48
    is_valid = is_letter[:size] | is_letter[1 : size + 1]
    ngrams = [packed[is_letter[:size]]]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        packed = packed | codes_u64[offset : size + offset] << (48 - 16 * offset)
        ngrams.append(packed[is_valid])
        is_valid = is_valid & is_letter[offset : size + offset]
    return np.concatenate(ngrams)


def count_ngrams(text: str, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams and their counts. ``alphabet`` is the ``character_codes`` table."""
    codes = alphabet.take(np.frombuffer(f" {text}   ".encode("utf-32-le"), "<u4"))
    chunk_counts = [
        np.unique(
            _extract_ngrams(
                codes[start : start + _CHARS_PER_CHUNK + _MAX_NGRAM_LENGTH - 1]
            ),
            return_counts=True,
        )
        for start in range(0, len(text) + 1, _CHARS_PER_CHUNK)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles of up to ``size`` n-grams each.

    ``grams`` is sorted. The parallel arrays ``owners`` and ``ranks`` hold each entry's language index and rank.
    """

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    alphabet: np.ndarray

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Compute the out-of-place distance to each language. A missing n-gram incurs a penalty of ``size``."""
        start, end = (
            np.searchsorted(self.grams, profile, side) for side in ("left", "right")
        )
        matches = expand_ranges(start, end - start)
        rank_diffs = np.abs(
            self.ranks[matches] - np.repeat(np.arange(len(profile)), end - start)
        )
        similarity = np.bincount(
            self.owners[matches], self.size - rank_diffs, len(self.languages)
        )
        return self.size * len(profile) - similarity

    def classify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / maximum possible distance``."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text, self.alphabet)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        distances = self.distances(profile)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(profile)
        )


def _count_by_language(
    batches: Iterator[pa.RecordBatch], alphabet: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), 1 << 22
            ):
                ngrams, counts = count_ngrams(
                    b" ".join(texts).decode(errors="replace"), alphabet
                )
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams.view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


def _ngram_sort_order() -> Column:
    """Build a sort key that orders n-grams by descending count, breaking ties by their unsigned value."""
    return struct((-col("n")).alias("rarity"), (col("gram") < 0).alias("high"), "gram")


def select_profile_candidates(counts: DataFrame, size: int) -> DataFrame:
    """Materialize a small superset of the ``size`` most frequent n-grams for each ``lang``.

    Each language's n-grams are hashed into buckets, and a partial aggregate finds the top n-gram per bucket. An
    n-gram outranked by ``size`` of those cannot be in the profile, so no task has to rank all of a language's n-grams.
    """
    bucket = pmod(xxhash64("gram"), lit(_BUCKETS_PER_RANK * size))
    top_per_bucket = counts.groupBy("lang", bucket).agg(
        F.min(_ngram_sort_order()).alias("leader")
    )
    cutoff = get(sort_array(collect_list("leader")), size - 1).alias("cutoff")
    cutoffs = materialize(top_per_bucket.groupBy("lang").agg(cutoff))
    if cutoffs.count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot be a language label"
        )
    within_cutoff = isnull("cutoff") | (_ngram_sort_order() <= col("cutoff"))
    candidates = materialize(
        counts.join(broadcast(cutoffs), "lang").filter(within_cutoff).drop("cutoff")
    )
    delete_materialized(cutoffs)
    return candidates


def train_language_profiles(
    labelled_documents: DataFrame, size: int = 400
) -> LanguageProfiles:
    """Train a profile for each ``lang`` on the ``text`` of its rows. Rows where either is null are ignored."""
    texts = labelled_documents.select(col("lang").cast("string"), "text").dropna()
    count_partition = partial(_count_by_language, alphabet=character_codes())
    partial_counts = texts.mapInArrow(count_partition, "lang string, gram long, n long")
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    candidates = select_profile_candidates(counts, size)
    rank = row_number().over(Window.partitionBy("lang").orderBy(_ngram_sort_order()))
    entries = (
        candidates.select("lang", "gram", rank.alias("rank"))
        .filter(col("rank") <= size)
        .toArrow()
    )
    delete_materialized(counts, candidates)

    languages, lang_indices = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ngrams = entries["gram"].to_numpy().view(np.uint64)
    ranks = entries["rank"].to_numpy() - 1
    order = np.argsort(ngrams)
    return LanguageProfiles(
        list(languages),
        size,
        ngrams[order],
        lang_indices[order],
        ranks[order],
        character_codes(),
    )


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, from 0 (no n-grams in common) to 1 (identical ranking).

    Predictions depend only on the text, not on ids, duplicate rows or other columns. Ties are broken alphabetically
    by language. A text that is null or has no letters is labelled ``und`` with score 0, as is every text if there
    are no profiles.
    """
    broadcast_profiles = share(documents.sparkSession, profiles)

    def classify(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                broadcast_profiles.value.classify(text.decode(errors="replace"))
                for text in texts
            ],
            _PREDICTION_TYPE,
        )

    return with_struct_fields(
        documents,
        make_text_udf(classify, "lang_pred string, score double")(text_or_empty()),
    )
