"""Quality filters for short and repetitive documents.

A word-level suffix array finds repeats of every length at once, whereas n-gram counts only cover preconfigured
lengths. Each document is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from placard.llm.batches import (
    span_coverage_mask,
    make_text_udf,
    segment_sums,
    split_words,
    struct_array,
)
from placard.llm.corpus import unique_column_name, text_or_empty, with_struct_fields
from placard.llm.suffix_array import find_maximal_repeats

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy.

    The base rules are ``min_words`` and ``max_repeat_words_percent``, the percentage of words in repeats of three
    or more words. In addition, maximal repeats of at least ``min_repeat_words`` words may cover at most
    ``max_covered_fraction`` of the characters in words, and no repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    max_repeat_words_percent: int = 50
    min_repeat_words: int = 10
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: list[bytes], min_repeat_words: int) -> pa.StructArray:
    words, n_words = split_words(texts)
    # Id 0 is the end-of-text sentinel. Each text gets its own id range, so repeats can't cross text boundaries.
    word_ids = np.insert(words.indices.to_numpy() + 1, np.cumsum(n_words), 0)
    text_ids = np.repeat(np.arange(len(texts)), n_words + 1)
    word_lengths = np.append(
        0, pc.utf8_length(words.dictionary.view(pa.large_string()))
    )[word_ids]
    starts, lengths = find_maximal_repeats(
        text_ids * (len(words.dictionary) + 1) + word_ids
    )

    def build_repeat_mask(min_words: int) -> np.ndarray:
        meets_min_length = lengths >= min_words
        return span_coverage_mask(
            starts[meets_min_length],
            (starts + lengths)[meets_min_length],
            len(text_ids),
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, n_words + 1).astype(np.int64)

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids[starts], lengths)
    return struct_array(
        n_words=n_words,
        word_chars=sum_per_text(word_lengths),
        n_symbols=[len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        n_dup_lines=[_count_duplicate_lines(text) for text in texts],
        n_repeat_words=sum_per_text(build_repeat_mask(SHORT_REPEAT_WORDS)),
        repeat_chars=sum_per_text(word_lengths * build_repeat_mask(min_repeat_words)),
        longest_repeat=longest_repeat,
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for ``rules`` to each document.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words``, ``covered_fraction`` and ``longest_repeat`` (in words). Repeats may
    overlap and include their first occurrence. ``base_failed`` is true if any base rule fails, and ``kept`` if all
    rules pass. Thresholds are inclusive. Null or empty text has all-zero metrics and so fails as too short.
    Each row's result depends only on its text, so ids, duplicate rows and other columns have no effect.
    """
    metrics_udf = make_text_udf(
        partial(_compute_metrics, min_repeat_words=rules.min_repeat_words),
        _METRICS_SCHEMA,
    )
    temp_col = unique_column_name(documents, "measures")
    metrics = col(temp_col)
    base_failed = (metrics.n_words < rules.min_words) | (
        100 * metrics.n_repeat_words > rules.max_repeat_words_percent * metrics.n_words
    )
    covered_fraction = metrics.repeat_chars / greatest(metrics.word_chars, lit(1))
    is_repetitive = (covered_fraction > rules.max_covered_fraction) | (
        metrics.longest_repeat > rules.max_repeat_words
    )
    result = struct(
        *[
            metrics[n].alias(n)
            for n in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ],
        base_failed.alias("base_failed"),
        (~base_failed & ~is_repetitive).alias("kept"),
        covered_fraction.alias("covered_fraction"),
        metrics.longest_repeat.alias("longest_repeat"),
    )
    return with_struct_fields(
        documents.withColumn(temp_col, metrics_udf(text_or_empty())), result
    ).drop(temp_col)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    packed = documents.select("text", struct("*").alias("row"))
    return evaluate_quality(packed, rules).filter("kept").select("row.*")
