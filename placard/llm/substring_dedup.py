"""Exact substring deduplication: remove long passages that occur earlier in the corpus, at any word offset.

Comparing all sliding windows would shuffle one row per word. Recompression assigns identical windows the same
anchor, and six or seven consecutive windows share one. Each such *window range* is a single row, and duplicates
are found in three steps:

1. Discard ranges with a unique anchor, since they cannot contain a duplicate window.
2. Mark ranges with the same words as an earlier range as duplicates. This covers the interior of long repeats.
   Within a document this runs before the shuffle, so periodic text costs only its first period.
3. Compare individual windows where ranges share an anchor but differ in content, as at the boundaries of repeats.

Each step joins rows to one aggregate per key, which avoids pairwise comparison of duplicates. Content is compared
by 64-bit hash, and only within the same 64-bit anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    isnull,
    struct,
)

from placard.llm.batches import (
    span_coverage_mask,
    expand_ranges,
    hash_words,
    combine_hashes,
    counts_to_offsets,
    run_start_mask,
    iter_text_chunks,
)
from placard.llm.corpus import DOCUMENT_KEY, join_document_results, document_key
from placard.llm.recompression import window_anchors, window_hashes
from placard.operators.joins import join_on
from placard.runtime.scratch import delete_materialized, materialize

# A window range is ``windows`` consecutive windows (possibly just one) beginning at word index ``start``.
# A null anchor marks a range that is already known to be a duplicate within its own document.
_WINDOW_RANGE_ARROW_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (*DOCUMENT_KEY, "anchor", "content", "start", "windows")
    ]
)
_WINDOW_RANGE_SCHEMA = ", ".join(
    f"{name} long" for name in _WINDOW_RANGE_ARROW_SCHEMA.names
)
_POSITION_COLUMNS = (*DOCUMENT_KEY, "start", "windows")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_TYPE = pa.struct(
    [
        ("text", pa.binary()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", _SPANS_TYPE),
    ]
)
_RESULT_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mask_to_spans(mask: np.ndarray) -> np.ndarray:
    """Return a matrix with one ``[start, end)`` row for each run of true values in ``mask``."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _build_window_range_batch(
    keys: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    *hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build window range rows from chunk-relative word ``starts`` and the documents' ``keys`` and ``offsets``."""
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    signed_hashes = [column.view(np.int64) for column in hashes] or [
        pa.nulls(len(starts), pa.int64())
    ] * 2
    return pa.record_batch(
        [
            *keys.take(doc_indices).columns,
            *signed_hashes,
            starts - offsets[doc_indices],
            window_counts,
        ],
        schema=_WINDOW_RANGE_ARROW_SCHEMA,
    )


def _find_window_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset, texts in iter_text_chunks(batch["text"]):
            word_hashes, word_counts = hash_words(texts)
            keys = batch.select(DOCUMENT_KEY)[row_offset:]
            offsets = counts_to_offsets(word_counts)
            anchors, anchor_starts = window_anchors(word_hashes, window)
            window_starts = expand_ranges(
                offsets[:-1], np.maximum(word_counts - window + 1, 0)
            )
            run_starts = np.flatnonzero(
                run_start_mask(anchor_starts[window_starts])
                | run_start_mask(anchors[window_starts])
            )
            starts = window_starts[run_starts]
            window_counts = np.diff(run_starts, append=len(window_starts))

            # Every window in a range contains the anchor, so the first and last windows cover all of its words.
            hashes = window_hashes(word_hashes, window)
            content_hashes = combine_hashes(
                combine_hashes(hashes[starts], hashes[starts + window_counts - 1]),
                window_counts.view(np.uint64),
            )
            doc_numbers = np.searchsorted(offsets, starts, side="right").view(np.uint64)
            _, unique_indices = np.unique(
                combine_hashes(content_hashes, doc_numbers), return_index=True
            )
            unique_indices.sort()
            yield _build_window_range_batch(
                keys,
                offsets,
                starts[unique_indices],
                window_counts[unique_indices],
                anchors[starts[unique_indices]],
                content_hashes[unique_indices],
            )

            duplicate_starts, duplicate_ends = _mask_to_spans(
                span_coverage_mask(
                    np.delete(starts, unique_indices),
                    np.delete(starts + window_counts, unique_indices),
                    len(word_hashes),
                )
            ).T
            yield _build_window_range_batch(
                keys, offsets, duplicate_starts, duplicate_ends - duplicate_starts
            )


def _split_into_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset, texts in iter_text_chunks(batch["text"]):
            word_hashes, word_counts = hash_words(texts)
            window_ranges = batch["stretches"].slice(row_offset, len(texts))
            anchors, starts, window_counts = (
                field.to_numpy() for field in window_ranges.flatten().flatten()
            )
            keys = batch.select(DOCUMENT_KEY)[row_offset:]
            offsets = counts_to_offsets(word_counts)
            window_starts = expand_ranges(
                np.repeat(offsets[:-1], window_ranges.value_lengths()) + starts,
                window_counts,
            )
            content_hashes = window_hashes(word_hashes, window)[window_starts]
            yield _build_window_range_batch(
                keys,
                offsets,
                window_starts,
                np.ones_like(window_starts),
                np.repeat(anchors, window_counts),
                content_hashes,
            )


def _filter_shared_anchors(window_ranges: DataFrame) -> DataFrame:
    shared_anchors = window_ranges.groupBy("anchor").count().filter(col("count") > 1)
    return join_on(window_ranges, shared_anchors, ["anchor"], "left_semi")


def _find_first_occurrences(window_ranges: DataFrame) -> DataFrame:
    first_position = F.min(struct(*_POSITION_COLUMNS)).alias("earliest")
    return window_ranges.groupBy("anchor", "content").agg(
        first_position, (count("*") > 1).alias("has_copies")
    )


def _find_later_occurrences(
    window_ranges: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    duplicates = join_on(
        window_ranges, first_occurrences.filter("has_copies"), ["anchor", "content"]
    )
    return duplicates.filter(struct(*_POSITION_COLUMNS) > col("earliest")).select(
        *_POSITION_COLUMNS
    )


def _expand_candidate_windows(
    documents: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Expand distinct ranges that share an anchor into individual windows and materialize the result."""
    grouped_candidates = _filter_shared_anchors(
        first_occurrences.select("anchor", "earliest.*")
    ).groupBy(*DOCUMENT_KEY)
    ranges_by_document = materialize(
        grouped_candidates.agg(
            collect_list(struct("anchor", "start", "windows")).alias("stretches")
        )
    )
    texts = documents.select(*document_key(), "text").join(
        ranges_by_document, list(DOCUMENT_KEY)
    )
    candidate_windows = materialize(
        texts.mapInArrow(
            partial(_split_into_windows, window=window), _WINDOW_RANGE_SCHEMA
        )
    )
    delete_materialized(ranges_by_document)
    return candidate_windows


def find_repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return the ranges of windows that duplicate earlier text, as a ``stretches`` array per document key."""
    texts = documents.select(*document_key(), "text")
    window_ranges = materialize(
        texts.mapInArrow(
            partial(_find_window_ranges, window=window), _WINDOW_RANGE_SCHEMA
        )
    )
    intra_doc_duplicates = materialize(
        window_ranges.filter(isnull("anchor")).select(*_POSITION_COLUMNS)
    )
    candidate_ranges = materialize(
        _filter_shared_anchors(window_ranges.filter(isnotnull("anchor")))
    )
    delete_materialized(window_ranges)

    first_occurrences = materialize(_find_first_occurrences(candidate_ranges))
    candidate_windows = _expand_candidate_windows(documents, first_occurrences, window)
    duplicates = intra_doc_duplicates.union(
        _find_later_occurrences(candidate_ranges, first_occurrences)
    ).union(
        _find_later_occurrences(
            candidate_windows, _find_first_occurrences(candidate_windows)
        )
    )
    duplicates_by_document = materialize(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct("start", "windows")).alias("stretches")
        )
    )
    delete_materialized(
        intra_doc_duplicates, candidate_ranges, first_occurrences, candidate_windows
    )
    return duplicates_by_document


def _remove_window_ranges(
    text: bytes, window_ranges: pa.StructArray | None, window: int
) -> tuple:
    word_spans = _mask_to_spans(~_IS_SPACE.take(np.frombuffer(text, np.uint8)))
    if window_ranges is None:
        return None, len(word_spans), 0, []
    starts, window_counts = (field.to_numpy() for field in window_ranges.flatten())
    is_removed = span_coverage_mask(
        starts, starts + window_counts + window - 1, len(word_spans)
    )
    removed_spans = _mask_to_spans(is_removed)
    byte_offsets = [
        0,
        *np.append(word_spans[:, 0], len(text))[removed_spans.ravel()],
        len(text),
    ]
    deduplicated_text = b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return (
        deduplicated_text,
        len(word_spans),
        int(is_removed.sum()),
        list(map(tuple, removed_spans.tolist())),
    )


def dedup_substrings(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every word covered by a sequence of ``window`` words that has an earlier occurrence.

    An earlier occurrence starts in an earlier document or at a lower offset in the same one, based on the original
    input. Words are split on ASCII whitespace and must match exactly; removing a word also removes its trailing
    whitespace. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open ranges of input word indices).

    Null text stays null and has zero words. Null ids sort last. Rows with the same id and text are treated as one
    document, so they are not deduplicated against each other.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    @arrow_udf(_RESULT_SCHEMA)
    def remove_duplicate_spans(texts: pa.Array, window_ranges: pa.Array) -> pa.Array:
        results = [
            pa.array(
                [
                    _remove_window_ranges(text, doc_ranges.values, window)
                    for text, doc_ranges in zip(chunk, window_ranges[row_offset:])
                ],
                _RESULT_TYPE,
            )
            for row_offset, chunk in iter_text_chunks(texts)
        ]
        return pa.concat_arrays(results)

    joined, result_col_name = join_document_results(
        documents, find_repeated_windows(documents, window)
    )
    result = col(result_col_name)
    output_columns = {
        "text": coalesce(result.text.cast("string"), "text"),
        "n_words": result.n_words,
        "n_removed": result.n_removed,
        "removed_spans": result.spans,
    }
    return (
        joined.withColumn(
            result_col_name,
            remove_duplicate_spans("text", col(result_col_name).stretches),
        )
        .withColumns(output_columns)
        .drop(result_col_name)
    )
