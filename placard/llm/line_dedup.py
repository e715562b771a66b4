"""Line-level deduplication: remove lines seen earlier in the corpus, such as boilerplate and quoted passages.

Candidates are generated by winnowing (Schleimer, Wilkerson and Aiken, 2003). Every ``ngram_size`` consecutive lines
are hashed, and the minimum of every ``window`` consecutive hashes is a fingerprint. Two identical runs of
``ngram_size + window - 1`` lines are therefore guaranteed to share a fingerprint at the same offset. Only positions
with a shared fingerprint are extended in both directions, and each extension is compared with its first occurrence
rather than with all of its duplicates.

A line can be a whole paragraph, so ``ngram_size`` and ``window`` default to 1: every line is a fingerprint, and no
duplicate is too short to detect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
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
)
from placard.llm.expressions import indices, let
from placard.operators.joins import join_on
from placard.runtime.scratch import delete_materialized, materialize


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct indices of the sliding-window minima, choosing the rightmost on ties."""

    def argmin(start: Column) -> Column:
        positions = [start + offset for offset in range(window)]
        return -array_min(
            array(
                *[
                    struct(hashes[i].alias("hash"), (-i).alias("back"))
                    for i in positions
                ]
            )
        ).back

    return array_distinct(transform(indices(size(hashes) - window + 1), argmin))


def winnow_lines(documents: DataFrame, ngram_size: int, window: int) -> DataFrame:
    """Return one row per ``fingerprint`` of each document, with its starting ``line`` index among non-blank lines.

    ``around`` holds the hashes of the fingerprint's lines plus ``window - 1`` context lines on each side, padded
    with nulls beyond the ends of the text.
    """

    def select_fingerprints(lines: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            return xxhash64(*[lines[start + offset] for offset in range(ngram_size)])

        def build_fingerprint(start: Column) -> Column:
            context = array(
                *[
                    get(lines, start + offset)
                    for offset in range(1 - window, ngram_size + window - 1)
                ]
            )
            return struct(
                hash_ngram(start).alias("fingerprint"),
                start.alias("line"),
                context.alias("around"),
            )

        ngram_hashes = transform(indices(size(lines) - ngram_size + 1), hash_ngram)
        return transform(
            let(ngram_hashes, lambda hashes: _window_minima(hashes, window)),
            build_fingerprint,
        )

    line_hashes = transform(
        F.filter(_split_lines(), _has_word), lambda line: xxhash64(line)
    )
    keyed = documents.select(*document_key(), "text")
    return keyed.select(*DOCUMENT_KEY, inline(let(line_hashes, select_fingerprints)))


def _extend_to_runs(positions: DataFrame, run_length: int, window: int) -> DataFrame:
    """Extend each fingerprint position left and right into every run of ``run_length`` lines that contains it."""
    extensions = [
        struct(
            (col("line") - left).alias("line"),
            F.slice("around", window - left, run_length).alias("lines"),
        )
        for left in range(window)
    ]
    extended = positions.select(
        *DOCUMENT_KEY, "fingerprint", inline(array(*extensions))
    )
    in_bounds = col("lines")[0].isNotNull() & col("lines")[run_length - 1].isNotNull()
    location = struct(*DOCUMENT_KEY, "line").alias("place")
    return extended.filter(in_bounds).select(
        "fingerprint", xxhash64("lines").alias("extension"), location
    )


def find_repeated_runs(documents: DataFrame, ngram_size: int, window: int) -> DataFrame:
    """Return, per document key, the ``starts`` of runs of ``ngram_size + window - 1`` lines that occurred earlier."""
    positions = materialize(winnow_lines(documents, ngram_size, window))
    shared_fingerprints = (
        positions.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    candidates = join_on(positions, shared_fingerprints, ["fingerprint"], "left_semi")
    extended = materialize(_extend_to_runs(candidates, ngram_size + window - 1, window))

    join_keys = ["fingerprint", "extension"]
    earliest = extended.groupBy(*join_keys).agg(F.min("place").alias("earliest"))
    duplicates = (
        join_on(extended, earliest, join_keys)
        .filter(col("place") > col("earliest"))
        .select("place.*")
    )
    runs = materialize(
        duplicates.groupBy(*DOCUMENT_KEY).agg(collect_set("line").alias("starts"))
    )
    delete_materialized(positions, extended)
    return runs


def _remove_line_runs(lines: Column, starts: Column, run_length: int) -> Column:
    line_indices = indices(size(lines))

    def expand_runs(non_blank: Column) -> Column:
        runs = transform(
            starts,
            lambda start: sequence(non_blank[start], non_blank[start + run_length - 1]),
        )
        # Adjacent runs form a single passage, so also remove the blank lines between them.
        adjacent_starts = array_intersect(
            starts, transform(starts, lambda start: start + run_length)
        )
        gaps = transform(
            adjacent_starts,
            lambda start: sequence(non_blank[start - 1], non_blank[start]),
        )
        return flatten(concat(runs, gaps))

    removed_indices = let(
        F.filter(line_indices, lambda i: _has_word(lines[i])), expand_runs
    )
    return transform(array_except(line_indices, removed_indices), lambda i: lines[i])


def dedup_lines(
    documents: DataFrame, ngram_size: int = 1, window: int = 1
) -> DataFrame:
    """Remove from ``text`` every run of at least ``ngram_size + window - 1`` lines that also starts earlier.

    By default this keeps only the first occurrence of each line, regardless of its word count.

    "Earlier" means in an earlier document or higher up in the same one, based on the original input. Lines are split
    on line feeds and must match exactly. Blank lines are ignored when matching and are removed only if they lie
    between two removed lines. Adds ``n_lines`` and ``n_removed_lines``, which both count non-blank lines.

    A null text stays null, and a text with all its lines removed becomes empty. Null ids sort last. Rows with the
    same id and text count as one document, so they are not deduplicated against each other.
    """
    if ngram_size < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")
    joined, result_col = join_document_results(
        documents, find_repeated_runs(documents, ngram_size, window)
    )
    starts = col(result_col).starts

    def count_lines(lines: Column) -> Column:
        return size(F.filter(lines, _has_word)).cast("long")

    def make_result(text: Column, n_lines: Column, n_removed: Column) -> Column:
        return struct(
            text.alias("text"),
            n_lines.alias("n_lines"),
            n_removed.alias("n_removed_lines"),
        )

    def dedup_text(lines: Column) -> Column:
        deduped = let(
            _remove_line_runs(lines, starts, ngram_size + window - 1),
            lambda retained: make_result(
                array_join(retained, "\n"),
                count_lines(lines),
                count_lines(lines) - count_lines(retained),
            ),
        )
        return when(
            starts.isNull(),
            make_result(col("text"), count_lines(lines), lit(0).cast("long")),
        ).otherwise(deduped)

    joined = joined.withColumn(result_col, let(_split_lines(), dedup_text))
    result = col(result_col)
    return joined.withColumns(
        {name: result[name] for name in ("text", "n_lines", "n_removed_lines")}
    ).drop(result_col)


def drop_repeated_lines(
    documents: DataFrame, ngram_size: int = 1, window: int = 1
) -> DataFrame:
    """Apply ``dedup_lines`` without adding columns, and drop rows whose lines were all removed."""
    nested = documents.select("doc_id", "text", struct("*").alias("row"))
    all_removed = (col("n_removed_lines") > 0) & (
        col("n_removed_lines") == col("n_lines")
    )
    # Avoid a filter: predicate pushdown would re-evaluate the text rewrite once per reference.
    retained_row = when(~all_removed, array(col("row").withField("text", col("text"))))
    return dedup_lines(nested, ngram_size, window).select(inline(retained_row))
