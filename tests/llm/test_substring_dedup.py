import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placard.llm.batches import hash_words
from placard.llm.queries import run_substring_dedup
from placard.llm.recompression import window_anchors
from placard.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.definitions import find_repeated_window_positions, words_of
from tests.support.compare import assert_rows_equal, collect_tuples

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "c", "a b", "a a a", "a b a b a b"]), max_size=25
).map(" ".join)


def expected_result(rows, window):
    duplicate_positions = find_repeated_window_positions(rows, words_of, window)
    for row in rows:
        words = words_of(row[1])
        yield row[0], len(words), len(duplicate_positions[row]), " ".join(
            w for pos, w in enumerate(words) if pos not in duplicate_positions[row]
        )


def normalize_result(result):
    rows = collect_tuples(result.select("doc_id", "n_words", "n_removed", "text"))
    return [(*counts, " ".join(words_of(text))) for *counts, text in rows]


@settings(deadline=None, max_examples=300)
@given(
    REPETITIVE_TEXT_STRATEGY,
    REPETITIVE_TEXT_STRATEGY.filter(bool),
    REPETITIVE_TEXT_STRATEGY,
)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    size = len(window.split())
    offset = len(prefix.split())
    (anchor_id,), (start,) = window_anchors(hash_words([window.encode()])[0], size)
    anchor_ids, starts = window_anchors(
        hash_words([f"{prefix} {window} {suffix}".encode()])[0], size
    )
    assert (anchor_ids[offset], starts[offset] - offset) == (anchor_id, start)


def test_anchors_are_sparse_and_rarely_collide():
    anchor_ids, starts = window_anchors(
        hash_words([random_text(1, 100_000, vocabulary=500).encode()])[0], 20
    )
    assert len(np.unique(starts)) < 100_000 / 6
    assert len(np.unique(anchor_ids)) > 0.99 * len(np.unique(starts))


@pytest.mark.parametrize("window", [1, 7, 20])
def test_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    sources = [
        random_text(1, 200).split(),
        random_text(2, 200, vocabulary=2).split(),
        ["x"] * 200,
        ["y", "z"] * 100,
    ]
    slices_per_doc = [
        [(rng.choice(sources), rng.randrange(160), rng.randrange(45)) for _ in range(3)]
        for _ in range(60)
    ]
    texts = [
        " ".join(
            word
            for source, start, size in slices
            for word in source[start : start + size]
        )
        for slices in slices_per_doc
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert_rows_equal(
        normalize_result(dedup_substrings(documents(spark, rows), window)),
        expected_result(rows, window),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " é\n\na  b\tc  y\na b c\n"), (3, None), (4, "a b c")]
    result = dedup_substrings(
        with_clashing_columns(documents(spark, rows), "n_words", "stretches"), window=3
    )
    actual = {
        row.doc_id: (row.text, row.n_words, row.removed_spans, row.stretches)
        for row in result.collect()
    }
    assert actual == {
        1: ("a b c", 3, [], "mine"),
        2: (" é\n\ny\n", 8, [(1, 4), (5, 8)], "mine"),
        3: (None, 0, [], "mine"),
        4: ("", 3, [(0, 3)], "mine"),
    }


def test_handles_long_texts_and_empty_input(spark):
    rows = [
        (1, random_text(1, 150_000)),
        (2, f"{random_text(2, 7)} {random_text(1, 150_000)} end"),
        (3, "spam " * 70_000),
    ]
    counts = dedup_substrings(documents(spark, rows)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert_rows_equal(
        counts, [(1, 150_000, 0), (2, 150_008, 150_000), (3, 70_000, 69_999)]
    )
    assert collect_tuples(dedup_substrings(documents(spark, []))) == []


def test_matches_reference_on_sample_corpus_with_edge_cases(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir) + edge_case_rows()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in expected_result(rows, 20)
    ]
    assert_rows_equal(run_substring_dedup(spark, str(tmp_path)), expected)
