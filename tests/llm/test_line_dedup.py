import random

import pytest

from placard.llm.line_dedup import dedup_lines, drop_repeated_lines, winnow_lines
from placard.llm.queries import run_line_dedup
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.definitions import find_repeated_window_positions, words_of
from tests.support.compare import assert_rows_equal, collect_tuples


def expected_result(rows, run_length):
    duplicate_positions = find_repeated_window_positions(
        rows, lambda text: list(filter(words_of, (text or "").split("\n"))), run_length
    )
    for row in rows:
        lines = list(filter(words_of, (row[1] or "").split("\n")))
        yield row[0], [
            line
            for pos, line in enumerate(lines)
            if pos not in duplicate_positions[row]
        ], len(lines), len(duplicate_positions[row])


def collect_nonblank_lines(result):
    return [
        (doc_id, list(filter(words_of, (text or "").split("\n"))), *rest)
        for doc_id, text, *rest in collect_tuples(result)
    ]


@pytest.mark.parametrize("gram, window", [(2, 2), (1, 1), (2, 4)])
def test_removes_only_duplicate_runs_after_first_occurrence(spark, gram, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "\n".join(rng.choices(["a", "b", "c", "b ", ""], k=rng.randrange(16))))
        for doc_id in range(80)
    ]
    rows += edge_case_rows()
    result = dedup_lines(documents(spark, rows), gram, window)
    assert_rows_equal(
        collect_nonblank_lines(result), expected_result(rows, gram + window - 1)
    )


@pytest.mark.parametrize("words_per_line", [[60], [30, 30], [1]])
def test_removes_one_and_two_line_duplicates_regardless_of_length(
    spark, words_per_line
):
    passage = "\n\n".join(
        random_text(seed, n_words) for seed, n_words in enumerate(words_per_line)
    )
    rows = [(1, f"a\n{passage}\nb\n{passage}"), (2, f"c\n{passage}\nd"), (3, passage)]
    n_lines = len(words_per_line)
    expected = [
        (1, f"a\n{passage}\nb", 2 + 2 * n_lines, n_lines),
        (2, "c\nd", 2 + n_lines, n_lines),
        (3, "", n_lines, n_lines),
    ]
    assert_rows_equal(dedup_lines(documents(spark, rows)), expected)


@pytest.mark.parametrize("settings, third", [((), "z"), ((2, 2), "a\nb\nz")])
def test_handles_blank_lines_nulls_and_short_runs(spark, settings, third):
    rows = [
        (1, "a\nb\nc"),
        (2, "x\n\na\n\nb\nc\n \ny\n"),
        (3, "a\nb\nz"),
        (4, "a\nb\nc"),
        (5, None),
        (6, ""),
    ]
    expected = [
        (1, "a\nb\nc"),
        (2, "x\n\n \ny\n"),
        (3, third),
        (4, ""),
        (5, None),
        (6, ""),
    ]
    assert_rows_equal(
        dedup_lines(documents(spark, rows), *settings).select("doc_id", "text"),
        expected,
    )

    corpus = with_clashing_columns(documents(spark, rows), "n_lines", "starts")
    deduped_df = drop_repeated_lines(corpus, *settings)
    assert deduped_df.columns == corpus.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines"),
        [(*row, "mine") for row in expected if row[0] != 4],
    )


def test_winnowing_keeps_about_two_fingerprints_per_window(spark):
    text = "\n".join(f"line {number}" for number in range(5000))
    selected_lines = sorted(
        line
        for (line,) in collect_tuples(
            winnow_lines(documents(spark, [(1, text)]), 2, 9).select("line")
        )
    )
    assert (
        max(
            current - previous
            for previous, current in zip(selected_lines, selected_lines[1:])
        )
        <= 9
    )
    assert len(selected_lines) == pytest.approx(5000 * 2 / 10, rel=0.1)


def test_handles_long_text_and_empty_input(spark):
    assert_rows_equal(
        dedup_lines(documents(spark, [(1, "same\n" * 100_000 + "end")])),
        [(1, "same\nend", 100_001, 99_999)],
    )
    assert collect_tuples(dedup_lines(documents(spark, []))) == []


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    assert_rows_equal(
        collect_nonblank_lines(run_line_dedup(spark, sample_dir)),
        expected_result(read_sample_rows(sample_dir), 1),
    )
