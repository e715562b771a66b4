import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from placard.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from placard.llm.queries import run_quality_rules
from placard.llm.suffix_array import lcp_array, build_suffix_array
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.definitions import find_duplicate_ngram_positions, words_of
from tests.support.compare import assert_rows_equal, get_executed_plan, collect_tuples


def expected_report(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_repeat_words = len(find_duplicate_ngram_positions(words, 3))
    n_word_chars = sum(map(len, words))
    covered_fraction = sum(
        len(words[pos]) for pos in find_duplicate_ngram_positions(words, 10)
    ) / max(n_word_chars, 1)
    longest_repeat = 0
    for step in (
        2**power
        for power in reversed(range(len(words).bit_length() if n_repeat_words else 2))
    ):
        longest_repeat += step * bool(
            find_duplicate_ngram_positions(words, longest_repeat + step)
        )
    fails_word_rules = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    passes_all_rules = (
        not fails_word_rules and covered_fraction <= 0.3 and longest_repeat <= 200
    )
    return (
        doc_id,
        len(words),
        n_word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        fails_word_rules,
        passes_all_rules,
        covered_fraction,
        longest_repeat,
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(values):
    text = [*values, 0]
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [0] + [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert build_suffix_array(np.array(text)).tolist() == suffix_order
    assert lcp_array(np.array(text), np.array(suffix_order)).tolist() == expected_lcp


def test_quality_metrics_match_brute_force(spark):
    rows = [
        (seed, random_text(seed, 20 * seed, vocabulary=2 + seed % 7))
        for seed in range(20)
    ]
    rows += [(50, "a #\n\na #\n \n \na # \n<b>\na #"), *edge_case_rows()]
    assert_rows_equal(
        evaluate_quality(documents(spark, rows)).drop("text"),
        [expected_report(*row) for row in rows],
    )


def test_each_rule_rejects_only_beyond_its_threshold(spark):
    def make_numbered_text(start, count):
        return " ".join(f"w{number:04}" for number in range(start, start + count))

    texts = {
        "49 words": make_numbered_text(0, 49),
        "50 words": make_numbered_text(0, 50),
        "30 % covered": f"{make_numbered_text(0, 85)} {make_numbered_text(0, 15)}",
        "32 % covered": f"{make_numbered_text(0, 84)} {make_numbered_text(0, 16)}",
        "repeat of 200": f"{make_numbered_text(0, 2000)} {make_numbered_text(0, 200)}",
        "repeat of 201": f"{make_numbered_text(0, 2000)} {make_numbered_text(0, 201)}",
    }
    corpus = documents(spark, list(texts.items()), "name string, text string")
    assert_rows_equal(
        drop_low_quality(corpus).select("name"),
        [("50 words",), ("30 % covered",), ("repeat of 200",)],
    )
    assert (
        drop_low_quality(
            corpus,
            QualityRules(min_words=1, max_covered_fraction=1, max_repeat_words=999),
        ).count()
        == 6
    )


def test_evaluates_long_texts_without_truncation(spark):
    rows = [
        (1, "spam " * 300_000),
        (2, f"{random_text(1, 30)} {random_text(2, 300_000)} {random_text(1, 30)}"),
    ]
    report = evaluate_quality(documents(spark, rows)).select(
        "doc_id", "n_repeat_words", "longest_repeat", "kept"
    )
    assert_rows_equal(report, [(1, 300_000, 299_999, False), (2, 60, 30, True)])


def test_handles_column_name_collisions_and_empty_input(spark):
    corpus = with_clashing_columns(documents(spark, [(1, random_text(1, 60))]), "KEPT")
    assert evaluate_quality(corpus).select(
        "kept", "measures", "new_fields"
    ).first() == (True, "mine", "mine")
    assert collect_tuples(drop_low_quality(corpus)) == collect_tuples(corpus)
    assert collect_tuples(evaluate_quality(documents(spark, []))) == []


def test_evaluates_sample_corpus_in_one_pass_without_shuffle(spark, sample_dir):
    report = run_quality_rules(spark, sample_dir)
    assert_rows_equal(
        report, [expected_report(*row) for row in read_sample_rows(sample_dir)]
    )
    for result in (
        report,
        drop_low_quality(spark.read.parquet(f"{sample_dir}/documents.parquet")),
    ):
        plan = get_executed_plan(result)
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
