"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import random
import string

import pytest

from placard.llm.corpus import read_documents
from placard.llm.queries import secret_report
from placard.llm.secret_findings import (
    character_transitions,
    dictionary_coverage,
    find_secret_candidates,
)
from placard.llm.secret_scan import (
    build_word_dictionary,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_tuples

FILES_SCHEMA = "doc_id long, text string, source string"
FINDINGS_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)
WORDS = ["table", "river", "stone", "window", "garden", "yellow"]


def make_labelled_lines(seed, count):
    """Yield (line, path, is_secret) tuples. Some secrets differ from false positives only by context or path."""
    rng = random.Random(seed)
    for _ in range(count):
        hex_value = rng.randbytes(20).hex()
        alnum_value = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        word = rng.choice(WORDS)
        path = f"src{rng.randrange(20)}"
        yield rng.choice(
            [
                (f'{word} token = "{hex_value}" {word}', path, True),
                (f"{word} password: {alnum_value}", path, True),
                (f"{word} commit {hex_value} {word}", path, False),
                (f"{word} password: {alnum_value}", "tests/fixture.py", False),
                (f'{word} token = "your_{word}_token_here"', path, False),
                (f"{word} {''.join(rng.choices(WORDS, k=5))} {word}", path, False),
            ]
        )


@pytest.fixture(scope="module")
def findings(spark):
    rows = [
        (candidate["value"], path, candidate["before"], candidate["after"], is_secret)
        for line, path, is_secret in make_labelled_lines(1, 600)
        for candidate in find_secret_candidates(line)
    ]
    return documents(
        spark,
        [*rows, (None, None, None, None, False), ("x", "x", "x", "x", None)],
        FINDINGS_SCHEMA,
    )


@pytest.fixture(scope="module")
def secret_filter(findings):
    return train_secret_filter(findings, WORDS)


def test_each_rule_matches_its_secret_format_once():
    examples = {
        "private_key": (
            "",
            "-----BEGIN PRIVATE KEY-----\n" + "Ab" * 20 + "\n-----END PRIVATE KEY-----",
            "",
        ),
        "web_token": ("", "eyJ" + "a" * 20 + ".bbbbbbbb.cccccccc", ""),
        "vendor_key": ("key=", "ghp_" + "a" * 20, ""),
        "url_password": ("db://app:", "made-up", "@host"),
        "assignment": ('é "API_KEY": "', "made-up!", '",'),
        "long_string": ("", "a" * 20 + "==", ""),
    }
    text = " ".join(map("".join, examples.values()))
    actual = [
        (candidate["rule"], text[candidate["start"] : candidate["end"]])
        for candidate in find_secret_candidates(text)
    ]
    assert actual == [(rule, value) for rule, (_, value, _) in examples.items()]


def test_dictionary_coverage_and_character_transition_features():
    assert dictionary_coverage("RiverStone12xtab", frozenset(WORDS)) == 10 / 16
    assert dictionary_coverage("", frozenset(WORDS)) == 0
    *class_pairs, repeat_rate, sequential_rate = character_transitions("aab1")
    assert (
        class_pairs[0],
        class_pairs[2],
        sum(class_pairs),
        repeat_rate,
        sequential_rate,
    ) == (2 / 3, 1 / 3, 1, 1 / 3, 1 / 3)


def test_dictionary_contains_frequent_alphabetic_words(spark):
    corpus = documents(
        spark,
        [
            (1, "river stone river River, the x1234"),
            (2, "stone\nrare"),
            (3, None),
            (4, ""),
        ],
    )
    assert build_word_dictionary(corpus, max_words=3) == {"river", "stone"}
    assert build_word_dictionary(documents(spark, [])) == set()


def test_filters_false_positives_on_held_out_lines(spark, secret_filter):
    cases = list(make_labelled_lines(2, 300))
    corpus = documents(
        spark,
        [(doc_id, line, path) for doc_id, (line, path, _) in enumerate(cases)],
        FILES_SCHEMA,
    )
    predictions = collect_tuples(
        scan_secrets(corpus, secret_filter).select("doc_id", "is_secret")
    )
    assert (
        len(predictions) == len(cases)
        and sum(prediction == cases[doc_id][2] for doc_id, prediction in predictions)
        > 294
    )


def test_handles_edge_cases_and_empty_inputs(spark, secret_filter):
    secret_line = f'😀 token = "{random.Random(1).randbytes(20).hex()}"'
    rows = [(*row, None) for row in edge_case_rows()] + [
        (None, secret_line, None),
        (1, secret_line, "src1"),
        (1, secret_line, "src1"),
    ]
    rows.append((2, f"{'river' * 100_000} {secret_line}", "src1"))
    result = scan_secrets(
        with_clashing_columns(documents(spark, rows, FILES_SCHEMA), "path", "features"),
        secret_filter,
    )
    expected = [(None, 11, 51), (1, 11, 51), (1, 11, 51), (2, 500_012, 500_052)]
    assert_rows_equal(
        result.filter("is_secret").select("doc_id", "start", "end"), expected
    )

    assert (
        collect_tuples(scan_secrets(documents(spark, [], FILES_SCHEMA), secret_filter))
        == []
    )
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        train_secret_filter(documents(spark, [], FINDINGS_SCHEMA))


def test_sample_corpus_report_does_not_expose_credentials(spark, sample_dir, findings):
    report = secret_report(read_documents(spark, sample_dir), findings)
    secret_doc_ids = {
        doc_id
        for doc_id, text in read_sample_rows(sample_dir)
        if 'token = "' in text.lower()
    }
    assert (
        secret_doc_ids
        and {row.doc_id for row in report.filter("is_secret").collect()}
        == secret_doc_ids
    )
    assert not {"value", "before", "after"} & set(report.columns)
