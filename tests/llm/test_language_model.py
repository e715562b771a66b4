import random
import tracemalloc
import zlib
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest

from placard.llm import language_model
from placard.llm.language_model import score_documents, train_language_model
from placard.llm.maxent import Architecture, FactoredSoftmax, history_features, tokenize
from placard.llm.queries import run_language_model_scores
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.definitions import lower_ascii, words_of
from tests.support.compare import assert_rows_equal, collect_tuples

SMALL_ARCHITECTURE = Architecture(width=8, hash_bits=12)


def tokens_of(text):
    return [*words_of(lower_ascii(text)), ""]


def unigram_scores(training_rows, rows):
    counts = Counter(token for _, text in training_rows for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokens_of(text)]
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), sum(
            log10((count + 1) / total) for count in frequencies
        )


def make_skip_dependency_text(seed, matching=True):
    """Generate three-word phrases whose last word depends on the first word but not the middle one."""
    rng = random.Random(seed)
    kinds = [rng.randrange(4) for _ in range(100)]
    return " ".join(
        f"open{kind} w{rng.randrange(9999)} close{kind if matching else (kind + 1) % 4}"
        for kind in kinds
    )


TRAINING_ROWS = [
    (seed, make_skip_dependency_text(seed)) for seed in range(900)
] + edge_case_rows()


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, TRAINING_ROWS), SMALL_ARCHITECTURE, broadcast_words=100
    )


def test_counts_are_exact_including_non_broadcast_words(spark, model):
    rows = [
        *edge_case_rows(),
        (1, make_skip_dependency_text(-1).upper()),
        (2, "never seen"),
        (3, random_text(1, 400_000)),
    ]
    assert len(model.lexicon.keys) < 10 < model.distinct_tokens
    scored_df = score_documents(
        with_clashing_columns(documents(spark, rows), "score", "key"), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        unigram_scores(TRAINING_ROWS, rows),
    )
    assert all(
        isfinite(score) and score < 0 and key == "mine"
        for score, key in collect_tuples(scored_df.select("score", "key"))
    )


def test_next_word_probabilities_sum_to_one(model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens_of(text))
    vocabulary = [*filter(None, counts), ""]
    known_cells, _ = model.lexicon.look_up(
        tokenize([" ".join(vocabulary).encode()], SMALL_ARCHITECTURE)
    )
    oov_cells = np.arange(SMALL_ARCHITECTURE.own_cells, SMALL_ARCHITECTURE.width**2)
    cells = np.append(known_cells, oov_cells)
    within_cell_probs = (
        np.append([counts[word] + 1 for word in vocabulary], np.ones(len(oov_cells)))
        / model.lexicon.mass[cells]
    )
    history = history_features(known_cells[:3], np.array([3]), SMALL_ARCHITECTURE)[
        :, [2] * len(cells)
    ]
    cell_probs = np.exp(
        FactoredSoftmax(
            SMALL_ARCHITECTURE, model.weights, model.lexicon.mass
        ).log_probabilities(history, cells)
    )
    assert cell_probs @ within_cell_probs == pytest.approx(1, abs=1e-5)


def test_learns_skip_features_and_scores_documents_independently(spark, model):
    rows = [
        (1, make_skip_dependency_text(5000)),
        (2, make_skip_dependency_text(5000, matching=False)),
        (3, make_skip_dependency_text(5000)),
    ]
    matched, mismatched, duplicate = (
        score_documents(documents(spark, rows).coalesce(1), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        matched.score > mismatched.score + 50
        and matched.score > matched.base_score + 100
    )
    assert matched.score == pytest.approx(duplicate.score)
    assert matched.perplexity == pytest.approx(10 ** (-matched.score / 301))


def test_history_features_distinguish_words_that_share_a_cell(spark):
    training_rows = list(enumerate(["ab1yz left", "ab2yz right"] * 200))
    model = train_language_model(
        documents(spark, training_rows), SMALL_ARCHITECTURE, broadcast_words=1
    )
    cells, _ = model.lexicon.look_up(
        tokenize([b"ab1yz ab2yz left right"], SMALL_ARCHITECTURE)
    )
    assert cells[0] == cells[1] and cells[2] != cells[3]
    scored_df = score_documents(
        documents(spark, [(1, "ab1yz left"), (2, "ab2yz left")]), model
    )
    seen, unseen = scored_df.orderBy("doc_id").collect()
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 0.5


def test_weight_update_matches_numerical_log_likelihood_gradient():
    rng = np.random.default_rng(1)
    initial_weights = (
        rng.normal(size=(SMALL_ARCHITECTURE.rows, 8)).astype(np.float32) / 4
    )
    mass = rng.uniform(1, 9, 64)
    cells = np.array([21])
    features = history_features(cells, np.array([1]), SMALL_ARCHITECTURE)
    learner = FactoredSoftmax(SMALL_ARCHITECTURE, initial_weights.copy(), mass)
    learner.learn(features, cells)
    updated_indices = np.argwhere(learner.weights != initial_weights)
    assert len(updated_indices) == 2 * len(SMALL_ARCHITECTURE.templates) * 8
    for index in map(tuple, updated_indices):
        delta = np.zeros_like(initial_weights)
        delta[index] = 0.01
        perturbed = [
            FactoredSoftmax(SMALL_ARCHITECTURE, weights, mass)
            for weights in (initial_weights + delta, initial_weights - delta)
        ]
        log_prob_plus, log_prob_minus = (
            softmax.log_probabilities(features, cells)[0] for softmax in perturbed
        )
        gradient = (
            learner.weights[index] - initial_weights[index]
        ) / SMALL_ARCHITECTURE.learning_rate
        assert gradient == pytest.approx(
            (log_prob_plus - log_prob_minus) / 0.02, abs=1e-3
        )


def test_deeper_tree_aggregation_produces_same_weights(spark, model, monkeypatch):
    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    low_fan_in_model = train_language_model(
        documents(spark, TRAINING_ROWS), SMALL_ARCHITECTURE, broadcast_words=100
    )
    assert np.allclose(low_fan_in_model.weights, model.weights, atol=0.02)


def test_training_and_distributing_model_keep_one_copy_of_weights_on_driver(spark):
    docs = documents(spark, TRAINING_ROWS[:30])
    tracemalloc.start()
    try:
        model = train_language_model(docs, syncs=1)
        score_documents(docs, model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * model.weights.nbytes


def test_training_coalesces_small_partitions(spark, monkeypatch):
    partition_counts = []
    original_train_on = language_model._train_on

    def record_partition_count(texts, *args):
        partition_counts.append(texts.rdd.getNumPartitions())
        return original_train_on(texts, *args)

    monkeypatch.setattr(language_model, "_train_on", record_partition_count)
    model = train_language_model(
        documents(spark, TRAINING_ROWS[:40]).repartition(20),
        SMALL_ARCHITECTURE,
        syncs=1,
    )
    assert partition_counts == [spark.sparkContext.defaultParallelism]
    assert model.train_tokens == 40 * 301


@pytest.mark.parametrize("uses", [1000, 2**24])
def test_duplicate_token_in_batch_doubles_weight_update(uses):
    cells = np.array([21, 21])
    features = history_features(cells, np.array([1, 1]), SMALL_ARCHITECTURE)
    updated_once, updated_twice = (
        FactoredSoftmax(
            SMALL_ARCHITECTURE,
            np.zeros((SMALL_ARCHITECTURE.rows, 8), np.float32),
            np.ones(64),
        )
        for _ in range(2)
    )
    updated_once.uses[:] = updated_twice.uses[:] = uses
    updated_once.learn(features[:, :1], cells[:1])
    updated_twice.learn(features, cells)
    assert updated_once.weights.any() and np.allclose(
        updated_twice.weights, 2 * updated_once.weights
    )


def test_handles_empty_inputs(spark, model):
    assert collect_tuples(score_documents(documents(spark, []), model)) == []
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), train_language_model(documents(spark, []))
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and isfinite(
        row.score
    )


def test_outperforms_unigram_baseline_on_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    report = run_language_model_scores(spark, sample_dir).collect()
    assert_rows_equal(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in report],
        unigram_scores(training_rows, rows),
    )
    assert {row.train_tokens for row in report} == {
        sum(len(tokens_of(text)) for _, text in training_rows)
    }
    held_out = [row for row in report if row.held_out]
    assert len(held_out) == len(rows) - len(training_rows)
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
