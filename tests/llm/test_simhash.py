import random
from itertools import combinations

import pytest

from placard.llm.pigeonring import hamming_pairs
from placard.llm.queries import run_simhash_groups
from placard.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import definitions
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_tuples


def signed(value):
    return value - (value >> 63 << 64)


def find_hamming_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, definitions.simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = brute_force.components(fingerprints, find_hamming_pairs(fingerprints, 2))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("distance, max_bucket", [(0, 1), (2, 6), (3, 40)])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, distance, max_bucket):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres * 90
    }
    fingerprints = documents(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    expected = [
        sorted(map(signed, pair)) for pair in find_hamming_pairs(values, distance)
    ]
    assert_rows_equal(hamming_pairs(fingerprints, distance, max_bucket), expected)


def test_groups_near_duplicates_transitively(spark):
    words = random_text(1, 1500).split()
    edit_chain = [(100 - step, " ".join(words[2 * step :])) for step in range(25)]
    rows = [
        *edit_chain,
        *edge_case_rows(),
        (1, "A  b\nC"),
        (2, "a b c"),
        (3, "a b"),
        (4, random_text(2, 70_000)),
    ]
    expected = [
        (doc_id, signed(value), group) for doc_id, value, group in expected_groups(rows)
    ]
    assert (
        len({value for _, value, _ in expected})
        > len({group for *_, group in expected}) + 5
    )
    assert_rows_equal(
        find_near_duplicate_groups(
            with_clashing_columns(documents(spark, rows), "fingerprint")
        ),
        expected,
    )


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (random_text(seed, 40) for seed in range(3))
    rows = [
        (7, text_a, "b"),
        (7, text_a, "a"),
        (8, text_a.upper(), "a"),
        (None, text_a, "a"),
        (None, text_b, None),
    ]
    rows += [(9, text_c, "c"), (10, None, "d"), (11, "", "d")]
    corpus = with_clashing_columns(
        documents(spark, rows, "doc_id long, text string, source string"), "component"
    )
    deduped_df = drop_near_duplicates(corpus)
    assert deduped_df.columns == corpus.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "source"),
        [(7, "a"), (None, None), (9, "c"), (10, "d")],
    )


def test_handles_empty_input(spark):
    assert collect_tuples(find_near_duplicate_groups(documents(spark, []))) == []


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in expected_groups(read_sample_rows(sample_dir))
    ]
    assert_rows_equal(run_simhash_groups(spark, sample_dir), expected)
