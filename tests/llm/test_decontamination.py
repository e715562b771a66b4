import re
from itertools import combinations

import numpy as np
import pytest

from placard.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
    index_benchmark,
    find_seed_hits,
)
from placard.llm.queries import run_benchmark_decontamination
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.rows import session_settings


def benchmark(spark, rows):
    return documents(spark, rows, "item_id long, text string")


def find_matched_positions(doc_tokens, item_tokens):
    """Return matched document positions in 13-token windows with 11+ matches or a whole item, at any alignment."""
    positions = set()
    for shift in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            pos
            for pos, _ in set(enumerate(doc_tokens))
            & set(enumerate(item_tokens, shift))
        ]
        for start in matches:
            window = [pos for pos in matches if start <= pos < start + 13]
            positions.update(window if len(window) >= min(11, len(item_tokens)) else [])
    return positions


def test_flags_overlaps_with_any_two_substitutions_but_not_three(spark):
    item = random_text(1, 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    variants = [
        " ".join(np.where(np.isin(range(13), positions), "other", item))
        for positions in substitutions
    ]
    rows = [
        (doc_id, f"{random_text(doc_id + 2, doc_id % 3)} {variant}")
        for doc_id, variant in enumerate(variants)
    ]
    flags = flag_contaminated(
        documents(spark, rows), benchmark(spark, [(5, " ".join(item))])
    ).drop("text")
    expected_by_count = {2: (True, 1, 11, 5), 3: (False, 0, 0, None)}
    assert_rows_equal(
        flags,
        [
            (doc_id, *expected_by_count[len(positions)])
            for doc_id, positions in enumerate(substitutions)
        ],
    )


@pytest.mark.parametrize("max_bucket", [0, 1, 128])
def test_overlaps_match_brute_force_alignment(spark, max_bucket):
    rows = [(seed, random_text(seed, 5 + seed, vocabulary=2)) for seed in range(30)]
    items = [(seed, random_text(seed, 20, vocabulary=2)) for seed in range(100, 105)]
    items += [
        (length, random_text(29, length, vocabulary=2)) for length in (7, 10, 11, 12)
    ]
    expected = [
        (doc_id, item_id, len(positions), min(positions), max(positions))
        for doc_id, text in rows
        for item_id, item in items
        if (positions := find_matched_positions(text.split(), item.split()))
    ]
    assert 10 < len(expected) < 140
    overlaps = find_benchmark_overlaps(
        documents(spark, rows), benchmark(spark, items), max_bucket=max_bucket
    )
    assert_rows_equal(overlaps.drop("doc_digest"), expected)


def test_common_phrase_produces_no_seed_hits_for_clean_documents(spark):
    phrase = "which of the following is the most likely"
    rule = OverlapRule()
    items = [
        (seed, f"{phrase} {random_text(seed, 20).replace('w', 'q')}")
        for seed in range(300)
    ]
    rows = [
        (seed, f"{random_text(seed, 9)} {phrase} {random_text(seed + 500, 9)}")
        for seed in range(1000, 1200)
    ] + [items[7]]
    hits = find_seed_hits(
        documents(spark, rows),
        index_benchmark(benchmark(spark, items), rule, max_bucket=128),
        rule,
    )
    assert_rows_equal(hits.select("doc_rank", "item_id").distinct(), [(7, 7)])


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    long_item = random_text(1, 30)
    short_item = random_text(2, 8)
    items = [
        (2, long_item),
        (1, long_item),
        (1, long_item),
        (None, short_item),
        (3, "one"),
        (4, None),
        (5, ""),
    ]
    contaminated = [
        (1, long_item.upper().replace(" ", ",\n")),
        (2, f"see {short_item}."),
        (None, long_item),
    ]
    contaminated.append((3, f"{random_text(3, 200_000)} {long_item}"))
    clean = [*edge_case_rows(), (4, short_item.rpartition(" ")[0])]
    corpus = with_clashing_columns(
        documents(spark, contaminated + contaminated[:1] + clean),
        "contaminated",
        "seed",
        "position",
    )
    flagged_df = flag_contaminated(corpus, benchmark(spark, items)).filter(
        "contaminated"
    )
    expected = [
        (1, 2, 30, 1),
        (1, 2, 30, 1),
        (2, 1, 8, None),
        (None, 2, 30, 1),
        (3, 2, 30, 1),
    ]
    assert_rows_equal(
        flagged_df.select("doc_id", "n_items", "matched_tokens", "item_id"), expected
    )

    clean_df = drop_contaminated(corpus, benchmark(spark, items))
    assert clean_df.columns == corpus.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean)


def test_handles_empty_inputs(spark):
    rows = [(1, random_text(1, 30))]
    assert_rows_equal(
        drop_contaminated(documents(spark, rows), benchmark(spark, [])), rows
    )
    assert (
        collect_tuples(flag_contaminated(documents(spark, []), benchmark(spark, rows)))
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(masks=("####",))
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("#####",))


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize(text)
        for _, text in read_sample_rows(sample_dir, "benchmark", ("item_id", "text"))
    ]
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        run_benchmark_decontamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_report_does_not_shuffle_text_even_without_auto_broadcast(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = run_benchmark_decontamination(spark, sample_dir)
        plan = spark._jvm.PythonSQLUtils.explainString(
            report._jdf.queryExecution(), "formatted"
        )
    exchange_inputs = re.findall(r"Exchange\nInput.*", plan)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
