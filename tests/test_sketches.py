"""Check that each estimate is within its stated error bound of the exact result."""

import pytest
from pyspark.sql.functions import col, lit, when

from placard.sketches import queries
from placard.sketches.distinct_locations import approx_chain_violations
from placard.sketches.distributions import (
    approx_frequent_chain_codes,
    approx_score_quantiles,
)
from placard.sketches.similar_chains import approx_similar_chains
from placard.visits.rollup import inspection_visits
from tests.support.compare import run_sql, assert_rows_equal, collect_tuples
from tests.support.rows import make_df, inspection


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(estimated, exact):
    """Assert that both key columns and the exact count match, and that distinct counts are within 5% or 1."""
    estimated, exact = (
        {row[:3]: row[3:] for row in rows}
        for rows in (collect_tuples(estimated), exact)
    )
    assert exact and estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=1)


def test_distinct_locations_per_chain_and_code_are_within_tolerance(spark, data_dir):
    query = """
        SELECT dba, violation_code, count(camis), count(DISTINCT camis),
               (SELECT count(DISTINCT camis) FROM inspections WHERE dba = cited.dba)
        FROM inspections AS cited
        WHERE dba IS NOT NULL AND violation_code IS NOT NULL
        GROUP BY dba, violation_code HAVING count(camis) >= 10
    """
    assert_estimates_within_tolerance(
        queries.run_approx_chain_violations(spark, data_dir), run_sql(data_dir, query)
    )


def test_estimates_are_within_tolerance_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(600_000).select(
        lit("ALPHA").alias("dba"),
        (col("id") % 300_000).cast("string").alias("camis"),
        when(col("id") < 100_000, "04L").otherwise("02B").alias("violation_code"),
    )
    exact = [
        ("ALPHA", "04L", 100_000, 100_000, 300_000),
        ("ALPHA", "02B", 500_000, 300_000, 300_000),
    ]
    assert_estimates_within_tolerance(approx_chain_violations(df), exact)


def test_distinct_locations_per_code_and_period_are_within_tolerance(spark, data_dir):
    query = """
        SELECT violation_code, period, count(*), count(DISTINCT camis)
        FROM (SELECT *, unnest([strftime(inspection_date, '%Y-%m'), strftime(inspection_date, '%Y'), 'all']) AS period
              FROM inspections)
        WHERE camis IS NOT NULL AND violation_code IS NOT NULL AND inspection_date >= '1900-01-02'
        GROUP BY ALL
    """
    assert_estimates_within_tolerance(
        queries.run_approx_location_rollup(spark, data_dir), run_sql(data_dir, query)
    )


def test_quantiles_are_observed_scores_within_rank_error(spark, data_dir):
    query = """
        SELECT cuisine_description, year(visit_day), list(score ORDER BY score)
        FROM inspection_visits WHERE score IS NOT NULL GROUP BY ALL
    """
    groups = {
        (cuisine, year): scores
        for cuisine, year, scores in run_sql(data_dir, query, "inspection_visits")
    }
    estimated = collect_tuples(queries.run_approx_score_quantiles(spark, data_dir))
    assert len(estimated) == len(groups)
    for cuisine, year, visit_count, *quantiles in estimated:
        scores = groups[cuisine, year]
        assert visit_count == len(scores) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, score in enumerate(scores, start=1) if score == estimate
            ]
            assert (
                min(abs(rank - probability * visit_count) for rank in ranks)
                <= 1 + 0.005 * visit_count
            )


def test_quantiles_preserve_precision_of_18_digit_scores(spark):
    visits_df = inspection_visits(
        make_df(spark, [inspection("1", score=10**18 - 1), inspection("2", score=-1)])
    )
    assert_rows_equal(
        approx_score_quantiles(visits_df), [(None, 2023, 2, -1, 10**18 - 1, 10**18 - 1)]
    )


def test_frequent_chain_codes_match_exact_counts(spark, data_dir):
    query = """
        SELECT dba, violation_code, count(*) FROM inspections WHERE dba IS NOT NULL AND violation_code IS NOT NULL
        GROUP BY dba, violation_code QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
    """
    assert_rows_equal(
        queries.run_approx_frequent_chain_codes(spark, data_dir),
        run_sql(data_dir, query),
    )


def test_heavy_hitter_at_threshold_is_detected_across_partitions(spark):
    name = when(col("id") % 100 == 0, "ALPHA").otherwise(col("id").cast("string"))
    df = spark.range(0, 50_000, numPartitions=7).select(
        name.alias("dba"), lit("04L").alias("violation_code")
    )
    assert_rows_equal(
        approx_frequent_chain_codes(df, one_in=100), [("ALPHA", "04L", 500)]
    )


def test_similar_chains_have_near_optimal_jaccard_similarity(spark, data_dir):
    query = """
        SELECT dba, list(violation_code)
        FROM (SELECT dba, violation_code FROM inspections WHERE dba IS NOT NULL AND violation_code IS NOT NULL
              GROUP BY ALL HAVING count(DISTINCT camis) >= 2)
        GROUP BY dba HAVING count(*) >= 5
    """
    code_sets = {dba: set(codes) for dba, codes in run_sql(data_dir, query)}

    def jaccard(dba_a, dba_b):
        return len(code_sets[dba_a] & code_sets[dba_b]) / len(
            code_sets[dba_a] | code_sets[dba_b]
        )

    matches = collect_tuples(queries.run_approx_similar_chains(spark, data_dir))
    assert sorted(dba for dba, _, _ in matches) == sorted(code_sets)
    assert all(
        dba != other and similarity == jaccard(dba, other)
        for dba, other, similarity in matches
    )
    max_similarity = {
        dba: max(jaccard(dba, other) for other in code_sets if other != dba)
        for dba in code_sets
    }
    assert sum(
        similarity >= 0.8 * max_similarity[dba] for dba, _, similarity in matches
    ) >= 0.95 * len(matches)


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        ("a", [("a", None, None)]),
        ("abc", [("a", "c", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)]),
    ],
)
def test_similar_chains_with_single_chain_or_identical_code_sets(
    spark, names, expected
):
    rows = [
        inspection(camis, dba=name, violation_code=code)
        for name in names
        for camis in "12"
        for code in "vwxyz"
    ]
    assert_rows_equal(approx_similar_chains(make_df(spark, rows)), expected)
