"""Check physical plan properties that only matter at data volumes too large to test directly."""

import re

import pytest
from pyspark.sql.functions import col, lit, make_date, when, xxhash64

from placard.grades.latest import latest_grade
from placard.grades.queries import read_latest_grade
from placard.grades.store import store_latest_grade
from placard.grades.summaries import SUMMARY_BUILDERS, violations_per_year
from placard.locations.directory import location_directory
from placard.operators import joins
from placard.operators.joins import join_on
from placard.sources.inputs import read_inspections
from tests.support.compare import assert_rows_equal, get_executed_plan
from tests.support.rows import REINSPECTION, make_df, inspection, session_settings
from tests.support.shuffles import spy_on_writes

# Lower Spark's size thresholds so that a few megabytes are planned like terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def one_location_has_a_third(spark):
    row_id = col("id")
    return spark.range(0, 60_000, numPartitions=12).select(
        when(row_id % 3 == 0, "hot").otherwise(row_id.cast("string")).alias("camis"),
        make_date(lit(2023), (row_id % 3 + 1).cast("int"), lit(1)).alias(
            "inspection_date"
        ),
        lit(REINSPECTION).alias("inspection_type"),
        lit("A").alias("grade"),
        xxhash64(row_id).alias("score"),
    )


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_latest_grade_uses_skew_join_for_hot_key(spark, one_location_has_a_third):
    with session_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(latest_grade(one_location_has_a_third))


def test_store_latest_grade_does_not_shuffle_full_historical_rows(
    spark, warehouse, monkeypatch
):
    visits = [
        (str(camis), f"2023-{month:02}-01")
        for camis in range(100)
        for month in range(1, 11)
    ]
    df = make_df(
        spark,
        [inspection(*visit, violation_description="x" * 1000) for visit in visits],
    )
    writes = spy_on_writes(monkeypatch, "save")
    with session_settings(spark, LARGE_SCALE_CONF):
        stored_df = store_latest_grade(df, warehouse).read()
    assert 100 * 1000 < writes[0]["bytes"] < 300 * 1000
    assert_rows_equal(stored_df, latest_grade(df))


def test_saturated_join_filter_does_not_change_stored_grades(
    spark, odd_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "_SLOT_BITS", 1)
    df = read_inspections(spark, odd_dir)
    assert_rows_equal(store_latest_grade(df, warehouse).read(), latest_grade(df))


def test_join_on_handles_skew_against_aggregate_unlike_plain_join(
    spark, one_location_has_a_third
):
    skewed_df = one_location_has_a_third
    totals_df = one_location_has_a_third.groupBy("camis").count()
    with session_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" not in get_executed_plan(skewed_df.join(totals_df, "camis"))
        assert "skew=true" in get_executed_plan(
            join_on(skewed_df, totals_df, ["camis"])
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yearly_plan = get_executed_plan(
            violations_per_year(read_latest_grade(spark, odd_dir))
        )
        names_plan = get_executed_plan(
            location_directory(read_inspections(spark, odd_dir)).select("dba")
        )
    grade_columns = {"camis", "inspection_date", "inspection_type", "score", "grade"}
    assert get_scanned_columns(yearly_plan) == grade_columns | {"violation_code"}
    assert all(
        "In(inspection_type" in filters
        for filters in re.findall(r"PushedFilters: .*", yearly_plan)
    )
    assert get_scanned_columns(names_plan) == {"camis", "inspection_date", "dba"}


@pytest.mark.parametrize("name", SUMMARY_BUILDERS)
def test_summaries_avoid_python_udfs_and_use_partial_aggregation(spark, odd_dir, name):
    plan = get_executed_plan(SUMMARY_BUILDERS[name](read_latest_grade(spark, odd_dir)))
    assert "partial_count" in plan
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan)
