import pytest
from pyspark.sql.functions import lit

from placard.quality.profile import compute_column_profile
from placard.quality.validation import CLEAN_ROWS, SUSPECT_ROWS, validate_rows
from placard.schema import SchemaMismatch
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df, inspection


def test_rows_are_split_into_clean_and_suspect(spark, warehouse):
    clean_row = inspection(
        latitude="40.7", longitude="0", violation_description="Mice.", score=None
    )
    validate_rows(
        make_df(
            spark,
            [
                clean_row,
                clean_row | {"camis": None, "score": 14},
                clean_row | {"latitude": "0"},
            ],
        ),
        warehouse,
    )
    assert_rows_equal(warehouse.read(CLEAN_ROWS), make_df(spark, [clean_row]))
    assert_rows_equal(
        warehouse.read(SUSPECT_ROWS).select("faults"),
        [("no_camis,grade_a_over_13",), ("no_position",)],
    )


def test_schema_mismatch_raises_before_any_write(spark, warehouse):
    df = (
        make_df(spark, [inspection()])
        .withColumn("score", lit("ten"))
        .withColumnRenamed("boro", "borough")
    )
    with pytest.raises(
        SchemaMismatch,
        match="boro: .* nothing; score: expected bigint, found string; borough",
    ):
        validate_rows(df, warehouse)
    assert not warehouse.table(CLEAN_ROWS).exists()


def test_column_profile_uses_code_points_for_length_and_tie_breaking(spark):
    df = make_df(spark, [("𝒳𝒳", 1), ("Ｘ", 1), (None, 2)], "name string, value int")
    assert_rows_equal(
        compute_column_profile(df),
        [("name", 3, 1, 2, 2, "Ｘ", 1), ("value", 3, 0, 2, None, None, None)],
    )
