import random

import pytest

from placard.maps.hotspots import find_low_grade_hotspots
from placard.maps.queries import run_low_grade_hotspots
from tests.support import brute_force
from tests.support.compare import run_sql, assert_rows_equal
from tests.support.rows import make_df

LOCATION_SCHEMA = "camis string, latitude double, longitude double, grade string"


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_hotspots_match_brute_force_dbscan(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = "SELECT camis, [latitude, longitude] FROM graded_places WHERE grade IN ('B', 'C')"
    points = dict(run_sql(data_dir, query, "graded_places"))
    assert_rows_equal(
        run_low_grade_hotspots(spark, data_dir), brute_force.dbscan(points, 200, 4)
    )


def test_hotspots_handle_dense_collinear_and_scattered_points(spark):
    rng = random.Random(0)
    dense = [
        (40.7 + rng.gauss(0, 3e-4), -73.9 + rng.gauss(0, 3e-4)) for _ in range(450)
    ]
    colocated = [(40.71, -73.91)] * 100
    collinear = [(40.7 + step * 8e-4, -73.9) for step in range(60)]
    scattered = [
        (rng.uniform(40.69, 40.72), rng.uniform(-73.92, -73.88)) for _ in range(250)
    ]
    positions = dense + colocated + collinear + scattered
    rng.shuffle(positions)
    points = {str(i): position for i, position in enumerate(positions)}

    rows = [(camis, *position, "B") for camis, position in points.items()] + [
        ("good", 40.7, -73.9, "A")
    ]
    assert_rows_equal(
        find_low_grade_hotspots(make_df(spark, rows, LOCATION_SCHEMA)),
        brute_force.dbscan(points, 200, 4),
    )


def test_signed_zero_coordinates_are_treated_as_equal(spark):
    points = {
        str(i): (latitude, 1.0) for i, latitude in enumerate([0.0, -0.0, 0.0, -0.0])
    }
    locations_df = make_df(
        spark,
        [(camis, *position, "C") for camis, position in points.items()],
        LOCATION_SCHEMA,
    )
    assert_rows_equal(
        find_low_grade_hotspots(locations_df),
        [(camis, 4, True, "0") for camis in points],
    )
