import datetime as dt

import pytest
from pyspark.sql.functions import col

from placard.functions.dates import parse_timestamp, season_of
from placard.functions.display import grade_color, marker_tooltip, percent_label
from placard.functions.geo import coordinate, great_circle_m
from placard.functions.text import address_key, name_words, phone_number
from tests.support.compare import collect_tuples
from tests.support.rows import make_df


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each key of a mapping and return a mapping of input to result."""

    def apply(column_fn, cases, data_type="string"):
        input_rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = [f"argument_{index}" for index in range(len(input_rows[0]))]
        df = make_df(
            spark, input_rows, ", ".join(f"{name} {data_type}" for name in columns)
        )
        return dict(
            zip(
                cases,
                (
                    value
                    for (value,) in collect_tuples(
                        df.select(column_fn(*map(col, columns)))
                    )
                ),
            )
        )

    return apply


def test_winter_starts_in_december(evaluate):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    cases = dict(enumerate(seasons, start=1)) | {0: None, 13: None, None: None}
    assert evaluate(season_of, cases, "int") == cases


def test_parses_only_valid_timestamps_in_exact_format(evaluate):
    invalid_timestamps = [
        *[
            "2023-02-29T00:00:00.000",
            "2024-01-01T24:00:00.000",
            "2024-01-01T23:59:60.000",
            "0000-01-01T00:00:00.000",
        ],
        *[
            "2024-01-01 00:00:00.000",
            "2024-01-01T00:00:00",
            "2024-01-01T00:00:00.000Z",
            "2024-1-01T00:00:00.000",
            "",
        ],
    ]
    cases = {
        "2024-02-29T23:59:59.123": dt.datetime(2024, 2, 29, 23, 59, 59, 123_000)
    } | dict.fromkeys(invalid_timestamps)
    assert evaluate(parse_timestamp, cases) == cases


def test_grade_color_maps_letter_grades_and_defaults_to_gray(evaluate):
    cases = {"A": "green", "B": "orange", "C": "red"} | dict.fromkeys(
        ["P", "Z", "N", "a", None], "gray"
    )
    assert evaluate(grade_color, cases) == cases


def test_tooltips_render_nulls_as_none_and_do_not_escape_html(evaluate):
    cases = {
        ("ALPHA", None, "A"): "ALPHA<br>Phone: None<br>Grade: A",
        ("<b>%s ", "1", None): "<b>%s <br>Phone: 1<br>Grade: None",
    }
    assert evaluate(marker_tooltip, cases) == cases


def test_percent_labels_match_python_formatting(evaluate):
    percentages = {
        100 * count / total
        for total in [*range(1, 90), 400, 2000]
        for count in range(total + 1)
    }
    cases = {percentage: f"{percentage:.1f}%" for percentage in percentages}
    assert (cases[6.25], cases[93.75]) == ("6.2%", "93.8%")
    assert evaluate(percent_label, cases, "double") == cases


def test_coordinates_must_be_plain_decimals(evaluate):
    cases = {"40.5": 40.5, "-073": -73.0, "0": 0.0} | dict.fromkeys(
        ["1e1", ".5", "5.", "+5", "5\n", "NaN", "5d", ""]
    )
    assert evaluate(coordinate, cases) == cases


def test_great_circle_matches_known_distances(evaluate):
    cases = {
        (40.7, -73.9, 40.7, -73.9): 0.0,
        (0, 179.5, 0, -179.5): 111_194.93,
        (90, 0, -90, 0): 20_015_086.80,
    }
    assert evaluate(great_circle_m, cases, "double") == pytest.approx(cases)


def test_name_words(evaluate):
    cases = {
        "The Bo's Grill #12, Inc.": ["THE", "BOS", "GRILL", "INC"],
        "café’s_nº1 # 2": ["CAFéS", "Nº1", "2"],
        "a#1b": ["A", "B"],
        "": [],
    }
    assert evaluate(name_words, cases) == cases


def test_phone_numbers(evaluate):
    cases = {"(100) 014-7691": "1000147691"} | dict.fromkeys(
        ["0000000000", "__________", "100014769", "11000147691"]
    )
    assert evaluate(phone_number, cases) == cases


def test_address_key_preserves_field_boundaries(evaluate):
    cases = {
        ("1a", "main  st", "01"): "1A MAINST 01",
        ("1", "a main st", "01"): "1 AMAINST 01",
        ("1", None, "01"): None,
    }
    assert evaluate(address_key, cases) == cases
