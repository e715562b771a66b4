"""Check full query results against small hand-computed examples to catch bugs shared by a query and its SQL."""

import json
import math
from pathlib import Path

import pytest

from placard.catalog import discover_queries
from placard.sources.warehouse import Warehouse
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    INITIAL,
    REINSPECTION,
    day,
    inspection,
    page,
    make_snapshot_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, inspections=(), **tables):
        return discover_queries()[name](
            spark, write_tables(tmp_path, inspections=inspections, **tables)
        )

    return run_query


def cited(camis, codes, when="2023-01-15", **fields):
    """Build a visit with one row per single-letter violation code, or one null-code row if ``codes`` is empty."""
    return [
        inspection(camis, when, violation_code=code, **fields)
        for code in codes or [None]
    ]


def landed(pages):
    return [
        {"feed_id": 1, "file_path": f"active/data_{offset}.csv", "body": page(*rows)}
        for offset, rows in pages
    ]


def test_page_is_compared_with_previous_page_regardless_of_offset_gap(run):
    row_1 = inspection("1")
    row_2 = inspection("2")
    updated_row_2 = inspection("2", score=11)
    files = landed(
        [
            (9, [row_1]),
            (10, [row_1, row_1, row_2]),
            (5_000_000, [updated_row_2]),
            (5_000_001, []),
        ]
    )
    assert_rows_equal(
        run("page_edge_repeats", landing_files=files).drop("feed_id"),
        [
            ("active/data_10.csv", 9, 1, 1),
            ("active/data_5000000.csv", 10, 1, 0),
            ("active/data_5000001.csv", 5_000_000, 0, 0),
        ],
    )


def test_date_strings_are_classified_as_valid_missing_or_invalid(run):
    date_strings = [
        "2023-12-31T23:59:59.000",
        "2023-12-01T00:00:00.000",
        "2023-02-30T00:00:00.000",
        "31/12/2023",
        None,
    ]
    files = landed(
        [
            (
                0,
                [inspection(inspection_date=text) for text in date_strings]
                + ["too,short"],
            )
        ]
    )
    expected = [
        ("ok", 2023, 12, "Winter", 2),
        ("junk", None, None, None, 2),
        ("missing", None, None, None, 1),
    ]
    assert_rows_equal(run("text_date_calendar", landing_files=files), expected)


def test_cuisine_aliases_are_applied_once(run):
    rows = [
        row
        for camis, codes in [("Pizza", "xy"), ("Pasta", "x"), ("Italian", "x")]
        for row in cited(camis, codes)
    ]
    rows = [row | {"cuisine_description": row["camis"]} for row in rows]
    ranked_df = run(
        "cuisine_remap_rank",
        rows,
        cuisine_aliases=[("Pizza", "Pasta"), ("Pasta", "Italian")],
    )
    assert_rows_equal(
        ranked_df,
        [("Pasta", "x", 1, 1, 1), ("Pasta", "y", 1, 1, 1), ("Italian", "x", 2, 1, 1)],
    )


def test_cube_counts_distinct_locations_across_boroughs(run):
    rows = (
        cited("1", "xy", boro="North")
        + cited("1", "x", boro="South")
        + cited("2", "xx", boro="South")
    )
    by_borough_and_code = [
        *[(0, "North", "x", 1, 1), (0, "North", "y", 1, 1), (0, "South", "x", 3, 2)],
        *[(1, "North", None, 2, 1), (1, "South", None, 3, 2)],
        *[(8, None, "x", 4, 2), (8, None, "y", 1, 1), (9, None, None, 5, 2)],
    ]
    expected = [
        (grouping_id + extra_bits, boro, None, season, code, count, location_count)
        for grouping_id, boro, code, count, location_count in by_borough_and_code
        for extra_bits, season in [(0, "Winter"), (2, None), (4, "Winter"), (6, None)]
    ]
    assert_rows_equal(run("violation_cube", rows), expected)


def test_chain_scorecard_weights_locations_equally(run):
    rows = cited("1", "xyz", score=2, critical_flag="Critical") + cited(
        "2", "x", score=4
    )
    rows += cited("4", "x", score=30, grade="C") + cited("3", "x", score=30, grade="C")
    scorecard_df = run(
        "chain_scorecard",
        [row | {"dba": "ALPHA"} for row in rows] + cited("5", "x", dba="LONE"),
    )
    assert_rows_equal(scorecard_df, [("ALPHA", 4, 0.5, 0.25, 16.5, 17.0, "3")])


def test_peers_with_tied_scores_share_rank(run):
    rows = [
        inspection(camis, score=score)
        for camis, score in [("1", 5), ("2", 5), ("3", 20), ("4", None)]
    ]
    ranked_df = run("peer_score_rank", [*rows, inspection("5", score=9, boro="North")])
    expected = [
        ("1", 3, 1, 1 / 3, 10.0),
        ("2", 3, 1, 1 / 3, 10.0),
        ("3", 3, 3, 0.0, 10.0),
        ("5", 1, 1, 0.0, 9.0),
    ]
    assert_rows_equal(
        ranked_df.select("camis", "peer_count", "rank", "worse_share", "peer_mean"),
        expected,
    )


def test_chain_violation_rate_is_compared_with_all_other_locations(run):
    baseline_rows = [
        row
        for camis, codes in zip("3456", ["xy", "y", "y", "y"])
        for row in cited(camis, codes)
    ]
    excess_df = run(
        "chain_excess_violations",
        cited("1", "xyz", dba="ALPHA") + cited("2", "xy", dba="ALPHA") + baseline_rows,
    )
    z_score = (1 - 1 / 4) / math.sqrt(1 / 2 * 1 / 2 * (1 / 2 + 1 / 4))
    assert_rows_equal(
        excess_df,
        [("ALPHA", "x", 2, 2, 0.25, z_score), ("ALPHA", "y", 2, 2, 1.0, None)],
    )


def test_violation_dictionary_uses_descriptions_from_latest_graded_visits(run):
    descriptions = [
        ("1", "2021-01-01", "outdated"),
        ("1", "2023-01-01", "Mice"),
        ("2", "2023-01-01", "Mice."),
    ]
    rows = [
        inspection(camis, when, violation_description=text)
        for camis, when, text in descriptions * 2
    ]
    assert_rows_equal(
        run("violation_dictionary", rows + cited("3", "")),
        [("04L", "Mice"), ("04L", "Mice.")],
    )


def test_new_visit_is_late_if_it_predates_previous_snapshot(run):
    existing, late, on_time = (
        inspection(when=when) for when in ("2024-01-05", "2024-01-09", "2024-01-10")
    )
    snapshots = make_snapshot_rows("2024-01-10", existing) + make_snapshot_rows(
        "2024-01-20", existing, late, late, on_time
    )
    assert_rows_equal(
        run("late_arrivals", inspection_snapshots=snapshots),
        [(day("2024-01-20"), 2, 1, 10.5, 11)],
    )


def test_new_grade_moves_count_to_another_year(run):
    old = inspection("1", "2022-05-05")
    unchanged = inspection("2", "2021-05-05")
    snapshots = make_snapshot_rows("2024-01-10", old, unchanged) + make_snapshot_rows(
        "2024-01-20", old, unchanged, inspection("1", "2023-05-05")
    )
    first_date = day("2024-01-10")
    second_date = day("2024-01-20")
    expected = [
        (first_date, 2021, 0, 1, 1),
        (first_date, 2022, 0, 1, 1),
        (second_date, 2022, 1, 0, -1),
        (second_date, 2023, 0, 1, 1),
    ]
    assert_rows_equal(
        run("yearly_count_deltas", inspection_snapshots=snapshots).drop(
            "violation_code"
        ),
        expected,
    )


def test_pending_grade_resolves_to_first_subsequent_letter_grade(run):
    resolved, unresolved = (
        inspection(camis, "2024-01-01", grade="P", score=20) for camis in "12"
    )
    snapshots = make_snapshot_rows(
        "2024-01-10", resolved, unresolved
    ) + make_snapshot_rows("2024-01-20", resolved | {"grade": "A", "score": 12})
    snapshots += make_snapshot_rows("2024-01-30", resolved | {"grade": "B"}, unresolved)
    outcomes_df = run("pending_grade_outcomes", inspection_snapshots=snapshots)
    assert_rows_equal(
        outcomes_df, [("P", "A", 1, 19.0, -8.0), ("P", None, 1, None, None)]
    )


def test_overdue_queue_ranks_unvisited_locations_first(run):
    visits = [
        ("1", "2023-10-02"),
        ("2", "2023-10-01"),
        ("3", "1900-01-01"),
        ("4", "2023-09-01"),
        ("4", "2025-01-01"),
    ]
    queue_df = run("overdue_locations", [inspection(*visit) for visit in visits])
    assert_rows_equal(
        queue_df.select("camis", "days_waiting", "queue_position"),
        [("3", None, 1), ("4", 396, 2), ("2", 366, 3)],
    )


def test_name_variants_normalize_to_one_chain(run):
    rows = (
        cited("1", "xy", dba="The Bo's #1")
        + cited("2", "x", dba="BOS")
        + cited("3", "z", dba="BOS")
    )
    assert_rows_equal(
        run("clean_chain_violations", rows, name_stop_words=[("THE",)]),
        [("BOS", "x", 2, 3, 2)],
    )


def test_cuisine_mismatch_requires_majority_cuisine(run):
    locations = [("ALPHA", cuisine) for cuisine in ("Tea", "Tea", "Tea", "Thai", None)]
    locations += [("BETA", "Tea"), ("BETA", "Thai")]
    rows = [
        inspection(str(i), dba=dba, cuisine_description=cuisine)
        for i, (dba, cuisine) in enumerate(locations)
    ]
    expected = [("3", "ALPHA", "Thai", "Tea", 3, 5), ("4", "ALPHA", None, "Tea", 3, 5)]
    assert_rows_equal(run("chain_cuisine_mismatch", rows), expected)


def test_growth_requires_nonzero_prior_year_rate(run):
    visits = [
        ("x", "2020-01-01"),
        ("", "2020-02-01"),
        ("xx", "2021-01-01"),
        ("", "2022-01-01"),
        ("x", "2023-01-01"),
    ]
    trend_df = run(
        "violation_history_trend",
        [row for visit in visits for row in cited("1", *visit)],
    )
    expected = [
        (2020, 1, 2, 0.5, None),
        (2021, 1, 1, 1.0, 2.0),
        (2022, 0, 1, 0.0, 0.0),
        (2023, 1, 1, 1.0, None),
    ]
    assert_rows_equal(trend_df.drop("violation_code"), expected)


def test_seasonal_index_is_normalized_by_visit_count(run):
    visits = [
        ("x", "2022-07-01"),
        ("x", "2023-01-01"),
        ("", "2022-12-01"),
        ("", "2023-04-01"),
    ]
    index_df = run(
        "seasonal_violation_index",
        [row for visit in visits for row in cited("1", *visit)],
    )
    expected = [
        ("x", "Summer", 1, 1, 2.0),
        ("x", "Winter", 1, 2, 1.0),
        ("x", "Spring", 0, 1, 0.0),
    ]
    assert_rows_equal(index_df.drop("boro"), expected)


def test_grade_transitions_skip_ungraded_days(run):
    grades = [
        ("01", "A"),
        ("05", None),
        ("11", "B"),
        ("11", "C"),
        ("13", "A"),
        ("20", "A"),
    ]
    rows = [
        inspection(when=f"2023-01-{date}", grade=grade) for date, grade in grades
    ] + [inspection("2")]
    expected = [
        ("A", "B", 1, 0.5, 10.0),
        ("B", "A", 1, 1.0, 2.0),
        ("A", "A", 1, 0.5, 7.0),
    ]
    assert_rows_equal(run("grade_transitions", rows), expected)


def test_lift_excludes_visits_without_violation_codes(run):
    rows = [
        row
        for camis, codes in zip("12345", ["xyy", "x", "z", "z", ""])
        for row in cited(camis, codes)
    ]
    assert_rows_equal(
        run("violation_pairs", rows), [("x", "y", 1, 0.5, 2.0), ("y", "x", 1, 1.0, 2.0)]
    )


def test_failed_inspection_marks_grade_stale_until_next_grade(run):
    def make_ungraded_initial(camis, when, **fields):
        return inspection(camis, when, inspection_type=INITIAL, grade=None, **fields)

    rows = [
        inspection("1"),
        make_ungraded_initial("1", "2023-03-01", score=14),
        make_ungraded_initial("1", "2023-04-01", score=9, action="Closed"),
    ]
    rows += [
        inspection("2"),
        make_ungraded_initial("2", "2023-03-01", score=40),
        inspection("2", "2023-04-01"),
    ]
    rows += [inspection("3"), make_ungraded_initial("3", "2023-03-01", score=13)]
    assert_rows_equal(
        run("overtaken_grades", rows),
        [("1", day("2023-01-15"), "A", day("2023-03-01"), 14, True)],
    )


def test_bunching_counts_two_points_on_each_side_of_cutoff(run):
    rows = [
        inspection(str(i), score=score)
        for i, score in enumerate([11, 12, 13, 13, 14, 15, 16, 27])
    ]
    assert_rows_equal(
        run("grade_cutoff_bunching", rows),
        [(None, 2023, 13, 3, 2, 1.5), (None, 2023, 27, 1, 0, None)],
    )


def test_latest_violation_description_is_marked_current(run):
    descriptions = [
        ("2021-01-01", "old"),
        ("2022-01-01", "old"),
        ("2023-01-01", "new"),
        ("2024-01-01", None),
    ]
    rows = [
        inspection(when=when, violation_description=text) for when, text in descriptions
    ]
    history_df = run("violation_wording_history", rows)
    first_date, second_date, third_date = (day(when) for when, _ in descriptions[:3])
    assert_rows_equal(
        history_df,
        [
            ("04L", "old", first_date, second_date, 2, False),
            ("04L", "new", third_date, third_date, 1, True),
        ],
    )


def test_grid_cells_round_towards_negative_infinity(run):
    rows = [inspection("1", latitude="0.255", longitude="-0.255"), inspection("3")]
    rows.append(inspection("2", latitude="0.275", longitude="-0.275", grade="Z"))
    shared_cell_stats = (2, 1, 0, 0, 1, 0.265, -0.265)
    separate_cells = [
        (100, 25, -26, 1, 1, 0, 0, 0, 0.255, -0.255),
        (100, 27, -28, 1, 0, 0, 0, 1, 0.275, -0.275),
    ]
    assert_rows_equal(
        run("map_grid_cells", rows),
        [
            (1, 0, -1, *shared_cell_stats),
            (10, 2, -3, *shared_cell_stats),
            *separate_cells,
        ],
    )


def test_missing_coordinates_are_imputed_from_most_specific_geocoded_area(run):
    def make_location(camis, building, street, zipcode, degrees=None):
        return inspection(
            camis,
            building=building,
            street=street,
            zipcode=zipcode,
            latitude=degrees,
            longitude=degrees,
        )

    geocoded_rows = [
        make_location("a", "1", "ELM ST", "01", "1"),
        make_location("b", "2", "ELM ST", "01", "2"),
    ]
    geocoded_rows.append(make_location("c", "1", "", "01", "9"))
    rows_to_impute = [
        make_location("1", "1", "elmst", "0 1"),
        make_location("2", None, "Elm St", "01"),
        make_location("3", "1", " ", "01"),
    ]
    imputed_df = run(
        "missing_position_fill",
        [*geocoded_rows, *rows_to_impute, make_location("4", "1", "ELM ST", "1")],
    )
    expected = [
        ("1", "address", 1, 1.0),
        ("2", "street", 2, 1.5),
        ("3", "zipcode", 3, 2.0),
        ("4", "none", 0, None),
    ]
    assert_rows_equal(
        imputed_df.drop("longitude"),
        [*expected, ("a", "own", 0, 1.0), ("b", "own", 0, 2.0), ("c", "own", 0, 9.0)],
    )


def test_document_export_overwrites_previous_export(spark, tmp_path):
    for rows in (
        [inspection("old")],
        [*cited("1", "yx", dba='É "A"\n', phone=""), inspection("2", "1900-01-01")],
    ):
        discover_queries()["location_documents"](
            spark, write_tables(tmp_path, inspections=rows), tmp_path / "portal"
        )
    (export_dir,) = (
        Warehouse(spark, tmp_path / "portal").table("location_documents").folders()
    )
    lines = [
        line
        for file in Path(export_dir).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    visited, unvisited = sorted(
        map(json.loads, lines), key=lambda document: document["camis"]
    )

    violations = [
        {"violation_code": code, "description": None, "critical": False}
        for code in "xy"
    ]
    visit = {
        "visit_day": "2023-01-15",
        "inspection_type": REINSPECTION,
        "score": 10,
        "grade": "A",
        "closed": False,
    }
    assert (visited["dba"], visited["phone"]) == ('É "A"\n', "")
    assert (visited["visits"], unvisited["visits"]) == (
        [visit | {"violations": violations}],
        [],
    )
