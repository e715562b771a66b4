"""Generators for input tables in which nearly every row is an edge case.

All data is synthetic, and the malformed strings are intentional.
"""

import datetime as dt
import random

from tests.support.rows import (
    HEADER,
    csv_line,
    day,
    inspection,
    page,
    make_source_responses,
)

LONG_NAME = "VERY " * 30 + "LONG NAME"
NAMES = [
    *["QUILLOBY'S COFFEE"] * 8,
    *[
        "Quilloby’s  Coffee #12",
        "THE QUILLOBY'S COFFEE, INC.",
        "QUILOBYS COFFEE",
        "QUILOBYS COFEE",
    ],
    *["CAFÉ MÜNCHEN", "CAFE MÜNCHEN", "CAFÉ MÜNCHEN", "café münchen", "CAFE MÜNCHNE"],
    *[
        "𝒳 NOODLE BAR",
        "Ｘ NOODLE BAR",
        "ABCDEFG",
        "ABCDEFGH",
        "ABCDEFGHI",
        "A",
        "AB",
        "BA",
        "#7",
        "BAR #'7b #x",
    ],
    *[
        'SAY "CHEESE", PLEASE',
        "BACK\\SLASH\\",
        "TWO\nLINES",
        "<b>100%s</b>",
        LONG_NAME,
        LONG_NAME + "S",
    ],
    *["The Inc.", "", " ", "All", "id 1", None, None],
]
TIMESTAMPS = [
    *[
        "2021-01-04",
        "2021-04-04",
        "2021-04-05",
        "2021-07-03T23:59:59.999",
        "2023-01-31",
        "2023-02-01T08:00",
    ],
    *[
        "2023-03-12T02:30",
        "2023-03-12",
        "2023-06-10",
        "2023-11-05T01:30",
        "2023-12-31T23:30",
        "2024-01-01",
    ],
    *[
        "2024-02-29",
        "2024-03-31",
        "2024-05-29",
        "2023-10-01",
        "2023-10-02",
        "2024-10-01T12:00",
    ],
]
RARE_TIMESTAMPS = [
    None,
    "1900-01-01",
    "1900-01-01T12:00",
    "1900-01-02",
    "1899-12-31",
    "2031-07-07",
]
INSPECTION_TYPES = [
    f"{programme} / {visit_type}"
    for programme in (
        "Cycle Inspection",
        "Cycle Inspection",
        "Pre-permit (Operational)",
        "Paperwork Review",
    )
    for visit_type in (
        "Initial Inspection",
        "Initial Inspection",
        "Re-inspection",
        "Re-inspection",
        "Reopening Inspection",
    )
] + [
    None,
    "",
    "Re-inspection",
    "Cycle Inspection / Re-inspection ",
    "Cycle Inspection / x / Re-inspection",
]
EDGE_CASE_POSITIONS = [
    *[
        ("0", "0"),
        ("-0.0", "0.00"),
        ("0", "0.0001"),
        ("-0", "0.0001"),
        (None, "-73.9"),
        ("40.7", None),
    ],
    *[
        ("91", "10"),
        ("90", "180"),
        ("4e1", "-73.9"),
        ("NaN", "1"),
        (" 40.7", "-73.9"),
        ("40.7\n", "-73.9"),
    ],
    *[
        ("40.", "-73.9"),
        ("+40.7", "-73.9"),
        ("٤٠", "-73.9"),
        ("10", "179.9999"),
        ("10", "-179.9998"),
    ],
]
LOCATION_FIELDS = {
    "dba": NAMES,
    "boro": ["Brindlemere"] * 5
    + ["Corvathe", "Corvathe", "brindlemere", "0", "", None],
    "building": ["1", "1", "1 ", "1a", "1A", "", None],
    "street": ["MAIN ST", "main  st", "AMAIN ST", "Straße", "STRASSE", None],
    "zipcode": ["00101"] * 6 + ["101", None],
    "phone": [
        "1000000001",
        "(100) 000-0001",
        "0000000000",
        "123",
        "١000000001",
        "",
        None,
    ]
    + [f"20000000{number}" for number in range(10, 99)],
    "cuisine_description": ["Coffee House"] * 5
    + ["Tacos", "TACOS", "Thai", "Thai ", "All", "", None],
}
VISIT_FIELDS = {
    "inspection_type": INSPECTION_TYPES,
    "score": [None, -1, 0, 7, 12, 13, 13, 14, 14, 27, 28, 55],
    "grade": [
        None,
        None,
        "A",
        "A",
        "A",
        "B",
        "B",
        "C",
        "C",
        "P",
        "Z",
        "N",
        "G",
        "a",
        "A ",
        "",
    ],
    "action": [
        "Violations cited",
        "Nothing cited",
        "Closed",
        "Closed",
        "Reopened",
        "closed",
        None,
    ],
}
CITATION_FIELDS = {
    "violation_code": ["04L", "02B", "10F"] * 4
    + ["04l", "04L ", "06C", "08A", "04A", "9", "", "é1", None, None],
    "violation_description": [
        None,
        "",
        "Mice.",
        "mice.",
        'A "wet", cold\nfloor.',
        "\U0001f42d",
        "ｍ",
    ],
    "critical_flag": ["Critical", "Critical", "Not Critical", "critical", None],
}
EDGE_CASE_PATHS = [
    *[
        "active",
        "active/",
        "active/notes",
        "active/notes/inner.txt",
        "active/_hidden.csv",
        "active/.dot/..",
    ],
    *["/active/a", "active/2024/10/1/data_0.csv/inner.csv"],
    *[
        "active/../../escape.csv",
        "active/a b+c%20d:e*[f]~.csv",
        "active/ü/𝒳.csv.gz",
        "active//data_1.csv",
        "",
    ],
    *[
        "active/active/data_5.csv",
        "backup/active/data_5.csv",
        "Active/2024/10/1/data_0.csv",
        "activeX/data_0.csv",
    ],
    *[
        "backup/2024/09/28/data_0.csv",
        "backup/2024/2/30/data_0.csv",
        "backup/2024/9/28/data_007.csv",
        "data_0.csv",
    ],
    *[
        "backup/2024/9/28/data_3000000.csv",
        "backup/2024/9/28/data_999999999999999999.csv",
        "active/x._COPYING_",
    ],
    *[
        "backup/2024/9/28/data_1234567890123456789.csv",
        "backup/2024/9/28/data_0.csv\n",
        "backup/2020/2/29/data_0.csv",
    ],
]
EDGE_CASE_COUNT_RESPONSES = [
    *[
        None,
        "",
        "[]",
        "{}",
        "<html>",
        '{"count":"5"}',
        '[{"count":5}]',
        '[{"count":"-5"}]',
        '[{"count":" 5"}]',
    ],
    *[
        '[{"count":"5\\n"}]',
        '[{"count":"1234567890"}]',
        '[{"Count":"5"}]',
        '[{"count":"5"}] x',
        '[{"count":"5"}',
    ],
    *[
        '[{"count":"5"}]]',
        '[{"count":"5"}]}',
        '[{"count":"5"}][]',
        '[["count", "5"]]',
        "[{'count':'5'}]",
    ],
    *[
        '[{"count":"0"}]',
        '[{"count":"007"}]',
        ' [ {"other": 1, "count": "6"}, 3 ]\n',
        '[{"count":null}]',
    ],
]


def _sample_fields(rng, fields):
    return {name: rng.choice(values) for name, values in fields.items()}


def _generate_location_details(rng):
    nearby = (f"{40.7 + rng.random() / 100:.6f}", f"{-73.9 - rng.random() / 100:.6f}")
    latitude, longitude = rng.choice(
        [nearby, nearby, nearby, ("40.705", "-73.905"), rng.choice(EDGE_CASE_POSITIONS)]
    )
    return _sample_fields(rng, LOCATION_FIELDS) | {
        "latitude": latitude,
        "longitude": longitude,
    }


def _generate_inspections(rng):
    rows = []
    for camis in [None, None, "", " 1", "01", "𝒳", "Ｘ", *map(str, range(150))]:
        details = _generate_location_details(rng)
        for _ in range(rng.choice([1, 1, 2, 4, 9])):
            timestamp = rng.choice(
                RARE_TIMESTAMPS if rng.random() < 0.1 else TIMESTAMPS
            )
            visit = _sample_fields(rng, VISIT_FIELDS)
            for _ in range(rng.randint(1, 4)):
                overrides = rng.choice(
                    [{}] * 8
                    + [
                        _generate_location_details(rng),
                        _sample_fields(rng, VISIT_FIELDS),
                    ]
                )
                row = inspection(
                    camis,
                    timestamp,
                    **(
                        details
                        | visit
                        | _sample_fields(rng, CITATION_FIELDS)
                        | overrides
                    ),
                )
                rows += [row] * rng.choice([1, 1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_snapshots(rng, rows):
    snapshot_rows = []
    for date in ["2023-06-10", "2023-12-31", "2024-01-01", "2024-03-31", "2024-09-27"]:
        excluded_camis = {str(camis) for camis in rng.sample(range(150), 20)}
        for row in rows[:500]:
            if row["camis"] not in excluded_camis and rng.random() < 0.93:
                correction = rng.choice(
                    [{}] * 20
                    + [
                        _sample_fields(rng, VISIT_FIELDS),
                        _generate_location_details(rng),
                    ]
                )
                snapshot_rows.append(row | correction | {"snapshot_date": day(date)})
    return snapshot_rows


def _generate_edge_case_page(rng, rows):
    row = rng.choice(rows)
    invalid_timestamps = [
        "2024-02-30T00:00:00.000",
        "2024-01-01",
        "2024-01-01T24:00:00.000",
        "2024-01-01T00:00:00.000\n",
    ]
    edge_case_lines = [
        *[
            "",
            " ",
            ",",
            csv_line(row) + ",",
            csv_line(row)[:-1],
            "," * 26,
            ",".join(['""'] * 27),
            HEADER,
        ],
        *[
            csv_line(row | {"score": score})
            for score in ["x", "+1", " 1", "1.0", "-007", "9" * 18, "9" * 19, "١"]
        ],
        *[
            csv_line(row | {name: text})
            for text in invalid_timestamps
            for name in ("inspection_date", "record_date")
        ],
    ]
    records = rng.sample(rows, 6) + rng.sample(edge_case_lines, 3)
    rng.shuffle(records)
    text = page(*records)
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [text] * 6
        + [truncated] * 3
        + ["\n\n" + text, "", HEADER, "<html>\n<p>Busy</p>\n</html>"]
    )


def _generate_landing_files(rng, rows):
    directories = ["active/2024/10/1", "backup/2024/10/1", "backup/2024/9/28"]
    paths = [
        f"{directory}/data_{offset}.csv"
        for directory in directories
        for offset in (0, 5, 10, 100)
    ]
    sampled_files = [
        (feed_id, path)
        for feed_id in (1, -2, 5_000_000_003)
        for path in rng.sample(paths, 9)
    ]
    stored_at = dt.datetime(2024, 10, 1)
    return [
        (feed_id, path, stored_at, _generate_edge_case_page(rng, rows))
        for feed_id, path in sampled_files + [(1, path) for path in EDGE_CASE_PATHS]
    ]


def _generate_source_responses(rng, rows):
    count_responses, page_responses = [], []
    for feed_id in range(12):
        for date in rng.sample(
            ["2024-09-09", "2024-10-03", "2024-10-04"], rng.randint(2, 3)
        ):
            source_rows = rng.sample(rows, rng.choice([0, 4, 5, 11, 30]))
            count_response, pages = make_source_responses(
                feed_id, date, source_rows, count=rng.choice([None] * 4 + [3, 14])
            )
            count_responses.append(count_response)
            for *key, _, _, body in pages:
                edge_case_response = (200, _generate_edge_case_page(rng, rows))
                first_attempt = rng.choice(
                    [(200, body)] * 8 + [(503, "busy"), (200, None), edge_case_response]
                )
                page_responses += [(*key, 1, *first_attempt)] * rng.choice([1, 1, 2])
                page_responses += rng.choice(
                    [[], [(*key, 2, 200, body)], [(*key, 3, *edge_case_response)]]
                )
    edge_case_counts = [(5, 200, body) for body in EDGE_CASE_COUNT_RESPONSES] + [
        (limit, 200, '[{"count":"5"}]') for limit in (0, -1)
    ]
    for feed_id, response in enumerate(
        [*edge_case_counts, (5, 500, '[{"count":"5"}]')], start=100
    ):
        count_responses.append((feed_id, day("2024-10-04"), *response))
        page_responses += make_source_responses(
            feed_id, "2024-10-04", rng.sample(rows, 7)
        )[1]
    return count_responses, page_responses


def generate_edge_case_tables(seed):
    """Generate the rows of all input tables, keyed by table name."""
    rng = random.Random(seed)
    rows = _generate_inspections(rng)
    count_responses, page_responses = _generate_source_responses(rng, rows)
    return {
        "inspections": rows,
        "inspection_snapshots": _generate_snapshots(rng, rows),
        "landing_files": _generate_landing_files(rng, rows[:25]),
        "source_counts": count_responses,
        "source_pages": page_responses,
        "cuisine_aliases": [
            ("TACOS", "Tacos"),
            ("Tacos", "Mexican"),
            ("Thai", "Thai"),
            ("", "Thai"),
            ("Fondue", ""),
        ],
        "name_stop_words": [("THE",), ("INC",), ("BAR",), ("",), ("coffee",)],
    }
