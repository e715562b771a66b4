import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import lit, right

from placard.locations.brands import resolve_brands
from placard.locations.directory import location_directory
from placard.locations.duplicates import find_duplicate_locations
from placard.locations.names import cluster_trade_names, with_clean_name
from placard.locations.queries import (
    run_brand_resolution,
    run_operator_groups,
    run_trade_name_clusters,
)
from tests.support import brute_force
from tests.support.compare import (
    run_sql,
    assert_rows_equal,
    run_sql_definition,
    collect_tuples,
)
from tests.support.odd_tables import NAMES
from tests.support.rows import day, make_df, inspection, session_settings
from tests.support.shuffles import spy_on_writes


@pytest.fixture
def stop_words(spark):
    return make_df(spark, [("THE",), ("INC",)], "word string")


def test_directory_uses_latest_valid_value_per_field(spark):
    rows = [
        inspection(when=None, dba="UNDATED", boro="North"),
        inspection(
            when="2023-01-01", dba="OLD", phone="1", latitude="40.7", longitude="-73.9"
        ),
        inspection(when="2023-05-05T08:00", dba="MORNING", latitude="0", longitude="0"),
        inspection(when="2023-05-05T18:00", dba="ZULU"),
        inspection(when="2023-05-05T18:00", dba="NIGHT"),
    ]
    expected = (
        "1",
        "NIGHT",
        "North",
        None,
        None,
        None,
        "1",
        None,
        40.7,
        -73.9,
        day("2023-05-05"),
    )
    assert_rows_equal(location_directory(make_df(spark, rows)), [expected])


def test_name_cleaning_is_idempotent(spark, stop_words):
    names_df = make_df(spark, zip(["The Bo's Grill #12, Inc.", *NAMES]), "dba string")
    cleaned_df = with_clean_name(names_df, stop_words)
    assert ("The Bo's Grill #12, Inc.", "BOS GRILL") in collect_tuples(cleaned_df)

    cleaned_twice_df = with_clean_name(
        cleaned_df.select("clean_name").toDF("dba"), stop_words
    )
    assert all(once == twice for once, twice in collect_tuples(cleaned_twice_df))


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_operator_groups_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    locations = run_sql(
        data_dir,
        "SELECT camis, dba, phone FROM location_directory",
        "location_directory",
    )
    ids_by_match_key = defaultdict(list)
    for camis, dba, phone in locations:
        digits = re.sub("[^0-9]", "", phone or "")
        if dba:
            ids_by_match_key["name", dba].append(camis)
        if len(digits) == 10 and len(set(digits)) > 1:
            ids_by_match_key["phone", digits].append(camis)

    edges = [
        edge for members in ids_by_match_key.values() for edge in pairwise(members)
    ]
    groups = brute_force.components([camis for camis, _, _ in locations], edges)
    expected = [(camis, min(group), len(group)) for camis, group in groups.items()]
    assert_rows_equal(run_operator_groups(spark, data_dir), expected)


def test_name_clusters_match_brute_force(spark, odd_dir):
    query = """
        SELECT clean_name, count(DISTINCT camis) FROM inspections JOIN trade_name_cleanup USING (dba)
        WHERE clean_name IS NOT NULL GROUP BY clean_name
    """
    name_counts = dict(run_sql(odd_dir, query, "trade_name_cleanup"))
    long_names = [name for name in name_counts if len(name) >= 8]
    edges = [
        pair
        for pair in combinations(long_names, 2)
        if brute_force.edit_distance(*pair) == 1
    ]
    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for name, cluster in brute_force.components(name_counts, edges).items()
    ]
    assert max(size for *_, size in expected) >= 3
    assert_rows_equal(run_trade_name_clusters(spark, odd_dir), expected)


def generate_branded_locations(rng):
    """Return synthetic location rows and their true brands. Names include deliberate typos and lookalikes."""
    cuisines = [f"Cuisine {i}" for i in range(15)]
    rows, true_brands = [], {}

    def add_location(brand, name, cuisine, phone):
        camis = str(len(rows))
        true_brands[camis] = brand
        address = {
            "building": str(rng.randrange(400)),
            "street": "MAIN ST",
            "zipcode": "00101",
        }
        rows.append(
            inspection(
                camis, dba=name, cuisine_description=cuisine, phone=phone, **address
            )
        )

    def generate_phone():
        return str(rng.randrange(10**9, 10**10))

    for brand in range(150):
        stem = "".join(rng.choices("ABCDEFGHIKLMNOPRSTUV", k=8))
        cuisine, other_cuisine = rng.sample(cuisines, 2)
        shared_phone = generate_phone()
        variants = [
            f"{stem[1]}{stem[0]}{stem[2:]} GRILL",
            f"{stem} GRIL",
            f"{stem}GRILL",
            f"{stem} TO GO EXPRESS",
        ]
        for name in [f"{stem} GRILL"] * 2 + [
            f"The {stem.title()} Grill #7",
            rng.choice(variants),
        ]:
            add_location(
                brand, name, cuisine, rng.choice([shared_phone, generate_phone()])
            )
        if brand % 2:
            add_location(
                f"imitator of {brand}",
                rng.choice([f"{stem[:-1]}Z GRILL", f"{stem} DELI"]),
                other_cuisine,
                generate_phone(),
            )
            add_location(
                f"sideline of {brand}", f"{stem[::-1]} TEA", other_cuisine, shared_phone
            )
    return rows, true_brands


def count_intra_cluster_pairs(labels):
    return sum(size * (size - 1) // 2 for size in Counter(labels).values())


def test_brand_resolution_has_high_pairwise_precision_and_recall(spark, stop_words):
    rows, true_brands = generate_branded_locations(random.Random(0))
    resolved_df = resolve_brands(location_directory(make_df(spark, rows)), stop_words)
    predicted_brands = dict(collect_tuples(resolved_df.select("camis", "brand_id")))

    # Matching on cleaned names alone would find only half of the true pairs.
    true_positives = count_intra_cluster_pairs(
        (true_brands[camis], predicted_brands[camis]) for camis in true_brands
    )
    assert true_positives / count_intra_cluster_pairs(predicted_brands.values()) > 0.97
    assert true_positives / count_intra_cluster_pairs(true_brands.values()) > 0.97


def test_generic_names_are_disambiguated_by_other_attributes(spark, stop_words):
    rng = random.Random(1)
    rows, _ = generate_branded_locations(rng)

    def add_location(label, name, cuisine, contact_id):
        contact = {
            "phone": f"555{contact_id:07}",
            "building": str(contact_id),
            "street": "SIDE ST",
            "zipcode": "00102",
        }
        rows.append(
            inspection(
                f"{label}:{len(rows)}", dba=name, cuisine_description=cuisine, **contact
            )
        )

    for prefix, suffix in product(
        ["GOLDEN", "LUCKY", "HAPPY", "ROYAL", "CITY", "STAR"],
        ["PIZZA", "DELI", "GRILL"],
    ):
        add_location(
            f"{prefix} {suffix}", f"{prefix} {suffix}", suffix.title(), len(rows)
        )
    for name in ["ROSA PIZZA"] * 3 + ["ROSA PIZZERIA", "ROSA PIZZA DOWNTOWN"]:
        add_location("rosa", name, "Pizza", 1)
    for branch in range(8):
        add_location(
            "a larger rosa",
            "ROSA TACOS",
            "Misfiled" if branch == 7 else "Mexican",
            10 + branch,
        )
    add_location("one tenant", "BLUE MOON", "Thai", 2)
    add_location("another tenant", "OLD MILL", "Thai", 2)
    rows[-1]["phone"] = None
    add_location("a namesake", "GOLDEN GRILL", "Korean", 3)

    resolved_df = resolve_brands(location_directory(make_df(spark, rows)), stop_words)
    assignments = {
        (row.camis.split(":")[0], row.brand_id)
        for row in resolved_df.collect()
        if ":" in row.camis
    }
    assert (
        len(assignments)
        == len(dict(assignments))
        == len({brand for _, brand in assignments})
    ), sorted(assignments)


def test_brand_resolution_shuffle_bytes_per_location_are_bounded(
    spark, stop_words, monkeypatch
):
    rows, _ = generate_branded_locations(random.Random(0))
    writes = spy_on_writes(monkeypatch, "parquet")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        resolve_brands(location_directory(make_df(spark, rows)), stop_words)
    assert 0 < sum(write["bytes"] for write in writes) / len(rows) < 8000


def test_every_location_gets_exactly_one_consistent_brand(spark, odd_dir):
    resolved = run_brand_resolution(spark, odd_dir).collect()
    assert_rows_equal(
        [row[:1] for row in resolved],
        [row[:1] for row in run_sql_definition(odd_dir, "location_directory")],
    )
    for row in resolved:
        members = [other.camis for other in resolved if other.brand_id == row.brand_id]
        assert (row.brand_id, row.brand_locations) == (min(members), len(members))
        assert row.match_probability is None or 0.5 < row.match_probability <= 1


def test_long_names_are_compared_without_truncation(spark, stop_words):
    stem = "".join(random.Random(0).choices("ABCDEFGH ", k=5000))
    address = {"building": "1", "street": "MAIN ST", "zipcode": "00101"}
    suffixes = {"1": "XGRILL", "2": "XGRILLS", "3": "XSHACK"}
    df = make_df(
        spark,
        [
            inspection(camis, dba=stem + suffix, **address)
            for camis, suffix in suffixes.items()
        ],
    )

    clusters_df = cluster_trade_names(df, stop_words).select(
        right("clean_name", lit(2)), "cluster_size"
    )
    assert_rows_equal(clusters_df, [("LL", 2), ("LS", 2), ("CK", 1)])
    assert_rows_equal(
        find_duplicate_locations(location_directory(df), stop_words).drop(
            "name_a", "name_b"
        ),
        [("1", "2", 1)],
    )


def test_duplicate_pairs_are_emitted_once_when_many_ids_share_a_name(spark, stop_words):
    address = {"building": "1", "street": "MAIN ST", "zipcode": "00101"}
    ids = [f"{i:03}" for i in range(150)]
    df = make_df(
        spark,
        [
            inspection(camis, dba="ALPHA" if camis < "140" else "ALPHAS", **address)
            for camis in ids
        ],
    )
    pairs_df = find_duplicate_locations(location_directory(df), stop_words).select(
        "camis_a", "camis_b"
    )
    assert_rows_equal(pairs_df, combinations(ids, 2))
