import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from placard.operators.components import connected_components
from placard.operators.edit_distance import (
    find_one_edit_edges,
    hash_if_long,
    find_two_edit_pairs,
)
from placard.operators.itemsets import find_frequent_itemsets
from placard.operators.joins import join_on
from placard.operators.proximity import (
    find_nearest_targets,
    find_neighbours_within_radius,
    site,
)
from placard.operators.similar_sets import find_similar_sets
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.rows import make_df

COORDINATE_SCHEMA = "latitude double, longitude double"


def test_join_on_is_null_safe(spark):
    df = make_df(spark, [(1, None), (2, "a"), (3, "")], "id int, name string")
    lookup_df = make_df(
        spark, [(None, "no name"), ("a", "letter")], "name string, label string"
    )
    assert_rows_equal(
        join_on(df, lookup_df, ["name"], "left"),
        [(1, None, "no name"), (2, "a", "letter"), (3, "", None)],
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    path_edges = [(f"p{i}", f"p{i + 1}") for i in range(60)]
    star_edges = [("hub", f"h{i}") for i in range(60)]
    random_edges = [
        (f"s{rng.randrange(90)}", f"s{rng.randrange(90)}") for _ in range(50)
    ]
    edges = (
        path_edges
        + star_edges
        + random_edges
        + [("", "𝒳"), ("𝒳", ""), ("loop", "loop")]
    )

    labels = dict(
        collect_tuples(
            connected_components(make_df(spark, edges, "a string, b string"))
        )
    )
    components = {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    }
    assert components == brute_force.components(
        {node for a, b in edges if a != b for node in (a, b)}, edges
    )
    assert all(labels[node] in components[node] for node in labels)


def generate_texts_with_typos(rng, count):
    """Generate distinct synthetic strings, many within a small edit distance of each other."""
    texts = ["a", "abab", "abba𝒳babé", "ab" * 31 + "a"]
    while len(set(texts)) < count:
        text = rng.choice(texts)
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + rng.choice(["", "a", "b", "𝒳"])
            + text[pos + rng.randrange(2) :]
            or "b"
        )
    return sorted(set(texts))


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    texts = generate_texts_with_typos(random.Random(1), 240)[::2]
    expected_edges = [
        pair for pair in combinations(texts, 2) if brute_force.edit_distance(*pair) == 1
    ]
    df = make_df(spark, zip(texts), "text string")
    text_by_key = dict(collect_tuples(df.select(hash_if_long(col("text")), "text")))
    edges = [
        (text_by_key[a], text_by_key[b])
        for a, b in collect_tuples(find_one_edit_edges(df))
    ]
    assert all(brute_force.edit_distance(*edge) <= 1 for edge in edges)
    assert brute_force.components(texts, edges) == brute_force.components(
        texts, expected_edges
    )


def test_two_edit_pairs_match_brute_force_in_small_and_large_blocks(spark):
    rng = random.Random(2)
    blocks = {
        f"block of {size}": generate_texts_with_typos(rng, size)
        for size in (4, 9, 14, 16, 40, 130)
    }
    distances = [
        (block, a, b, brute_force.edit_distance(a, b))
        for block in blocks
        for a, b in combinations(blocks[block], 2)
    ]
    df = make_df(
        spark,
        [(block, text) for block in blocks for text in blocks[block]],
        "block string, text string",
    )
    assert_rows_equal(
        find_two_edit_pairs(df), [pair for pair in distances if pair[-1] <= 2]
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(3)
    baskets = [
        (sorted(rng.sample("abcdefg", rng.randint(1, 5))), rng.randint(1, 3))
        for _ in range(40)
    ]
    counts = Counter()
    for items, count in baskets:
        counts.update(
            {
                subset: count
                for size in range(1, 6)
                for subset in combinations(items, size)
            }
        )
    # This basket has too many subsets to enumerate, and none meets the minimum support.
    baskets.append(([f"rare {i:03}" for i in range(100)], 1))

    itemsets_df = find_frequent_itemsets(
        make_df(spark, baskets, "items array<string>, count bigint"), min_count=9
    )
    assert_rows_equal(
        itemsets_df,
        [(list(subset), count) for subset, count in counts.items() if count >= 9],
    )


def generate_clustered_sites(rng, count):
    """Generate coordinate clusters of widely varying density, including across the antimeridian and at a pole."""
    clusters = [
        (40.7, -73.9, 4e-3),
        (40.7, -73.9, 1e-5),
        (40.7018, -73.9, 1e-4),
        (-10, 180, 2e-3),
        (89.999, 0, 1e-3),
    ]
    sites = [(90.0, 0.0), (90.0, 77.0), (40.7, -73.9)]
    for center_lat, center_lon, spread in rng.choices(clusters, k=count):
        lon = (
            rng.uniform(-180, 180)
            if center_lat > 89
            else center_lon + rng.uniform(-spread, spread)
        )
        sites.append(
            (center_lat + rng.uniform(-spread, spread), (lon + 180) % 360 - 180)
        )
    return sites


@pytest.mark.parametrize("max_cube_targets", [30, 10_000])
def test_nearest_targets_match_brute_force(spark, max_cube_targets):
    rng = random.Random(4)
    query_points = generate_clustered_sites(rng, 80)[2:] + [(0.0, 1.0)]
    targets = generate_clustered_sites(rng, 250) + [(40.7, -73.9)] * 9

    def make_sites_df(name, sites):
        df = make_df(
            spark,
            [(i, *point) for i, point in enumerate(sites)],
            f"id int, {COORDINATE_SCHEMA}",
        )
        return df.select(col("id").alias(f"{name}_id"), site().alias(name))

    expected = []
    for query_id, query_point in enumerate(query_points):
        nearest = sorted(
            (brute_force.distance_m(query_point, target), i)
            for i, target in enumerate(targets)
        )
        expected += [
            (query_id, rank, i, dist_m)
            for rank, (dist_m, i) in enumerate(nearest[:3], 1)
            if dist_m <= 90
        ]
    actual_df = find_nearest_targets(
        make_sites_df("seeker", query_points),
        make_sites_df("target", targets),
        3,
        90.0,
        (),
        max_cube_targets,
    )
    assert_rows_equal(actual_df, expected)


def test_radius_search_returns_exact_weights_with_fewer_rows_than_pairs(spark):
    rng = random.Random(5)
    weights = {point: rng.randint(1, 3) for point in generate_clustered_sites(rng, 500)}
    sites_df = make_df(
        spark,
        [(*point, weight) for point, weight in weights.items()],
        f"{COORDINATE_SCHEMA}, weight int",
    )
    neighbours_df = find_neighbours_within_radius(
        sites_df.select(site().alias("site"), "weight"),
        200.0,
        min_bundle=4,
        max_cube_targets=40,
    )

    expected = {
        point: [
            other for other in weights if brute_force.distance_m(point, other) <= 200
        ]
        for point in weights
    }
    totals_df = neighbours_df.groupBy("seeker.latitude", "seeker.longitude").sum(
        "weight"
    )
    assert_rows_equal(
        totals_df,
        [
            (*point, sum(map(weights.get, neighbours)))
            for point, neighbours in expected.items()
        ],
    )
    assert neighbours_df.count() < sum(map(len, expected.values())) / 2


def test_find_similar_sets_matches_near_duplicates(spark):
    rng = random.Random(6)
    originals = [rng.sample(range(100), 12) for _ in range(150)]
    sets = [
        (2 * i + offset, items[offset:])
        for i, items in enumerate(originals)
        for offset in (0, 1)
    ]
    matches_df = find_similar_sets(
        make_df(spark, sets, "name int, items array<int>"), orderings=12
    )
    assert_rows_equal(matches_df, [(set_id, set_id ^ 1, 11 / 12) for set_id, _ in sets])
