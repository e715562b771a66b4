"""Brute-force reference implementations that favour clarity over speed."""

import math
from collections import defaultdict


def parse_csv(text):
    """Parse CSV text character by character into a list of fields per record. Empty fields become None."""
    records = []
    fields = []
    field = ""
    in_quotes = False
    in_record = False
    pos = 0
    while pos < len(text):
        char = text[pos]
        if in_quotes and text[pos : pos + 2] == '""':
            field, pos = field + '"', pos + 1
        elif char == '"':
            in_quotes, in_record = not in_quotes, True
        elif in_quotes or char not in ",\n":
            field, in_record = field + char, True
        elif char == ",":
            fields = [*fields, field]
            field = ""
            in_record = True
        elif in_record:
            records.append([*fields, field])
            fields, field, in_record = [], "", False
        pos += 1
    if in_record:
        records.append([*fields, field])
    return [[value or None for value in record] for record in records]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def components(nodes, edges):
    """Map each node to its connected component (a frozenset) using breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            visited, frontier = set(), {node}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*[neighbours[member] for member in frontier]) - visited
                )
            component_by_node |= dict.fromkeys(visited, frozenset(visited))
    return component_by_node


def distance_m(point_a, point_b):
    """Return the great-circle distance in metres between two (latitude, longitude) points."""
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b - a) / 2) for a, b in zip(point_a, point_b)
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(point_a[0]))
        * math.cos(math.radians(point_b[0]))
        * sin_half_dlon**2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def dbscan(points, radius_m, min_points):
    """Run DBSCAN on an id-to-position mapping and return (id, neighbour count, is_core, cluster id) rows."""
    neighbours = {
        a: [b for b in points if distance_m(points[a], points[b]) <= radius_m]
        for a in points
    }
    core_points = {point for point in points if len(neighbours[point]) >= min_points}
    clusters = components(
        core_points,
        [(a, b) for a in core_points for b in neighbours[a] if b in core_points],
    )
    cluster_ids = {cluster: min(cluster) for cluster in set(clusters.values())}
    return [
        (
            a,
            len(neighbours[a]),
            a in core_points,
            min(
                (cluster_ids[clusters[b]] for b in neighbours[a] if b in core_points),
                default=None,
            ),
        )
        for a in points
    ]
