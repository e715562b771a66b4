"""Exact geospatial nearest-neighbour and radius searches that avoid all-pairs comparisons in dense areas.

Coordinates are converted to 3D Cartesian space and indexed by a grid of cubes as wide as the search diameter.
Each query point (``seeker``) probes the eight cubes that its radius can intersect and is compared with the
candidate points (``target``) in them. Dense cubes are recursively subdivided instead of joined. Bounding boxes
let most sub-cubes be pruned, or counted in aggregate, without comparing individual targets.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from placard.functions.geo import EARTH_RADIUS_M, to_cartesian_m, great_circle_m
from placard.operators.joins import join_on
from placard.operators.partitioning import repartition_across_cores
from placard.runtime.scratch import materialize

MAX_CUBE_TARGETS = 128

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# Tolerance for bounding-box comparisons, well above any floating-point error.
_MARGIN_M = 1e-6
_MIN_CUBE_SIDE_M = 1e-4


def site() -> Column:
    """Return ``latitude`` and ``longitude`` as the struct that the search functions expect."""
    return struct("latitude", "longitude")


def grid_cell_key(point: Column, radius_m: float) -> Column:
    """Return the key of the grid cell containing ``point``. Points in a cell are within ``radius_m`` of each other."""
    cell_size = _chord_m(radius_m) / 2
    return concat_ws(
        "/", *[floor(coord / cell_size) for coord in _to_cartesian(point).values()]
    )


def _chord_m(arc_m: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def _to_cartesian(point: Column) -> dict[str, Column]:
    return to_cartesian_m(point["latitude"], point["longitude"])


def _cube_index(
    side_m: float, shift_m: float = 0.0, offsets: Sequence[int] = (0, 0, 0)
) -> Column:
    return array(
        *[
            floor((col(axis) + shift_m) / side_m) + offset
            for axis, offset in zip(_AXES, offsets)
        ]
    )


class _CubeSearch:
    """Adaptive grid search that tracks the (seeker, cube) pairs still to be probed.

    After each ``cut_crowded_cubes``, ``probes`` holds each sub-cube's ``weight``, a representative ``target``,
    and the minimum and maximum Euclidean distance (``near``, ``far``) from the seeker to its targets' bounding box.
    The caller then prunes the probes that it no longer needs.
    """

    def __init__(
        self,
        seekers: DataFrame,
        targets: DataFrame,
        radius_m: float,
        keys: Sequence[str],
        max_targets: int,
    ):
        self._radius_m = radius_m
        self._keys = list(keys)
        self._crowd = max_targets
        self._reach = _chord_m(radius_m) + _MARGIN_M
        self._side = 2 * self._reach
        cubes = [
            _cube_index(self._side, -self._reach, offsets)
            for offsets in product((0, 1), repeat=len(_AXES))
        ]
        self.probes = seekers.withColumns(_to_cartesian(col("seeker"))).withColumn(
            "cube", explode(array(*cubes))
        )
        self._seeker_columns = seekers.columns
        self._targets = targets.withColumns(_to_cartesian(col("target"))).withColumn(
            "cube", _cube_index(self._side)
        )
        self._opened: list[DataFrame] = []

    def cut_crowded_cubes(self) -> bool:
        """Join the sparse cubes to their probes and subdivide the dense ones.

        Return False if no cube is dense or the cubes are already below the minimum size.
        """
        cube_key = [*self._keys, "cube"]
        dense_cubes = materialize(
            self._targets.groupBy(*cube_key).count().filter(col("count") > self._crowd)
        )
        if self._side < _MIN_CUBE_SIDE_M or dense_cubes.isEmpty():
            return False
        self._opened.append(
            self._open(join_on(self._targets, dense_cubes, cube_key, "left_anti"))
        )

        self._side /= _SPLITS_PER_AXIS
        dense_targets = join_on(self._targets, dense_cubes, cube_key, "left_semi")
        self._targets = materialize(
            dense_targets.withColumns(
                {"parent": col("cube"), "cube": _cube_index(self._side)}
            )
        )
        bboxes = self._targets.groupBy(*cube_key, "parent").agg(
            F.sum("weight").alias("weight"),
            F.min("target").alias("target"),
            struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
            struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
        )
        axis_deltas = [
            (col("low")[axis] - col(axis), col(axis) - col("high")[axis])
            for axis in _AXES
        ]
        min_dist = sqrt(
            sum(greatest(below, above, lit(0.0)) ** 2 for below, above in axis_deltas)
        )
        max_dist = sqrt(sum(least(below, above) ** 2 for below, above in axis_deltas))
        parents = self.probes.select(
            *self._seeker_columns, *_AXES, col("cube").alias("parent")
        )
        probes = join_on(parents, bboxes, [*self._keys, "parent"]).withColumns(
            {"near": min_dist, "far": max_dist}
        )
        in_range = probes.filter(col("near") <= self._reach).drop(
            "parent", "low", "high"
        )
        self.probes = materialize(
            repartition_across_cores(in_range, *self._seeker_columns)
        )
        return True

    def pairs(self) -> DataFrame:
        """Return the (seeker, target) pairs within the radius from all probed cubes, with their ``distance_m``."""
        seeker, target = col("seeker"), col("target")
        distance = great_circle_m(
            seeker["latitude"],
            seeker["longitude"],
            target["latitude"],
            target["longitude"],
        )
        candidates = reduce(
            DataFrame.unionByName, self._opened, self._open(self._targets)
        )
        return candidates.withColumn("distance_m", distance).filter(
            col("distance_m") <= self._radius_m
        )

    def _open(self, targets: DataFrame) -> DataFrame:
        probes = self.probes.select(*self._seeker_columns, "cube")
        return join_on(
            probes, targets.drop("parent", *_AXES), [*self._keys, "cube"]
        ).drop("cube")


def find_nearest_targets(
    seekers: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: float,
    keys: Sequence[str] = (),
    max_cube_targets: int = MAX_CUBE_TARGETS,
) -> DataFrame:
    """Return each seeker's ``k`` nearest targets with matching ``keys`` within ``radius_m``.

    ``seekers`` has a ``seeker_id`` and a ``seeker`` site; ``targets`` has a ``target_id``, used as the
    tiebreaker, and a ``target`` site. The output ``position`` is the 1-based rank by distance.
    """
    # Only the first k targets at any one site can be selected. Spark applies this limit before the shuffle.
    site_rank = row_number().over(
        Window.partitionBy(*keys, "target").orderBy("target_id")
    )
    eligible = materialize(
        targets.withColumn("on_site", site_rank)
        .filter(col("on_site") <= k)
        .drop("on_site")
    )
    search = _CubeSearch(
        seekers, eligible.withColumn("weight", lit(1)), radius_m, keys, max_cube_targets
    )

    seeker_window = Window.partitionBy("seeker_id")
    while search.cut_crowded_cubes():
        # At least k targets lie within upper_bound, so cubes whose minimum distance exceeds it can be pruned.
        cumulative = search.probes.withColumn(
            "so_far", F.sum("weight").over(seeker_window.orderBy("far"))
        )
        upper_bound = F.min(
            when(col("so_far") >= k, col("far")).otherwise(math.inf)
        ).over(seeker_window)
        search.probes = cumulative.withColumn(
            "is_needed", col("near") <= upper_bound + _MARGIN_M
        ).filter("is_needed")

    position = row_number().over(seeker_window.orderBy("distance_m", "target_id"))
    ranked = search.pairs().select(
        "seeker_id", position.alias("position"), "target_id", "distance_m"
    )
    return ranked.filter(col("position") <= k)


def find_neighbours_within_radius(
    sites: DataFrame,
    radius_m: float,
    min_bundle: int,
    max_cube_targets: int = MAX_CUBE_TARGETS,
) -> DataFrame:
    """Return the neighbours within ``radius_m`` of each distinct ``site`` as (``seeker``, ``target``, ``weight``).

    A seeker's weights sum to the exact total ``weight`` of the sites in range, including itself. Each row is
    either a single site or an aggregate represented by ``target``: sites that are all in range of the seeker
    and of each other, with a total weight of at least ``min_bundle``.
    """
    seekers = sites.select(col("site").alias("seeker"))
    targets = sites.select(col("site").alias("target"), "weight")
    search = _CubeSearch(seekers, targets, radius_m, (), max_cube_targets)

    can_aggregate = (col("far") <= _chord_m(radius_m) - _MARGIN_M) & (
        col("weight") >= min_bundle
    )
    results = []
    while search.cut_crowded_cubes():
        results.append(search.probes.filter(can_aggregate))
        search.probes = search.probes.filter(~can_aggregate)
    results.append(search.pairs())
    return reduce(
        DataFrame.unionByName,
        [df.select("seeker", "target", "weight") for df in results],
    )
