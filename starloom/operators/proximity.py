"""Exact single-linkage clustering of places that avoids all-pairs comparisons in dense areas.

Space is divided into cubes small enough that all places in a cube are within the distance
threshold. Two nearby cubes are linked if any pair of their places is within that threshold. A
sample from each cube is compared first. If it yields no match and may be incomplete, both cubes
are subdivided, and the subcubes within range of each other are compared in the same way.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import (
    AXES,
    chord_m,
    grid_cell,
    neighboring_grid_cells,
    squared_chord,
    to_cartesian,
)
from starloom.operators.combine import union_all
from starloom.operators.components import connected_components
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import materialize, materialize_with_metrics

_SAMPLES_PER_CUBE = 32
_SUBDIVISIONS_PER_AXIS = 4

# After this many subdivisions a cube is smaller than the precision of its coordinates.
_MAX_DEPTH = 20

# Cubes up to this offset along an axis can still contain points within the distance threshold.
_RADIUS_IN_CUBES = 2


def cluster_by_distance(places: DataFrame, max_distance_m: float) -> DataFrame:
    """Add a ``cluster`` id shared by places connected by hops of at most ``max_distance_m``.

    ``places`` must have valid ``latitude`` and ``longitude`` columns.
    """
    max_chord = chord_m(max_distance_m)
    cube_size = 0.999 * max_chord / math.sqrt(3)
    point = to_cartesian(F.col("latitude"), F.col("longitude"))
    points = (
        places.select("latitude", "longitude").distinct().select(point.alias("point"))
    )
    components = connected_components(_find_linked_cubes(points, max_chord, cube_size))
    indexed_places = places.withColumn("node", grid_cell(point, cube_size))
    return skew_aware_join(indexed_places, components, ["node"], "left").select(
        *places.columns, F.coalesce("component", "node").alias("cluster")
    )


def _find_linked_cubes(
    points: DataFrame, max_chord: float, cube_size: float
) -> DataFrame:
    """Return the cube pairs ``(a, b)`` that have two points within ``max_chord`` of each other."""
    max_squared_chord = max_chord * max_chord
    is_linked = F.exists(
        "first.tried",
        lambda p: F.exists(
            "second.tried", lambda q: squared_chord(p, q) <= max_squared_chord
        ),
    )
    is_undecided = ~F.col("linked") & F.col("crowded")
    pairs = _find_nearby_cube_pairs(_group_into_cubes(points, cube_size))
    edges = []
    for _ in range(_MAX_DEPTH):
        compared_pairs, metrics = materialize_with_metrics(
            pairs.filter(
                _min_squared_distance() * cube_size * cube_size <= max_squared_chord
            ).select(
                "a",
                "b",
                F.col("first.cube").alias("first_cube"),
                F.col("second.cube").alias("second_cube"),
                is_linked.alias("linked"),
                (F.col("first.crowded") | F.col("second.crowded")).alias("crowded"),
            ),
            undecided=F.count_if(is_undecided),
        )
        edges.append(compared_pairs.filter("linked").select("a", "b").distinct())
        if not metrics["undecided"]:
            return union_all(edges)
        undecided_pairs = compared_pairs.filter(is_undecided).join(
            edges[-1], ["a", "b"], "left_anti"
        )
        points = _filter_points_in_cubes(points, undecided_pairs, cube_size)
        cube_size /= _SUBDIVISIONS_PER_AXIS
        pairs = _expand_to_subcube_pairs(
            undecided_pairs, _group_into_cubes(points, cube_size)
        )
    raise RuntimeError(
        f"some cubes are still too crowded to compare after {_MAX_DEPTH} cuts"
    )


def _group_into_cubes(points: DataFrame, cube_size: float) -> DataFrame:
    """Sample each non-empty ``cube`` into ``tried``; ``crowded`` means it may have more points."""
    indexed_points = points.withColumn("cube", grid_cell(F.col("point"), cube_size))
    sampled_points = top_k_per_group(
        indexed_points, ["cube"], [F.xxhash64("point")], _SAMPLES_PER_CUBE
    )
    return sampled_points.groupBy("cube").agg(
        F.collect_list("point").alias("tried"),
        (F.count("*") == _SAMPLES_PER_CUBE).alias("crowded"),
    )


def _find_nearby_cube_pairs(cubes: DataFrame) -> DataFrame:
    """Self-join the cubes on 4 x 4 x 4 blocks; eight blocks cover any cube's search radius."""
    block_size = 2 * _RADIUS_IN_CUBES
    cube = F.col("cube")
    cube_struct = F.struct(*cubes.columns)
    block = grid_cell(cube, block_size)
    neighboring_blocks = neighboring_grid_cells(cube, _RADIUS_IN_CUBES, block_size)
    first = cubes.select(F.explode(neighboring_blocks), cube, cube_struct).toDF(
        "block", "a", "first"
    )
    second = cubes.select(block, cube, cube_struct).toDF("block", "b", "second")
    return first.join(second.hint("merge"), "block").filter(F.col("a") < F.col("b"))


def _expand_to_subcube_pairs(pairs: DataFrame, subcubes: DataFrame) -> DataFrame:
    parent_cube = grid_cell(F.col("cube"), _SUBDIVISIONS_PER_AXIS)
    subcubes_by_parent = subcubes.select(parent_cube, F.struct(*subcubes.columns))
    return pairs.join(
        subcubes_by_parent.toDF("first_cube", "first"), "first_cube"
    ).join(subcubes_by_parent.toDF("second_cube", "second"), "second_cube")


def _filter_points_in_cubes(
    points: DataFrame, pairs: DataFrame, cube_size: float
) -> DataFrame:
    cubes = pairs.select(
        F.explode(F.array("first_cube", "second_cube")).alias("cube")
    ).distinct()
    indexed_points = points.withColumn("cube", grid_cell(F.col("point"), cube_size))
    return materialize(
        skew_aware_join(indexed_points, cubes, ["cube"], "left_semi").drop("cube")
    )


def _min_squared_distance() -> Column:
    """Return the minimum squared distance between a pair of cubes, in units of the cube size."""
    offsets = [
        F.abs(F.col("first.cube")[axis] - F.col("second.cube")[axis]) for axis in AXES
    ]
    return sum(F.pow(F.greatest(offset - 1, F.lit(0)), 2) for offset in offsets)
