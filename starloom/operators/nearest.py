"""Exact geospatial k-nearest-neighbor search that avoids all-pairs comparisons in dense areas.

Places with the same label and coordinates are grouped into one site and share a single search. In
dense areas, each site first gets a search radius guaranteed to contain enough neighbors, and then
uses the finest grid that fits that radius. This keeps the candidates per site low at any density.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.geo import (
    grid_cell,
    neighboring_grid_cells,
    great_circle_m,
    squared_chord,
    to_cartesian,
    z_order,
)
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import number_rows, top_k_per_group
from starloom.runtime import materialize, materialize_with_metrics

_SITE_COLUMNS = ["label", "latitude", "longitude"]

# The coarsest grid is sufficient unless a cell has more than this many places with the same label.
_DENSITY_THRESHOLD = 128

# Each grid level is finer than the previous one by this factor; the finest is sub-millimeter.
_GRID_STEP = 4
_FINEST_GRID = 12

_CURVE_SEGMENT_SIZE = 4096
_ROUNDING_TOLERANCE_M = 1e-6


def nearest_neighbors(places: DataFrame, k: int, max_distance_m: float) -> DataFrame:
    """Find each id's ``k`` nearest neighbors within ``max_distance_m`` that share a ``label``.

    ``places`` has one row per id and label, with valid ``latitude`` and ``longitude``. The result
    has ``id``, ``position``, ``neighbor_id`` and ``distance_m``; ties are broken by id.
    """
    places = materialize(places)
    # A place can match itself, so search for k + 1 neighbors per site. At most that many places
    # from any one site can appear in a result.
    ranked_places = top_k_per_group(places, _SITE_COLUMNS, ["id"], k + 1, "seniority")
    if _has_dense_cells(ranked_places, max_distance_m):
        sites, grid_levels = _sites_with_tight_radius(ranked_places, k, max_distance_m)
    else:
        sites = _build_search_sites(ranked_places, F.lit(max_distance_m), F.lit(0))
        grid_levels = [0]

    order_by = ["distance_m", "neighbor_id"]
    candidates = top_k_per_group(
        _find_candidates(sites, ranked_places, grid_levels, max_distance_m),
        _SITE_COLUMNS,
        order_by,
        k + 1,
    )
    neighbors = (
        skew_aware_join(
            places,
            candidates.filter(F.col("distance_m") <= max_distance_m),
            _SITE_COLUMNS,
        )
        .filter(F.col("id") != F.col("neighbor_id"))
        .select("id", "neighbor_id", "distance_m")
        .repartition("id")
        .distinct()
    )
    return top_k_per_group(neighbors, ["id"], order_by, k)


def _has_dense_cells(places: DataFrame, max_distance_m: float) -> bool:
    cell_counts = places.groupBy(
        "label", grid_cell(_point(), 2 * max_distance_m)
    ).count()
    return not cell_counts.filter(F.col("count") > _DENSITY_THRESHOLD).isEmpty()


def _build_search_sites(
    ranked_places: DataFrame, radius: Column, grid_level: Column
) -> DataFrame:
    sites = ranked_places.withColumn("radius", radius).filter(F.col("seniority") == 1)
    return sites.select(*_SITE_COLUMNS, "radius", grid_level.alias("grid"))


def _sites_with_tight_radius(
    ranked_places: DataFrame, k: int, max_distance_m: float
) -> tuple[DataFrame, list[int]]:
    """Bound each site's search radius using the adjacent places on a Z-order curve.

    Any ``k + 1`` places give a valid upper bound; the curve only makes it tighter.
    """
    coords = F.col("latitude"), F.col("longitude")
    with_z_order = ranked_places.withColumn("curve", z_order(*coords))
    numbered = number_rows(with_z_order, ["label", "curve", *coords, "id"], "step")
    segment_window = Window.partitionBy(
        "label", F.floor(F.col("step") / _CURVE_SEGMENT_SIZE)
    ).orderBy("step")
    adjacent_coords = F.collect_list(F.struct(*coords)).over(
        segment_window.rowsBetween(-k, k)
    )
    distances = F.transform(
        adjacent_coords,
        lambda p: great_circle_m(*coords, p["latitude"], p["longitude"]),
    )
    radius = F.least(F.get(F.sort_array(distances), k), F.lit(max_distance_m))
    uncapped_level = F.floor(
        F.log(float(_GRID_STEP), max_distance_m / F.greatest("radius", F.lit(1e-9)))
    )
    grid_level = F.least(uncapped_level, F.lit(_FINEST_GRID)).cast("int")
    sites, metrics = materialize_with_metrics(
        _build_search_sites(numbered, radius, grid_level), grids=F.collect_set("grid")
    )
    return sites, list(metrics["grids"])


def _find_candidates(
    sites: DataFrame, places: DataFrame, grid_levels: list[int], max_distance_m: float
) -> DataFrame:
    """Join each site to the places that share its label and are within its search radius."""
    cell_size = 2 * max_distance_m / F.pow(F.lit(_GRID_STEP), "grid")
    search_radius = F.col("radius") + _ROUNDING_TOLERANCE_M
    search_cells = sites.withColumn("center", _point()).withColumn(
        "cube",
        F.explode(neighboring_grid_cells(F.col("center"), search_radius, cell_size)),
    )
    indexed_places = places.select(
        "label",
        F.struct("id", "latitude", "longitude").alias("place"),
        _point().alias("point"),
        F.explode(F.lit(grid_levels)).alias("grid"),
    ).withColumn("cube", grid_cell(F.col("point"), cell_size))
    distance = great_circle_m(
        F.col("latitude"),
        F.col("longitude"),
        F.col("place.latitude"),
        F.col("place.longitude"),
    )
    return (
        skew_aware_join(indexed_places, search_cells, ["label", "grid", "cube"])
        .filter(
            squared_chord(F.col("center"), F.col("point"))
            <= search_radius * search_radius
        )
        .select(
            *_SITE_COLUMNS,
            F.col("place.id").alias("neighbor_id"),
            distance.alias("distance_m")
        )
    )


def _point() -> Column:
    return to_cartesian(F.col("latitude"), F.col("longitude"))
