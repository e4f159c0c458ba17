"""Reports on business locations that pass warehouse validation but are probably wrong."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.geo import great_circle_m, is_valid_coordinate
from starloom.functions.text import normalize_whitespace
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import top_k_per_group
from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse.dimensions import (
    LOCATION_COLUMNS,
    distinct_businesses,
    businesses_with_location,
)


def city_spelling_variants(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """List city names that differ from the most common spelling only in case or whitespace.

    The location dimension matches strings exactly, so each variant splits its city's facts.
    """
    normalized_city = normalize_whitespace(F.lower("city")).alias("simplified")
    spellings = (
        businesses_with_location(RawTables(spark, sources).business, *LOCATION_COLUMNS)
        .groupBy(*LOCATION_COLUMNS, normalized_city)
        .agg(F.count("*").alias("business_count"))
    )
    city_keys = ["state", "simplified"]
    canonical = top_k_per_group(
        spellings, city_keys, [F.desc("business_count"), "city"], 1
    ).select(
        *city_keys,
        F.col("city").alias("usual_city"),
        F.col("business_count").alias("usual_count"),
    )
    return (
        spellings.join(canonical, city_keys)
        .filter(F.col("city") != F.col("usual_city"))
        .select(*LOCATION_COLUMNS, "business_count", "usual_city", "usual_count")
    )


def misplaced_businesses(
    spark: SparkSession,
    sources: SourcesLike,
    meters: float = 100_000.0,
    state_meters: float = 1_500_000.0,
) -> DataFrame:
    """List businesses whose coordinates are missing, swapped, invalid or far from their city.

    An area's center is the centroid of the businesses in its densest one-degree cell, which is
    robust to outliers. That cell must contain at least two businesses and more than any other cell;
    for a city it must also contain the majority. If a business's city is blank or has no center,
    it is checked against its state's center using ``state_meters``.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    business = RawTables(spark, sources).business
    places = distinct_businesses(business, *LOCATION_COLUMNS, "latitude", "longitude")
    valid_places = places.filter(is_valid_coordinate(latitude, longitude))
    city_cells = _find_densest_cells(
        valid_places.filter(normalize_whitespace(F.col("city")) != ""), LOCATION_COLUMNS
    )
    state_cells = _find_densest_cells(
        valid_places.filter(normalize_whitespace(F.col("state")) != ""), ["state"]
    )

    def build_center(level: str, max_distance_m: float) -> Column:
        check_fields = [
            F.lit(max_distance_m).alias("reach"),
            F.lit(f"far_from_{level}").alias("problem"),
        ]
        return F.struct("lat", "lon", *check_fields).alias(f"{level}_center")

    city_centers = city_cells.filter(2 * F.col("n") > F.col("total")).select(
        *LOCATION_COLUMNS, build_center("city", meters)
    )
    state_centers = state_cells.select("state", build_center("state", state_meters))
    center = F.coalesce("city_center", "state_center")

    def is_near_center(lat: Column, lon: Column) -> Column:
        distance = great_circle_m(lat, lon, center["lat"], center["lon"])
        return (
            center.isNotNull()
            & is_valid_coordinate(lat, lon)
            & (distance <= center["reach"])
        )

    problem = (
        F.when(latitude.isNull() | longitude.isNull(), "missing")
        .when(is_near_center(latitude, longitude), None)
        .when(is_near_center(longitude, latitude), "swapped")
        .when(~is_valid_coordinate(latitude, longitude), "off_the_map")
        .otherwise(center["problem"])
    )
    with_centers = skew_aware_join(
        places, city_centers, LOCATION_COLUMNS, "left", skewed_like=business
    )
    with_centers = skew_aware_join(
        with_centers, state_centers, ["state"], "left", skewed_like=business
    )
    return with_centers.select(*places.columns, problem.alias("problem")).dropna(
        subset="problem"
    )


def _find_densest_cells(places: DataFrame, area_keys: Sequence[str]) -> DataFrame:
    """Return each area's densest cell and its centroid, excluding ties and single-business cells.

    ``n`` is the number of businesses in the cell, and ``total`` is the number in the area.
    """
    business_count = F.col("n")
    area_window = Window.partitionBy(*area_keys)
    return (
        places.groupBy(*area_keys, F.floor("latitude"), F.floor("longitude"))
        .agg(
            F.count("*").alias("n"),
            F.avg("latitude").alias("lat"),
            F.avg("longitude").alias("lon"),
        )
        .withColumn("total", F.sum(business_count).over(area_window))
        .withColumn(
            "as_full", F.count("*").over(area_window.orderBy(business_count.desc()))
        )
        .filter((business_count > 1) & (F.col("as_full") == 1))
    )
