"""Reports that relate businesses by geographic proximity or shared reviewers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.geo import is_valid_coordinate
from starloom.functions.text import category_labels
from starloom.operators.cooccurrence import top_cooccurring_items
from starloom.operators.joins import skew_aware_join
from starloom.operators.nearest import nearest_neighbors
from starloom.operators.proximity import cluster_by_distance
from starloom.operators.ranking import number_rows
from starloom.runtime import materialize
from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse.dimensions import distinct_businesses


def nearby_competitors(
    spark: SparkSession, sources: SourcesLike, k: int = 5, meters: float = 500.0
) -> DataFrame:
    """Find each open business's nearest open neighbors within ``meters`` that share a category."""
    open_businesses = RawTables(spark, sources).business.filter(F.col("is_open") == 1)
    points = _geocoded_businesses(open_businesses, "categories").select(
        F.col("business_id").alias("id"),
        F.explode(category_labels(F.col("categories"))).alias("label"),
        "latitude",
        "longitude",
    )
    return nearest_neighbors(points, k, meters).select(
        F.col("id").alias("business_id"),
        "position",
        F.col("neighbor_id").alias("competitor_id"),
        "distance_m",
    )


def business_districts(
    spark: SparkSession, sources: SourcesLike, meters: float = 150.0
) -> DataFrame:
    """Cluster businesses into districts by transitive proximity, regardless of city spelling.

    A district's ID is its smallest ``business_id``.
    """
    clustered = materialize(
        cluster_by_distance(
            _geocoded_businesses(RawTables(spark, sources).business), meters
        )
    )
    districts = clustered.groupBy("cluster").agg(
        F.min("business_id").alias("district_id"), F.count("*").alias("district_size")
    )
    return skew_aware_join(
        clustered.select("business_id", "cluster"), districts, ["cluster"]
    ).drop("cluster")


def also_reviewed_businesses(
    spark: SparkSession, sources: SourcesLike, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """For each business, return the top ``k`` other businesses by number of shared reviewers."""
    raw = RawTables(spark, sources)
    # Pairs dominate the data volume, so encode business IDs as order-preserving integers.
    id_mapping = number_rows(distinct_businesses(raw.business), ["business_id"], "item")
    reviews = raw.reviews.select(F.col("user_id").alias("user"), "business_id").dropna()
    edges = materialize(
        skew_aware_join(reviews, id_mapping, ["business_id"])
        .select("user", "item")
        .distinct()
    )
    top_pairs = materialize(top_cooccurring_items(edges, k, min_shared))

    reviewer_counts = edges.groupBy("item").count().join(id_mapping, "item")
    item_counts = reviewer_counts.toDF("item", "reviewers", "business_id")
    partner_counts = reviewer_counts.toDF(
        "partner", "other_reviewers", "other_business_id"
    )
    union_size = F.col("reviewers") + F.col("other_reviewers") - F.col("shared")
    return skew_aware_join(
        top_pairs.join(item_counts, "item"),
        partner_counts,
        ["partner"],
        skewed_like=top_pairs,
    ).select(
        "business_id",
        "position",
        "other_business_id",
        F.col("shared").alias("shared_reviewers"),
        (F.col("shared") / union_size).alias("jaccard"),
    )


def _geocoded_businesses(businesses: DataFrame, *columns: str) -> DataFrame:
    geocoded = businesses.filter(
        is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    return distinct_businesses(geocoded, "latitude", "longitude", *columns)
