"""Recommendations based on recent popularity in the cities where a user writes reviews.

A business's score is the user's affinity for an area times the business's share of that area's
recency-weighted reviewers. A user's areas are the cities of the businesses they reviewed, plus a
global area covering the whole site.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.combine import union_all
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import collect_ranked, number_rows, top_k_per_group
from starloom.runtime import materialize
from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse.dimensions import LOCATION_COLUMNS, distinct_businesses

_HALF_LIFE_YEARS = 2

# The global area's key and fixed affinity, on the scale of businesses reviewed in a city.
_GLOBAL_SCOPE = ""
_GLOBAL_AREA_AFFINITY = 2

_PAGE_SIZE = 256


def recommend_businesses(
    spark: SparkSession, sources: SourcesLike, k: int = 10, train_before: int = 2024
) -> DataFrame:
    """Return the top ``k`` open businesses that each known reviewer has not yet reviewed.

    Only reviews by known users of known businesses before ``train_before`` are used, and only
    businesses with such a review are recommended.
    """
    interactions = materialize(
        _build_interactions(RawTables(spark, sources), train_before)
    )
    unseen = (
        union_all(
            [
                _score_candidates(interactions, k),
                interactions.select("user_id", "business_id"),
            ]
        )
        .groupBy("user_id", "business_id")
        .agg(
            F.max("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("is_unseen"),
        )
        .filter("is_unseen")
    )
    top_k = top_k_per_group(unseen, ["user_id"], [F.desc("score"), "business_id"], k)
    return top_k.select("user_id", "position", "business_id")


def _score_candidates(interactions: DataFrame, k: int) -> DataFrame:
    """Score a candidate set guaranteed to contain each user's top ``k`` unseen businesses.

    For each user and area, take the top ``k`` entries of the area's ranking, plus one for each
    business the user has already reviewed there.
    """
    pages, area_stats = _build_popularity_rankings(interactions)
    first = F.col("first")
    last = F.col("last")
    page = F.col("page")
    page_lookups = materialize(
        skew_aware_join(
            _compute_area_affinities(interactions),
            area_stats,
            ["area"],
            skewed_like=_add_global_area(interactions),
        )
        .withColumn("last", F.least(last, first + k + F.col("seen") - 1))
        .withColumn(
            "page", F.explode(F.sequence(_page_index(first), _page_index(last)))
        )
        .drop("area", "seen")
    )
    slice_offset = F.greatest(first - page * _PAGE_SIZE, F.lit(0)).cast("int")
    slice_length = (
        F.least(last + 1 - page * _PAGE_SIZE, F.lit(_PAGE_SIZE)).cast("int")
        - slice_offset
    )
    score = F.col("popularity") / F.col("area_popularity") * F.col("ties")
    return (
        skew_aware_join(page_lookups, pages, ["page"])
        .select("*", F.inline(F.slice("entries", slice_offset + 1, slice_length)))
        .select("user_id", "business_id", score.alias("score"))
    )


def _build_interactions(raw: RawTables, train_before: int) -> DataFrame:
    """Return one row per user and reviewed business, with its area and a recency weight."""
    age_years = train_before - 1 - F.max(F.year("date"))
    weight = F.floor(1000 * F.pow(F.lit(0.5), age_years / _HALF_LIFE_YEARS)) + 1
    reviews = raw.reviews.filter(F.year("date") < train_before)
    pairs = reviews.groupBy("user_id", "business_id").agg(weight.alias("weight"))
    businesses = distinct_businesses(
        raw.business, "is_open", F.to_json(F.struct(*LOCATION_COLUMNS)).alias("area")
    )
    known_user_pairs = skew_aware_join(
        pairs, raw.users.select("user_id"), ["user_id"], skewed_like=reviews
    )
    return skew_aware_join(
        known_user_pairs, businesses, ["business_id"], skewed_like=reviews
    )


def _build_popularity_rankings(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rank open businesses by popularity within each area.

    Return the paginated rankings, and each area's row range and total popularity.
    """
    popularity = _add_global_area(
        interactions.filter(F.col("is_open") == 1)
        .groupBy("business_id", "area")
        .agg(F.sum("weight").alias("popularity"))
    )
    ranked = number_rows(
        popularity, ["area", F.desc("popularity"), "business_id"], "line", start=0
    )
    pages = ranked.groupBy(_page_index(F.col("line")).alias("page")).agg(
        collect_ranked(F.struct("business_id", "popularity"), "line").alias("entries")
    )
    area_stats = ranked.groupBy("area").agg(
        F.min("line").alias("first"),
        F.max("line").alias("last"),
        F.sum("popularity").alias("area_popularity"),
    )
    return pages, area_stats


def _compute_area_affinities(interactions: DataFrame) -> DataFrame:
    """Compute the reviewed business count (``seen``) and affinity (``ties``) per user and area."""
    affinity = F.when(F.col("area") == _GLOBAL_SCOPE, _GLOBAL_AREA_AFFINITY).otherwise(
        F.col("seen")
    )
    counts = (
        _add_global_area(interactions)
        .groupBy("user_id", "area")
        .agg(F.count("*").alias("seen"))
    )
    return counts.withColumn("ties", affinity)


def _add_global_area(df: DataFrame) -> DataFrame:
    return df.withColumn("area", F.explode(F.array("area", F.lit(_GLOBAL_SCOPE))))


def _page_index(row_index: Column) -> Column:
    return F.floor(row_index / _PAGE_SIZE)
