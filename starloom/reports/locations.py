"""City-level and state-level reports, based on dated reviews of businesses with a location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import mean_stars, sums
from starloom.operators.combine import sum_by_key
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import top_k_per_group
from starloom.sources.raw import RawTables, SourcesLike
from starloom.spec import BINARY, INT, LONG, STRING, TableSpec, record
from starloom.warehouse.dimensions import LOCATION_COLUMNS, businesses_with_location
from starloom.warehouse.reviews import dated_reviews, yearly_rating_sums
from starloom.warehouse.store import Warehouse

CITY_YEAR = ["state", "city", "year"]

REVIEWER_SKETCHES = TableSpec(
    "reviewer_sketches",
    record(state=STRING, city=STRING, year=INT, review_count=LONG, sketch=BINARY),
    primary_key=tuple(CITY_YEAR),
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def location_year_rollup(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Roll up yearly reviews, businesses, reviewers and ratings by city, by state and overall."""
    raw = RawTables(spark, sources)
    grouping_sets = [CITY_YEAR, ["state", "year"], ["year"]]
    review_totals = (
        yearly_rating_sums(raw.reviews)
        .join(businesses_with_location(raw.business, *LOCATION_COLUMNS), "business_id")
        .groupingSets(grouping_sets, *CITY_YEAR)
        .agg(
            F.count("*").alias("business_count"),
            *sums("review_count", "rated_count", "star_sum"),
        )
    )
    # Reviewer count is the only non-additive measure, so it needs a distinct count at every level.
    reviewer_counts = (
        _reviewers_by_location(raw)
        .groupingSets(grouping_sets, *CITY_YEAR)
        .agg(F.count_distinct("user_id").alias("reviewer_count"))
    )
    level = F.when(F.col("state").isNull(), "all").when(F.col("city").isNull(), "state")
    return sum_by_key([review_totals, reviewer_counts], CITY_YEAR).select(
        level.otherwise("city").alias("level"),
        *CITY_YEAR,
        "review_count",
        "business_count",
        "reviewer_count",
        mean_stars().alias("average_stars"),
    )


def top_businesses_per_city(
    spark: SparkSession, sources: SourcesLike, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Rank the top-rated businesses per city and year that have at least ``min_ratings`` ratings."""
    raw = RawTables(spark, sources)
    candidates = (
        yearly_rating_sums(raw.reviews)
        .filter(F.col("rated_count") >= max(min_ratings, 1))
        .withColumns(
            {"rated_reviews": F.col("rated_count"), "average_stars": mean_stars()}
        )
        .join(
            businesses_with_location(raw.business, *LOCATION_COLUMNS, "name"),
            "business_id",
        )
    )
    order_by = [F.desc("average_stars"), F.desc("rated_reviews"), "business_id"]
    return top_k_per_group(candidates, CITY_YEAR, order_by, k).select(
        *CITY_YEAR, "position", "business_id", "name", "rated_reviews", "average_stars"
    )


def approx_reviewers_by_location(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Estimate distinct reviewers per city and state, by year and across all years.

    One HyperLogLog sketch is stored per city and year, and the estimates come from merging these
    sketches. Any other grouping can be estimated the same way without rescanning the reviews.
    """
    table = Warehouse(spark, target).table(REVIEWER_SKETCHES)
    # Hash the ID first, because sketches ignore the empty string, which is a valid ID.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_PRECISION)
    table.replace(
        _reviewers_by_location(RawTables(spark, sources))
        .groupBy(*CITY_YEAR)
        .agg(F.count("*").alias("review_count"), sketch.alias("sketch"))
    )
    reviewer_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        table.read()
        .groupingSets(
            [CITY_YEAR, ["state", "city"], ["state", "year"], ["state"]], *CITY_YEAR
        )
        .agg(*sums("review_count"), reviewer_estimate.alias("reviewers"))
    )


def _reviewers_by_location(raw: RawTables) -> DataFrame:
    """Return the state, city, year and author of each review that has all four."""
    reviews = (
        dated_reviews(raw.reviews).select("business_id", "year", "user_id").dropna()
    )
    return skew_aware_join(
        reviews,
        businesses_with_location(raw.business, *LOCATION_COLUMNS),
        ["business_id"],
    )
