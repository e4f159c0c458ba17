"""Business-level and category-level reports.

Activity is aggregated before it is joined to the business records, so every join and window here
processes at most one row per business and calendar period.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import mean_stars, coalesce_zero, sums
from starloom.functions.text import category_labels
from starloom.operators.combine import sum_by_key
from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse.checkins import count_checkins
from starloom.warehouse.dimensions import distinct_businesses
from starloom.warehouse.reviews import BUSINESS_YEAR, yearly_rating_sums
from starloom.warehouse.tips import has_author, cast_tips

STAR_LEVELS = range(1, 6)


def business_rating_trend(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Compute each business's yearly, previous-year and cumulative average ratings."""
    raw = RawTables(spark, sources)
    yearly_ratings = yearly_rating_sums(raw.reviews).join(
        distinct_businesses(raw.business), "business_id"
    )
    window = Window.partitionBy("business_id").orderBy("year")

    def running_total(measure: str) -> Column:
        return F.sum(measure).over(window)

    is_consecutive_year = F.lag("year").over(window) == F.col("year") - 1
    return yearly_ratings.select(
        *BUSINESS_YEAR,
        "review_count",
        mean_stars().alias("stars"),
        F.when(is_consecutive_year, F.lag(mean_stars()).over(window)).alias(
            "previous_stars"
        ),
        running_total("review_count").alias("reviews_to_date"),
        F.try_divide(running_total("star_sum"), running_total("rated_count")).alias(
            "stars_to_date"
        ),
    )


def category_year_ratings(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Aggregate ratings by category and year; a review counts fully in each business category."""
    raw = RawTables(spark, sources)
    business_categories = distinct_businesses(raw.business, "categories").select(
        "business_id", category_labels(F.col("categories")).alias("labels")
    )
    return (
        yearly_rating_sums(raw.reviews)
        .join(business_categories, "business_id")
        .withColumn("category", F.explode("labels"))
        .groupBy("category", "year")
        .agg(
            F.count("*").alias("business_count"),
            *sums("review_count", "rated_count", "star_sum"),
        )
        .withColumn("average_stars", mean_stars())
        .drop("rated_count", "star_sum")
    )


def business_scorecard(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Summarize reviews, star distribution, tips and check-ins in one row per business."""
    raw = RawTables(spark, sources)
    review_stats = raw.reviews.groupBy("business_id").agg(
        F.count("*").alias("review_count"),
        *[
            F.count_if(F.col("stars") == level).alias(f"stars_{level}")
            for level in STAR_LEVELS
        ],
        F.avg("stars").alias("average_stars"),
        F.max("date").alias("last_review_at"),
    )
    tip_counts = (
        raw.tips.filter(has_author())
        .groupBy("business_id")
        .agg(F.count("*").alias("tip_count"))
    )
    count_cols = [
        "review_count",
        *[f"stars_{n}" for n in STAR_LEVELS],
        "tip_count",
        "checkin_count",
    ]
    return (
        distinct_businesses(raw.business, "name", "is_open")
        .join(review_stats, "business_id", "left")
        .join(tip_counts, "business_id", "left")
        .join(count_checkins(raw.checkins), "business_id", "left")
        .fillna(0, count_cols)
    )


def business_monthly_activity(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Count monthly reviews, tips and check-ins from each business's first to last active month."""
    raw = RawTables(spark, sources)
    measures = ["review_count", "tip_count", "checkin_count"]

    def truncate_to_month(time_col: str) -> Column:
        return F.trunc(F.col(time_col).cast("date"), "month").alias("month")

    def count_by_month(df: DataFrame, count_col: str) -> DataFrame:
        counts = df.groupBy("business_id", truncate_to_month("date")).agg(
            F.count("date").alias(count_col)
        )
        return counts.filter(F.col(count_col) > 0)

    monthly_counts = [
        count_by_month(raw.reviews, "review_count"),
        count_by_month(cast_tips(raw.tips.filter(has_author())), "tip_count"),
        count_checkins(raw.checkins, truncate_to_month("time")),
    ]
    active_months = sum_by_key(monthly_counts, ["business_id", "month"]).join(
        distinct_businesses(raw.business), "business_id"
    )
    # Fill gaps by expanding each active month to cover the inactive months that follow it.
    next_active_month = F.lead("month").over(
        Window.partitionBy("business_id").orderBy("month")
    )
    month_ranges = active_months.withColumn(
        "last", F.coalesce(F.add_months(next_active_month, -1), "month")
    )
    max_offset = (
        (F.year("last") - F.year("month")) * 12 + F.month("last") - F.month("month")
    )
    all_months = month_ranges.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), max_offset))
    )
    return all_months.select(
        "business_id",
        F.add_months("month", "offset").alias("month"),
        *[
            coalesce_zero(F.when(F.col("offset") == 0, F.col(name))).alias(name)
            for name in measures
        ],
    )
