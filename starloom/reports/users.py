"""User reports. Reviews are aggregated to one row per user and year before any join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import coalesce_zero, reaction_total, sums
from starloom.operators.ranking import top_k_per_group
from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse.reviews import USER_YEAR, dated_reviews
from starloom.warehouse.tips import filter_valid_tips
from starloom.warehouse.user_facts import user_facts


def user_facts_all_years(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Build yearly user facts, including tip-only years and excluding null years."""
    raw = RawTables(spark, sources)
    tips = filter_valid_tips(raw.landed("raw_tips", without=["text"]), raw.business)
    return user_facts(raw.users, raw.reviews, tips, years="active")


def top_reviewers_per_year(
    spark: SparkSession, sources: SourcesLike, k: int = 100
) -> DataFrame:
    """Return the top ``k`` known users per year, ranked by reactions to their reviews."""
    raw = RawTables(spark, sources)
    reviewers = _yearly_reviews(raw.reviews).join(raw.users, "user_id")
    order_by = [F.desc("reactions_count"), F.desc("review_count"), "user_id"]
    return top_k_per_group(reviewers, ["year"], order_by, k).select(
        "year", "position", "user_id", "name", "review_count", "reactions_count"
    )


def user_cohort_retention(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Compute the share of each cohort that writes reviews in its sign-up year and later years."""
    raw = RawTables(spark, sources)
    user_cohorts = raw.users.select(
        "user_id", F.year("member_since").alias("cohort_year")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_year").agg(
        F.count("*").alias("cohort_size")
    )
    activity = (
        _yearly_reviews(raw.reviews)
        .join(user_cohorts, "user_id")
        .filter(F.col("year") >= F.col("cohort_year"))
        .groupBy("cohort_year", "year")
        .agg(F.count("*").alias("active_users"), *sums("review_count"))
    )
    retention = (F.col("active_users") / F.col("cohort_size")).alias("retention")
    return activity.join(cohort_sizes, "cohort_year").select(
        "cohort_year", "year", "cohort_size", "active_users", "review_count", retention
    )


def _yearly_reviews(reviews: DataFrame) -> DataFrame:
    reactions_count = coalesce_zero(F.sum(reaction_total())).alias("reactions_count")
    by_user_year = dated_reviews(reviews).groupBy(*USER_YEAR)
    return by_user_year.agg(F.count("*").alias("review_count"), reactions_count)
