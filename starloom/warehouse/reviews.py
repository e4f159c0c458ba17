"""Review transformations shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import rating_sums

BUSINESS_YEAR = ["business_id", "year"]
USER_YEAR = ["user_id", "year"]


def dated_reviews(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null date and add a calendar ``year`` column."""
    return reviews.filter(F.col("date").isNotNull()).withColumn("year", F.year("date"))


def yearly_rating_sums(reviews: DataFrame) -> DataFrame:
    """Aggregate additive rating measures by business and year, ignoring undated reviews."""
    return dated_reviews(reviews).groupBy(*BUSINESS_YEAR).agg(*rating_sums())
