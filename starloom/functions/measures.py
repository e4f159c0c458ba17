"""Shared review measures that keep fact tables, reports and streams consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_STARS = 2


def reaction_total() -> Column:
    """Sum a review's three reaction counts; null if any of them is null."""
    return F.col("cool").cast("long") + F.col("funny") + F.col("useful")


def is_low_rating() -> Column:
    """Check whether a review's rating is at most ``LOW_STARS``."""
    return F.col("stars") <= LOW_STARS


def round_rating(stars: Column) -> Column:
    """Round a mean rating half up to two decimal places."""
    return F.round(stars, 2)


def rating_sums() -> list[Column]:
    """Return the additive aggregates ``review_count``, ``rated_count`` and ``star_sum``."""
    return [
        F.count("*").alias("review_count"),
        F.count("stars").alias("rated_count"),
        coalesce_zero(F.sum("stars")).alias("star_sum"),
    ]


def mean_stars() -> Column:
    """Compute the mean rating from the ``rating_sums`` columns; null if there are no ratings."""
    return F.try_divide("star_sum", "rated_count")


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def coalesce_zero(measure: Column | str) -> Column:
    """Replace a null measure with 0."""
    return F.coalesce(measure, F.lit(0))
