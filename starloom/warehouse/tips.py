"""Filter, cast and assign IDs to raw tips for loading into the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conversions import lenient_int, lenient_timestamp
from starloom.operators.joins import skew_aware_join
from starloom.runtime import materialize
from starloom.warehouse.dimensions import (
    distinct_businesses,
    has_location,
    businesses_with_location,
)
from starloom.warehouse.model import TIPS


def has_author() -> Column:
    """Return a predicate for tips whose ``user_id`` is neither null nor empty."""
    return F.col("user_id").isNotNull() & (F.col("user_id") != "")


def cast_tips(tips: DataFrame) -> DataFrame:
    """Cast ``date`` and ``compliment_count``. Invalid values become null; no rows are dropped."""
    return tips.withColumns(
        {
            "date": lenient_timestamp(F.col("date")),
            "compliment_count": lenient_int(F.col("compliment_count")),
        }
    )


def filter_valid_tips(tips: DataFrame, business: DataFrame) -> DataFrame:
    """Return typed tips that have an author and a business with a location, keeping duplicates."""
    tips_with_author = tips.filter(has_author())
    return cast_tips(
        skew_aware_join(
            tips_with_author,
            businesses_with_location(business),
            ["business_id"],
            "left_semi",
        )
    )


def extract_tips(tips: DataFrame, business: DataFrame) -> DataFrame:
    """Return valid tips with non-consecutive IDs derived from their position in the source.

    The source is materialized after assigning IDs to keep them stable and avoid reparsing it.
    """
    tips_with_ids = materialize(
        tips.withColumn("tip_id", F.monotonically_increasing_id())
    )
    return filter_valid_tips(tips_with_ids, business).select(*TIPS.columns)


def with_drop_reason(tips: DataFrame, business: DataFrame) -> DataFrame:
    """Add ``drop_reason``: why ``filter_valid_tips`` drops a tip, or null if it is valid."""
    business_lookup = distinct_businesses(business, has_location().alias("_located"))
    reason = (
        F.when(~has_author(), "no_author")
        .when(F.col("_located").isNull(), "unknown_business")
        .when(~F.col("_located"), "unlocated_business")
    )
    joined = skew_aware_join(tips, business_lookup, ["business_id"], "left")
    return joined.withColumn("drop_reason", reason).drop("_located")
