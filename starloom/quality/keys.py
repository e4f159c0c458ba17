"""Pre-load reports on the primary and foreign key violations that the warehouse would reject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.combine import union_all
from starloom.operators.integrity import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse.checkins import extract_checkins
from starloom.warehouse.dimensions import business_dim
from starloom.warehouse.model import BUSINESS, CHECKINS, REVIEWS, TIPS, USERS_FACTS
from starloom.warehouse.tips import filter_valid_tips


def primary_key_violations(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """List each primary key that is duplicated or has a null column, with its row count.

    Reviews are checked as if the review feed were simply appended. ``key_id`` is the key's first
    column. The other four tables get their keys from the load and cannot have violations.
    """
    raw = RawTables(spark, sources)
    review_years = raw.reviews.select(
        "user_id", F.year("date").alias("year")
    ).distinct()
    tables_to_check = [
        (BUSINESS, business_dim(raw.business)),
        (CHECKINS, extract_checkins(raw.checkins)),
        (REVIEWS, union_all([raw.reviews, raw.review_feed])),
        (USERS_FACTS, raw.users.join(review_years, "user_id", "left")),
    ]
    return union_all(
        find_primary_key_violations(df, spec.primary_key).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.primary_key[0]).alias("key_id"),
            "problem",
            "row_count",
        )
        for spec, df in tables_to_check
    )


def foreign_key_violations(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """List each referenced business or user that does not exist, with its orphaned row count.

    The fact tables are built from known businesses and users and cannot contain orphaned rows.
    """
    raw = RawTables(spark, sources)
    parents = {"business": raw.business, "users": raw.users}
    tables_to_check = [
        (CHECKINS, extract_checkins(raw.checkins)),
        (REVIEWS, raw.reviews),
        (
            TIPS,
            filter_valid_tips(raw.landed("raw_tips", without=["text"]), raw.business),
        ),
    ]
    return union_all(
        find_foreign_key_violations(
            df, parents[foreign_key.parent], foreign_key.column
        ).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(foreign_key.column).alias("column_name"),
            F.col(foreign_key.column).alias("missing_id"),
            "row_count",
        )
        for spec, df in tables_to_check
        for foreign_key in spec.foreign_keys
    )
