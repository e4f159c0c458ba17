"""Reports on silent data loss during a load: nulled values and dropped tips and reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.conversions import lenient_int, lenient_timestamp
from starloom.operators.combine import sum_by_key, union_all
from starloom.operators.joins import skew_aware_join
from starloom.runtime import materialize
from starloom.sources.raw import RawTables, SourcesLike
from starloom.sources.schemas import RAW_TIPS
from starloom.spec import STRING, TableSpec
from starloom.warehouse.business_facts import with_keyword_weight
from starloom.warehouse.checkins import explode_checkins
from starloom.warehouse.dimensions import businesses_with_location
from starloom.warehouse.store import Warehouse
from starloom.warehouse.tips import with_drop_reason

DROPPED_TIPS = TableSpec("dropped_tips", RAW_TIPS).with_columns(outcome=STRING)


def unconvertible_values(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Count each distinct source value that would become null when cast to its column type."""
    raw = RawTables(spark, sources)
    checkins = explode_checkins(raw.checkins).withColumnRenamed("piece", "date")
    conversions = [
        ("raw_tips", raw.tips, "compliment_count", lenient_int),
        ("raw_tips", raw.tips, "date", lenient_timestamp),
        ("raw_checkins", checkins, "date", lenient_timestamp),
    ]
    failed_casts = union_all(
        df.filter(F.col(column).isNotNull() & convert(F.col(column)).isNull()).select(
            F.lit(source).alias("source_table"),
            F.lit(column).alias("column_name"),
            F.trim(column).alias("raw_value"),
        )
        for source, df, column, convert in conversions
    )
    return failed_casts.groupBy(*failed_casts.columns).agg(
        F.count("*").alias("occurrences")
    )


def tip_drop_reasons(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Count all raw tips by load outcome, and write the dropped ones to the warehouse."""
    raw = RawTables(spark, sources)
    authors = raw.users.select("user_id", F.lit(True).alias("is_known"))
    raw_tips = raw.landed("raw_tips")
    flagged_tips = with_drop_reason(raw_tips, raw.business)
    tips = skew_aware_join(
        flagged_tips, authors, ["user_id"], "left", skewed_like=raw_tips
    )
    author_outcome = F.when(F.col("is_known"), "loaded").otherwise("unknown_author")
    outcome = F.coalesce("drop_reason", author_outcome).alias("outcome")
    outcomes = materialize(tips.select(*RAW_TIPS.names, outcome))
    dropped = outcomes.filter(F.col("outcome") != "loaded")
    Warehouse(spark, target).table(DROPPED_TIPS).replace(dropped)
    return outcomes.groupBy("outcome").agg(
        F.count("*").alias("tip_count"),
        F.count_distinct("business_id").alias("business_count"),
    )


def reconcile_fact_totals(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Reconcile the yearly review totals of both fact tables against the source.

    Business facts exclude undated reviews and reviews of businesses without a location, and count
    a review again for each additional keyword list. User facts exclude undated reviews and reviews
    by unknown authors.
    """
    raw = RawTables(spark, sources)
    reviews = raw.reviews.withColumn("year", F.year("date"))
    review_count = F.col("reviews")
    match_flag = F.lit(True).alias("found")

    def when_included(measure: Column) -> Column:
        return F.when(F.col("found") & F.col("year").isNotNull(), measure)

    by_business = (
        with_keyword_weight(reviews, raw.keywords)
        .groupBy("business_id", "year")
        .agg(F.count("*").alias("reviews"), F.sum("weight").alias("weight"))
        .join(
            businesses_with_location(raw.business).select("business_id", match_flag),
            "business_id",
            "left",
        )
        .select(
            "year",
            review_count.alias("source_reviews"),
            when_included(review_count).alias("located"),
            when_included(F.col("weight")).alias("in_business_facts"),
        )
    )
    by_user = (
        reviews.groupBy("user_id", "year")
        .agg(F.count("*").alias("reviews"))
        .join(raw.users.select("user_id", match_flag), "user_id", "left")
        .select("year", when_included(review_count).alias("in_users_facts"))
    )
    return sum_by_key([by_business, by_user], ["year"]).select(
        "year",
        "source_reviews",
        (F.col("source_reviews") - F.col("located")).alias("lost_by_business"),
        (F.col("in_business_facts") - F.col("located")).alias("extra_by_keywords"),
        "in_business_facts",
        (F.col("source_reviews") - F.col("in_users_facts")).alias("lost_by_user"),
        "in_users_facts",
    )
