"""Reports on review text, used to tune keyphrase extraction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import coalesce_zero
from starloom.functions.text import letter_runs, word_count
from starloom.keyphrases.extractor import MIN_WORDS
from starloom.keyphrases.word_graph import MIN_LETTERS
from starloom.operators.ranking import limit_rows
from starloom.runtime import materialize, repartition_if_small
from starloom.sources.raw import RawTables, SourcesLike

LENGTH_PERCENTILES = (50, 90, 99)


def preview_first_reviews(
    spark: SparkSession, sources: SourcesLike, n: int = 10
) -> DataFrame:
    """Return the first ``n`` reviews ordered by date (nulls last) and ID; ``n=0`` returns all."""
    reviews = RawTables(spark, sources).reviews
    order_by = [F.asc_nulls_last("date"), "review_id"]
    if n:
        # Find the cutoff date from the sort keys first, so the scan can skip most of the text.
        sort_keys = limit_rows(reviews.select("date", "review_id"), n, order_by)
        dated_count, cutoff_date = sort_keys.agg(
            F.count("date"), F.max("date").cast("string")
        ).first()
        if dated_count == n:
            reviews = reviews.filter(
                F.col("date") <= F.lit(cutoff_date).cast("timestamp_ntz")
            )
    return limit_rows(reviews, n, order_by).select(
        F.col("position").cast("int"), *reviews.columns
    )


def approx_review_length_quantiles(
    spark: SparkSession, sources: SourcesLike
) -> DataFrame:
    """Compute review length percentiles and the number of short reviews by year and stars.

    Length has low cardinality, so its histogram is as small as a sketch and gives exact results.
    """
    group_cols = ["year", "stars"]
    reviews = repartition_if_small(RawTables(spark, sources).reviews, "review_id")
    histogram = reviews.groupBy(
        F.year("date").alias("year"), "stars", word_count(F.col("text")).alias("length")
    ).agg(F.count("*").alias("reviews"))
    cumulative_histogram = histogram.withColumns(
        {
            "no_longer": F.sum("reviews").over(
                Window.partitionBy(*group_cols).orderBy("length")
            ),
            "total": F.sum("reviews").over(Window.partitionBy(*group_cols)),
        }
    )
    length = F.col("length")
    scaled_cumulative_count = 100 * F.col("no_longer")
    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum("reviews").alias("review_count"),
        coalesce_zero(F.sum(F.when(length < MIN_WORDS, F.col("reviews")))).alias(
            "short_count"
        ),
        *[
            F.min(
                F.when(scaled_cumulative_count >= percentile * F.col("total"), length)
            ).alias(f"p{percentile}")
            for percentile in LENGTH_PERCENTILES
        ],
    )


def approx_frequent_words(
    spark: SparkSession, sources: SourcesLike, one_in: int = 500
) -> DataFrame:
    """Find stop word candidates that make up at least ``1 / one_in`` of a year's eligible words.

    Map-side aggregation shuffles little more than the vocabulary, so exact counts are used.
    """
    raw = RawTables(spark, sources)
    reviews = repartition_if_small(
        raw.reviews.filter(F.col("date").isNotNull()), "review_id"
    )
    word = F.explode(letter_runs(F.col("text"), MIN_LETTERS)).alias("word")
    word_counts = materialize(
        reviews.select(F.year("date").alias("year"), word)
        .groupBy("year", "word")
        .agg(F.count("*").alias("estimated_count"))
    ).join(raw.stop_words, "word", "left_anti")
    yearly_totals = word_counts.groupBy("year").agg(
        F.sum("estimated_count").alias("total_words")
    )
    # The totals have one row per year, so they are safe to broadcast.
    return (
        word_counts.join(F.broadcast(yearly_totals), "year")
        .filter(F.col("estimated_count") * one_in >= F.col("total_words"))
        .select("year", "word", "estimated_count", "total_words")
    )
