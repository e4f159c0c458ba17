"""Reports on the words and phrases in review keyphrase lists."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import is_low_rating, coalesce_zero
from starloom.functions.text import normalized_phrases, phrase_words
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import materialize
from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse.business_facts import TOP_WORDS, business_year_words
from starloom.warehouse.dimensions import LOCATION_COLUMNS, businesses_with_location
from starloom.warehouse.reviews import BUSINESS_YEAR, dated_reviews

# Sentinel for counting reviews with at least one word. Real words are never empty.
_ALL_WORDS_TOKEN = ""


def ranked_business_words(
    spark: SparkSession, sources: SourcesLike, k: int = TOP_WORDS
) -> DataFrame:
    """List the top words in the business facts with counts, sorted by business, rank and year."""
    raw = RawTables(spark, sources)
    return (
        business_year_words(raw.landed_review_details(), raw.landed("raw_keywords"), k)
        .join(businesses_with_location(raw.business), "business_id")
        .select(*BUSINESS_YEAR, F.posexplode("top_words").alias("index", "entry"))
        .select(*BUSINESS_YEAR, (F.col("index") + 1).alias("word_rank"), "entry.*")
        .orderBy("business_id", "word_rank", "year")
    )


def city_top_words(
    spark: SparkSession, sources: SourcesLike, k: int = TOP_WORDS
) -> DataFrame:
    """Return the top ``k`` keyphrase words per city by review count, with their average rating."""
    raw = RawTables(spark, sources)
    reviews = raw.reviews.select("review_id", "business_id", "stars")
    reviews_with_location = skew_aware_join(
        reviews,
        businesses_with_location(raw.business, *LOCATION_COLUMNS),
        ["business_id"],
    )
    word_stats = (
        _explode_review_terms(
            reviews_with_location, raw.landed("raw_keywords"), phrase_words, "word"
        )
        .groupBy(*LOCATION_COLUMNS, "word")
        .agg(F.count("*").alias("review_count"), F.avg("stars").alias("average_stars"))
    )
    return top_k_per_group(
        word_stats, LOCATION_COLUMNS, [F.desc("review_count"), "word"], k
    ).select(*LOCATION_COLUMNS, "position", "word", "review_count", "average_stars")


def rising_words(
    spark: SparkSession, sources: SourcesLike, min_reviews: int = 5
) -> DataFrame:
    """Find the keyphrase words whose share of reviews at least doubled year over year.

    Shares are relative to the dated reviews that have at least one word.
    """
    raw = RawTables(spark, sources)

    def extract_words_with_sentinel(phrases: Column) -> Column:
        has_word = F.trim(F.concat_ws(" ", phrases)) != ""
        return F.when(has_word, F.array_append(phrase_words(phrases), _ALL_WORDS_TOKEN))

    reviews = dated_reviews(raw.reviews).select("review_id", "year")
    word_counts = materialize(
        _explode_review_terms(
            reviews, raw.landed("raw_keywords"), extract_words_with_sentinel, "word"
        )
        .groupBy("year", "word")
        .agg(F.count("*").alias("review_count"))
    )
    year = F.col("year")
    count = F.col("review_count")
    previous_count = F.col("previous_count")
    window = Window.partitionBy("word").orderBy("year")
    lagged_count = F.when(
        F.lag(year).over(window) == year - 1, F.lag(count).over(window)
    )
    word_counts = word_counts.withColumn("previous_count", coalesce_zero(lagged_count))

    yearly_totals = word_counts.filter(
        (F.col("word") == _ALL_WORDS_TOKEN) & (previous_count > 0)
    ).select("year", count.alias("total"), previous_count.alias("previous_total"))
    # Cross-multiplying in decimals compares the shares exactly and cannot overflow.
    total = F.col("total")
    previous_total = F.col("previous_total")
    decimal_type = "decimal(38, 0)"
    has_doubled = (
        count.cast(decimal_type) * previous_total
        >= previous_count.cast(decimal_type) * total * 2
    )
    # The totals have one row per year, so they are safe to broadcast.
    return (
        word_counts.join(F.broadcast(yearly_totals), "year")
        .filter(
            (F.col("word") != _ALL_WORDS_TOKEN) & (count >= min_reviews) & has_doubled
        )
        .withColumns(
            {"share": count / total, "previous_share": previous_count / previous_total}
        )
        .select(
            "year", "word", "review_count", "share", "previous_count", "previous_share"
        )
    )


def phrase_rating_profile(
    spark: SparkSession, sources: SourcesLike, min_reviews: int = 5
) -> DataFrame:
    """Compute usage counts and rating statistics for each keyphrase."""
    raw = RawTables(spark, sources)
    rated_reviews = raw.reviews.select("review_id", "business_id", "stars").dropna(
        subset="stars"
    )
    return (
        _explode_review_terms(
            rated_reviews, raw.landed("raw_keywords"), normalized_phrases, "phrase"
        )
        .groupBy("phrase")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("business_id").alias("business_count"),
            F.avg("stars").alias("average_stars"),
            F.avg(is_low_rating().cast("int")).alias("low_share"),
        )
        .filter(F.col("review_count") >= min_reviews)
    )


def _explode_review_terms(
    reviews: DataFrame,
    keywords: DataFrame,
    extract_terms: Callable[[Column], Column],
    term_col: str,
) -> DataFrame:
    """Return one row per review and distinct keyword term, with the term in ``term_col``.

    Most reviews have a single keyword list, which can be deduplicated without a shuffle. Only
    reviews with multiple lists are exploded before deduplication, so their lists are never
    collected into one row, however many there are.
    """
    join_keys = ["review_id"]
    terms = extract_terms(F.col("keywords"))
    multi_list_ids = materialize(
        keywords.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > 1)
        .select(*join_keys)
    )
    single_list_terms = skew_aware_join(
        keywords, multi_list_ids, join_keys, "left_anti"
    ).select(*join_keys, terms.alias("terms"))
    multi_list_terms = (
        skew_aware_join(keywords, multi_list_ids, join_keys, "left_semi")
        .select(*join_keys, F.explode(terms).alias("term"))
        .distinct()
        .select(*join_keys, F.array("term"))
    )
    joined = skew_aware_join(
        single_list_terms.union(multi_list_terms),
        reviews,
        join_keys,
        skewed_like=keywords,
    )
    return joined.select(*reviews.columns, F.explode("terms").alias(term_col))
