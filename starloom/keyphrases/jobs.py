"""Jobs that extract keyphrases from review texts and load them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import word_count
from starloom.keyphrases.extractor import MIN_WORDS, KeyphraseExtractor
from starloom.operators.joins import skew_aware_join
from starloom.plans.loads import store_business_facts
from starloom.runtime import materialize, new_scratch_path, repartition_if_small
from starloom.sources.files import scan_json, scan_json_array, sink_json
from starloom.sources.raw import RawTables, SourcesLike
from starloom.sources.schemas import RAW_KEYWORDS
from starloom.sources.table import BatchId
from starloom.spec import BOOLEAN, TableSpec
from starloom.warehouse.store import Warehouse

KEYWORD_LISTS = TableSpec("keyword_lists", RAW_KEYWORDS)

# Marks a table populated by a batch job, so a streaming job does not append the same lists again.
BATCH_JOB_MARKER = BatchId("batch job", 0)


def review_word_counts(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Count the words in each review and flag whether it is long enough for extraction."""
    reviews = repartition_if_small(
        RawTables(spark, sources).reviews.select("review_id", "text"), "review_id"
    )
    counts = reviews.select("review_id", word_count(F.col("text")).alias("word_count"))
    return counts.withColumn("eligible", F.col("word_count") >= MIN_WORDS)


def score_review_keyphrases(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Return the top ten keyphrases (unigrams and bigrams) per review with their scores."""
    raw = RawTables(spark, sources)
    return KeyphraseExtractor.ignoring(raw.stop_words).scores(raw.reviews)


def extract_review_keyphrases(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Write one keyphrase list per review to a new directory as JSON Lines and return the lists.

    The directory can be used as the ``raw_keywords`` source for a warehouse load.
    """
    raw = RawTables(spark, sources)
    return _write_keyword_lists(
        KeyphraseExtractor.ignoring(raw.stop_words).keywords(raw.reviews), target
    )


def convert_keyword_files(
    spark: SparkSession, path: str, target: str | None = None
) -> DataFrame:
    """Convert keyword lists from JSON array files to JSON Lines and return the converted rows.

    Unlike a JSON array, JSON Lines can be split across tasks and read as a stream.
    """
    return _write_keyword_lists(scan_json_array(spark, path, RAW_KEYWORDS), target)


def backfill_missing_keyphrases(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Backfill keyphrases for reviews with no stored list and return all lists backfilled so far.

    Lists from ``raw_keywords`` are appended first, for reviews that have none yet. A null or empty
    list counts as processed, so a rerun extracts keyphrases only for new reviews.
    """
    raw = RawTables(spark, sources)
    table = Warehouse(spark, target).table(
        KEYWORD_LISTS.with_columns(backfilled=BOOLEAN)
    )
    source_keywords = raw.landed("raw_keywords")
    if table.exists():
        existing_ids = table.read().select("review_id").distinct()
        source_keywords = skew_aware_join(
            source_keywords, existing_ids, ["review_id"], "left_anti"
        )
    table.append(source_keywords, BATCH_JOB_MARKER)
    reviews = raw.landed("raw_reviews")
    # Find the missing IDs first to avoid shuffling review text when only a few are missing.
    processed_ids = table.read().select("review_id").distinct()
    missing_ids = materialize(
        reviews.select("review_id").join(processed_ids, "review_id", "left_anti")
    )
    pending_reviews = repartition_if_small(reviews, "review_id").join(
        missing_ids, "review_id", "left_semi"
    )
    keywords = KeyphraseExtractor.ignoring(raw.stop_words).keywords(pending_reviews)
    table.append(keywords.withColumn("backfilled", F.lit(True)))
    return table.read().filter("backfilled").drop("backfilled")


def business_facts_from_text(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Store a keyphrase list for every review, then load the business facts from those lists."""
    raw = RawTables(spark, sources)
    warehouse = Warehouse(spark, target)
    reviews = raw.landed("raw_reviews")
    keyword_table = warehouse.table(KEYWORD_LISTS)
    keywords = KeyphraseExtractor.ignoring(raw.stop_words).keywords(reviews)
    keyword_table.publish(keyword_table.stage(keywords), BATCH_JOB_MARKER)
    return store_business_facts(warehouse, raw, reviews, keyword_table.read())


def _write_keyword_lists(keywords: DataFrame, target: str | None) -> DataFrame:
    output_dir = target or new_scratch_path(keywords.sparkSession, "keywords")
    sink_json(keywords, output_dir)
    return scan_json(keywords.sparkSession, output_dir, RAW_KEYWORDS)
