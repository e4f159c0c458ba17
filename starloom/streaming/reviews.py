"""Streaming jobs that maintain ratings, user metrics, burst flags and keyphrases from reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import (
    is_low_rating,
    mean_stars,
    coalesce_zero,
    reaction_total,
    round_rating,
)
from starloom.incremental.changes import ReviewLedger, before_and_after
from starloom.keyphrases.extractor import KeyphraseExtractor
from starloom.keyphrases.jobs import BATCH_JOB_MARKER, KEYWORD_LISTS
from starloom.operators.combine import union_all
from starloom.runtime import cached
from starloom.sources.raw import RawTables, SourcesLike
from starloom.sources.schemas import RAW_REVIEWS, REVIEW_COLUMNS, REVIEW_FEED
from starloom.sources.table import BatchId
from starloom.spec import (
    DELETED,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    TableSpec,
    record,
)
from starloom.streaming.runner import (
    FileStreamSource,
    add_to_stored_totals,
    apply_batches,
    as_stream,
    run_stateful,
    upsert_aggregates,
)
from starloom.warehouse.reviews import (
    BUSINESS_YEAR,
    USER_YEAR,
    dated_reviews,
    yearly_rating_sums,
)
from starloom.warehouse.store import Warehouse

BUSINESS_YEAR_RATINGS = TableSpec(
    "business_year_ratings",
    record(
        business_id=STRING,
        year=INT,
        review_count=LONG,
        stars=DOUBLE,
        rated_count=LONG,
        star_sum=LONG,
    ),
    primary_key=tuple(BUSINESS_YEAR),
)

_SOURCE_REVIEWS = TableSpec("source_reviews", record(**REVIEW_COLUMNS))

USER_YEAR_REVIEWS = TableSpec(
    "user_year_reviews",
    record(
        user_id=STRING,
        year=INT,
        review_count=LONG,
        average_stars=DOUBLE,
        business_count=LONG,
        reactions_count=LONG,
    ),
    primary_key=tuple(USER_YEAR),
)

LOW_RATING_BURSTS = TableSpec(
    "low_rating_bursts",
    record(
        business_id=STRING, period_start=TIMESTAMP, review_count=LONG, low_count=LONG
    ),
    primary_key=("business_id", "period_start"),
)


def stream_business_year_ratings(
    spark: SparkSession,
    sources: SourcesLike,
    inbox: FileStreamSource,
    target: str | None = None,
) -> DataFrame:
    """Update and return yearly review counts and ratings per business from the change feed.

    Ratings are initialized from ``raw_reviews``. An update retracts the previous version's
    contribution, and a business-year with no remaining reviews is deleted. Source reviews are
    loaded once into keyed state, where each is looked up when its first change arrives.
    """
    raw = RawTables(spark, sources)
    table = Warehouse(spark, target).table(BUSINESS_YEAR_RATINGS)
    reviews_df = raw.landed_review_details()
    has_business = F.col("business_id").isNotNull()
    if not table.exists():
        initial_totals_df = yearly_rating_sums(reviews_df.filter(has_business))
        table.replace(initial_totals_df.withColumn("stars", mean_stars()))
    changes_df = inbox.read(spark, REVIEW_FEED)
    sign = F.col("sign")
    changed_ids_df = changes_df.select("review_id").dropDuplicates()
    originals_df = changed_ids_df.join(
        as_stream(reviews_df, table.companion(_SOURCE_REVIEWS)), "review_id"
    )

    def update_ratings(pending_df: DataFrame, batch_id: BatchId) -> None:
        deltas_df = (
            dated_reviews(before_and_after(pending_df).filter(has_business))
            .groupBy(*BUSINESS_YEAR)
            .agg(
                F.sum(sign).alias("review_count"),
                F.sum(F.when(F.col("stars").isNotNull(), sign)).alias("rated_count"),
                F.sum(sign.cast("long") * F.col("stars")).alias("star_sum"),
            )
        )
        derived_cols = {"stars": mean_stars(), DELETED: F.col("review_count") == 0}
        table.merge(
            add_to_stored_totals(table, deltas_df).withColumns(derived_cols), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId("stream", batch_number)
        is_change = F.col("change_id").isNotNull()
        ledger = ReviewLedger(batch_df.filter(~is_change), table)
        with cached(batch_df), cached(
            ledger.pending(batch_df.filter(is_change))
        ) as pending_df:
            # If the job stopped between the two commits, the replay only needs to update the ledger.
            if not table.has_applied(batch_id):
                update_ratings(pending_df, batch_id)
            ledger.record(pending_df)

    run_stateful(
        union_all([changes_df, originals_df]), inbox, table, process_batch, "append"
    )
    return table.read().select(*BUSINESS_YEAR, "review_count", "stars")


def stream_user_year_reviews(
    spark: SparkSession,
    sources: SourcesLike,
    inbox: FileStreamSource,
    target: str | None = None,
) -> DataFrame:
    """Update and return yearly review metrics for each known user from incoming reviews."""
    raw = RawTables(spark, sources)
    table = Warehouse(spark, target).table(USER_YEAR_REVIEWS)
    reviews_df = dated_reviews(inbox.read(spark, RAW_REVIEWS)).dropna(subset="user_id")
    # Streaming does not support distinct aggregations, so deduplicate first and then count.
    distinct_businesses_df = (
        reviews_df.select(*USER_YEAR, "business_id").dropna().dropDuplicates()
    )
    metrics_df = reviews_df.select(
        *USER_YEAR, "date", "stars", reaction_total().alias("reactions")
    )
    yearly_metrics_df = (
        union_all([metrics_df, distinct_businesses_df])
        .groupBy(*USER_YEAR)
        .agg(
            F.count("date").alias("review_count"),
            coalesce_zero(round_rating(F.avg("stars"))).alias("average_stars"),
            F.count("business_id").alias("business_count"),
            coalesce_zero(F.sum("reactions")).alias("reactions_count"),
        )
    )
    upsert_aggregates(
        yearly_metrics_df, inbox, table, matching=raw.users.select("user_id")
    )
    return table.read()


def stream_low_rating_bursts(
    spark: SparkSession,
    inbox: FileStreamSource,
    target: str | None = None,
    min_low: int = 5,
) -> DataFrame:
    """Flag and return the 24-hour windows in which a business receives a burst of low ratings.

    Windows slide every six hours. A window is flagged while at least ``min_low`` of its ratings,
    and at least half of them, are low, so a late-arriving review can set or clear a flag.
    """
    table = Warehouse(spark, target).table(LOW_RATING_BURSTS)
    key_cols = list(LOW_RATING_BURSTS.primary_key)
    window_counts_df = (
        inbox.read(spark, RAW_REVIEWS)
        .select("business_id", "date", "stars")
        .dropna()
        # Repartition so the task reading a file does not hold four windows for each of its reviews.
        .repartition("business_id", "date")
        .groupBy("business_id", F.window("date", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(is_low_rating()).alias("low_count"),
        )
        .withColumn("period_start", F.col("window.start"))
        # low_count never decreases, so a window below the threshold has never been flagged.
        .filter(F.col("low_count") >= min_low)
    )
    is_deleted = (2 * F.col("low_count") < F.col("review_count")).alias(DELETED)
    flags_df = window_counts_df.select(
        *key_cols, "review_count", "low_count", is_deleted
    )
    upsert_aggregates(flags_df, inbox, table)
    return table.read()


def stream_review_keyphrases(
    spark: SparkSession,
    sources: SourcesLike,
    inbox: FileStreamSource,
    target: str | None = None,
) -> DataFrame:
    """Append a keyphrase list for each incoming review and return all stored lists.

    Reviews that already have a list written by a batch job are skipped.
    """
    table = Warehouse(spark, target).table(KEYWORD_LISTS)
    extractor = KeyphraseExtractor.ignoring(RawTables(spark, sources).stop_words)

    def process_batch(reviews_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_applied(BATCH_JOB_MARKER):
            processed_ids_df = (
                table.read(matching=reviews_df.select("review_id"))
                .select("review_id")
                .distinct()
            )
            reviews_df = reviews_df.join(processed_ids_df, "review_id", "left_anti")
        table.append(extractor.keywords(reviews_df), batch_id)

    apply_batches(
        inbox.read(spark, RAW_REVIEWS).select("review_id", "text"),
        inbox,
        table,
        process_batch,
    )
    return table.read()
