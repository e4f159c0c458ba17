"""Job that upserts the review change feed into the reviews table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.incremental.changes import CHANGE_VERSION, VERSIONED_REVIEWS, newer_than
from starloom.runtime import ScratchSpace
from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse.model import REVIEWS
from starloom.warehouse.store import Warehouse


def upsert_reviews(
    spark: SparkSession,
    sources: SourcesLike,
    target: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the latest change for each review and return the stored table.

    If the table does not exist, it is initialized from ``raw_reviews``. The feed is applied in
    arrival order in up to ``batches`` atomic commits, so a failure loses at most one batch of work.
    Existing rows are looked up once for all batches. Foreign keys are not validated, since a review
    may arrive before its user or business.
    """
    raw = RawTables(spark, sources)
    table = Warehouse(spark, target).table(VERSIONED_REVIEWS)
    if not table.exists():
        table.replace(raw.reviews.select(*REVIEWS.columns))
    feed = raw.landed("review_feed")
    change_id = F.col("change_id")
    with ScratchSpace() as scratch:
        existing = scratch.keep(
            table.read(matching=feed.select("review_id").distinct())
        )
        for min_id, max_id in _split_change_id_ranges(feed, batches):
            updates = newer_than(
                existing, feed.filter(change_id <= max_id), "review_id", CHANGE_VERSION
            )
            table.merge(updates.filter(change_id >= min_id).select(*table.spec.columns))
    return table.read().drop("changed_at")


def _split_change_id_ranges(feed: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Return the inclusive bounds of equal-width ``change_id`` ranges covering the whole feed."""
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    min_id, max_id = feed.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return []
    width = (max_id - min_id) // batches + 1
    return [
        (start, min(start + width - 1, max_id))
        for start in range(min_id, max_id + 1, width)
    ]
