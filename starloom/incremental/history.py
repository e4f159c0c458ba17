"""SCD Type 2 history for the business dimension, and point-in-time joins with facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.incremental.businesses import LINE_VERSION
from starloom.incremental.changes import CHANGE_VERSION, overlay_reviews, unseen_lines
from starloom.operators.as_of import with_version_as_of
from starloom.operators.combine import union_all
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import latest_per_key, number_rows, rank_in_group
from starloom.runtime import materialize
from starloom.sources.feeds import good_lines, parse_business_lines
from starloom.sources.raw import RawTables, SourcesLike
from starloom.sources.table import BatchId, StoredTable
from starloom.spec import INT, LONG, STRING, TIMESTAMP, TableSpec, record
from starloom.warehouse.dimensions import distinct_businesses
from starloom.warehouse.store import Warehouse

BUSINESS_VERSION_KEY = ["business_id", "version"]

# A change in any of these columns creates a new version of a business.
TRACKED_COLUMNS = {
    "name": STRING,
    "address": STRING,
    "city": STRING,
    "state": STRING,
    "is_open": LONG,
}

BUSINESS_RECORDS = TableSpec(
    "business_records",
    record(
        business_id=STRING,
        **TRACKED_COLUMNS,
        received_at=TIMESTAMP,
        line_id=LONG,
        delivery=INT
    ),
)
BUSINESS_HISTORY = TableSpec(
    "business_history",
    record(
        business_id=STRING,
        version=INT,
        **TRACKED_COLUMNS,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP
    ),
    primary_key=tuple(BUSINESS_VERSION_KEY),
)


def business_dim_history(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Update and return the history of each business's name, address, location and open status.

    Every record is stored once, even if unchanged, because a late-arriving record may fall between
    two identical ones. History is rewritten only for businesses with new records.
    """
    raw = RawTables(spark, sources)
    warehouse = Warehouse(spark, target)
    records = warehouse.table(BUSINESS_RECORDS)
    history = warehouse.table(BUSINESS_HISTORY)
    batch_id = _append_new_records(raw, records)
    affected = records.read()
    if history.exists():
        last_applied_batch = history.manifest().batches[batch_id.writer]
        changed_ids = distinct_businesses(
            affected.filter(F.col("delivery") > last_applied_batch)
        )
        affected = skew_aware_join(affected, changed_ids, ["business_id"], "left_semi")
    # Adding records never reduces the version count, so the upsert leaves no stale versions.
    history.merge(build_business_versions(affected), batch_id)
    return history.read()


def ratings_by_business_version(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Compute the review count and average rating for each business version's validity interval.

    This shows how relocating or renaming affected a rating. The business and review feeds are
    applied first. Reviews that predate a business's first version are excluded.
    """
    raw = RawTables(spark, sources)
    updates = good_lines(parse_business_lines(raw.business_feed, TRACKED_COLUMNS))
    records = materialize(
        union_all([updates, distinct_businesses(raw.business, *TRACKED_COLUMNS)])
    )
    versions = build_business_versions(records)
    changes = latest_per_key(raw.review_feed, ["review_id"], CHANGE_VERSION)
    reviews = (
        overlay_reviews(raw.reviews, changes)
        .select("review_id", "business_id", "date", "stars")
        .dropna(subset=["business_id", "date"])
    )
    ratings = (
        with_version_as_of(reviews, versions, "business_id", "date")
        .groupBy(*BUSINESS_VERSION_KEY)
        .agg(F.count("*").alias("review_count"), F.avg("stars").alias("average_stars"))
    )
    return versions.join(ratings, BUSINESS_VERSION_KEY, "left").fillna(
        {"review_count": 0}
    )


def build_business_versions(records: DataFrame) -> DataFrame:
    """Build numbered business versions with validity intervals from records in arrival order.

    Adjacent rows are compared with a self-join on row number instead of a window, so that a
    heavily skewed business is not processed by a single task.
    """
    state = F.struct("business_id", *TRACKED_COLUMNS)
    numbered = number_rows(records, ["business_id", *LINE_VERSION], "row")
    previous = numbered.select((F.col("row") + 1).alias("row"), state.alias("before"))
    changes = numbered.join(previous, "row", "left").filter(
        ~state.eqNullSafe(F.col("before"))
    )
    versions = rank_in_group(
        changes.select(
            "business_id",
            *TRACKED_COLUMNS,
            "row",
            F.col("received_at").alias("valid_from")
        ),
        ["business_id"],
        ["row"],
        "version",
    ).withColumn("version", F.col("version").cast("int"))
    end_times = versions.select(
        "business_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, BUSINESS_VERSION_KEY, "left").select(
        *BUSINESS_HISTORY.columns
    )


def _append_new_records(raw: RawTables, table: StoredTable) -> BatchId:
    """Append records that are not yet stored, tagged with the batch number; return the batch ID."""
    batch_id = BatchId(table.spec.name, table.manifest().version + 1)
    records = parse_business_lines(
        unseen_lines(raw.business_feed, table), TRACKED_COLUMNS
    )
    if not table.exists():
        records = union_all(
            [records, distinct_businesses(raw.business, *TRACKED_COLUMNS)]
        )
    table.append(records.withColumn("delivery", F.lit(batch_id.number)))
    return batch_id
