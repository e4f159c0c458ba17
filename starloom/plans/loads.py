"""Jobs that load one warehouse table each.

Each job validates types and keys, overwrites its table at ``target``, quarantines malformed lines
and rows that violate a key constraint, and logs how many rows it wrote. Foreign keys are checked
against the raw inputs, so the jobs can run in any order. Some jobs return the *offered* rows: all
rows submitted to the load, including the quarantined ones.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse import model
from starloom.warehouse.business_facts import business_facts, business_years
from starloom.warehouse.checkins import extract_checkins
from starloom.warehouse.dimensions import business_bridge, business_dim, geolocation_dim
from starloom.warehouse.store import Warehouse
from starloom.warehouse.tips import extract_tips, filter_valid_tips
from starloom.warehouse.user_facts import user_facts

log = logging.getLogger(__name__)

_MAX_IDS_IN_WARNING = 10


def load_business_dim(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Load the deduplicated business dimension, with one opening-hours column per weekday.

    Duplicates are quarantined, and a sample of their ids is logged as a warning.
    """
    raw = RawTables(spark, sources)
    table = Warehouse(spark, target).load(
        model.BUSINESS, business_dim(raw.business), raw
    )
    rejected_count = table.manifest().rejected_rows
    if rejected_count:
        sample_rows = table.rejected().select("business_id").take(_MAX_IDS_IN_WARNING)
        ids = {row.business_id for row in sample_rows}
        log.warning(
            "business: %d rows are broken or repeated, such as %s", rejected_count, ids
        )
    return table.read()


def load_geolocation_dim(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Load each distinct pair of state and non-empty city, assigning ids in sorted order.

    Once facts at ``target`` reference the stored ids, those are preserved and only new locations
    are added.
    """
    business = RawTables(spark, sources).business
    warehouse = Warehouse(spark, target)
    if not warehouse.table(model.BUSINESS_FACTS).read().isEmpty():
        return warehouse.add_locations(business)
    return warehouse.load(model.GEOLOCATION, geolocation_dim(business)).read()


def business_location_bridge(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Map each business that has a city and a state to its location id."""
    business = RawTables(spark, sources).business
    return business_bridge(business, geolocation_dim(business))


def load_users(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Load the user dimension, unchanged, from files or from a database table."""
    raw = RawTables(spark, sources)
    return (
        Warehouse(spark, target).load(model.USERS, raw.landed("raw_users"), raw).read()
    )


def load_daily_checkins(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Load check-in counts per business and day; return both loaded and quarantined rows.

    Rows with an unknown business or a null day (from unparseable timestamps) are quarantined.
    """
    raw = RawTables(spark, sources)
    checkins = extract_checkins(raw.checkins)
    return (
        Warehouse(spark, target)
        .load(model.CHECKINS, checkins, raw, business=raw.business)
        .offered()
    )


def load_tips(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Load the tips that have an author and a business with a location.

    Tips by unknown authors are quarantined. Returns both loaded and quarantined rows.
    """
    raw = RawTables(spark, sources)
    tips = extract_tips(raw.tips, raw.business)
    warehouse = Warehouse(spark, target)
    return warehouse.load(
        model.TIPS, tips, raw, business=raw.business, users=raw.users
    ).offered()


def load_reviews(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Load the reviews without their text; return both loaded and quarantined rows.

    The source may be files or a database table. Reviews that reference unknown users or businesses
    are quarantined; a null user or business is allowed.
    """
    raw = RawTables(spark, sources)
    reviews = raw.landed_review_details()
    warehouse = Warehouse(spark, target)
    return warehouse.load(
        model.REVIEWS, reviews, raw, business=raw.business, users=raw.users
    ).offered()


def business_year_phrases(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Aggregate by business and year: review count, mean rating and all distinct phrases."""
    raw = RawTables(spark, sources)
    return business_years(raw.landed_review_details(), raw.landed("raw_keywords"))


def load_business_facts(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Load the yearly business facts: location, review volume, mean rating and top words."""
    raw = RawTables(spark, sources)
    reviews = raw.landed_review_details()
    keywords = raw.landed("raw_keywords")
    return store_business_facts(Warehouse(spark, target), raw, reviews, keywords)


def store_business_facts(
    warehouse: Warehouse, raw: RawTables, reviews: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Build, validate and write the business facts from the given inputs; return the stored rows.

    Missing locations are added to the stored location dimension first, and the facts use its ids.
    """
    parents = {
        "business": raw.business,
        "geolocation": warehouse.add_locations(raw.business),
    }
    facts = business_facts(business_bridge(**parents), reviews, keywords)
    return warehouse.load(model.BUSINESS_FACTS, facts, raw, **parents).read()


def load_user_facts(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Load the yearly user facts; return both loaded and quarantined rows.

    A user with undated reviews or no reviews gets a row with a null year, which violates the
    primary key and is quarantined.
    """
    raw = RawTables(spark, sources)
    users = raw.landed("raw_users")
    tips = filter_valid_tips(raw.landed("raw_tips", without=["text"]), raw.business)
    facts = user_facts(users, raw.landed_review_details(), tips)
    return (
        Warehouse(spark, target).load(model.USERS_FACTS, facts, users=users).offered()
    )
