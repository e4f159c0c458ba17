"""The star schema: three dimensions, three detail tables and two yearly fact tables."""

from starloom.sources.schemas import HOURS_COLUMNS, RAW_USERS, REVIEW_COLUMNS
from starloom.spec import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    STRING_LIST,
    TIMESTAMP,
    ForeignKey,
    Partitioning,
    TableSpec,
    record,
)

BUSINESS = TableSpec(
    "business",
    record(
        business_id=STRING,
        address=STRING,
        categories=STRING,
        is_open=LONG,
        latitude=DOUBLE,
        longitude=DOUBLE,
        name=STRING,
        postal_code=STRING,
        **HOURS_COLUMNS,
    ),
    primary_key=("business_id",),
)

GEOLOCATION = TableSpec(
    "geolocation",
    record(geolocation_id=INT, state=STRING, city=STRING),
    primary_key=("geolocation_id",),
    generated_key=True,
)

USERS = TableSpec("users", RAW_USERS, primary_key=("user_id",))

CHECKINS = TableSpec(
    "checkins",
    record(business_id=STRING, date=TIMESTAMP, checkins_count=INT),
    primary_key=("business_id", "date"),
    foreign_keys=(ForeignKey("business_id", "business", skewed=False),),
    grouped_by_key=True,
    partition_by=Partitioning.by_year("date"),
)

TIPS = TableSpec(
    "tips",
    record(
        tip_id=LONG,
        business_id=STRING,
        compliment_count=INT,
        date=TIMESTAMP,
        text=STRING,
        user_id=STRING,
    ),
    primary_key=("tip_id",),
    foreign_keys=(
        ForeignKey("business_id", "business"),
        ForeignKey("user_id", "users"),
    ),
    generated_key=True,
)

REVIEWS = TableSpec(
    "reviews",
    record(**REVIEW_COLUMNS),
    primary_key=("review_id",),
    foreign_keys=(
        ForeignKey("business_id", "business"),
        ForeignKey("user_id", "users"),
    ),
)

BUSINESS_FACTS = TableSpec(
    "business_facts",
    record(
        business_id=STRING,
        geolocation_id=INT,
        year=INT,
        review_count=LONG,
        stars=DOUBLE,
        keywords=STRING_LIST,
    ),
    primary_key=("business_id", "geolocation_id", "year"),
    foreign_keys=(
        ForeignKey("business_id", "business", skewed=False),
        ForeignKey("geolocation_id", "geolocation"),
    ),
    grouped_by_key=True,
)

USERS_FACTS = TableSpec(
    "users_facts",
    record(
        user_id=STRING,
        year=INT,
        review_count=LONG,
        average_stars=DOUBLE,
        business_count=LONG,
        reactions_count=LONG,
        compliment_count=LONG,
        tip_count=LONG,
    ),
    primary_key=("user_id", "year"),
    foreign_keys=(ForeignKey("user_id", "users", skewed=False),),
    grouped_by_key=True,
)

# Tables within a stage depend only on earlier stages, so they can be loaded in parallel.
LOAD_STAGES = (
    (BUSINESS, GEOLOCATION, USERS),
    (CHECKINS, TIPS),
    (REVIEWS, BUSINESS_FACTS, USERS_FACTS),
)

# All tables in dependency order.
TABLES = tuple(spec for stage in LOAD_STAGES for spec in stage)

# Maps each table to the raw input whose malformed records go to its quarantine.
INPUT_OF_TABLE = {
    "business": "raw_business",
    "users": "raw_users",
    "checkins": "raw_checkins",
    "tips": "raw_tips",
    "reviews": "raw_reviews",
    "business_facts": "raw_keywords",
}
