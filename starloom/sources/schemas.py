"""Explicit schemas for the raw inputs, avoiding an extra scan for schema inference."""

from starloom.spec import DOUBLE, INT, LONG, STRING, STRING_LIST, TIMESTAMP, record

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Opening-hours fields are ordered alphabetically by weekday in both sources and tables.
HOURS_COLUMNS = dict.fromkeys(sorted(WEEKDAYS), STRING)

USER_COLUMNS = {"user_id": STRING, "name": STRING, "member_since": TIMESTAMP}

REVIEW_COLUMNS = {
    "review_id": STRING,
    "user_id": STRING,
    "business_id": STRING,
    "date": TIMESTAMP,
    "stars": INT,
    "cool": INT,
    "funny": INT,
    "useful": INT,
}

RAW_BUSINESS = record(
    business_id=STRING,
    name=STRING,
    address=STRING,
    city=STRING,
    state=STRING,
    postal_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    is_open=LONG,
    categories=STRING,
    hours=record(**HOURS_COLUMNS),
)
RAW_CHECKINS = record(business_id=STRING, date=STRING)
RAW_USERS = record(**USER_COLUMNS)
RAW_REVIEWS = record(**REVIEW_COLUMNS, text=STRING)
RAW_TIPS = record(
    user_id=STRING,
    business_id=STRING,
    text=STRING,
    date=STRING,
    compliment_count=STRING,
)
RAW_KEYWORDS = record(review_id=STRING, keywords=STRING_LIST)
FEED_LINES = record(line_id=LONG, received_at=TIMESTAMP, line=STRING)
REVIEW_FEED = record(change_id=LONG, changed_at=TIMESTAMP, **REVIEW_COLUMNS)
USER_FEED = record(change_id=LONG, changed_at=TIMESTAMP, **USER_COLUMNS)
STOP_WORDS = record(word=STRING)

SCHEMAS = {
    "raw_business": RAW_BUSINESS,
    "raw_checkins": RAW_CHECKINS,
    "raw_users": RAW_USERS,
    "raw_reviews": RAW_REVIEWS,
    "raw_tips": RAW_TIPS,
    "raw_keywords": RAW_KEYWORDS,
    "business_feed": FEED_LINES,
    "late_business_feed": FEED_LINES,
    "user_feed": USER_FEED,
    "review_feed": REVIEW_FEED,
    "tip_feed": FEED_LINES,
    "stop_words": STOP_WORDS,
}
