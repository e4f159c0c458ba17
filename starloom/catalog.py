"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.incremental import businesses as business_changes
from starloom.incremental import facts as fact_changes
from starloom.incremental import history, update
from starloom.incremental import reviews as review_changes
from starloom.incremental import tips as tip_changes
from starloom.keyphrases import jobs as keyphrases
from starloom.models import forecast, ratings, recommendations, segments, stars, topics
from starloom.plans import (
    build,
    categories,
    database,
    feeds,
    loads,
    maintenance,
    readback,
    sync,
)
from starloom.quality import coverage, keys, losses, places
from starloom.reports import (
    businesses,
    checkins,
    locations,
    neighbors,
    texts,
    users,
    words,
)
from starloom.streaming import activity as activity_streams
from starloom.streaming import reviews as review_streams

Job = Callable[..., DataFrame]

_ALL: tuple[Job, ...] = (
    build.build_warehouse,
    build.resume_warehouse_load,
    readback.load_from_database_and_files,
    update.update_warehouse,
    update.release_quarantined_rows,
    maintenance.reset_warehouse,
    maintenance.describe_warehouse,
    maintenance.compact_warehouse,
    loads.load_business_dim,
    loads.load_geolocation_dim,
    loads.business_location_bridge,
    loads.load_users,
    loads.load_daily_checkins,
    loads.load_tips,
    loads.load_reviews,
    loads.business_year_phrases,
    loads.load_business_facts,
    loads.load_user_facts,
    categories.load_business_categories,
    feeds.parse_business_json,
    feeds.parse_tip_csv,
    database.publish_warehouse_to_database,
    sync.publish_stored_tables,
    sync.sync_warehouse_to_database,
    database.reset_database,
    database.copy_reviews_between_databases,
    keyphrases.review_word_counts,
    keyphrases.score_review_keyphrases,
    keyphrases.extract_review_keyphrases,
    keyphrases.convert_keyword_files,
    keyphrases.backfill_missing_keyphrases,
    keyphrases.business_facts_from_text,
    business_changes.upsert_business_dim,
    business_changes.extend_geolocation_dim,
    history.business_dim_history,
    history.ratings_by_business_version,
    review_changes.upsert_reviews,
    tip_changes.append_new_tips,
    fact_changes.refresh_business_facts,
    fact_changes.refresh_user_facts,
    activity_streams.stream_daily_checkins,
    activity_streams.stream_tip_counts,
    review_streams.stream_business_year_ratings,
    review_streams.stream_user_year_reviews,
    review_streams.stream_low_rating_bursts,
    review_streams.stream_review_keyphrases,
    keys.primary_key_violations,
    keys.foreign_key_violations,
    losses.unconvertible_values,
    losses.tip_drop_reasons,
    losses.reconcile_fact_totals,
    coverage.profile_source_columns,
    coverage.keyphrase_coverage,
    places.city_spelling_variants,
    places.misplaced_businesses,
    businesses.business_rating_trend,
    businesses.category_year_ratings,
    businesses.business_scorecard,
    businesses.business_monthly_activity,
    locations.location_year_rollup,
    locations.top_businesses_per_city,
    locations.approx_reviewers_by_location,
    neighbors.nearby_competitors,
    neighbors.business_districts,
    neighbors.also_reviewed_businesses,
    users.user_facts_all_years,
    users.top_reviewers_per_year,
    users.user_cohort_retention,
    words.ranked_business_words,
    words.city_top_words,
    words.rising_words,
    words.phrase_rating_profile,
    texts.preview_first_reviews,
    texts.approx_review_length_quantiles,
    texts.approx_frequent_words,
    checkins.checkin_weekday_hour_profile,
    checkins.rolling_checkins,
    checkins.checkins_around_reviews,
    checkins.checkins_by_opening_hours,
    ratings.adjusted_business_ratings,
    stars.predict_review_stars,
    recommendations.recommend_businesses,
    segments.segment_users,
    forecast.forecast_monthly_checkins,
    topics.review_topics,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL}
