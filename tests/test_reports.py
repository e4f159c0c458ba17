"""Test an edge case of each report against hand-computed results."""

import json
from datetime import date

import pytest

from starloom.catalog import JOBS
from tests.support import assert_same_rows, parse_timestamp, write_inputs

MESA = {"business_id": "b", "state": "AZ", "city": "Mesa"}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given inputs (by default, one business in Mesa)."""

    def run_job(job_name, *args, **inputs):
        input_dir = write_inputs(
            tmp_path / job_name, **{"raw_business": [MESA], **inputs}
        )
        return JOBS[job_name](spark, input_dir, *args)

    return run_job


def reviews(*rows, **common_fields):
    """Build reviews r0, r1, ... from (date, stars) tuples with an optional dict of overrides."""
    return [
        {
            "review_id": f"r{n}",
            "business_id": "b",
            "date": day and parse_timestamp(day),
            "stars": stars,
        }
        | common_fields
        | dict(*overrides)
        for n, (day, stars, *overrides) in enumerate(rows)
    ]


def checkins(*timestamps):
    return [{"business_id": "b", "date": ", ".join(timestamps)}]


def make_keyword_records(*entries):
    return [{"review_id": f"r{n}", "keywords": phrases} for n, *phrases in entries]


def test_sunday_overnight_hours_extend_into_monday(report):
    businesses = [MESA | {"hours": {"sunday": "22:0-2:0"}}]
    checkin_rows = checkins(
        "2024-01-07 22:00:00", "2024-01-08 01:59:59", "2024-01-08 02:00:00"
    )
    result = report(
        "checkins_by_opening_hours", raw_business=businesses, raw_checkins=checkin_rows
    )
    assert_same_rows(result, [("b", 240, 2, 1)])


def test_hourly_profile_excludes_date_only_checkins(report):
    checkin_rows = checkins("2024-01-07 23:59:59", "2024-01-08 00:00:00", "2024-01-08")
    result = report("checkin_weekday_hour_profile", raw_checkins=checkin_rows)
    assert_same_rows(result, [("b", 7, 23, 1, 0.5), ("b", 1, 0, 1, 0.5)])


def test_weekly_rolling_window_spans_seven_days(report):
    result = report(
        "rolling_checkins",
        raw_checkins=checkins("2024-01-01", "2024-01-07", "2024-01-08"),
    )
    assert_same_rows(
        result.drop("business_id", "day"), [(1, 1, 1, 1), (1, 2, 2, 1), (1, 2, 3, 2)]
    )


def test_review_window_includes_day_seven_but_not_day_eight_or_review_date(report):
    checkin_rows = checkins(*[f"2024-01-{day:02}" for day in (2, 3, 10, 17, 17, 18)])
    result = report(
        "checkins_around_reviews",
        raw_checkins=checkin_rows,
        raw_reviews=reviews(("2024-01-10", 4)),
    )
    assert_same_rows(result, [("r0", "b", 4, 1, 2)])


def test_previous_stars_is_null_after_year_without_reviews(report):
    rows = reviews(("2019-12-31", 2), ("2020-01-01", 4), ("2022-01-01", None))
    result = report("business_rating_trend", raw_reviews=rows)
    expected = [(2019, None, 2.0), (2020, 2.0, 3.0), (2022, None, 3.0)]
    assert_same_rows(result.select("year", "previous_stars", "stars_to_date"), expected)


def test_inactive_months_are_zero_filled_across_year_boundary(report):
    inputs = {
        "raw_reviews": reviews(("2020-12-31", 5)),
        "raw_checkins": checkins("2021-02-01"),
    }
    expected = [
        (date(2020, 12, 1), 1, 0, 0),
        (date(2021, 1, 1), 0, 0, 0),
        (date(2021, 2, 1), 0, 0, 1),
    ]
    assert_same_rows(
        report("business_monthly_activity", **inputs).drop("business_id"), expected
    )


def test_zero_stars_count_in_average_but_not_in_rating_buckets(report):
    result = report(
        "business_scorecard", raw_reviews=reviews((None, 0), (None, 5), (None, None))
    )
    measures_df = result.select(
        "review_count", "stars_1", "stars_5", "average_stars", "tip_count"
    )
    assert_same_rows(measures_df, [(3, 0, 1, 2.5, 0)])


def test_category_deduplication_is_case_sensitive(report):
    inputs = {"raw_business": [MESA | {"categories": "Bars, Bars ,bars,"}] * 2}
    result = report(
        "category_year_ratings", raw_reviews=reviews(("2020-01-01", 3)), **inputs
    )
    assert_same_rows(result, [("Bars", 2020, 1, 1, 3.0), ("bars", 2020, 1, 1, 3.0)])
    assert_same_rows(
        report("load_business_categories", **inputs),
        [("b", 1, "Bars"), ("b", 2, "bars")],
    )


def test_state_rollup_counts_distinct_reviewers_across_cities(report):
    businesses = [MESA, MESA | {"business_id": "c", "city": "Ajo"}]
    rows = reviews(
        ("2020-01-01", 1), ("2020-01-01", 4, {"business_id": "c"}), user_id="u"
    )
    result = report("location_year_rollup", raw_business=businesses, raw_reviews=rows)
    assert_same_rows(
        result.filter("level = 'state'"), [("state", "AZ", None, 2020, 2, 2, 1, 2.5)]
    )


def test_business_ranking_requires_five_non_null_ratings(report):
    partially_rated = [
        ("2020-01-01", stars, {"business_id": "c"}) for stars in (5, 5, 5, 5, None)
    ]
    inputs = {"raw_business": [MESA, MESA | {"business_id": "c"}]}
    rows = reviews(*[("2020-01-01", 1)] * 5, *partially_rated)
    result = report("top_businesses_per_city", raw_reviews=rows, **inputs)
    assert_same_rows(result.select("position", "business_id"), [(1, "b")])


def test_words_and_phrases_are_counted_once_per_review(report):
    inputs = {
        "raw_reviews": reviews(*[(None, 2)] * 4, (None, 3)),
        "raw_keywords": make_keyword_records(
            (0, "Hot  OVEN ", "rare"), *[(n, "hot oven") for n in range(5)]
        ),
    }
    expected_words = [(1, "hot", 5, 2.2), (2, "oven", 5, 2.2), (3, "rare", 1, 2.0)]
    assert_same_rows(
        report("city_top_words", **inputs).drop("state", "city"), expected_words
    )
    assert_same_rows(
        report("phrase_rating_profile", **inputs), [("hot oven", 5, 1, 2.2, 0.8)]
    )


def test_rising_words_include_word_whose_share_exactly_doubles(report):
    rows = reviews(*[("2020-01-01", 5)] * 2, *[("2021-01-01", 5)] * 6)
    keywords = make_keyword_records((0, "exact nearly"), (1, "other"), (2, "exact"))
    keywords += make_keyword_records(*[(n, "exact nearly") for n in range(3, 8)])
    result = report("rising_words", raw_reviews=rows, raw_keywords=keywords)
    assert_same_rows(result, [(2021, "exact", 6, 1.0, 1, 0.5)])


def test_retention_excludes_reviews_before_signup_year(report):
    users = [
        {"user_id": user_id, "member_since": parse_timestamp("2020-12-31")}
        for user_id in "uv"
    ]
    rows = reviews(("2019-12-31", 5), ("2020-01-01", 5), ("2020-01-02", 5), user_id="u")
    result = report("user_cohort_retention", raw_users=users, raw_reviews=rows)
    assert_same_rows(result, [(2020, 2020, 2, 1, 2, 0.5)])


def test_thirty_word_review_is_not_counted_as_short(report):
    rows = reviews(
        *[(None, 5, {"text": "a " * word_count}) for word_count in (29, 30, 30)]
    )
    result = report("approx_review_length_quantiles", raw_reviews=rows[:2])
    assert_same_rows(result, [(None, 5, 2, 1, 29, 30, 30)])
    coverage_df = report(
        "keyphrase_coverage",
        raw_reviews=rows,
        raw_keywords=make_keyword_records((2,), (2,)),
    )
    assert_same_rows(coverage_df, [(None, 3, 2, 1, 1, 1)])


def test_frequent_word_threshold_is_inclusive(report):
    rows = reviews(("2020-01-01", 5), text="the oven, Oven and the crust of pies")
    stop_words = [{"word": "the"}, {"word": "and"}]
    result = report("approx_frequent_words", 2, raw_reviews=rows, stop_words=stop_words)
    assert_same_rows(result, [(2020, "oven", 2, 4)])


def test_preview_with_zero_limit_returns_all_reviews_with_null_dates_last(report):
    rows = reviews((None, 1), ("2021-01-01", 1), ("2020-01-01", 1))
    result = report("preview_first_reviews", 0, raw_reviews=rows)
    assert_same_rows(
        result.select("position", "review_id"), [(1, "r2"), (2, "r1"), (3, "r0")]
    )


def test_fact_totals_reconcile_with_source(report):
    rows = reviews(
        ("2020-01-01", 5), ("2020-01-01", 5, {"business_id": "gone"}), (None, 5)
    )
    result = report(
        "reconcile_fact_totals",
        raw_reviews=rows,
        raw_keywords=make_keyword_records((0,), (0,), (0,)),
    )
    assert_same_rows(result, [(2020, 2, 1, 2, 3, 2, 0), (None, 1, 1, 0, 0, 1, 0)])


def test_review_at_change_timestamp_joins_to_new_version(report):
    feed_record = {
        "line_id": 1,
        "received_at": parse_timestamp("2025-01-02"),
        "line": json.dumps(MESA | {"name": "New"}),
    }
    rows = reviews(("2025-01-01 23:59:59", 1), ("2025-01-02", 5))
    result = report(
        "ratings_by_business_version", business_feed=[feed_record], raw_reviews=rows
    )
    assert_same_rows(result.select("version", "average_stars"), [(1, 1.0), (2, 5.0)])


def test_detects_spelling_variants_with_unicode_whitespace(report):
    cities = ["San Luis", "San Luis", "San Luis", "san luis　", "SanLuis"]
    businesses = [
        MESA | {"business_id": str(n), "city": city} for n, city in enumerate(cities)
    ]
    result = report("city_spelling_variants", raw_business=businesses)
    assert_same_rows(
        result.select("city", "usual_city"), [(c, "San Luis") for c in cities[2:4]]
    )


def test_location_check_falls_back_to_state_for_tied_singleton_and_blank_cities(report):
    places = {
        "right": ("Tied", 33.2, -80.2),
        "swapped": ("Tied", -80.2, 33.2),
        "alone": ("Lonely", 10.0, 10.0),
        "blank": (" ", 33.1, -80.1),
        "blank too": (" ", 33.1, -80.3),
        "blank elsewhere": (" ", 36.0, -83.0),
    }
    businesses = [
        MESA
        | {"business_id": business_id, "city": city, "latitude": lat, "longitude": lon}
        for business_id, (city, lat, lon) in places.items()
    ]
    result = report("misplaced_businesses", raw_business=businesses).select(
        "business_id", "problem"
    )
    assert_same_rows(result, [("swapped", "swapped"), ("alone", "far_from_state")])
