"""Test model outputs against exact solutions, held-out data and expected invariants."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest

from starloom.models.forecast import forecast_monthly_checkins
from starloom.models.ratings import adjusted_business_ratings
from starloom.models.recommendations import recommend_businesses
from starloom.models.segments import segment_users
from starloom.models.stars import predict_review_stars
from starloom.models.topics import review_topics
from starloom.reports.locations import approx_reviewers_by_location
from tests import brute_force
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_sorted_rows,
    run_shared_sql,
    write_inputs,
)

TRAINING_INTERACTIONS_SQL = """
    SELECT DISTINCT user_id, business_id, is_open
    FROM dated_reviews JOIN raw_users USING (user_id) JOIN businesses USING (business_id)
    WHERE year < 2024
"""


def query_rows(input_dir, sql):
    return collect_sorted_rows(run_shared_sql(input_dir, sql))


def test_adjusted_ratings_converge_to_exact_solution(either_spark, awkward):
    ratings = query_rows(awkward, "SELECT user_id, business_id, stars FROM raw_reviews")
    ratings = [rating for rating in ratings if None not in rating]
    result = collect_sorted_rows(adjusted_business_ratings(either_spark, awkward))
    expected = brute_force.adjusted_stars(ratings, penalty=5)
    assert {row[0]: row[3] for row in result} == pytest.approx(expected, abs=1e-6)
    for business, count, mean, _ in result:
        stars = [rating[2] for rating in ratings if rating[1] == business]
        assert (count, mean) == (len(stars), pytest.approx(np.mean(stars)))


def test_predicted_stars_beat_mean_baseline_on_holdout(spark, sample):
    train_filter = "year(date) < 2024 AND stars BETWEEN 1 AND 5"
    from_clause = "FROM raw_reviews WHERE text IS NOT NULL AND"
    ((mean,),) = query_rows(sample, f"SELECT avg(stars) {from_clause} {train_filter}")
    holdout = query_rows(
        sample, f"SELECT review_id, stars {from_clause} ({train_filter}) IS NOT TRUE"
    )
    result = collect_sorted_rows(predict_review_stars(spark, sample))
    assert_same_rows([row[:2] for row in result], holdout)
    assert all(1 <= predicted <= 5 for _, _, predicted in result)
    stars, predicted = np.array([row[1:] for row in result if row[1]]).T
    assert np.linalg.norm(stars - predicted) <= 0.75 * np.linalg.norm(stars - mean)


@pytest.mark.parametrize(("year", "predicted"), [(2020, 5.0), (2024, 3.0)])
def test_predictions_with_zero_or_one_training_example(
    spark, tmp_path, year, predicted
):
    reviews = [
        {
            "review_id": "rated",
            "date": parse_timestamp(f"{year}-01-01"),
            "stars": 5,
            "text": "fine",
        },
        {"review_id": "blank", "text": " "},
        {"review_id": "textless"},
    ]
    result = predict_review_stars(spark, write_inputs(tmp_path, raw_reviews=reviews))
    assert_same_rows(
        result.filter("review_id <> 'rated'"), [("blank", None, predicted)]
    )


def unseen_candidates(input_dir):
    """Return the unseen open businesses for each user in the training set, most popular first."""
    interactions = query_rows(input_dir, TRAINING_INTERACTIONS_SQL)
    seen_by_user = defaultdict(set)
    for user, business, _ in interactions:
        seen_by_user[user].add(business)
    popularity = Counter(
        business for _, business, is_open in interactions if is_open == 1
    )
    ranked = sorted(popularity, key=lambda business: (-popularity[business], business))
    return {
        user: [item for item in ranked if item not in seen]
        for user, seen in seen_by_user.items()
    }


def test_recommends_up_to_ten_unseen_businesses_per_reviewer(either_spark, awkward):
    candidates = unseen_candidates(awkward)
    recommendations = defaultdict(dict)
    for user, position, business in collect_sorted_rows(
        recommend_businesses(either_spark, awkward)
    ):
        recommendations[user][business] = position
    assert set(recommendations) <= set(candidates)
    for user, unseen in candidates.items():
        assert set(recommendations[user]) <= set(unseen)
        assert sorted(recommendations[user].values()) == list(
            range(1, min(len(unseen), 10) + 1)
        )


def test_recommendations_beat_popularity_baseline(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    holdout = set(
        query_rows(
            input_dir,
            "SELECT user_id, business_id FROM dated_reviews WHERE year >= 2024",
        )
    )
    baseline = {
        (user, item)
        for user, ranked in unseen_candidates(input_dir).items()
        for item in ranked[:10]
    }
    recommended = set(
        collect_sorted_rows(recommend_businesses(spark, input_dir).drop("position"))
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) >= 1.8 * len(baseline & holdout)


def test_segments_converge_to_compact_clusters(spark, sample):
    profiles_sql = """
        SELECT user_id, count(*), avg(stars), greatest(sum(cool + funny + useful), 0)::BIGINT
        FROM raw_reviews JOIN raw_users USING (user_id) WHERE stars IS NOT NULL GROUP BY ALL
    """
    result = collect_sorted_rows(segment_users(spark, sample))
    assert_same_rows([row[:4] for row in result], query_rows(sample, profiles_sql))
    count, stars, reactions, segment = np.array([row[1:] for row in result]).T
    points = np.c_[np.log1p(count), stars, np.log1p(reactions / count)]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) == {0, 1, 2, 3, 4}
    centroids = np.array([points[segment == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segment) >= 0.98
    assert (
        distances[np.arange(len(points)), segment.astype(int)].sum()
        <= 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_up_to_k_distinct_profiles_get_one_segment_each(
    spark, tmp_path, distinct_points
):
    users = [{"user_id": f"u{n}"} for n in range(40)]
    reviews = [
        user | {"stars": min(n + 1, distinct_points)} for n, user in enumerate(users)
    ]
    result = segment_users(
        spark, write_inputs(tmp_path, raw_users=users, raw_reviews=reviews)
    )
    pairs = set(collect_sorted_rows(result.select("average_stars", "segment")))
    assert len(pairs) == len({segment for _, segment in pairs}) == distinct_points


def test_forecasts_beat_seasonal_naive_baseline(spark, sample):
    actuals_sql = """
        SELECT business_id, m::INT, count(*) FILTER (year(time) = 2024 AND month(time) = m),
            count(*) FILTER (year(time) = 2023 AND month(time) = m)
        FROM checkins, range(1, 13) AS months (m)
        GROUP BY ALL HAVING bool_or(year(time) = 2023)
    """
    result = collect_sorted_rows(forecast_monthly_checkins(spark, sample))
    assert_same_rows([row[:4] for row in result], query_rows(sample, actuals_sql))
    actual, prior_year, forecast = np.array([row[2:] for row in result]).T
    assert forecast.min() >= 0
    assert np.abs(forecast - actual).mean() <= 0.85 * np.abs(prior_year - actual).mean()


def test_forecast_uses_level_since_opening_without_data_leakage(spark, tmp_path):
    def make_checkin_record(business, year, months, count):
        days = [f"{year}-{month:02}-01" for month in months] * count
        return {"business_id": business, "date": ",".join(days)}

    rows = [
        make_checkin_record("old", year, range(1, 13), 1000)
        for year in (2021, 2022, 2023)
    ]
    rows += [
        make_checkin_record("new", 2023, [10, 11, 12], 7),
        make_checkin_record("new", 2024, [1], 5000),
    ]
    result = forecast_monthly_checkins(spark, write_inputs(tmp_path, raw_checkins=rows))
    assert {row.forecast for row in result.filter("business_id = 'new'").collect()} == {
        7.0
    }


def test_topics_separate_business_categories(spark, tmp_path):
    rng = Random(2)
    vocabs = [
        ["pizza", "crust", "oven", "sauce"],
        ["brake", "tire", "engine", "clutch"],
    ]
    reviews = [{"review_id": f"r{n}", "business_id": f"b{n % 40}"} for n in range(600)]
    keywords = [
        {
            "review_id": f"r{n}",
            "keywords": ["Good staff", None, *rng.sample(vocabs[n % 2], 2)],
        }
        for n in range(600)
    ]
    input_dir = write_inputs(tmp_path, raw_reviews=reviews, raw_keywords=keywords)
    distributions = defaultdict(list)
    for business, _, share, words in collect_sorted_rows(
        review_topics(spark, input_dir, topics=2)
    ):
        distributions[int(business[1:])].append((share, words))
    assert len(distributions) == 40
    for business_index, distribution in distributions.items():
        share, words = max(distribution)
        assert sum(weight for weight, _ in distribution) == pytest.approx(1)
        assert share > 0.8 and set(words[:4]) == set(vocabs[business_index % 2])


def test_topics_handle_large_vocabulary_without_collisions(spark, tmp_path):
    words = ["".join(letters) for letters in product("abcdefghijklmnop", repeat=4)]
    Random(3).shuffle(words)
    vocabs = words[:26_000], words[26_000:52_000]
    reviews = [{"review_id": f"r{n}", "business_id": f"b{n}"} for n in range(6)]
    keywords = [
        {"review_id": f"r{n}", "keywords": vocabs[n % 2][2000 * (n // 2) :]}
        for n in range(6)
    ]
    input_dir = write_inputs(tmp_path, raw_reviews=reviews, raw_keywords=keywords)
    dominant_topics = (
        review_topics(spark, input_dir, topics=2).filter("share > 0.9").collect()
    )
    assert len(dominant_topics) == 6
    assert all(
        {*row.topic_words} <= {*vocabs[int(row.business_id[1:]) % 2]}
        for row in dominant_topics
    )


@pytest.mark.parametrize("inputs", ["sample", "awkward"])
def test_approx_reviewer_counts_are_within_tolerance(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    exact_counts_sql = """
        SELECT state, city, year, count(*), count(DISTINCT user_id)
        FROM dated_reviews JOIN located USING (business_id) WHERE user_id IS NOT NULL
        GROUP BY state, CUBE (city, year)
    """
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(approx_reviewers_by_location(spark, input_dir))
    }
    expected = {row[:4]: row[4] for row in query_rows(input_dir, exact_counts_sql)}
    assert estimates == pytest.approx(expected, rel=0.03)
