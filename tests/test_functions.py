"""Tests for column functions against hand-computed expected values."""

from pyspark.sql import functions as F

from starloom.functions.conversions import lenient_int, lenient_timestamp
from starloom.functions.measures import round_rating
from starloom.functions.text import (
    category_labels,
    has_min_words,
    letter_runs,
    normalized_phrases,
    phrase_words,
    word_count,
)
from starloom.runtime import create_literal_df
from tests.support import parse_timestamp


def assert_maps_cases(spark, function, cases, data_type="string"):
    """Assert that ``function`` returns the expected value for each (input, expected) case."""
    input_df = create_literal_df(
        spark, [(value,) for value, _ in cases], f"value {data_type}"
    )
    results = input_df.select("value", function(F.col("value"))).collect()
    assert [tuple(row) for row in results] == cases


def test_lenient_int_truncates_toward_zero_or_returns_null(either_spark):
    valid = [
        ("7", 7),
        (" +007 ", 7),
        ("1.9", 1),
        ("-1.9", -1),
        ("-2147483648.5", -(2**31)),
    ]
    invalid = ["2147483648", "1e3", "1.", ".5", "1,2", "1\n", "\t1", "٣", "-", "", None]
    assert_maps_cases(
        either_spark, lenient_int, valid + [(text, None) for text in invalid]
    )


def test_lenient_timestamp_preserves_wall_clock_time_or_returns_null(either_spark):
    valid = ["2021-03-14 02:30:00", " 2020-02-29 ", "0001-01-01", "9999-12-31 23:59:59"]
    invalid = [
        "2021-02-29",
        "2021-03-14 24:00:00",
        "2021-03-14 23:59:60",
        "0000-01-01",
        "2021-3-14",
    ]
    invalid += [
        "2021-03-14T02:30:00",
        "2021-03-14 02:30:00Z",
        "2021-03-14\n",
        "2021",
        "now",
        "",
        None,
    ]
    cases = [(text, parse_timestamp(text.strip())) for text in valid] + [
        (text, None) for text in invalid
    ]
    assert_maps_cases(either_spark, lenient_timestamp, cases)


def test_require_time_rejects_date_only_values(spark):
    cases = [
        ("2020-01-02", None),
        ("2020-01-02 00:00:00", parse_timestamp("2020-01-02")),
    ]
    assert_maps_cases(
        spark, lambda text: lenient_timestamp(text, require_time=True), cases
    )


def test_word_count_splits_on_unicode_whitespace(spark):
    cases = [(None, 0), ("", 0), (" \n", 0), (" a\xa0b　c\x1fd ", 4), ("a​b - 😋", 3)]
    assert_maps_cases(spark, word_count, cases)


def test_has_min_words_threshold_is_inclusive(spark):
    cases = [
        (None, False),
        ("longword " * 29, False),
        (" w " * 30, True),
        ("w" * 99, False),
    ]
    assert_maps_cases(spark, lambda text: has_min_words(text, 30), cases)


def test_letter_runs_are_lowercase_and_maximal(spark):
    cases = [
        ("It's top-NOTCH, 4ever É😋é", ["it", "s", "top", "notch", "ever", "é", "é"])
    ]
    assert_maps_cases(spark, letter_runs, cases)
    assert_maps_cases(
        spark, lambda text: letter_runs(text, 3), [("an Owl 𝒶𝒷 𝒶𝒷𝒸", ["owl", "𝒶𝒷𝒸"])]
    )


def test_category_labels_preserve_case(spark):
    assert_maps_cases(
        spark, category_labels, [("Bars, ,bars,Bars ,", ["Bars", "bars"]), (None, None)]
    )


def test_phrases_and_their_words_are_normalized(spark):
    phrases = [" Good  Pizza", None, "", "good pizza", "ok!"]
    assert_maps_cases(
        spark, normalized_phrases, [(phrases, ["good pizza", "ok!"])], "array<string>"
    )
    assert_maps_cases(
        spark,
        phrase_words,
        [(phrases, ["good", "pizza", "ok!"]), (None, [])],
        "array<string>",
    )


def test_ratings_round_half_up(spark):
    assert_maps_cases(
        spark, round_rating, [(41 / 40, 1.03), (13 / 3, 4.33), (None, None)], "double"
    )
