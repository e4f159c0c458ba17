"""Test that the most common words match an exact count, regardless of the initial estimate."""

import random
from collections import Counter

import pytest

from starloom.llm.common_words import most_common_words
from starloom.runtime import create_literal_df
from tests.llm.support import generate_prose, with_clashing_columns


def expected_top_words(texts, k):
    word_counts = Counter(
        word for text in texts for word in (text or "").lower().split()
    )
    words_with_letters = [
        item for item in word_counts.items() if any(map(str.isalpha, item[0]))
    ]
    return sorted(words_with_letters, key=lambda item: (-item[1], item[0]))[:k]


@pytest.mark.parametrize("guess_fraction", [0.0, 0.3, 1.0])
def test_top_words_are_independent_of_guess_fraction(spark, guess_fraction):
    rng = random.Random(0)
    texts_by_lang = {
        "usual": [generate_prose(rng, 100) for _ in range(40)],
        "one_text_decides": [
            *(generate_prose(rng, 30) for _ in range(40)),
            "Rare " * 500,
        ],
        "tied": [f"w{index} 1 2 3" for index in range(300)],
        None: ["only two", "only 2", None, ""],
    }
    rows = [(lang, text) for lang, texts in texts_by_lang.items() for text in texts] + [
        ("unwanted", "only")
    ]
    docs = with_clashing_columns(
        create_literal_df(spark, rows, "lang string, text string")
    )
    actual = most_common_words(
        docs, [*texts_by_lang, "absent"], 5, guess_fraction=guess_fraction
    )
    expected = {
        lang: expected_top_words(texts, 5) for lang, texts in texts_by_lang.items()
    } | {"absent": []}
    assert {lang: list(counts.items()) for lang, counts in actual.items()} == expected
