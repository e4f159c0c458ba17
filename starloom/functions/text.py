"""Tokenization and normalization of review texts, keyphrases and category labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: Unicode whitespace (with the (?U) flag) and U+001C to U+001F.
_SEPARATORS = r"\s\x1c-\x1f"


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"(?U)[^{_SEPARATORS}]+")), F.lit(0))


def has_min_words(text: Column, min_words: int) -> Column:
    """Check whether ``word_count`` is at least ``min_words`` without counting every word."""
    pattern = rf"(?U)\A(?:[{_SEPARATORS}]*+[^{_SEPARATORS}]++){{{min_words}}}+"
    return text.isNotNull() & text.rlike(pattern)


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, rf"(?U)[{_SEPARATORS}]+", " "))


def letter_runs(text: Column, min_letters: int = 1) -> Column:
    """Lowercase the text and extract maximal runs of at least ``min_letters`` letters, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{{min_letters},}}"), 0)


def category_labels(categories: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty labels."""
    return _distinct_nonempty(
        F.transform(F.split(categories, ","), lambda label: F.trim(label))
    )


def phrase_words(phrases: Column) -> Column:
    """Split an array of phrases into distinct lowercased words."""
    return _distinct_nonempty(F.split(F.lower(F.concat_ws(" ", phrases)), " "))


def normalized_phrases(phrases: Column) -> Column:
    """Lowercase phrases, normalize their spacing, and drop duplicates and empty strings."""

    def normalize(phrase: Column) -> Column:
        return F.concat_ws(" ", F.array_remove(F.split(F.lower(phrase), " "), ""))

    return _distinct_nonempty(F.transform(phrases, normalize))


def _distinct_nonempty(values: Column) -> Column:
    return F.array_distinct(F.array_remove(values, ""))
