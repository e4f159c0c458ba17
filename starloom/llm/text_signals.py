"""Per-text statistics, implemented as built-in column expressions that need no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.corpus import WORD, let

REPEAT_WINDOW = 5

# Bins of the character histogram; an extra bin counts all other characters in the words.
CHARACTER_CLASSES = {
    "lower case and caseless letters": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "digits": r"\p{N}+",
    "markup symbols": r"[#*$%&|<>]+",
    "punctuation": r"\p{P}+",
}
SYMBOL_CLASS = list(CHARACTER_CLASSES).index("markup symbols")


def character_counts(words: Column) -> Column:
    """Count the words' code points per character class, with a final bin for unmatched ones.

    Classes are stripped in sequence, so only the first pattern scans the full text.
    """

    def tally(text: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(text))
        return let(
            F.regexp_replace(text, patterns[0], ""),
            lambda remaining: F.array_prepend(
                tally(remaining, patterns[1:]), F.length(text) - F.length(remaining)
            ),
        )

    return let(
        F.concat_ws("", words), lambda text: tally(text, [*CHARACTER_CLASSES.values()])
    )


def total(counts: Column) -> Column:
    """Sum an array of counts."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD)
    )
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def count_letterless_words(words: Column) -> Column:
    """Count the words that contain no letters, such as numbers and punctuation."""
    padded_text = F.concat(F.lit(" "), F.concat_ws(" ", words), F.lit(" "))
    return F.regexp_count(padded_text, F.lit(r" [^\p{L} ]++(?= )"))


def word_counts(words: Column, vocabulary: list[str]) -> Column:
    """Return a map of case-insensitive counts for a small vocabulary, omitting absent words."""
    # Lowercasing non-ASCII text is expensive and never shortens a word, so skip longer words.
    max_length = max(map(len, vocabulary), default=0)
    matches = F.filter(
        words,
        lambda word: (F.length(word) <= max_length) & F.lower(word).isin(vocabulary),
    )

    def run_length_encode(ordered: Column) -> Column:
        def build_map(ends: Column) -> Column:
            def build_entry(end: Column, i: Column) -> Column:
                return F.struct(
                    ordered[end], end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
                )

            return F.map_from_entries(F.transform(ends, build_entry))

        run_ends = F.transform(
            ordered, lambda word, i: F.when(~word.eqNullSafe(F.get(ordered, i + 1)), i)
        )
        return let(F.array_compact(run_ends), build_map)

    return let(
        F.sort_array(F.transform(matches, lambda word: F.lower(word))),
        run_length_encode,
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by five-word windows (5-grams) that repeat within the text.

    Windows are compared by 64-bit hashes.
    """

    def count_covered(windows: Column) -> Column:
        # Fast path: most texts have no duplicates, which a hash set detects faster than a sort.
        all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
        indexed = F.transform(
            windows, lambda key, i: F.struct(key.alias("key"), i.alias("start"))
        )
        return F.when(all_unique, 0).otherwise(
            let(F.sort_array(indexed), _count_words_in_duplicate_windows)
        )

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(_window_hashes(words), count_covered)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each window by combining the bigram hashes at its first, third and fourth words."""
    n_words = F.size(words)

    def combine_hashes(bigrams: Column) -> Column:
        hashes, *others = [
            F.slice(bigrams, pos, n_words - REPEAT_WINDOW + 1) for pos in (1, 3, 4)
        ]
        for other in others:
            hashes = F.zip_with(
                hashes, other, lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b)
            )
        return hashes

    next_words = F.slice(words, 2, n_words)
    return let(
        F.zip_with(words, next_words, lambda a, b: F.xxhash64(a, b)), combine_hashes
    )


def _count_words_in_duplicate_windows(ordered: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["key"].isin(
            F.get(ordered, i - 1)["key"], F.get(ordered, i + 1)["key"]
        )

    def count_covered(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_newly_covered))

    return let(F.sort_array(F.filter(ordered, is_duplicate)["start"]), count_covered)


def jensen_shannon_distance(shares: Column, reference: Column) -> Column:
    """Compute the Jensen-Shannon distance (0 to 1) between two aligned probability arrays.

    Only bins that are nonzero in both reduce the distance, so a bin empty in either may be omitted.
    """

    def similarity_term(p: Column, q: Column) -> Column:
        term = (p * F.log2((p + q) / p) + q * F.log2((p + q) / q)) / 2
        return F.when((p > 0) & (q > 0), term).otherwise(0.0)

    terms = F.zip_with(shares, reference, similarity_term)
    divergence = F.aggregate(terms, F.lit(1.0), lambda acc, term: acc - term)
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))
