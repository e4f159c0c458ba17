"""Quality rules that reject texts whose distributions diverge from every language in the corpus.

Each text is described by two histograms: one over character classes, and one over a language's
most common words plus letterless words. Each is compared with the nearest language reference by
Jensen-Shannon distance. Everything uses built-in DataFrame functions and runs in the JVM.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common_words import most_common_words, tokenize_and_filter_texts
from starloom.llm.corpus import null_safe_isin, let, split_words
from starloom.llm.text_signals import (
    CHARACTER_CLASSES,
    SYMBOL_CLASS,
    character_counts,
    count_duplicate_lines,
    jensen_shannon_distance,
    count_letterless_words,
    count_repeated_words,
    total,
    word_counts,
)

# Quantize shares to this many steps to bound the memory needed for exact medians.
_SHARE_STEPS = 2000
_REFERENCES_TYPE = """
    array<struct<characters: array<double>, words: array<string>, shares: array<double>>>
"""

# DuckDB SQL for cross-checking the counts returned by ``QualityRules.assess``.
BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), covered AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical shares of character classes, common words and letterless words."""

    lang: str | None
    characters: list[float]
    words: dict[str, float]
    letterless: float = 0.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated five-word windows. Histograms of short texts are
    mostly noise, so below a test's minimum length its distance is null and never causes rejection.
    Above it, the word test still allows for the sampling noise expected at that text length.

    A null text has no words and fails. Rows are evaluated independently, even if their id is null
    or duplicated. Columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    character_test_min_chars: int = 150
    max_character_distance: float = 0.3
    word_test_min_words: int = 50
    max_word_distance: float = 0.26
    common_words: int = 24
    min_reference_texts: int = 5

    def learn_references(self, docs: DataFrame) -> list[LanguageReference]:
        """Build one reference per ``lang``, including null, from all sufficiently long texts.

        Character shares are medians across texts, so they are robust to junk in the corpus. A
        language needs ``min_reference_texts`` texts, regardless of the number of languages. The
        character test still applies to texts in rarer languages.
        """
        min_words = self.word_test_min_words
        profiles = self._character_profiles(
            tokenize_and_filter_texts(docs, min_words)
        ).collect()
        languages = [row.lang for row in profiles]
        counts_by_lang = most_common_words(
            docs, languages, self.common_words, min_words
        )
        return [
            LanguageReference(
                row.lang,
                [median / max(sum(row.medians), 1) for median in row.medians],
                {word: n / row.n_words for word, n in counts_by_lang[row.lang].items()},
                row.letterless / _SHARE_STEPS,
            )
            for row in profiles
        ]

    def assess(self, docs: DataFrame, references: list[LanguageReference]) -> DataFrame:
        """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and both distances."""
        return docs.select("doc_id", F.inline(F.array(self._verdict(references))))

    def keep(self, docs: DataFrame, references: list[LanguageReference]) -> DataFrame:
        """Filter to the rows that pass all rules, preserving all columns."""
        return docs.filter(self._verdict(references)["kept"])

    def _character_profiles(self, texts: DataFrame) -> DataFrame:
        text_stats = texts.select(
            "lang",
            F.size("words").alias("n_words"),
            count_letterless_words(F.col("words")).alias("letterless"),
            F.explode(F.array(character_counts(F.col("words")))).alias("counts"),
        )
        counts = [F.col("counts")[index] for index in range(len(CHARACTER_CLASSES) + 1)]
        medians = [_median_share(count, sum(counts)) for count in counts]
        return (
            text_stats.groupBy("lang")
            .agg(
                F.count("*").alias("n_texts"),
                F.sum("n_words").alias("n_words"),
                F.array(*medians).alias("medians"),
                _median_share(F.col("letterless"), F.col("n_words")).alias(
                    "letterless"
                ),
            )
            .filter(F.col("n_texts") >= self.min_reference_texts)
            .orderBy(F.desc("n_texts"), "lang")
        )

    def _verdict(self, references: list[LanguageReference]) -> Column:
        def get_metrics(words: Column, char_counts: Column) -> Column:
            return _struct(
                n_words=F.size(words).cast("long"),
                word_chars=total(char_counts),
                n_symbols=char_counts[SYMBOL_CLASS].cast("long"),
                n_dup_lines=count_duplicate_lines(F.col("text")).cast("long"),
                n_repeat_words=count_repeated_words(words).cast("long"),
                character_distance=self._character_distance(char_counts, references),
                word_distance=self._word_distance(words, references),
            )

        metrics = let(
            split_words(F.col("text")),
            lambda words: let(
                character_counts(words), lambda counts: get_metrics(words, counts)
            ),
        )
        return let(metrics, self._decide)

    def _decide(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        base_failed = (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        sampling_noise = (
            self.common_words / (8 * math.log(2)) / F.greatest(n_words, F.lit(1))
        )
        is_outlier = (metrics["character_distance"] > self.max_character_distance) | (
            metrics["word_distance"]
            > F.sqrt(self.max_word_distance**2 + sampling_noise)
        )
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return _struct(
            **{name: metrics[name] for name in count_fields},
            base_failed=base_failed,
            kept=~base_failed & ~F.coalesce(is_outlier, F.lit(False)),
            character_distance=metrics["character_distance"],
            word_distance=metrics["word_distance"],
        )

    def _character_distance(
        self, counts: Column, references: list[LanguageReference]
    ) -> Column:
        shares = let(
            total(counts), lambda size: F.transform(counts, lambda count: count / size)
        )
        distances = let(
            shares,
            lambda observed: F.transform(
                _references_literal(references)["characters"],
                lambda expected: jensen_shannon_distance(observed, expected),
            ),
        )
        long_enough = total(counts) >= max(self.character_test_min_chars, 1)
        return F.when(long_enough, F.array_min(distances))

    def _word_distance(
        self, words: Column, references: list[LanguageReference]
    ) -> Column:
        vocabulary = sorted(
            {word for reference in references for word in reference.words}
        )
        n_words = F.size(words)

        def get_distances(counts: Column, letterless: Column) -> Column:
            def distance_to(reference: Column) -> Column:
                observed = F.transform(
                    reference["words"],
                    lambda word: F.coalesce(counts[word], F.lit(0)) / n_words,
                )
                shares = let(
                    F.array_append(observed, letterless / n_words), _with_remainder_bin
                )
                return jensen_shannon_distance(
                    shares, _with_remainder_bin(reference["shares"])
                )

            return F.transform(_references_literal(references), distance_to)

        distances = let(
            word_counts(words, vocabulary),
            lambda counts: let(
                count_letterless_words(words), lambda n: get_distances(counts, n)
            ),
        )
        # Skip declared languages with no reference, as other languages' words do not apply to them.
        lang = F.col("lang")
        comparable = lang.isNull() | null_safe_isin(
            lang, [reference.lang for reference in references]
        )
        long_enough = F.size(words) >= max(self.word_test_min_words, 1)
        return F.when(comparable & long_enough, F.array_min(distances))


def _median_share(numerator: Column, denominator: Column) -> Column:
    return F.median(F.floor(numerator / denominator * _SHARE_STEPS))


def _with_remainder_bin(shares: Column) -> Column:
    """Append a bin with the remaining probability mass so the distribution sums to 1."""
    return F.array_append(
        shares, F.aggregate(shares, F.lit(1.0), lambda acc, share: acc - share)
    )


def _references_literal(references: list[LanguageReference]) -> Column:
    entries = [
        {
            "characters": reference.characters,
            "words": [*reference.words],
            "shares": [*reference.words.values(), reference.letterless],
        }
        for reference in references
    ]
    # Use a single literal so the query plan does not grow by one node per word per language.
    return F.from_json(F.lit(json.dumps(entries)), _REFERENCES_TYPE)


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
