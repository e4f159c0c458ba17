"""Exact top-k word counts per language, without shuffling the full vocabulary.

Most distinct words are rare, and counting them individually dominates the cost. A sample is
therefore used to select frequent candidates. A full pass counts the candidates individually and
aggregates all other words into hash buckets. A bucket's count is an upper bound for each word in
it, so the top k is exact if it contains no bucket. Otherwise that language falls back to a full
word count. Sampling affects only the cost, never the result.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starloom.llm.corpus import null_safe_isin, split_words
from starloom.operators.ranking import top_k_per_group

SAMPLE_FRACTION = 0.03

_CANDIDATES_PER_WORD = 4
_BUCKETS = 2048


def tokenize_and_filter_texts(docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``lang`` and ``words`` for texts with at least ``max(min_words, 1)`` words."""
    tokenized_df = docs.select(
        "lang", F.explode(F.array(split_words(F.col("text")))).alias("words")
    )
    return tokenized_df.filter(F.size("words") >= max(min_words, 1))


def most_common_words(
    docs: DataFrame,
    languages: list[str | None],
    k: int,
    min_words: int = 1,
    guess_fraction: float = SAMPLE_FRACTION,
) -> dict[str | None, dict[str, int]]:
    """Return the ``k`` most frequent lowercased words per language, with their counts.

    Only words that contain a letter are eligible. All texts with at least ``min_words`` words are
    counted, and ties are broken by word in ascending order.
    """

    def explode_words(df: DataFrame, langs: list[str | None]) -> DataFrame:
        df = df.filter(null_safe_isin(F.col("lang"), langs)).withColumn(
            "text", F.lower("text")
        )
        return tokenize_and_filter_texts(df, min_words).select(
            "lang", F.explode("words").alias("word")
        )

    word = F.col("word")
    sample_df = explode_words(
        docs.select("lang", "text").sample(guess_fraction, seed=0), languages
    )
    # Include frequent numbers and punctuation as candidates, or they would inflate bucket counts.
    candidates = _top_k_per_language(
        sample_df, _CANDIDATES_PER_WORD * k, eligible=F.lit(True)
    )
    is_candidate = word.isin(sorted({row.word for row in candidates}))
    may_have_letter = word.isNull() | word.rlike(r"\p{L}")
    bucketed_df = explode_words(docs, languages).select(
        "lang",
        F.when(is_candidate, word).alias("word"),
        F.pmod(F.hash(word), F.lit(_BUCKETS)).alias("bucket"),
    )
    top_rows = _top_k_per_language(bucketed_df, k, may_have_letter)
    if fallback_langs := list({row.lang for row in top_rows if row.word is None}):
        top_rows = [row for row in top_rows if row.lang not in fallback_langs]
        top_rows += _top_k_per_language(
            explode_words(docs, fallback_langs), k, may_have_letter
        )

    counts: dict[str | None, dict[str, int]] = {lang: {} for lang in languages}
    for row in top_rows:
        counts[row.lang][row.word] = row.n
    return counts


def _top_k_per_language(words_df: DataFrame, k: int, eligible: Column) -> list[Row]:
    """Collect the ``k`` most frequent eligible rows per language, in rank order.

    Hash buckets have a null word and rank first on ties.
    """
    counts_df = words_df.groupBy(*words_df.columns).agg(F.count("*").alias("n"))
    # Ranking ineligible rows last evaluates the predicate once per distinct word; a filter would
    # evaluate it for every occurrence.
    sort_order = [F.desc("eligible"), F.desc("n"), F.asc_nulls_first("word")]
    ranked_df = top_k_per_group(
        counts_df.withColumn("eligible", eligible), ["lang"], sort_order, k
    )
    return sorted(
        (row for row in ranked_df.collect() if row.eligible),
        key=lambda row: row.position,
    )
