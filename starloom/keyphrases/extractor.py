"""Keyphrase extraction operators for batch and streaming DataFrames of reviews."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import has_min_words, letter_runs
from starloom.keyphrases import word_graph
from starloom.operators.joins import skew_aware_join
from starloom.runtime import repartition_if_small

MIN_WORDS = 30
TOP_PHRASES = 10

# Maximum number of stop words to ship in the UDF closure. Longer lists are applied with a join.
MAX_SHIPPED_STOP_WORDS = 100_000

# Pickle the scoring code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(word_graph)


@dataclass(frozen=True)
class KeyphraseExtractor:
    """Extracts the ``top_k`` phrases from each full text that has at least ``min_words`` words.

    No training is required: each text is scored independently and case-insensitively.
    """

    stop_words: tuple[str, ...] | DataFrame = ()
    min_words: int = MIN_WORDS
    top_k: int = TOP_PHRASES

    @classmethod
    def ignoring(cls, stop_words: DataFrame) -> Self:
        """Create an extractor that excludes the words in a stop word table."""
        words = stop_words.select("word")
        rows = words.take(MAX_SHIPPED_STOP_WORDS + 1)
        return cls(
            words
            if len(rows) > MAX_SHIPPED_STOP_WORDS
            else tuple(row.word for row in rows)
        )

    def scores(self, reviews: DataFrame) -> DataFrame:
        """Return each review's top phrases as ``(review_id, position, phrase, score)`` rows."""
        entries = self._tokens(reviews).select(
            "review_id", F.posexplode(self._scored()).alias("index", "entry")
        )
        return entries.select(
            "review_id", (F.col("index") + 1).alias("position"), "entry.*"
        )

    def keywords(self, reviews: DataFrame) -> DataFrame:
        """Return one ``(review_id, keywords)`` row per review; short texts get an empty list."""
        return self._tokens(reviews).select(
            "review_id", self._scored()["phrase"].alias("keywords")
        )

    def _tokens(self, reviews: DataFrame) -> DataFrame:
        text = F.col("text")
        tokens = letter_runs(
            F.when(has_min_words(text, self.min_words), text).otherwise("")
        )
        rows = repartition_if_small(
            reviews.select("review_id", "text"), "review_id"
        ).withColumn("tokens", tokens)
        return (
            _mask_stop_words(rows, self.stop_words)
            if isinstance(self.stop_words, DataFrame)
            else rows
        )

    def _scored(self) -> Column:
        local_stop_words = (
            [] if isinstance(self.stop_words, DataFrame) else list(self.stop_words)
        )
        top_k = self.top_k
        best_phrases = word_graph.best_phrases

        @F.arrow_udf("array<struct<phrase: string, score: bigint>>")
        def score_phrases(tokens: pa.Array) -> pa.Array:
            return best_phrases(tokens, local_stop_words, top_k)

        return score_phrases("tokens")


def _mask_stop_words(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace stop words in ``tokens`` with empty strings so their neighbors stay non-adjacent."""
    words = rows.select(
        "review_id", F.explode(F.array_distinct("tokens")).alias("word")
    )
    matched_words = skew_aware_join(words, stop_words, ["word"], "left_semi")
    review_stop_words = matched_words.groupBy("review_id").agg(
        F.collect_set("word").alias("stops")
    )
    masked = F.transform(
        "tokens", lambda t: F.when(F.array_contains("stops", t), "").otherwise(t)
    )
    return rows.join(review_stop_words, "review_id", "left").withColumn(
        "tokens", masked
    )
