"""Topic model of review keyphrases, fitted by expectation maximization with Dirichlet priors.

The model is a DataFrame with one row per word, so the vocabulary can be of any size. Each pass
joins it to each business's words, infers their topic counts, and aggregates those counts by word.
"""

import logging
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import letter_runs
from starloom.keyphrases.word_graph import MIN_LETTERS
from starloom.models import topic_inference
from starloom.operators.joins import skew_aware_join, repeated_lookup
from starloom.operators.ranking import collect_ranked, top_k_per_group
from starloom.runtime import ScratchSpace, materialize, create_literal_df
from starloom.sources.raw import RawTables, SourcesLike

log = logging.getLogger(__name__)

# Pickle the inference module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(topic_inference)

_RESULT_SCHEMA = (
    "business_id string, topic int, share double, topic_words array<string>"
)

_WORDS_PER_TOPIC = 8
_WORD_PRIOR = 0.01

# A business with more distinct words than this is split into several documents to bound row size.
_WORDS_PER_DOCUMENT = 2000


def review_topics(
    spark: SparkSession,
    sources: SourcesLike,
    topics: int = 12,
    tolerance: float = 0.005,
    max_passes: int = 200,
) -> DataFrame:
    """Return each topic's ``share`` of each business's keyphrases, with the topic's top words.

    A business's shares sum to 1. Businesses with no keyphrase words are omitted. Training converges
    when a pass improves the mean per-word log-likelihood by less than ``tolerance``, and raises
    ``RuntimeError`` if that takes more than ``max_passes``.
    """
    with ScratchSpace() as scratch:
        word_weights, metrics = scratch.keep_measured(
            _compute_word_weights(RawTables(spark, sources), scratch),
            weight=F.sum("weight"),
        )
        if not metrics["weight"]:
            return create_literal_df(spark, [], _RESULT_SCHEMA)
        model = _TopicModel(word_weights, topics, scratch)
        with repeated_lookup(word_weights, ["word"]) as join_on_word:
            log_likelihood = -math.inf
            for pass_number in range(1, max_passes + 1):
                previous, log_likelihood = (
                    log_likelihood,
                    model.update(model.infer(join_on_word)) / metrics["weight"],
                )
                if log_likelihood - previous < tolerance:
                    log.info("topics: converged after %d passes", pass_number)
                    return materialize(
                        _compute_topic_shares(
                            model.infer(join_on_word), model.labels(), topics
                        )
                    )
    raise RuntimeError(f"the topics did not converge within {max_passes} passes")


class _TopicModel:
    """Model state: the expected topic ``counts`` of each ``word`` and the per-topic totals."""

    def __init__(
        self, word_weights: DataFrame, topics: int, scratch: ScratchSpace
    ) -> None:
        self._topics, self._scratch = topics, scratch

        def hash_to_weight(column: str, topic: int) -> Column:
            return (
                (F.pmod(F.xxhash64(column, F.lit(topic)), F.lit(1000)) + 1) / 1000
            ) ** 3

        # Randomize by both word and business: per-word noise alone would average out for a large
        # business, and per-business noise for a common word.
        random_weights = [
            hash_to_weight("word", topic) * hash_to_weight("business_id", topic)
            for topic in range(topics)
        ]
        initial_counts = F.array(
            *[F.col("weight") * factor for factor in random_weights]
        )
        self._words = word_weights.withColumns(
            {"counts": initial_counts, "log_likelihood": F.lit(0.0)}
        )
        self.update(self._words)

    def update(self, inferred: DataFrame) -> float:
        """Update the model from the inferred counts (M-step) and return their log-likelihood."""
        previous_words = self._words
        self._words, metrics = self._scratch.keep_measured(
            inferred.groupBy("word").agg(
                _sum_topic_counts(self._topics),
                F.sum("log_likelihood").alias("log_likelihood"),
            ),
            words=F.count("*"),
            log_likelihood=F.sum("log_likelihood"),
            **{
                str(topic): F.sum(F.col("counts")[topic])
                for topic in range(self._topics)
            },
        )
        self._scratch.release(previous_words)
        self._totals = [
            metrics[str(t)] + _WORD_PRIOR * metrics["words"]
            for t in range(self._topics)
        ]
        return metrics["log_likelihood"]

    def infer(self, join_on_word: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Compute the expected topic ``counts`` for each business and word (E-step)."""
        topics = self._topics
        expected_counts = topic_inference.expected_counts

        @F.arrow_udf("log_likelihood double, counts array<array<double>>")
        def run_e_step(documents: pa.Array) -> pa.Array:
            return expected_counts(documents, topics)

        entries = F.collect_list(F.struct("word", "weight", "chances")).alias("entries")
        word_counts = F.arrays_zip(F.col("entries.word"), F.col("inferred.counts"))
        return (
            join_on_word(self._words.select("word", self._chances().alias("chances")))
            .groupBy("business_id", "document")
            .agg(entries)
            .withColumn("inferred", run_e_step("entries"))
            .select(
                "business_id",
                (F.col("inferred.log_likelihood") / F.size("entries")).alias(
                    "log_likelihood"
                ),
                F.inline(word_counts).alias("word", "counts"),
            )
        )

    def labels(self) -> list[list[str]]:
        """Return each topic's most salient words: frequent in that topic and rare in the others."""
        word_total = sum(
            F.col("counts")[topic] + _WORD_PRIOR for topic in range(self._topics)
        )
        word_prob = F.col("within")
        salience = word_prob * F.log(word_prob / (word_total / sum(self._totals)))
        word_topics = self._words.select(
            "*", F.posexplode(self._chances()).alias("topic", "within")
        )
        top_words = top_k_per_group(
            word_topics, ["topic"], [salience.desc(), "word"], _WORDS_PER_TOPIC
        )
        words_by_topic = top_words.groupBy("topic").agg(
            collect_ranked(F.col("word"), "position")
        )
        return [words for _, words in sorted(words_by_topic.collect())]

    def _chances(self) -> Column:
        totals = F.lit(self._totals)
        return F.zip_with(
            "counts", totals, lambda count, total: (count + _WORD_PRIOR) / total
        )


def _compute_word_weights(raw: RawTables, scratch: ScratchSpace) -> DataFrame:
    """Weight each business's words by log frequency, so high-volume businesses do not dominate."""
    review_businesses = (
        raw.landed_review_details().select("review_id", "business_id").dropna()
    )
    words = letter_runs(F.concat_ws(" ", "keywords"), MIN_LETTERS)
    word_weights = scratch.keep(
        skew_aware_join(raw.landed("raw_keywords"), review_businesses, ["review_id"])
        .select("business_id", F.explode(words).alias("word"))
        .groupBy("business_id", "word")
        .agg((F.log2(F.count("*")) + 1).alias("weight"))
    )
    doc_count = F.ceil(F.count("*") / _WORDS_PER_DOCUMENT).alias("documents")
    with_doc_count = skew_aware_join(
        word_weights,
        word_weights.groupBy("business_id").agg(doc_count),
        ["business_id"],
    )
    doc_index = F.pmod(F.xxhash64("business_id", "word"), "documents")
    return with_doc_count.select(*word_weights.columns, doc_index.alias("document"))


def _compute_topic_shares(
    inferred: DataFrame, labels: list[list[str]], topics: int
) -> DataFrame:
    total = sum(F.col("counts")[topic] for topic in range(topics))
    return (
        inferred.groupBy("business_id")
        .agg(_sum_topic_counts(topics))
        .select("business_id", "counts", F.posexplode("counts").alias("topic", "count"))
        .select(
            "business_id",
            "topic",
            (F.col("count") / total).alias("share"),
            F.lit(labels)[F.col("topic")].alias("topic_words"),
        )
    )


def _sum_topic_counts(topics: int) -> Column:
    return F.array(*[F.sum(F.col("counts")[topic]) for topic in range(topics)]).alias(
        "counts"
    )
