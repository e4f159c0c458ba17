"""Rating prediction from review text, to impute missing stars and detect inconsistent ones.

The model is naive Bayes over the distinct words of a text. Training is a single count aggregation,
and the model is an ordinary DataFrame joined on the word, so the vocabulary needs no size limit.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import coalesce_zero, sums
from starloom.functions.text import letter_runs
from starloom.operators.joins import skew_aware_join
from starloom.runtime import materialize_with_metrics, repartition_if_small
from starloom.sources.raw import RawTables, SourcesLike

STARS = range(1, 6)
NEUTRAL_STARS = 3.0

# Class-neutral pseudocount added to every word to reduce the influence of rare words.
_SMOOTHING_PSEUDOCOUNT = 50

# Words are not independent, so their log-likelihood ratios are down-weighted.
_LOG_LIKELIHOOD_WEIGHT = 0.7

# Log-likelihood ratios are summed as fixed-point integers so the sum is order-independent.
_FIXED_POINT_SCALE = 10**6

# Sentinel token added once to every text, so its counts are the training review counts.
_ALL_TEXTS_TOKEN = ""


def predict_review_stars(
    spark: SparkSession, sources: SourcesLike, train_before: int = 2024
) -> DataFrame:
    """Train on rated reviews before ``train_before`` and predict stars for all others with text.

    The prediction is the expected rating given the words, or 3 if there is no training data.
    """
    reviews = RawTables(spark, sources).reviews.filter(F.col("text").isNotNull())
    is_training = (F.year("date") < train_before) & F.col("stars").isin(*STARS)
    log_ratios, log_priors = _fit_naive_bayes(_words(reviews.filter(is_training)))
    reviews_to_score = reviews.filter(~is_training.eqNullSafe(True))
    if not log_priors:
        return reviews_to_score.select(
            "review_id", "stars", F.lit(NEUTRAL_STARS).alias("predicted_stars")
        )

    scale = _LOG_LIKELIHOOD_WEIGHT / _FIXED_POINT_SCALE
    log_odds = {
        n: log_priors[n] + scale * coalesce_zero(f"for_{n}") for n in log_priors
    }
    return (
        skew_aware_join(_words(reviews_to_score), log_ratios, ["word"], "left")
        .groupBy("review_id", "stars")
        .agg(*sums(*[f"for_{n}" for n in log_priors]))
        .select(
            "review_id", "stars", _expected_stars(log_odds).alias("predicted_stars")
        )
    )


def _words(reviews: DataFrame) -> DataFrame:
    words = F.array_append(
        F.array_distinct(letter_runs(F.col("text"))), _ALL_TEXTS_TOKEN
    )
    return repartition_if_small(reviews, "review_id").select(
        "review_id", "stars", F.explode(words).alias("word")
    )


def _fit_naive_bayes(words: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """Return per-word log-likelihood ratios and each observed rating's unnormalized log prior."""
    is_word = F.col("word") != _ALL_TEXTS_TOKEN
    count_cols = {n: F.col(f"uses_{n}") for n in STARS}
    word_counts, totals = materialize_with_metrics(
        words.groupBy("word").agg(
            *[F.count_if(F.col("stars") == n).alias(f"uses_{n}") for n in STARS]
        ),
        **{
            f"words_{n}": coalesce_zero(F.sum(F.when(is_word, count_cols[n]))) + 1
            for n in STARS
        },
        **{f"texts_{n}": F.sum(F.when(~is_word, count_cols[n])) for n in STARS},
    )
    total_words = sum(totals[f"words_{n}"] for n in STARS)

    def compute_log_ratio(n: int) -> Column:
        class_share = totals[f"words_{n}"] / total_words
        ratio = (count_cols[n] / class_share + _SMOOTHING_PSEUDOCOUNT) / (
            sum(count_cols.values()) + _SMOOTHING_PSEUDOCOUNT
        )
        return (F.log(ratio) * _FIXED_POINT_SCALE).cast("long").alias(f"for_{n}")

    log_ratios = word_counts.filter(is_word).select(
        "word", *map(compute_log_ratio, STARS)
    )
    return log_ratios, {
        n: math.log(totals[f"texts_{n}"]) for n in STARS if totals[f"texts_{n}"]
    }


def _expected_stars(log_odds: dict[int, Column]) -> Column:
    max_log_odds = F.array_max(F.array(*log_odds.values()))
    odds = {n: F.exp(value - max_log_odds) for n, value in log_odds.items()}
    return F.round(sum(n * odds[n] for n in odds) / sum(odds.values()), 6)
