"""Language identification using per-language Bloom filters of typical character n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.batches import split_batches, text_slices
from starloom.llm.corpus import broadcast_model, workspace
from starloom.llm.language_filters import (
    UNDETERMINED,
    LanguageFilters,
    NormalizedTexts,
    build_bloom_filter,
)
from starloom.operators.joins import skew_aware_join

MAX_INVERSE_FREQUENCY = 100_000
MAX_RATE_RATIO = 8
MIN_SCORE = 0.2

_COUNTING_BATCH_BYTES = 1 << 22
_SCORING_BATCH_BYTES = 1 << 17


def train_language_filters(
    docs: DataFrame,
    max_inverse_frequency: int = MAX_INVERSE_FREQUENCY,
    max_rate_ratio: float = MAX_RATE_RATIO,
) -> LanguageFilters:
    """Build language filters from the 2- to 4-grams of each full ``text`` that has a ``lang``.

    A language's filter includes an n-gram whose relative frequency is at least
    ``1 / max_inverse_frequency``, unless its frequency in another language is more than
    ``max_rate_ratio`` times as high. This stops quotations and mislabelled rows from saturating a
    filter as the corpus grows, and caps each language at ``max_inverse_frequency`` n-grams. The
    result takes 128 KB per language. Duplicate rows are counted each time they occur.
    """
    labelled = docs.select("lang", "text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, ngram int, n long"
    )
    with workspace(docs.sparkSession) as scratch:
        counts = scratch.keep(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        )
        totals = scratch.keep(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        rate = F.col("n") / F.col("total")
        filters = (
            skew_aware_join(counts, totals, ["lang"])
            .filter(rate >= 1 / max_inverse_frequency)
            .withColumn("top_rate", F.max(rate).over(Window.partitionBy("ngram")))
            .filter(rate * max_rate_ratio >= F.col("top_rate"))
            .groupBy("lang")
            .applyInArrow(_build_filter, "lang string, total long, bits binary")
            .collect()
        )
    sorted_filters = sorted(filters, key=lambda row: (-row.total, row.lang))
    return LanguageFilters({row.lang: bytes(row.bits) for row in sorted_filters})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its full ``text``.

    The score is the fraction of the text's n-grams found in the language's filter. Ties go to the
    language with the most training text. A text that is null or has no letters gets ``und`` with
    score 0, as does every text if no language was trained. Null and duplicate ids pass through.
    """
    scored = docs.select(
        "doc_id", _predict_language(docs.sparkSession, filters).alias("prediction")
    )
    return scored.select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in a trained language, preserving all columns."""
    prediction = _predict_language(docs.sparkSession, filters)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    broadcast_filters = broadcast_model(spark, filters)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _SCORING_BATCH_BYTES)
        return pa.concat_arrays(
            [broadcast_filters.value.identify(texts[rows]) for rows in slices]
        )

    return identify("text")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNTING_BATCH_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            hash_arrays = [
                hashes
                for rows in text_slices(texts, _SCORING_BATCH_BYTES)
                for hashes, _ in NormalizedTexts(texts[rows]).ngrams()
            ]
            ngrams, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "ngram": ngrams.view(np.int32),
                    "n": counts,
                }
            )


def _build_filter(ngrams: pa.Table) -> pa.Table:
    bits = build_bloom_filter(ngrams["ngram"].to_numpy().view(np.uint32))
    return pa.table(
        {"lang": ngrams["lang"][:1], "total": ngrams["total"][:1], "bits": [bits]}
    )
