"""Tests for language identification on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table
from starloom.llm.language_filters import (
    LanguageFilters,
    NormalizedTexts,
    build_bloom_filter,
)
from starloom.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_filters,
)
from starloom.llm.queries import language_predictions
from starloom.runtime import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    generate_prose,
    with_clashing_columns,
)

# Synthetic languages with overlapping alphabets, too many to fit in a one-byte bitmask.
ALPHABETS = {
    f"l{start}": "abcdefghijklmnopqrstuvwxyzäöüß"[start:][:9]
    for start in range(0, 22, 2)
}


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_prose(rng, 3000, alphabet))
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [(None, "жжж жжж"), ("digits", "123"), ("nothing", None)]
    return train_language_filters(
        create_literal_df(spark, rows, "lang string, text string")
    )


def test_held_out_accuracy_on_generated_documents(spark, sample):
    predictions_df = language_predictions(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    held_out_count, accuracy = (
        predictions_df.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert held_out_count > 100 and accuracy >= 0.98


def test_identifies_many_languages(spark, filters):
    rng = random.Random(1)
    docs = make_documents(
        spark, [generate_prose(rng, 30, alphabet) for alphabet in ALPHABETS.values()]
    )
    rows_by_id = collect_by_key(identify_languages(docs, filters))
    assert sorted(filters.languages) == sorted(ALPHABETS)
    assert [rows_by_id[index].lang_pred for index in range(len(ALPHABETS))] == list(
        ALPHABETS
    )


def test_coverage_corrects_for_false_positives_of_saturated_filter():
    rng = np.random.default_rng(0)
    normalized_texts = NormalizedTexts(
        pa.array(
            [
                generate_prose(
                    random.Random(2), 5000, "".join(map(chr, range(19968, 20968)))
                )
            ]
        )
    )
    ngrams = np.concatenate([hashes for hashes, _ in normalized_texts.ngrams()])
    sampled_ngrams = np.unique(ngrams)[::5]
    random_hashes = rng.integers(0, 2**32, 500_000, np.uint32)
    model = LanguageFilters(
        {
            "crowded": build_bloom_filter(random_hashes),
            "right": build_bloom_filter(sampled_ngrams),
        }
    )
    assert model.false_positive_rates[0] > 0.4
    assert model.coverage(normalized_texts)[0] == pytest.approx(
        [0, np.isin(ngrams, sampled_ngrams).mean()], abs=0.04
    )


def test_edge_case_rows(spark, filters):
    texts = {
        index or None: text
        for index, text in enumerate([*EDGE_CASE_TEXTS, "abc def " * 100_000])
    }
    docs = with_clashing_columns(
        make_documents(spark, texts).union(make_documents(spark, texts))
    )
    rows = identify_languages(docs, filters).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        (expected,) = filters.identify(
            pa.array([texts[row.doc_id]], pa.string())
        ).to_pylist()
        assert (
            expected == {"lang_pred": row.lang_pred, "score": row.score}
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred in ALPHABETS) == any(
            map(str.isalpha, texts[row.doc_id] or "")
        )


def test_drops_texts_in_unknown_languages(spark, filters):
    texts = [
        generate_prose(random.Random(3), 20, ALPHABETS["l4"]),
        "совсем другой язык",
        "1 2",
        None,
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    assert (
        filter_by_language_score(docs, filters).collect()
        == docs.filter("doc_id = 0").collect()
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_filters = train_language_filters(make_documents(spark, []))
    assert identify_languages(
        make_documents(spark, ["text"]), empty_filters
    ).collect() == [(0, "und", 0.0)]
    assert identify_languages(make_documents(spark, []), empty_filters).isEmpty()
