"""Test the co-trained quality classifier on held-out labels."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table
from starloom.llm.cotraining import co_train, build_labelled_views, score_quality
from starloom.llm.queries import quality_scores
from starloom.runtime import materialize, create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def mixed(spark):
    """Create documents with prose for even IDs and synthetic spam for odd IDs."""
    rng = random.Random(0)
    texts = [generate_prose(rng, rng.randint(40, 200)) for _ in range(600)]
    mixed_texts = [
        text.upper().replace(" ", "!!!! ") if i % 2 else text
        for i, text in enumerate(texts)
    ]
    return make_documents(spark, mixed_texts)


def test_held_out_accuracy_on_generated_documents(spark, sample):
    scored = quality_scores(spark, sample).filter("held_out")
    labelled = scored.join(read_table(spark, sample, "labels"), "doc_id")
    keep_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.2


def test_views_learn_from_exchanged_pseudo_labels(spark, mixed):
    labels = create_literal_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )
    examples = materialize(build_labelled_views(mixed, labels))
    model = co_train(examples, exchanges=2, confidence=0.9)
    assert len(model.taught) == 2
    assert all(
        300 < n_pseudo_labels <= 400 for n_pseudo_labels in model.taught[-1].values()
    )
    for batch in model.score(iter(examples.toArrow().to_batches())):
        for row in batch.to_pylist():
            scores = (row["score"], row["text_score"], row["metadata_score"])
            assert {score > 0.5 for score in scores} == {row["doc_id"] % 2 == 0}


def test_handles_edge_case_rows_and_labels(spark, mixed):
    edge_case_docs = make_documents(
        spark, {-index or None: text for index, text in enumerate(EDGE_CASE_TEXTS)}
    )
    edge_case_docs = edge_case_docs.withColumns(
        dict.fromkeys(["lang", "source"], F.lit(None).cast("string"))
    )
    docs = with_clashing_columns(mixed.union(edge_case_docs).union(edge_case_docs))
    seed_labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(100)]
    labels = create_literal_df(
        spark,
        [*seed_labels, *seed_labels, (0, 0), (1, None), (None, 1), (9999, 1)],
        LABEL_SCHEMA,
    )
    rows = score_quality(docs, labels, exchanges=1).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.kept == (row.doc_id % 2 == 0) for row in rows if (row.doc_id or 0) > 0
    )


@pytest.mark.parametrize("texts", [[], ["a text", None]])
def test_scores_are_neutral_without_labels(spark, texts):
    scored = score_quality(
        make_documents(spark, texts),
        create_literal_df(spark, [], LABEL_SCHEMA),
        exchanges=1,
    )
    assert [row.score for row in scored.collect()] == [0.5] * len(texts)
