"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from starloom.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_clashing_columns,
)


def test_each_stage_drops_expected_documents(spark, target):
    rng = random.Random(0)
    clean = {doc_id: generate_prose(rng, 150) for doc_id in range(100)}
    # Synthetic cases: all caps, unlabeled foreign text, an exact duplicate and a near-duplicate.
    injected = {
        100: clean[0].upper(),
        101: generate_prose(rng, 20, "абвгдежзик"),
        102: clean[1],
    }
    injected |= {
        103: f"{clean[2]} one more",
        None: generate_prose(rng, 150),
        3: clean[3],
    }
    injected |= dict(enumerate(EDGE_CASE_TEXTS, 200))
    doc_id = F.col("doc_id")
    docs = with_clashing_columns(
        make_documents(spark, clean).union(make_documents(spark, injected))
    ).withColumns(
        {"lang": F.when(doc_id < 100, "en"), "source": F.when(doc_id >= 36, "large")}
    )

    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, target))
        ids_by_stage[name] = [row.doc_id for row in docs.collect()]
    assert set(ids_by_stage["quality_rules"]) == {*clean, None, 101, 102, 103}
    assert set(ids_by_stage["language_id"]) == {*clean, None, 102, 103}
    assert sorted(ids_by_stage["near_duplicates"]) == list(clean)
    assert [
        sum((i >= 36) == is_large for i in ids_by_stage["source_mixing"])
        for is_large in (0, 1)
    ] == [36, 52]
    assert sorted(ids_by_stage["bpe_encoding"]) == sorted(ids_by_stage["source_mixing"])


def test_empty_input(spark, target):
    make_documents(spark, []).write.parquet(f"{target}/documents.parquet")
    result = corpus_pipeline.run(spark, target)
    assert (
        result.columns == ["doc_id", "n_tokens", "ids", "decoded"] and result.isEmpty()
    )
