"""Test the keyphrase jobs against a pure-Python reference that scores one text at a time."""

import json
from collections import Counter

import pyarrow as pa
import pytest
import regex

from starloom.keyphrases import extractor, jobs
from starloom.keyphrases.word_graph import best_phrases
from starloom.plans.loads import load_business_facts
from starloom.sources.raw import FileSource, Sources
from starloom.warehouse.store import Warehouse
from tests.brute_force import score_phrases
from tests.support import (
    assert_same_rows,
    read_input,
    collect_sorted_rows,
    write_inputs,
)


def stop_words(input_dir):
    return {row["word"] for row in read_input(input_dir, "stop_words")}


def expected_scores(input_dir):
    stop_word_set = stop_words(input_dir)
    reviews = read_input(input_dir, "raw_reviews")
    return {
        row["review_id"]: score_phrases(row["text"], stop_word_set) for row in reviews
    }


def expected_keyphrases(input_dir):
    return {
        review_id: [phrase for phrase, _ in scores]
        for review_id, scores in expected_scores(input_dir).items()
    }


@pytest.mark.parametrize("inputs", ["sample", "awkward"])
def test_scores_match_reference(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    expected = [
        (review_id, position, *entry)
        for review_id, scores in expected_scores(input_dir).items()
        for position, entry in enumerate(scores, 1)
    ]
    assert_same_rows(jobs.score_review_keyphrases(spark, input_dir), expected)


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        ([], []),
        ([[], ["the", "ok"]], [[], []]),
        ([["owl", "the", "owl"]], [[{"phrase": "owl", "score": 450_000_000}]]),
        (
            [["hot", "dog", "a", "hot", "dog"]],
            [[{"phrase": "hot dog", "score": 3_000_000_000}]],
        ),
    ],
)
def test_best_phrases_handles_empty_and_minimal_batches(tokens, expected):
    batch = pa.array(tokens, pa.list_(pa.string()))
    assert best_phrases(batch, ["the"], 10).to_pylist() == expected


def test_keyphrases_usually_include_a_most_frequent_word(spark, sample):
    keyphrases = dict(
        collect_sorted_rows(jobs.extract_review_keyphrases(spark, sample))
    )
    stop_word_set, hits = stop_words(sample), []
    for review in read_input(sample, "raw_reviews"):
        phrase_words = set(" ".join(keyphrases[review["review_id"]]).split())
        words = regex.findall(r"\p{L}{3,}", (review["text"] or "").lower())
        counts = Counter(word for word in words if word not in stop_word_set)
        if phrase_words and max(counts.values()) >= 3:
            hits.append(
                any(counts[word] == max(counts.values()) for word in phrase_words)
            )
    assert sum(hits) >= 0.9 * len(hits) > 0


def test_keyphrases_extracted_from_json_array_are_readable_by_fact_load(
    spark, awkward, tmp_path
):
    reviews = [
        {"review_id": row["review_id"], "text": row["text"]}
        for row in read_input(awkward, "raw_reviews")
    ]
    input_file = tmp_path / "reviews.json"
    output_dir = str(tmp_path / "lists")
    input_file.write_text(json.dumps(reviews, ensure_ascii=False), encoding="utf-8")
    sources = Sources(
        awkward, {"raw_reviews": FileSource(str(input_file), "json_array")}
    )
    keyphrases_df = jobs.extract_review_keyphrases(spark, sources, output_dir)
    assert_same_rows(keyphrases_df, expected_keyphrases(awkward).items())

    extracted_sources = Sources(
        awkward, {"raw_keywords": FileSource(output_dir, "json")}
    )
    single_job_df = jobs.business_facts_from_text(spark, awkward)
    assert_same_rows(single_job_df, load_business_facts(spark, extracted_sources))


def test_empty_input_produces_no_keyphrases(spark, tmp_path):
    assert jobs.extract_review_keyphrases(spark, write_inputs(tmp_path)).isEmpty()


def test_keyword_file_conversion_is_lossless(spark, awkward, tmp_path):
    records = read_input(awkward, "raw_keywords")
    for index, chunk in enumerate([records[:100], [], records[100:]]):
        text = json.dumps(chunk, indent=2, ensure_ascii=False)
        (tmp_path / f"{index}.json").write_text(text, encoding="utf-8")
    converted_df = jobs.convert_keyword_files(spark, str(tmp_path))
    assert_same_rows(converted_df, [row.values() for row in records])


def test_backfill_inserts_only_missing_records(either_spark, awkward, target):
    existing = [tuple(row.values()) for row in read_input(awkward, "raw_keywords")]
    missing = [
        entry
        for entry in expected_keyphrases(awkward).items()
        if entry[0] not in dict(existing)
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.backfill_missing_keyphrases(either_spark, awkward, target), missing
        )
    table = Warehouse(either_spark, target).table(jobs.KEYWORD_LISTS)
    assert_same_rows(table.read(), existing + missing)


def test_scores_are_unchanged_when_stop_words_exceed_size_limit(
    either_spark, awkward, monkeypatch
):
    expected = collect_sorted_rows(jobs.score_review_keyphrases(either_spark, awkward))
    monkeypatch.setattr(extractor, "MAX_SHIPPED_STOP_WORDS", 1)
    assert_same_rows(jobs.score_review_keyphrases(either_spark, awkward), expected)


def test_scoring_udf_appears_once_in_physical_plan(spark, sample):
    plan = (
        jobs.score_review_keyphrases(spark, sample)._jdf.queryExecution().executedPlan()
    )
    assert plan.toString().count("ArrowEvalPython") == 1
