"""Tests for edit-distance fingerprints and clustering, checked against exact edit distances."""

import os
import random
from urllib.parse import urlparse

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.edit_embedding import sketch, within_edits
from starloom.llm.fingerprints import (
    cluster_by_edit_distance,
    fingerprint,
    is_near_duplicate,
    fingerprint_similarity,
)
from starloom.runtime import ScratchSpace, create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    generate_prose,
    with_clashing_columns,
)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def apply_random_edits(rng, text, num_edits):
    """Return a copy of ``text`` with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("", 1), ("#", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@settings(max_examples=1000, deadline=None, database=None)
@given(st.text("ab", max_size=12), st.text("ab", max_size=12), st.integers(0, 8))
def test_within_edits_matches_levenshtein(first, second, limit):
    assert within_edits(first, second, limit) == (levenshtein(first, second) <= limit)


def test_within_edits_is_exact_at_limit_for_long_texts():
    rng = random.Random(3)
    for _ in range(40):
        text = "".join(
            rng.choices(rng.choice(["ab", "abcdé日😀 "]), k=rng.randint(200, 450))
        )
        edited = apply_random_edits(rng, text, rng.randint(1, 90))[
            rng.choice([0, 30, 150]) :
        ]
        edited += text[: rng.choice([0, 40])]
        distance = levenshtein(text, edited)
        for pair in ((text, edited), (edited, text)):
            results = [within_edits(*pair, distance + offset) for offset in (-1, 0, 1)]
            assert results == [False, True, True]


def test_edit_limit_scales_with_text_length(spark):
    rng = random.Random(4)
    text = generate_prose(rng, 3000)[:10_000]
    # Synthetic edits: 2% of the characters, exactly 10%, and 10% plus one character.
    at_limit = "".join(
        "#" if pos % 10 == 5 else character for pos, character in enumerate(text)
    )
    copies = make_documents(
        spark, [apply_random_edits(rng, text, 200), at_limit, f"#{at_limit[1:]}"]
    )
    rows_by_id = collect_by_key(
        copies.withColumn("near", is_near_duplicate(F.lit(text), F.col("text")))
    )
    assert [rows_by_id[index].near for index in range(3)] == [True, True, False]


def test_fingerprint_is_independent_of_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert (sketch(texts) == np.vstack([sketch([text]) for text in texts])).all()


def test_hamming_distance_grows_with_edit_distance_and_tolerates_shifts():
    rng = random.Random(0)
    texts = [generate_prose(rng, 300) for _ in range(50)]

    def mean_similarity(other_texts):
        return (sketch(texts) == sketch(other_texts)).mean()

    similarities = [
        mean_similarity([apply_random_edits(rng, text, num_edits) for text in texts])
        for num_edits in (1, 8, 64)
    ]
    assert similarities[0] > 0.95 and similarities == sorted(similarities, reverse=True)
    assert mean_similarity([f"#{text}" for text in texts]) > 0.9
    assert mean_similarity(texts[::-1]) < 0.15


def test_similarity_accounts_for_end_of_long_text(either_spark):
    rng = random.Random(1)
    prefix, suffix, other_suffix = (generate_prose(rng, 10_000) for _ in range(3))
    pairs = [
        (0, prefix + suffix, prefix + other_suffix),
        (1, None, ""),
        (2, "abc", "abc"),
        (3, "abc", ""),
    ]
    pairs_df = create_literal_df(either_spark, pairs, "doc_id long, a string, b string")
    fingerprints_df = pairs_df.withColumns(
        {name: fingerprint(F.col(name)) for name in "ab"}
    )
    rows_by_id = collect_by_key(
        fingerprints_df.select(
            "doc_id", fingerprint_similarity(F.col("a"), F.col("b")).alias("alike")
        )
    )
    assert 0.35 < rows_by_id[0].alike < 0.7
    assert [rows_by_id[index].alike for index in (1, 2, 3)] == [1, 1, 0]


def test_clustering_groups_only_near_duplicates(large_scale_spark):
    rng = random.Random(2)
    originals = [generate_prose(rng, rng.randint(30, 300)) for _ in range(100)]
    copies = [apply_random_edits(rng, text, rng.randint(1, 6)) for text in originals]
    large_cluster = [apply_random_edits(rng, originals[0], 1) for _ in range(100)]
    # Both pairs share buckets with an original. The first extends it by under 10%. The second
    # adds more, so its texts are near-duplicates of each other but not of the original.
    longest = max(originals, key=len)
    within_limit = f"{longest} {generate_prose(rng, 20)}"
    over_limit = f"{longest} {generate_prose(rng, 60)}"
    extended = [
        within_limit,
        apply_random_edits(rng, within_limit, 1),
        over_limit,
        apply_random_edits(rng, over_limit, 1),
    ]
    texts = [
        *originals,
        *copies,
        *large_cluster,
        *extended,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(large_scale_spark, texts).union(
        make_documents(large_scale_spark, {None: "", 0: "~"})
    )
    rows_by_id = collect_by_key(cluster_by_edit_distance(with_clashing_columns(docs)))
    class_ids = [rows_by_id[doc_id].class_id for doc_id in range(len(rows_by_id))]

    assert class_ids[:100] == list(range(100))
    assert all(
        class_id in (index, 100 + index)
        for index, class_id in enumerate(class_ids[100:200])
    )
    assert sum(class_id < 100 for class_id in class_ids[100:200]) >= 90
    assert class_ids[200:304] == [0] * 100 + [originals.index(longest)] * 2 + [302, 302]
    assert class_ids[304:] == [304, 304, *range(306, 304 + len(EDGE_CASE_TEXTS))] * 2


def test_clustering_recall_across_lengths_and_edit_rates(spark):
    rng = random.Random(5)
    cases = [
        (num_words, edit_rate)
        for num_words in (6, 100, 1500)
        for edit_rate in (0.02, 0.06, 0.1)
    ]
    originals = [
        (generate_prose(rng, num_words), edit_rate)
        for num_words, edit_rate in cases
        for _ in range(50)
    ]
    copies = [
        apply_random_edits(rng, text, max(int(edit_rate * len(text)), 1))
        for text, edit_rate in originals
    ]
    rows_by_id = collect_by_key(
        cluster_by_edit_distance(
            make_documents(spark, [*(text for text, _ in originals), *copies])
        )
    )
    matched = [
        rows_by_id[len(copies) + index].class_id == index
        for index in range(len(copies))
    ]
    assert np.reshape(matched, (len(cases), -1)).mean(axis=1).min() >= 0.9
    assert all(rows_by_id[index].class_id == index for index in range(len(originals)))


def test_texts_without_candidates_are_not_written_to_scratch(spark, monkeypatch):
    original_keep, file_sizes = ScratchSpace.keep, []

    def keep_and_record_sizes(scratch, df):
        materialized_df = original_keep(scratch, df)
        file_sizes.extend(
            os.path.getsize(urlparse(file).path)
            for file in materialized_df.inputFiles()
        )
        return materialized_df

    monkeypatch.setattr(ScratchSpace, "keep", keep_and_record_sizes)
    rng = random.Random(6)
    texts = [generate_prose(rng, 3000) for _ in range(100)]
    rows_by_id = collect_by_key(
        cluster_by_edit_distance(
            make_documents(spark, [*texts, apply_random_edits(rng, texts[7], 3)])
        )
    )
    assert [rows_by_id[doc_id].class_id for doc_id in range(101)] == [*range(100), 7]
    assert sum(file_sizes) < sum(map(len, texts)) / 3


def test_empty_input(spark):
    assert cluster_by_edit_distance(make_documents(spark, [])).isEmpty()
