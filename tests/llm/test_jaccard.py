"""Tests for the metric-space Jaccard join, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.jaccard.join import drop_near_duplicates, jaccard_components
from starloom.llm.jaccard.local_join import BOTH, LEFT, RIGHT, join_regions
from starloom.llm.jaccard.voronoi import (
    assign_zones,
    choose_pivots,
    jaccard_distances,
    is_core,
)
from starloom.llm.queries import near_duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import assert_same_rows, read_input


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width=5, threshold_pct=75):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in sets}
    n_links = Counter()
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            n_links.update((a, b))
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(clusters[doc_id]), n_links[doc_id])
        for doc_id in sets
    ]


def generate_near_duplicates(rng, count, length, max_edits):
    """Generate integer lists by mutating earlier ones, to cover the full range of distances."""
    copies = [[rng.randrange(10**6) for _ in range(length)]]
    while len(copies) < count:
        copy = list(rng.choice(copies))
        for _ in range(rng.randint(0, max_edits)):
            copy[rng.randrange(length)] = rng.randrange(10**6)
        copies.append(copy)
    return copies


def test_matches_brute_force_on_generated_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_input(folder, "documents")}
    assert_same_rows(near_duplicate_groups(spark, folder), brute_force_clusters(texts))


def test_oversized_regions_are_split_without_losing_links(large_scale_spark):
    rng = random.Random(1)
    dense_cluster = [[*range(200), -i] for i in range(60)]
    equidistant = [
        [*range(1000, 1040), *range(i * 2000, i * 2000 + 9)] for i in range(1, 50)
    ]
    word_lists = [
        *dense_cluster,
        *equidistant,
        *generate_near_duplicates(rng, 150, 120, 2),
    ]
    rng.shuffle(word_lists)
    texts = {
        3 * index - 100: " ".join(map(str, words))
        for index, words in enumerate(word_lists)
    }
    result = jaccard_components(
        make_documents(large_scale_spark, texts), max_region_load=25_000
    )
    assert_same_rows(result, brute_force_clusters(texts))


def test_edge_case_rows_and_similarity_at_threshold(spark):
    at_threshold = [
        "a b c d e f g h",
        "A b c d e f g",
        "a b c d e f g h i j",
        "école",
        "École",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *at_threshold,
                " ".join(map(str, range(400_000))),
            ]
        )
    )
    invalid_id_docs = make_documents(
        spark, {None: "x", 3: "x", 4: "z, a greater text under a known id"}
    )
    docs = with_clashing_columns(make_documents(spark, texts).union(invalid_id_docs))
    expected = brute_force_clusters(texts)
    assert_same_rows(jaccard_components(docs), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = [
        (doc_id, texts[doc_id])
        for doc_id, _, cluster_id, _ in expected
        if doc_id == cluster_id
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), representatives)


def test_single_document_can_exceed_max_region_load(spark):
    texts = {
        offset: " ".join(map(str, range(offset, 5000 + offset)))
        for offset in (0, 100, 700, 1300)
    }
    assert_same_rows(
        jaccard_components(make_documents(spark, texts), max_region_load=900),
        brute_force_clusters(texts),
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("seed", range(6))
def test_windows_cover_all_links_and_cores_are_cliques(seed):
    sets = [
        np.unique(copy)
        for copy in generate_near_duplicates(random.Random(seed), 300, 40, 2 + 2 * seed)
    ]
    zones, windows = assign_zones(
        sets, np.ones(300, bool), choose_pivots(sets[-6:], 0.25), 0.25
    )
    linked = jaccard_distances(sets, sets) <= 0.25
    assert windows[:, zones][linked].all()
    assert linked[(zones[:, None] == zones) & is_core(zones)].all()
    assert not windows.all()


@pytest.mark.parametrize("sides", [(BOTH,), (LEFT, RIGHT)])
@pytest.mark.parametrize("max_edits", [1, 4, 12])
def test_region_join_counts_each_link_once(sides, max_edits):
    rng = random.Random(max_edits)
    sets = [
        set(copy)
        for _ in range(3)
        for copy in generate_near_duplicates(rng, 130, 60, max_edits)
    ]
    members = [
        {
            "region": "r",
            "set_id": index,
            "side": rng.choice(sides),
            "copies": rng.randint(1, 3),
        }
        | {
            "shingles": sorted(items),
            "earlier_cells": rng.choice([[], [], [], [1], [1, 2], [3]]),
        }
        for index, items in enumerate(sets)
    ]
    expected = Counter()
    for a, b in combinations(members, 2):
        should_compare = a["side"] | b["side"] == BOTH and not {*a["earlier_cells"]} & {
            *b["earlier_cells"]
        }
        x, y = sets[a["set_id"]], sets[b["set_id"]]
        if should_compare and 4 * len(x & y) >= 3 * len(x | y):
            expected.update({a["set_id"]: b["copies"], b["set_id"]: a["copies"]})
    (result_batch,) = join_regions(75, iter([pa.RecordBatch.from_pylist(members)]))
    assert {
        row["set_id"]: row["n_links"] for row in result_batch.to_pylist()
    } == expected
