"""Tests for tiled candidate pair filtering, checked against evaluating each pair individually."""

from itertools import combinations

import pyarrow.compute as pc
import pytest

from starloom.llm import pair_tiles
from starloom.runtime import ScratchSpace, create_literal_df
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "limits", [{}, {"BLOCK_BYTES": 8, "_SIEVE_WORDS": 1}, {"TILE_PAIRS": 20}]
)
def test_tiled_filter_matches_pairwise_evaluation(
    large_scale_spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(pair_tiles, name, limit)
    values = {(index - 40) << 40: "é" * (index % 5) for index in range(120)}
    pairs = list(combinations(list(values)[:60], 2))
    candidates_df = create_literal_df(large_scale_spark, pairs, "a long, b long")
    values_df = create_literal_df(
        large_scale_spark, values.items(), "doc_id long, value string"
    )
    with ScratchSpace() as scratch:
        matched_df = pair_tiles.filter_candidate_pairs(
            candidates_df, values_df, pc.less, scratch
        )
        assert_same_rows(
            matched_df, [(a, b) for a, b in pairs if values[a] < values[b]]
        )
