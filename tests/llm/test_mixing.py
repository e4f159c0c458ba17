"""Tests for fair source scheduling, checked against a sequential reference scheduler."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from starloom.llm.mixing import (
    TargetWeights,
    mix_sources,
    schedule_sources,
    tempered_weights,
)
from starloom.runtime import create_literal_df
from tests.llm.support import assert_runs_in_the_jvm, with_clashing_columns


def make_corpus(spark, sizes):
    return create_literal_df(
        spark, enumerate(Counter(sizes).elements()), "doc_id long, source string"
    )


def earliest_deadline_first(shares, block_counts):
    """Return the source of each slot, stopping when the selected source has no blocks left."""
    order = []
    while True:
        scheduled = Counter(order)
        released = [s for s in shares if floor(scheduled[s] / shares[s]) <= len(order)]
        source = min(
            released,
            key=lambda s, scheduled=scheduled: ceil((scheduled[s] + 1) / shares[s]),
        )
        if scheduled[source] == block_counts[source]:
            return order
        order.append(source)


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 1},
        {"a": 7, "b": 5, "c": 1},
        {"heavy": 12, **dict.fromkeys("abcdefghijkl", 1)},
    ],
)
def test_sources_stay_within_one_block_of_target_share(spark, weights):
    sizes = {source: 15 * weight + 7 for source, weight in weights.items()}
    result = schedule_sources(
        make_corpus(spark, sizes), TargetWeights(weights), block_size=3
    )
    assert_runs_in_the_jvm(result)
    rows = sorted(result.collect(), key=lambda row: row.position)
    assert len({row.position for row in rows}) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)

    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    order = earliest_deadline_first(
        shares, {source: ceil(n / 3) for source, n in sizes.items()}
    )
    assert {row.slot: row.source for row in rows if row.in_mix} == dict(
        enumerate(order)
    )
    for num_slots in range(len(order) + 1):
        assert all(
            abs(order[:num_slots].count(s) - share * num_slots) < 1
            for s, share in shares.items()
        )


def test_tempering_downsamples_large_source_and_tiny_source_does_not_truncate_mix(
    either_spark,
):
    docs = make_corpus(
        either_spark, {"hot": 3600, "b": 1600, "c": 1600, "tiny": 1, None: 40}
    )
    weights = tempered_weights(docs)
    expected = {"hot": 60, "b": 40, "c": 40, "tiny": 1 / 40, None: 1}
    assert dict(weights.collect()) == pytest.approx(expected)
    mixed_df = mix_sources(with_clashing_columns(docs), weights)
    assert mixed_df.columns == with_clashing_columns(docs).columns
    sources = [row.source for row in mixed_df.collect()]
    assert sources.count("b") == 1600 and abs(sources.count("hot") - 2403) <= 8
    assert abs(sources[:400].count("hot") - 400 * 425 / 998) < 4


@pytest.mark.parametrize("large", [{"hot": 10_000, "warm": 900, None: 77}, {}])
def test_target_shares_hold_for_thousands_of_sources(either_spark, large):
    sizes = large | {f"small{index}": 4 + index % 7 for index in range(3000)}
    docs = make_corpus(either_spark, sizes)
    result = schedule_sources(docs, tempered_weights(docs, tail_share=0), block_size=1)
    assert_runs_in_the_jvm(result)
    rows = sorted(result.collect(), key=lambda row: row.slot)
    assert len({row.slot for row in rows}) == len(rows) == sum(sizes.values())

    total_weight = sum(size**0.5 for size in sizes.values())
    scheduled = Counter()
    for row in rows:
        assert (
            abs(row.target_share * total_weight / sizes[row.source] ** 0.5 - 1) < 0.001
        )
        assert (
            row.block == scheduled[row.source]
            and row.release <= row.slot < row.deadline
        )
        assert abs(row.block - row.target_share * row.slot) < 1
        assert abs(row.block + 1 - row.target_share * (row.slot + 1)) < 1
        scheduled[row.source] += 1
    mixed_rows = [row for row in rows if row.in_mix]
    assert [row.slot for row in mixed_rows] == list(range(len(mixed_rows)))
    assert {row.source for row in mixed_rows} == set(sizes)


def test_dominant_source_is_downsampled_in_long_tail_corpus(spark):
    docs = make_corpus(
        spark, {"hot": 20_000} | {f"small{index}": 4 for index in range(10_000)}
    )
    source_counts = Counter(
        row.source for row in mix_sources(docs, tempered_weights(docs)).collect()
    )
    assert abs(source_counts.pop("hot") - 4 * (20_000 / 4) ** 0.5) < 4
    assert source_counts.total() == 40_000


def test_nulls_duplicates_and_sources_without_weight(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "muted"), (4, "unlisted")]
    docs = create_literal_df(spark, rows, "doc_id long, source string")
    weights = {"muted": 0, "a": 2}
    schedule_df = schedule_sources(docs, TargetWeights(weights)).select(
        "doc_id", "position", "in_mix"
    )
    assert sorted(schedule_df.collect()) == [
        (1, 0, True),
        *[(doc_id, None, False) for doc_id in (2, 3, 4)],
    ]
    assert mix_sources(docs, TargetWeights(weights)).collect() == [(1, "a"), (1, "a")]


def test_empty_input_and_invalid_weights(spark):
    docs = make_corpus(spark, {})
    assert mix_sources(docs, tempered_weights(docs)).isEmpty()
    for weights in ({}, {"a": -1, "b": 2}, {"a": 10**6, "b": 1}):
        with pytest.raises(ValueError, match="weights must"):
            schedule_sources(docs, TargetWeights(weights))
