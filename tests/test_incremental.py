"""Tests that incremental job output is independent of feed batching, ordering and replays."""

import json

import pytest

from starloom.catalog import JOBS
from starloom.plans.loads import load_business_dim, load_user_facts
from starloom.sources.raw import FileSource, Sources
from starloom.warehouse.model import BUSINESS_FACTS
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    read_input,
    write_input,
)


def write_feed_slice(folder, feed_name, row_slice, path):
    """Write a slice of a feed to ``path`` and return sources that use it in place of the full feed."""
    write_input(path, feed_name, read_input(folder, feed_name)[row_slice])
    return Sources(folder, {feed_name: FileSource(str(path))})


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("business_dim_history", "business_feed"),
        ("upsert_reviews", "review_feed"),
    ],
)
def test_overlapping_batches_in_reverse_order(
    spark, awkward, tmp_path, target, name, feed
):
    JOBS[name](
        spark,
        write_feed_slice(awkward, feed, slice(40, None), tmp_path / "late"),
        target,
    )
    result = JOBS[name](
        spark, write_feed_slice(awkward, feed, slice(70), tmp_path / "early"), target
    )
    assert_matches_sql(result, awkward, name)
