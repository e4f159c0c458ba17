"""Test jobs that run in sequence against the same warehouse."""

import json
from itertools import permutations

import pytest
from starloom.keyphrases.jobs import KEYWORD_LISTS, backfill_missing_keyphrases
from starloom.plans.loads import load_business_facts, load_geolocation_dim
from starloom.plans.maintenance import compact_warehouse
from starloom.streaming.reviews import stream_review_keyphrases
from starloom.streaming.runner import FileStreamSource
from starloom.warehouse.store import Warehouse
from tests.support import assert_same_rows, parse_timestamp, write_input, write_inputs

MESA = {"business_id": "b1", "state": "AZ", "city": "Mesa"}
AJO = {"business_id": "b2", "state": "AZ", "city": "Ajo"}


def write_inputs_with_reviews(input_dir, *businesses, **inputs):
    reviews = [
        {
            "review_id": f"r{n}",
            "business_id": business["business_id"],
            "date": parse_timestamp("2020-01-01"),
        }
        for n, business in enumerate(businesses)
    ]
    return write_inputs(
        input_dir, raw_business=businesses, raw_reviews=reviews, **inputs
    )


def assert_cities(spark, target, *businesses):
    tables = Warehouse(spark, target).read_all()
    joined_df = tables["business_facts"].join(tables["geolocation"], "geolocation_id")
    expected = [(business["business_id"], business["city"]) for business in businesses]
    assert_same_rows(joined_df.select("business_id", "city"), expected)


@pytest.mark.parametrize(
    "order", list(permutations(["stream", "backfill", "compact"]))[::2]
)
def test_stream_backfill_and_compaction_produce_one_keyword_record_per_review(
    spark, tmp_path, target, order
):
    reviews = [
        {"review_id": review_id, "text": "crust " * 30}
        for review_id in ("done", "missing", "streamed")
    ]
    keywords = [{"review_id": "done", "keywords": ["delivered"]}]
    input_dir = write_inputs(
        tmp_path / "inputs", raw_reviews=reviews, raw_keywords=keywords
    )
    write_input(tmp_path / "inbox" / "first.parquet", "raw_reviews", reviews[2:])
    steps = {
        "stream": lambda: stream_review_keyphrases(
            spark, input_dir, FileStreamSource(f"{tmp_path}/inbox"), target
        ),
        "backfill": lambda: backfill_missing_keyphrases(spark, input_dir, target),
        "compact": lambda: compact_warehouse(spark, target),
    }
    for step_name in order:
        steps[step_name]()
    assert_same_rows(
        steps["backfill"]().filter("review_id <> 'streamed'"), [("missing", ["crust"])]
    )
    assert_same_rows(
        Warehouse(spark, target).table(KEYWORD_LISTS).read(),
        [("done", ["delivered"]), ("missing", ["crust"]), ("streamed", ["crust"])],
    )
