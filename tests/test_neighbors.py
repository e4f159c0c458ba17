"""Test neighbor searches on dense data against brute-force, all-pairs implementations."""

from collections import defaultdict
from random import Random

import pytest

from starloom.operators.cooccurrence import (
    split_baskets_into_blocks,
    top_cooccurring_items,
)
from starloom.reports.neighbors import business_districts, nearby_competitors
from starloom.runtime import create_literal_df
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, read_input, write_inputs

DEGREES_PER_METER = 1 / 111_195


def generate_places(rng, center, half_width_meters, count):
    """Generate random coordinates in a square around `center`."""
    max_offset = half_width_meters * DEGREES_PER_METER
    return [
        tuple(coord + rng.uniform(-max_offset, max_offset) for coord in center)
        for _ in range(count)
    ]


def write_places(input_dir, places):
    """Write open businesses at the given coordinates, with IDs that do not follow input order."""
    places_by_id = {f"b{n * 7919 % 10007}": place for n, place in enumerate(places)}
    businesses = [
        {
            "business_id": business_id,
            "latitude": latitude,
            "longitude": longitude,
            "is_open": 1,
            "categories": ["Food", "Food, Bars", "Food", "Bars"][
                len(business_id) % 2 + n % 3
            ],
        }
        for n, (business_id, (latitude, longitude)) in enumerate(places_by_id.items())
    ]
    return (
        write_inputs(input_dir, raw_business=businesses + businesses[:5]),
        places_by_id,
    )


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write business clusters of varying density.

    Edge cases include identical coordinates, the antimeridian, a pole and gaps near 150 meters.
    """
    rng = Random(5)
    places = generate_places(rng, (40, -100), 300, 400) + generate_places(
        rng, (40, -100), 0.01, 150
    )
    places += [(40.001, -100.001)] * 40 + generate_places(rng, (40, -100), 3000, 100)
    places += [
        (0.5, 179.9995),
        (0.5, -179.9995),
        (0.5, -179.997),
        (89.9995, 0.0),
        (89.9995, 180.0),
    ]
    for longitude, gap in [(10.0, 152.5), (20.0, 151.5)]:
        places += generate_places(rng, (0, longitude), 1, 120)
        places += generate_places(rng, (gap * DEGREES_PER_METER, longitude), 1, 120)
    places += generate_places(rng, (0, 30.0), 0.5, 200) + [
        (2 * DEGREES_PER_METER, 30.0)
    ]
    places += [(151.5 * DEGREES_PER_METER, 30.0)]
    return write_places(tmp_path_factory.mktemp("crowded"), places)


def test_competitors_match_sql_on_dense_data(either_spark, crowded):
    input_dir, _ = crowded
    assert_matches_sql(
        nearby_competitors(either_spark, input_dir), input_dir, "nearby_competitors"
    )


def test_districts_match_brute_force_on_dense_data(spark, crowded):
    input_dir, places = crowded
    assert_same_rows(
        business_districts(spark, input_dir), brute_force.districts(places, 150)
    )


def test_districts_exclude_businesses_with_invalid_coordinates(
    large_scale_spark, awkward
):
    places = {
        row["business_id"]: place
        for row in read_input(awkward, "raw_business")
        if None not in (place := (row["latitude"], row["longitude"]))
        and place != (0, 0)
        and place[0] <= 90
    }
    expected = brute_force.districts(places, 150)
    assert_same_rows(business_districts(large_scale_spark, awkward), expected)


def expected_top_cooccurrences(edges):
    users_by_item = defaultdict(set)
    for user, item in edges:
        users_by_item[item].add(user)
    expected = []
    for item, users in users_by_item.items():
        ranked = sorted(
            (-len(users & users_by_item[other]), other)
            for other in users_by_item
            if other != item
        )
        top_items = [
            (other, -neg_count) for neg_count, other in ranked if -neg_count >= 2
        ][:3]
        expected += [
            (item, *entry, position) for position, entry in enumerate(top_items, 1)
        ]
    return expected


@pytest.mark.parametrize("max_light_items", [8, 1000])
def test_cooccurrences_are_exact_regardless_of_heavy_user_threshold(
    spark, max_light_items
):
    rng, items = Random(7), range(60)
    sizes = [60, 60, 30, 20, 12, 9] + [rng.randint(1, 8) for _ in range(25)]
    edges = [
        (user, item)
        for user, size in enumerate(sizes)
        for item in rng.sample(items, size)
    ]
    edges += [(100, 70), (100, 71), (101, 70), (101, 71), (0, 72), (100, 72)]
    edges_df = create_literal_df(spark, edges, "user long, item long")
    assert_same_rows(
        top_cooccurring_items(edges_df, 3, 2, max_light_items),
        expected_top_cooccurrences(edges),
    )


def test_large_baskets_of_unrelated_items_are_split_into_small_blocks(
    large_scale_spark,
):
    rng = Random(8)
    edges = [(user, item) for user in range(20) for item in rng.sample(range(400), 100)]
    edges_df = create_literal_df(large_scale_spark, edges, "user long, item long")
    assert (
        max(
            len(row["items"])
            for row in split_baskets_into_blocks(edges_df, 10).collect()
        )
        <= 25
    )
    assert_same_rows(
        top_cooccurring_items(edges_df, 3, 2, max_light_items=10),
        expected_top_cooccurrences(edges),
    )
