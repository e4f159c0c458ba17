"""Tests for table loads against hand-computed results, and for the warehouse lifecycle."""

from pathlib import Path

import pytest

from starloom.catalog import JOBS
from starloom.plans import loads
from starloom.plans.feeds import PARSED_TIPS, parse_tip_csv
from starloom.plans.maintenance import (
    compact_warehouse,
    describe_warehouse,
    reset_warehouse,
)
from starloom.quality.losses import DROPPED_TIPS, tip_drop_reasons
from starloom.reports.users import user_facts_all_years
from starloom.reports.words import ranked_business_words
from starloom.runtime import create_literal_df
from starloom.sources.schemas import FEED_LINES
from starloom.warehouse import model
from starloom.warehouse.store import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    read_input,
    collect_sorted_rows,
    run_shared_sql,
    write_inputs,
)

VALID_TIPS_SQL = """
    SELECT business_id, compliment_count, date, text, user_id FROM kept_tips WHERE origin = 'tip'
"""
SQL_JOB_BY_TABLE = {
    "business": "load_business_dim",
    "geolocation": "load_geolocation_dim",
    "users": "load_users",
    "checkins": "load_daily_checkins",
    "reviews": "load_reviews",
    "business_facts": "load_business_facts",
    "users_facts": "load_user_facts",
}


def make_review(review_number, user_id, business_id, date, stars, reactions=(0, 0, 0)):
    values = (
        f"r{review_number}",
        user_id,
        business_id,
        date and parse_timestamp(date),
        stars,
        *reactions,
    )
    return dict(zip(model.REVIEWS.columns, values, strict=True))


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    locations = [
        ("AZ", "Mesa"),
        ("AZ", "Mesa"),
        ("NV", ""),
        (None, "Reno"),
        ("AZ", "mesa"),
    ]
    tips = [
        ("u1", "b1", "2020-05-01", "2"),
        ("u1", "b1", "2020-05-01", "x"),
        ("u1", "b1", "2022-05-01", "1.9"),
        ("u2", "b1", "2020-05-01", "3"),
        ("u9", "b1", "n/a", "1"),
        ("", "b1", "2020-05-01", "1"),
        ("u1", "b3", "2020-05-01", "1"),
    ]
    review_keyphrases = [
        ("r1", ["great pizza"]),
        ("r2", ["great pizza"]),
        ("r3", ["great pizza", "slow service", "slow oven"]),
        ("r5", [f"w{n:02}" for n in range(16, 0, -1)]),
        ("r5", []),
    ]
    checkin_times = "2020-01-01 09:00:00, 2020-01-01 09:00:00, 2020-01-02 23:59:59, n/a"
    return write_inputs(
        tmp_path_factory.mktemp("worked"),
        raw_business=[
            {"business_id": f"b{n}", "state": state, "city": city}
            for n, (state, city) in enumerate(locations, 1)
        ],
        raw_checkins=[
            {"business_id": "b1", "date": checkin_times},
            {"business_id": "b2"},
        ],
        raw_users=[{"user_id": user_id} for user_id in ("u1", "u2", "u3")],
        raw_reviews=[
            make_review(1, "u1", "b1", "2020-01-01", 5, (1, 1, 1)),
            make_review(2, "u1", "b1", "2020-06-01", 4, (2, None, 2)),
            make_review(3, "u9", "b1", "2020-12-31 23:59:59", 4),
            make_review(4, None, "b1", "2021-01-01", None),
            make_review(5, "u1", "b2", "2020-01-01", 4, (0, 0, 1)),
            make_review(6, None, "b2", "2020-01-01", 1),
            make_review(7, "u3", "b1", None, 3),
        ],
        raw_tips=[
            dict(
                zip(
                    ["user_id", "business_id", "date", "compliment_count"],
                    tip,
                    strict=True,
                )
            )
            for tip in tips
        ],
        raw_keywords=[
            {"review_id": review_id, "keywords": phrases}
            for review_id, phrases in review_keyphrases
        ],
    )


def test_null_state_gets_surrogate_key_but_joins_to_no_business(spark, worked):
    expected_locations = [(1, None, "Reno"), (2, "AZ", "Mesa"), (3, "AZ", "mesa")]
    assert_same_rows(loads.load_geolocation_dim(spark, worked), expected_locations)
    bridge_df = loads.business_location_bridge(spark, worked)
    assert_same_rows(bridge_df, [("b1", 2), ("b2", 2), ("b5", 3)])


def test_unparseable_checkins_are_quarantined_with_null_date(spark, worked, target):
    loads.load_daily_checkins(spark, worked, target)
    table = Warehouse(spark, target).table(model.CHECKINS)
    assert_same_rows(
        table.read(),
        [
            ("b1", parse_timestamp("2020-01-01"), 2),
            ("b1", parse_timestamp("2020-01-02"), 1),
        ],
    )
    assert_same_rows(table.rejected(), [("b1", None, 0, "null_key")])


def test_business_facts_count_words_of_distinct_phrases(spark, worked):
    expected = [
        ("b1", 2, 2020, 3, 13 / 3, ["slow", "great", "oven", "pizza", "service"]),
        ("b1", 2, 2021, 1, None, [""]),
        ("b2", 2, 2020, 3, 3.0, [f"w{n:02}" for n in range(1, 16)]),
    ]
    assert_same_rows(loads.load_business_facts(spark, worked), expected)


@pytest.mark.parametrize("name", ["business_year_phrases", "ranked_business_words"])
def test_matches_sql_with_skewed_business_and_many_keyphrase_lists(
    either_spark, awkward, name
):
    assert_matches_sql(JOBS[name](either_spark, awkward), awkward, name)


def test_tip_only_years_are_excluded_unless_all_years_are_requested(spark, worked):
    review_year_row = ("u1", 2020, 3, 4.33, 2, 4, 2, 2)
    null_year_rows = [
        ("u2", None, 0, 0.0, 0, 0, 0, 0),
        ("u3", None, 1, 3.0, 1, 0, 0, 0),
    ]
    tip_only_rows = [("u1", 2022, 0, 0.0, 0, 0, 1, 1), ("u2", 2020, 0, 0.0, 0, 0, 3, 1)]
    assert_same_rows(
        loads.load_user_facts(spark, worked), [review_year_row, *null_year_rows]
    )
    assert_same_rows(
        user_facts_all_years(spark, worked), [review_year_row, *tip_only_rows]
    )


def test_valid_tips_have_unique_ids(either_spark, awkward, target):
    tips_df = loads.load_tips(either_spark, awkward, target)
    assert_same_rows(tips_df.drop("tip_id"), run_shared_sql(awkward, VALID_TIPS_SQL))
    assert tips_df.select("tip_id").dropna().distinct().count() == tips_df.count()
    rejected_df = Warehouse(either_spark, target).table(model.TIPS).rejected()
    reasons_df = rejected_df.select("user_id", "reject_reason").distinct()
    assert_same_rows(reasons_df, [("unknown", "unknown_user_id")])


def test_dropped_tips_are_stored_with_their_outcome(spark, worked, target):
    tip_drop_reasons(spark, worked, target)
    dropped_df = (
        Warehouse(spark, target).table(DROPPED_TIPS).read().select("user_id", "outcome")
    )
    expected = [
        ("u9", "unknown_author"),
        ("", "no_author"),
        ("u1", "unlocated_business"),
    ]
    assert_same_rows(dropped_df, expected)


def test_invalid_feed_lines_are_quarantined_unmodified(spark, awkward, target):
    rejected_ids_df = (
        parse_tip_csv(spark, awkward, target).filter("status <> 'ok'").select("line_id")
    )
    raw_line_by_id = {
        row["line_id"]: row["line"] for row in read_input(awkward, "tip_feed")
    }
    quarantine_df = Warehouse(spark, target).table(PARSED_TIPS).rejected(FEED_LINES)
    expected = [
        (line_id, raw_line_by_id[line_id])
        for (line_id,) in collect_sorted_rows(rejected_ids_df)
    ]
    assert_same_rows(quarantine_df.select("line_id", "line"), expected)


def test_ranked_business_words_are_sorted(large_scale_spark, awkward):
    rows = ranked_business_words(large_scale_spark, awkward).collect()
    sort_keys = [(row.business_id, row.word_rank, row.year) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_reset_truncates_only_model_tables(spark, awkward, target):
    loads.load_users(spark, awkward, target)
    parsed_count = parse_tip_csv(spark, awkward, target).filter("status = 'ok'").count()
    Path(target, "notes.txt").write_text("not a table")
    expected = [
        (spec.name, spec.columns, list(spec.primary_key), 0) for spec in model.TABLES
    ]
    assert_same_rows(reset_warehouse(spark, target), expected)
    assert_same_rows(reset_warehouse(spark, target), expected)

    warehouse = Warehouse(spark, target)
    stored_specs = {
        name: table.spec for name, table in warehouse.stored_tables().items()
    }
    assert stored_specs == {spec.name: spec for spec in (*model.TABLES, PARSED_TIPS)}
    nonempty_tables_df = describe_warehouse(spark, target).filter("row_count > 0")
    assert_same_rows(
        nonempty_tables_df.select("table_name", "row_count"),
        [(PARSED_TIPS.name, parsed_count)],
    )
    assert Path(target, "notes.txt").read_text() == "not a table"
    warehouse.register_views()
    assert spark.sql("SELECT * FROM reviews JOIN users USING (user_id)").isEmpty()


def test_compaction_produces_single_plain_parquet_folder(spark, worked, target):
    loads.load_users(spark, worked, target)
    table = Warehouse(spark, target).table(model.USERS)
    table.merge(create_literal_df(spark, [("u1", "New", None)], model.USERS.schema))
    expected = collect_sorted_rows(table.read())
    assert compact_warehouse(spark, target).count() == 2
    (folder,) = table.manifest().base
    assert_same_rows(spark.read.parquet(str(Path(table.path, folder))), expected)
