"""Test that file formats and feed parsers preserve every value."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from starloom.keyphrases.extractor import KeyphraseExtractor
from starloom.quality.coverage import PROFILED_INPUTS, profile_source_columns
from starloom.runtime import session_settings, create_literal_df
from starloom.sources.files import scan_csv, scan_json_array, sink_csv, sink_json
from starloom.sources.raw import FileSource, RawTables, Sources
from starloom.sources.schemas import FEED_LINES, RAW_KEYWORDS, RAW_REVIEWS, RAW_TIPS
from starloom.warehouse.checkins import explode_checkins
from tests.support import assert_same_rows, parse_timestamp, read_input, write_inputs


def make_feed(spark, lines):
    return create_literal_df(
        spark,
        [(n, parse_timestamp("2025-01-01"), line) for n, line in enumerate(lines)],
        FEED_LINES,
    )


@pytest.mark.parametrize(
    ("name", "file_format", "sink"),
    [
        ("raw_business", "json", sink_json),
        ("raw_keywords", "json", sink_json),
        ("raw_reviews", "json", sink_json),
        ("raw_reviews", "csv", sink_csv),
        ("raw_tips", "csv", sink_csv),
    ],
)
def test_file_round_trip_preserves_rows(
    large_scale_spark, awkward, target, name, file_format, sink
):
    original_df = RawTables(large_scale_spark, awkward).read(name)
    sink(original_df, target)
    sources = Sources(tables={name: FileSource(target, file_format)})
    assert_same_rows(RawTables(large_scale_spark, sources).landed(name), original_df)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    csv_path = tmp_path / "tips.csv"
    csv_path.write_text(
        'date,extra,text,compliment_count,business_id,user_id\nd,x,"a ""b""",1,"",\n'
    )
    assert_same_rows(
        scan_csv(spark, str(csv_path), RAW_TIPS), [(None, "", 'a "b"', "d", "1")]
    )
    csv_path.write_text("user_id,text\nu,t\n")
    with pytest.raises(ValueError, match="lacks business_id, date, compliment_count"):
        scan_csv(spark, str(csv_path), RAW_TIPS)


def test_json_array_scan_accepts_empty_arrays_and_rejects_truncated_files(
    spark, tmp_path
):
    text = json.dumps(
        [{"review_id": "é", "keywords": ["a", None]}], indent=2, ensure_ascii=False
    )
    (tmp_path / "full.json").write_text(text, encoding="utf-8")
    (tmp_path / "empty.json").write_text("[]")
    assert_same_rows(
        scan_json_array(spark, str(tmp_path), RAW_KEYWORDS), [("é", ["a", None])]
    )
    # Write a deliberately truncated file.
    (tmp_path / "cut.json").write_text(text[:-9], encoding="utf-8")
    with pytest.raises(Py4JJavaError, match="cut.json"):
        scan_json_array(spark, str(tmp_path), RAW_KEYWORDS).collect()


def test_invalid_source_config_raises_descriptive_errors():
    with pytest.raises(ValueError, match="format must be"):
        FileSource("somewhere", "xml")
    with pytest.raises(ValueError, match="unknown inputs"):
        Sources(tables={"raw_review": FileSource("somewhere")})
    with pytest.raises(ValueError, match="no source is given for raw_tips"):
        Sources().locate("raw_tips")


def test_column_profile_covers_every_source(spark, awkward):
    expected = []
    for table_name in PROFILED_INPUTS:
        records = read_input(awkward, table_name)
        for column in records[0]:
            values = [record[column] for record in records]
            strings = [value for value in values if isinstance(value, str)]
            padded_count = sum(text != text.strip(" ") for text in strings)
            counts = len(values), values.count(None), strings.count(""), padded_count
            expected.append(
                (table_name, column, *counts, max(map(len, strings), default=None))
            )
    assert_same_rows(profile_source_columns(spark, awkward), expected)


def test_accepts_capitalized_weekday_keys(spark, tmp_path):
    (tmp_path / "b.json").write_text(
        '{"business_id": "b", "hours": {"Monday": "9:0-17:0"}}\n{}'
    )
    sources = Sources(tables={"raw_business": FileSource(str(tmp_path), "json")})
    hours_df = RawTables(spark, sources).business.selectExpr(
        "hours.monday", "hours IS NULL"
    )
    assert_same_rows(hours_df, [("9:0-17:0", False), (None, True)])


def test_missing_parquet_column_raises(spark, target):
    create_literal_df(
        spark, [("u", "Ann")], "user_id string, name string"
    ).write.parquet(target)
    with pytest.raises(ValueError, match="lacks member_since"):
        RawTables(spark, Sources(tables={"raw_users": FileSource(target)})).read(
            "raw_users"
        )


def test_array_or_row_exceeding_split_size_is_distributed_across_partitions(
    spark, tmp_path
):
    reviews = [{"review_id": f"r{n}", "text": "thin crust " * 20} for n in range(2000)]
    (tmp_path / "reviews.json").write_text(json.dumps(reviews))
    oversized_row = {
        "business_id": "b",
        "date": ", ".join(["2020-01-01 09:00:00"] * 50_000),
    }
    input_dir = write_inputs(tmp_path / "inputs", raw_checkins=[oversized_row])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        reviews_df = scan_json_array(spark, str(tmp_path / "reviews.json"), RAW_REVIEWS)
        exploded_df = explode_checkins(RawTables(spark, input_dir).checkins)
        for df in (KeyphraseExtractor().scores(reviews_df), exploded_df):
            assert df.selectExpr("spark_partition_id()").distinct().count() > 8
        assert exploded_df.count() == 50_000
