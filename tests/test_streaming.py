"""Streaming output matches batch, even after a crash between the table and checkpoint commits."""

import inspect
import os
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starloom.catalog import JOBS
from starloom.keyphrases.jobs import extract_review_keyphrases
from starloom.plans.maintenance import reset_warehouse
from starloom.sources.schemas import FEED_LINES
from starloom.sources.table import StoredTable
from starloom.streaming.activity import (
    DAILY_TIPS,
    UNPARSEABLE_CHECKINS,
    stream_daily_checkins,
    stream_tip_counts,
)
from starloom.streaming.reviews import stream_low_rating_bursts
from starloom.streaming.runner import FileStreamSource
from starloom.warehouse.model import CHECKINS
from starloom.warehouse.store import Warehouse
from tests.support import assert_same_rows, parse_timestamp, read_input, write_input


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes records to a new file in the stream's source directory."""

    def add_file(input_name, records):
        file_index = len(list(tmp_path.glob("inbox/*")))
        write_input(tmp_path / "inbox" / f"{file_index}.parquet", input_name, records)

    return add_file


@pytest.fixture
def run_with_a_crash(awkward, inbox, deliver, target, monkeypatch):
    """Run a job over three files, injecting a crash right after the second file's table commit."""

    def crash_after(write_method):
        def write_then_crash(*args):
            write_method(*args)
            raise InterruptedError

        return write_then_crash

    def run(spark, job_name, input_name):
        records = read_input(awkward, input_name)
        job = JOBS[job_name]
        source_args = (
            [awkward] if "sources" in inspect.signature(job).parameters else []
        )
        run_job = partial(job, spark, *source_args, inbox, target)
        deliver(input_name, records[2::3])
        run_job()
        deliver(input_name, records[1::3])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "merge", crash_after(StoredTable.merge))
            patch.setattr(StoredTable, "append", crash_after(StoredTable.append))
            run_job()
        deliver(input_name, records[0::3])
        return run_job()

    return run


def test_streamed_keyphrases_match_batch_after_crash(spark, awkward, run_with_a_crash):
    keyphrases_df = run_with_a_crash(spark, "stream_review_keyphrases", "raw_reviews")
    assert_same_rows(keyphrases_df, extract_review_keyphrases(spark, awkward))


def test_unparseable_checkins_are_quarantined(spark, inbox, deliver, target):
    deliver("raw_checkins", [{"business_id": "b", "date": "2020-01-01, n/a, n/a,"}])
    assert_same_rows(
        stream_daily_checkins(spark, inbox, target),
        [("b", parse_timestamp("2020-01-01"), 1)],
    )
    rejected_df = (
        Warehouse(spark, target).table(CHECKINS).rejected(UNPARSEABLE_CHECKINS)
    )
    assert_same_rows(
        rejected_df.drop("reject_reason"), [("b", " n/a", 2), ("b", "", 1)]
    )


def test_stream_ingests_old_files_and_backfills_after_reset(
    spark, inbox, deliver, target
):
    deliver("raw_checkins", [{"business_id": "b", "date": "2020-01-01"}])
    stream_daily_checkins(spark, inbox, target)
    deliver("raw_checkins", [{"business_id": "b", "date": "2020-01-01"}])
    os.utime(f"{inbox.path}/1.parquet", (10**9, 10**9))
    assert_same_rows(
        stream_daily_checkins(spark, inbox, target),
        [("b", parse_timestamp("2020-01-01"), 2)],
    )
    reset_warehouse(spark, target)
    assert_same_rows(
        stream_daily_checkins(spark, inbox, target),
        [("b", parse_timestamp("2020-01-01"), 2)],
    )


def test_invalid_tips_are_quarantined_with_reject_reason(
    spark, awkward, inbox, deliver, target
):
    reason_by_line = {
        "u,hot,,2025-01-01,2": None,
        "u,hot,,2024-12-31 23:59:59,": None,
        "u,hot": "malformed",
        ",hot,,2025-01-01,1": "no_author",
        "u,nowhere,,2025-01-01,1": "unknown_business",
        "u,hot,,soon,1": "unreadable_date",
    }
    lines = [
        {"line": line, "received_at": parse_timestamp("2025-01-02")}
        for line in reason_by_line
    ]
    deliver("tip_feed", lines)
    expected = [
        ("hot", date(2025, 1, 1), 1, 0, 2),
        ("hot", date(2024, 12, 31), 1, 1, 0),
    ]
    assert_same_rows(stream_tip_counts(spark, awkward, inbox, target), expected)
    rejected_df = Warehouse(spark, target).table(DAILY_TIPS).rejected(FEED_LINES)
    assert_same_rows(
        rejected_df.select("line", "reject_reason"), list(reason_by_line.items())[2:]
    )


def test_late_reviews_retract_and_restore_burst_flags(spark, inbox, deliver, target):
    def ingest_reviews(stars, count):
        review = {
            "business_id": "b",
            "date": parse_timestamp("2020-01-02 06:00:00"),
            "stars": stars,
        }
        deliver("raw_reviews", [review] * count)
        return stream_low_rating_bursts(spark, inbox, target)

    window_starts = [
        "2020-01-01 12:00",
        "2020-01-01 18:00",
        "2020-01-02 00:00",
        "2020-01-02 06:00",
    ]
    assert_same_rows(
        ingest_reviews(1, 5),
        [("b", parse_timestamp(start), 5, 5) for start in window_starts],
    )
    assert_same_rows(ingest_reviews(5, 6), [])
    assert_same_rows(
        ingest_reviews(2, 1),
        [("b", parse_timestamp(start), 12, 6) for start in window_starts],
    )


def test_single_review_file_is_repartitioned_before_window_aggregation(
    spark, inbox, deliver, target, monkeypatch, capsys
):
    original_merge = StoredTable.merge

    def explain_and_merge(*args):
        spark.streams.active[0].explain()
        original_merge(*args)

    monkeypatch.setattr(StoredTable, "merge", explain_and_merge)
    low_rating_review = {"date": parse_timestamp("2020-01-02 06:00:00"), "stars": 1}
    deliver(
        "raw_reviews",
        [
            {"business_id": f"b{index % 20}", **low_rating_review}
            for index in range(100)
        ],
    )
    bursts_df = stream_low_rating_bursts(spark, inbox, target)
    assert_same_rows(bursts_df.select("review_count", "low_count"), [(5, 5)] * 80)
    _, pre_window_plan = capsys.readouterr().out.rsplit("Expand", 1)
    assert "Exchange hashpartitioning" in pre_window_plan
