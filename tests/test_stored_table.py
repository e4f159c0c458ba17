"""Tests for atomic writes to stored tables."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starloom.runtime import create_literal_df
from starloom.sources.journal import ConcurrentWriteError, CommitLog
from starloom.sources.raw import FileSource
from starloom.sources.table import MAX_FOLDERS, MAX_PATCHES, BatchId, StoredTable
from starloom.spec import LONG, STRING, Partitioning, TableSpec, record
from tests.support import assert_same_rows

SPEC = TableSpec("things", record(id=LONG, value=STRING), primary_key=("id",))


@pytest.fixture
def table(spark, target):
    stored_table = StoredTable(spark, target, SPEC)
    stored_table.replace(create_literal_df(spark, [(1, "a"), (2, "b")], SPEC.schema))
    return stored_table


def make_changes(spark, *rows):
    return create_literal_df(spark, rows, "id long, value string, deleted boolean")


def test_merges_apply_upserts_and_deletes_in_order(spark, table):
    snapshot_df = table.read()
    table.merge(make_changes(spark, (1, None, False), (2, None, True), (3, "c", False)))
    assert_same_rows(table.read(), [(1, None), (3, "c")])
    table.merge(make_changes(spark, (2, "back", False), (3, None, True)))
    assert_same_rows(table.read(), [(1, None), (2, "back")])
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert_same_rows(
        FileSource(table.path, "table").read(spark, SPEC.schema), table.read()
    )


def test_deleted_key_can_be_appended_again(spark, table):
    table.merge(make_changes(spark, (2, None, True)))
    table.append(create_literal_df(spark, [(2, "again")], SPEC.schema))
    assert_same_rows(table.read(), [(1, "a"), (2, "again")])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_col = F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise("new")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.replace(spark.range(8).withColumn("value", failing_col))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_staged_data_is_invisible_to_readers_and_listed_as_unused(spark, table):
    table.stage(create_literal_df(spark, [(9, "z")], SPEC.schema))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    (unused_folder,) = table.unused_folders()
    assert_same_rows(
        spark.read.parquet(unused_folder).select(*SPEC.columns), [(9, "z")]
    )


def test_append_quarantines_rejected_rows_and_records_batch_id(spark, table):
    schema = "id long, value string, reject_reason string"
    table.append(
        create_literal_df(spark, [(3, "c", None), (4, "d", "ugly")], schema),
        BatchId("feed", 0),
    )
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "c")])
    assert_same_rows(table.rejected(), [(4, "d", "ugly")])
    assert table.has_applied(BatchId("feed", 0))
    assert not table.has_applied(BatchId("feed", 1)) and not table.has_applied(
        BatchId("other", 0)
    )


@pytest.mark.parametrize("base_rows", [3, 1000])
def test_patches_are_compacted_automatically(spark, table, base_rows):
    expected = dict.fromkeys(range(base_rows), "old")
    table.replace(create_literal_df(spark, expected.items(), SPEC.schema))
    for step in range(MAX_PATCHES + 1):
        table.merge(
            make_changes(spark, (0, str(step), False), (step + 2, None, True)),
            BatchId("w", step),
        )
        expected[0] = str(step)
        expected.pop(step + 2, None)
    assert len(table.manifest().patches) <= 1
    assert table.has_applied(BatchId("w", MAX_PATCHES))
    assert_same_rows(table.read(), expected.items())


def test_drop_is_idempotent_and_retains_data_files(table):
    files = set(Path(table.path).rglob("*.parquet"))
    table.drop()
    table.drop()
    assert not table.exists()
    assert files == set(Path(table.path).rglob("*.parquet"))


def test_commit_log_finds_latest_version_and_rejects_duplicate_version(spark, target):
    commit_log = CommitLog(spark, target)
    for version in range(1, 12):
        assert commit_log.last_number() == version - 1
        commit_log.write(version, {"text": f"é{version}"})
    with pytest.raises(ConcurrentWriteError):
        commit_log.write(11, {})
    assert commit_log.read(11) == {"text": "é11"}


def test_base_and_quarantine_folder_counts_stay_within_limit(spark, table):
    schema = "id long, value string, note string, reject_reason string"
    for step in range(10, 60):
        table.append(
            create_literal_df(
                spark, [(step, "v", None, None), (-step, "v", "n", "bad")], schema
            )
        )
    manifest = table.manifest()
    assert max(len(manifest.base), len(manifest.rejected)) <= MAX_FOLDERS
    assert (table.read().count(), manifest.base_rows) == (52, 52)
    assert (
        table.quarantine().filter("note = 'n'").count() == manifest.rejected_rows == 50
    )


def test_small_batch_lookup_prunes_partitions_by_key(spark, target):
    table = StoredTable(
        spark, target, replace(SPEC, partition_by=Partitioning.by_hash("id", 20))
    )
    table.replace(spark.range(1000).coalesce(1).withColumn("value", F.lit("old")))
    table.merge(make_changes(spark, (1, "new", False)))
    table.compact()
    matched_df = table.read(matching=spark.range(2))
    assert_same_rows(matched_df, [(0, "old"), (1, "new")])
    scanned_folders = [
        {Path(file).parent for file in df.inputFiles()}
        for df in (matched_df, table.read())
    ]
    assert list(map(len, scanned_folders)) == [2, 20]


def test_writer_with_narrower_schema_preserves_added_columns(spark, table):
    evolved_table = StoredTable(spark, table.path, SPEC.with_columns(note=STRING))
    evolved_table.append(
        create_literal_df(spark, [(3, "c", "kept")], evolved_table.spec.schema)
    )
    table.append(create_literal_df(spark, [(4, "d")], SPEC.schema))
    table.compact()
    assert_same_rows(
        StoredTable.open(spark, table.path).read().dropna(), [(3, "c", "kept")]
    )
