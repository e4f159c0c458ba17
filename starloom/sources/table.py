"""Parquet tables with atomic commits.

Spark's overwrite mode deletes existing data before the new data is durable, and append mode can
leave partial writes. Each change is therefore written to a new directory and becomes visible only
once a manifest references it. Files are immutable and never deleted. Concurrent writers to the
same table are not supported.
"""

import logging
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.operators.joins import semi_join
from starloom.operators.ranking import latest_per_key
from starloom.runtime import list_directory, create_literal_df
from starloom.sources.journal import CommitLog
from starloom.spec import (
    BOOLEAN,
    BROKEN_LINE,
    DELETED,
    LONG,
    REJECT_REASON,
    STRING,
    Partitioning,
    TableSpec,
)

log = logging.getLogger(__name__)

# Above this limit, patches are compacted into one patch, or into the base if they are large.
MAX_PATCHES = 8
_COMPACTION_PATCH_RATIO = 0.2

# Above this limit, the smallest base or quarantine directories are compacted into one.
MAX_FOLDERS = 16

# Partition directories are named "part=<value>".
_PART = "part"

# Sequence column on patch rows; later patches have higher values.
_PATCH_NUMBER = "patch_number"


class BatchId(NamedTuple):
    """A writer ID and monotonically increasing batch number, used to detect replays."""

    writer: str
    number: int


@dataclass(frozen=True)
class Staged:
    """Row counts by directory for data that has been written but not yet committed."""

    loaded: dict[str, int]
    rejected: dict[str, int]

    @property
    def loaded_count(self) -> int:
        """The number of accepted rows."""
        return sum(self.loaded.values())

    @property
    def rejected_count(self) -> int:
        """The number of rows to quarantine."""
        return sum(self.rejected.values())

    def __add__(self, other: "Staged") -> "Staged":
        return Staged(self.loaded | other.loaded, self.rejected | other.rejected)


@dataclass
class Manifest:
    """Metadata for a table snapshot. Directories map to their row counts, oldest first.

    ``generation`` is the version at which the table was last overwritten or dropped, and
    ``definition`` is None if the table does not exist.
    """

    version: int = 0
    generation: int = 0
    definition: dict[str, Any] | None = None
    base: dict[str, int] = field(default_factory=dict)
    patches: dict[str, int] = field(default_factory=dict)
    rejected: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def base_rows(self) -> int:
        """The number of rows before patches are applied."""
        return sum(self.base.values())

    @property
    def rejected_rows(self) -> int:
        """The number of quarantined rows."""
        return sum(self.rejected.values())


class StoredTable:
    """A directory-backed table and its quarantine.

    Input rows may have a ``reject_reason`` column. Rows with a non-null reason are quarantined
    in the same write and commit as the valid rows.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._journal = _open_commit_log(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the table at ``path`` using its stored definition, or return None if absent."""
        definition = _read_latest_manifest(_open_commit_log(spark, path)).definition
        return (
            None
            if definition is None
            else cls(spark, path, TableSpec.from_json(definition))
        )

    def manifest(self) -> Manifest:
        """Read the latest manifest."""
        return _read_latest_manifest(self._journal)

    def exists(self) -> bool:
        """Return whether the table has been created and not since dropped."""
        return self.manifest().definition is not None

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return self.manifest().batches.get(batch_id.writer, -1) >= batch_id.number

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, which is isolated from later commits.

        ``matching`` holds distinct key values to filter by. The filter is applied at the scans,
        so looking up a few keys does not shuffle the table, and partitions that cannot contain
        those keys are pruned.
        """
        manifest = self.manifest()
        base_df = semi_join(
            self._scan(self._base_folders(manifest, matching), self.spec.schema),
            matching,
        )
        if not manifest.patches:
            return base_df
        key_cols = manifest.definition["primary_key"]
        patches_df = semi_join(self._scan(manifest.patches, self.spec.schema), matching)
        upserts_df = self._latest_patches(manifest, matching).filter(~F.col(DELETED))
        return upserts_df.select(*self.spec.columns).unionByName(
            base_df.join(patches_df, key_cols, "left_anti")
        )

    def rejected(self, schema: StructType | None = None) -> DataFrame:
        """Read quarantined rows and their reject reason, using ``schema`` or the table schema."""
        fields = [*(schema or self.spec.schema), StructField(REJECT_REASON, STRING)]
        return self._scan(self.manifest().rejected, StructType(fields))

    def quarantine(self) -> DataFrame:
        """Read quarantined rows with the table's columns plus any extra input columns."""
        quarantined_df = self._scan_all_columns(self.manifest().rejected)
        return (
            self.rejected()
            .limit(0)
            .unionByName(quarantined_df, allowMissingColumns=True)
        )

    def offered(self) -> DataFrame:
        """Return the union of current and quarantined rows, excluding malformed input lines."""
        rejected_df = self.rejected().filter(F.col(REJECT_REASON) != BROKEN_LINE)
        return self.read().unionByName(rejected_df.drop(REJECT_REASON))

    def stage(self, rows: DataFrame) -> Staged:
        """Write and count rows without committing, so they can be audited before publishing."""
        return self._write(rows, self.spec.partition_by)

    def read_staged(self, staged: Staged) -> DataFrame:
        """Read the rows that the table will contain once ``staged`` is published."""
        return self._scan(staged.loaded, self.spec.schema)

    def publish(self, staged: Staged, batch_id: BatchId | None = None) -> None:
        """Commit staged rows, overwriting the table and its quarantine."""
        version = self._journal.last_number()
        self._commit(
            Manifest(version, generation=version + 1, base=staged.loaded),
            staged,
            batch_id,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table and its quarantine with ``rows``."""
        self.publish(self.stage(rows))

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows without changing existing ones. Their keys must not be in the table."""
        manifest = self.manifest()
        if manifest.patches:
            # A key deleted by a patch can only be reinserted by a later patch.
            self.merge(rows, batch_id)
            return
        staged = self.stage(rows)
        if staged.loaded_count:
            manifest.base |= staged.loaded
        self._commit(manifest, staged, batch_id)

    def merge(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        overwrite_quarantine: bool = False,
    ) -> None:
        """Upsert one row per primary key, or delete it where ``deleted`` is true.

        Only the input rows are written, as a merge-on-read patch. With ``overwrite_quarantine``,
        rejected rows replace the quarantine instead of being appended to it.
        """
        if not self.spec.primary_key:
            raise ValueError(f"{self.spec.name} has no primary key to merge on")
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        manifest = self.manifest()
        staged = self._write(
            rows.withColumn(_PATCH_NUMBER, F.lit(manifest.version).cast(LONG))
        )
        if overwrite_quarantine:
            manifest.rejected = {}
        if staged.loaded_count:
            manifest.patches |= staged.loaded
        self._commit(manifest, staged, batch_id)
        if len(manifest.patches) > MAX_PATCHES:
            self._fold_patches(manifest)

    def compact(self) -> None:
        """Rewrite the current rows into one directory that any Parquet reader can use directly."""
        manifest = self.manifest()
        staged = self.stage(self._with_recorded_columns(manifest).read())
        manifest.base, manifest.patches = staged.loaded, {}
        self._commit(manifest, staged)

    def drop(self) -> None:
        """Drop the table if it exists. Deleting its files is left to the directory's owner."""
        manifest = self.manifest()
        if manifest.definition is not None:
            version = manifest.version + 1
            self._journal.write(version, asdict(Manifest(version, generation=version)))

    def progress_folder(self, name: str) -> str:
        """Return a job's checkpoint path, which changes when the table is overwritten or dropped."""
        return f"{self.path}/_{name}/{self.manifest().generation}"

    def companion(self, spec: TableSpec) -> "StoredTable":
        """Return an auxiliary state table that is reset when this table is overwritten."""
        return StoredTable(self.spark, self.progress_folder(spec.name), spec)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by old versions or aborted writes, for retention cleanup.

        The result is only valid while no job is writing to the table.
        """
        manifest = self.manifest()
        referenced_dirs = manifest.base | manifest.patches | manifest.rejected
        in_use = {directory.split("/")[1] for directory in referenced_dirs}
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in list_directory(self.spark, data_dir)
            if name not in in_use
        ]

    def _write(
        self, rows: DataFrame, partitioning: Partitioning | None = None
    ) -> Staged:
        staging_dir = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        loaded_dir = f"{staging_dir}/rejected=false"
        rejected_dir = f"{staging_dir}/rejected=true"
        has_reject_col = REJECT_REASON in rows.columns
        is_rejected = (
            F.col(REJECT_REASON).isNotNull() if has_reject_col else F.lit(False)
        )
        partition_cols = {"rejected": is_rejected} if has_reject_col else {}
        if partitioning is not None and partitioning.column in rows.columns:
            partition_cols[_PART] = F.when(is_rejected, 0).otherwise(
                F.expr(partitioning.expression)
            )
        observed_df = rows.observe(
            observation, F.count("*").alias("all"), F.count_if(is_rejected).alias("bad")
        )
        observed_df.withColumns(partition_cols).write.parquet(
            f"{self.path}/{staging_dir if has_reject_col else loaded_dir}",
            partitionBy=[*partition_cols] or None,
        )
        num_loaded = observation.get["all"] - observation.get["bad"]
        num_rejected = observation.get["bad"]
        return Staged(
            {loaded_dir: num_loaded} if num_loaded else {},
            {rejected_dir: num_rejected} if num_rejected else {},
        )

    def _fold_patches(self, manifest: Manifest) -> None:
        if (
            sum(manifest.patches.values())
            > _COMPACTION_PATCH_RATIO * manifest.base_rows
        ):
            self.compact()
            return
        staged = self._write(
            self._with_recorded_columns(manifest)._latest_patches(manifest)
        )
        manifest.patches = staged.loaded
        self._commit(manifest, staged)

    def _latest_patches(
        self, manifest: Manifest, matching: DataFrame | None = None
    ) -> DataFrame:
        schema = self.spec.with_columns(
            **{DELETED: BOOLEAN, _PATCH_NUMBER: LONG}
        ).schema
        patches_df = semi_join(self._scan(manifest.patches, schema), matching)
        if len(manifest.patches) == 1:
            return patches_df
        return latest_per_key(
            patches_df, manifest.definition["primary_key"], [_PATCH_NUMBER]
        )

    def _scan(self, directories: Collection[str], schema: StructType) -> DataFrame:
        if not directories:
            return create_literal_df(self.spark, [], schema)
        paths = [f"{self.path}/{directory}" for directory in directories]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _scan_all_columns(self, directories: Collection[str]) -> DataFrame:
        if not directories:
            return self._scan(directories, self.spec.schema)
        paths = [f"{self.path}/{directory}" for directory in directories]
        return self.spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        )

    def _base_folders(
        self, manifest: Manifest, matching: DataFrame | None
    ) -> list[str]:
        """List the base directories to scan, pruning partitions by the keys in ``matching``."""
        partitioning = self.spec.partition_by
        if (
            matching is None
            or partitioning is None
            or partitioning.column not in matching.columns
        ):
            return list(manifest.base)
        partition_values = (
            matching.select(F.expr(partitioning.expression)).distinct().collect()
            if manifest.base
            else []
        )
        partition_names = {f"{_PART}={value}" for (value,) in partition_values}
        directories = []
        for directory in manifest.base:
            entries = list_directory(self.spark, f"{self.path}/{directory}")
            is_partitioned = any(entry.startswith(f"{_PART}=") for entry in entries)
            directories += (
                [
                    f"{directory}/{entry}"
                    for entry in entries
                    if entry in partition_names
                ]
                if is_partitioned
                else [directory]
            )
        return directories

    def _with_recorded_columns(self, manifest: Manifest) -> "StoredTable":
        """Return this table with its schema extended to include columns added by other jobs."""
        stored_schema = (
            TableSpec.from_json(manifest.definition).schema
            if manifest.definition
            else []
        )
        extra_fields = [
            column for column in stored_schema if column.name not in self.spec.columns
        ]
        spec = replace(self.spec, schema=StructType([*self.spec.schema, *extra_fields]))
        return StoredTable(self.spark, self.path, spec)

    def _folded(self, row_counts: dict[str, int]) -> dict[str, int]:
        """Compact the smallest directories to fit ``MAX_FOLDERS``, rarely rewriting large ones."""
        if len(row_counts) <= MAX_FOLDERS:
            return row_counts
        by_size = sorted(row_counts, key=row_counts.get)
        small_dirs = by_size[: MAX_FOLDERS // 2 + 1]
        large_dirs = by_size[MAX_FOLDERS // 2 + 1 :]
        staged = self.stage(self._scan_all_columns(small_dirs))
        return (
            {directory: row_counts[directory] for directory in large_dirs}
            | staged.loaded
            | staged.rejected
        )

    def _commit(
        self, manifest: Manifest, staged: Staged, batch_id: BatchId | None = None
    ) -> None:
        manifest.version += 1
        manifest.definition = self._with_recorded_columns(manifest).spec.to_json()
        manifest.base = self._folded(manifest.base)
        manifest.rejected = self._folded(manifest.rejected | staged.rejected)
        if batch_id is not None:
            manifest.batches[batch_id.writer] = batch_id.number
        self._journal.write(manifest.version, asdict(manifest))
        counts = staged.loaded_count, staged.rejected_count
        log.info("%s: %d rows written, %d set aside", self.spec.name, *counts)


def _open_commit_log(spark: SparkSession, path: str) -> CommitLog:
    return CommitLog(spark, f"{path}/_manifests")


def _read_latest_manifest(commit_log: CommitLog) -> Manifest:
    version = commit_log.last_number()
    return Manifest(**commit_log.read(version)) if version else Manifest()
