"""Session utilities shared by all jobs: durable scratch space, size estimates and concurrency."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Below this input size, the cost of a shuffle outweighs the gain in parallelism.
_MIN_REPARTITION_BYTES = 512 * 1024


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss.

    It must be configured on a cluster; only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/starloom/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, directory)
    entries = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


class ScratchSpace:
    """Stores intermediate results in the checkpoint directory until the ``with`` block exits.

    Materializing a result truncates its lineage in a way that survives executor loss, and gives
    the optimizer its actual size. Only directories written by this instance are ever deleted.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads it back."""
        spark = rows.sparkSession
        scratch_dir = new_scratch_path(spark, "scratch")
        rows.write.parquet(scratch_dir)
        file_system, jvm_path = hadoop_path(spark, scratch_dir)
        file_system.deleteOnExit(jvm_path)
        materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
        self._folders[materialized_df] = scratch_dir
        return materialized_df

    def keep_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``keep``, but also compute the named aggregate metrics in the same pass."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return self.keep(rows.observe(observation, *metric_cols)), observation.get

    def release(self, *dfs: DataFrame) -> None:
        """Delete materialized results early. DataFrames not returned by ``keep`` are ignored."""
        for df in dfs:
            if scratch_dir := self._folders.pop(df, None):
                file_system, jvm_path = hadoop_path(df.sparkSession, scratch_dir)
                file_system.delete(jvm_path, True)
                file_system.cancelDeleteOnExit(jvm_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``ScratchSpace.keep``, but retain the result until the application exits."""
    return ScratchSpace().keep(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute the named aggregate metrics in the same pass."""
    return ScratchSpace().keep_measured(rows, **metrics)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed.

    The cache is populated eagerly so that joins inside the block are planned with its actual size.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` is within the session's broadcast threshold.

    Spark's estimate ignores rows added by ``explode``, so plans that contain one never qualify.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        plan.stats().sizeInBytes() <= threshold and "Generate " not in plan.treeString()
    )


def estimate_split_count(rows: DataFrame) -> int:
    """Estimate the number of input splits for ``rows`` at the session's split size (at least 1)."""
    return max(
        -(
            -_largest_input_bytes(rows)
            // rows.sparkSession._jconf.filesMaxPartitionBytes()
        ),
        1,
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition evenly into one partition per input split, and at least one per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(estimate_split_count(rows), num_cores))


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a few small files across all cores by a unique ``key`` for costly per-row work.

    Larger inputs are returned unchanged: their scan has enough tasks or is already repartitioned.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_repartition_bytes = num_cores * spark._jconf.filesMaxPartitionBytes()
    if (
        _MIN_REPARTITION_BYTES < _largest_input_bytes(rows) < max_repartition_bytes
        and len(rows.inputFiles()) < num_cores
        and "Repartition" not in rows._jdf.queryExecution().optimizedPlan().treeString()
    ):
        return rows.repartition(num_cores, key)
    return rows


def _largest_input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest input of ``rows``, ignoring unknown sizes."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [scans.apply(index).stats().sizeInBytes() for index in range(scans.size())]
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return max((size for size in sizes if size < unknown_size), default=0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literal rows that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
