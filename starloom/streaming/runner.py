"""Shared streaming utilities: the file source and exactly-once table updates.

Spark replays the last micro-batch on restart. Tables commit the batch number atomically with the
data, so replays are detected and skipped. No job sets a watermark, because late-arriving rows must
never be dropped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.combine import sum_by_key
from starloom.operators.integrity import conform_schema
from starloom.operators.joins import semi_join
from starloom.runtime import cached, session_settings
from starloom.sources.table import BatchId, StoredTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Let adaptive query execution (AQE) adjust a cached batch's partition count to its size.
_STREAM_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Without a watermark, state grows with the table, so store it on disk in RocksDB, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that monitors a directory for new files.

    By default, a job processes all available new files and stops. Set ``poll_every`` to a trigger
    interval, such as ``"1 minute"``, to keep it running.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    files_per_batch: int = 1000
    poll_every: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the given schema."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        defaults = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return spark.readStream.load(
            self.path, self.format, schema, **{**defaults, **self.options}
        )


def apply_batches(
    stream_df: DataFrame,
    inbox: FileStreamSource,
    table: StoredTable,
    process_batch: Callable[[DataFrame, BatchId], None],
) -> None:
    """Run a stateless stream; ``process_batch`` must commit to ``table`` with the given batch ID."""

    def process_batch_once(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId("stream", batch_number)
        if not table.has_applied(batch_id):
            process_batch(batch_df, batch_id)

    run_stream(stream_df, inbox, table, process_batch_once)


def upsert_aggregates(
    aggregates_df: DataFrame,
    inbox: FileStreamSource,
    table: StoredTable,
    matching: DataFrame | None = None,
) -> None:
    """Run a stateful aggregation and upsert each micro-batch's updated groups into ``table``.

    Updates contain full aggregate values, so merging a replayed batch is idempotent.
    ``matching`` filters the groups by key after aggregation, when there is no key skew.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        # Spark commits the state only if every partition of a batch has been computed.
        with cached(updates_df):
            table.merge(semi_join(updates_df, matching))

    run_stateful(aggregates_df, inbox, table, upsert_batch, "update")


def as_stream(df: DataFrame, snapshot: StoredTable) -> DataFrame:
    """Stream a snapshot of ``df`` in the first batch to seed keyed state; it survives restarts."""
    if not snapshot.exists():
        snapshot.replace(df)
    # An empty table has no data directory.
    data_dir = next(iter(snapshot.manifest().base), "data/none*")
    return df.sparkSession.readStream.schema(snapshot.spec.schema).parquet(
        f"{snapshot.path}/{data_dir}"
    )


def run_stateful(
    stream_df: DataFrame,
    inbox: FileStreamSource,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
) -> None:
    """Call ``run_stream`` with RocksDB state; ``process_batch`` must fully evaluate each batch."""
    # Every batch commits every state partition, so default to one partition per core.
    spark = stream_df.sparkSession
    num_partitions = spark.conf.get(
        _SHUFFLE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    run_stream(
        stream_df,
        inbox,
        table,
        process_batch,
        {**_STATE_SETTINGS, _SHUFFLE_PARTITIONS_SETTING: num_partitions},
        output_mode,
    )


def run_stream(
    stream_df: DataFrame,
    inbox: FileStreamSource,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    settings: Mapping[str, str] | None = None,
    output_mode: str = "update",
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint for ``table``.

    Rebuilding or resetting the table causes all files in ``inbox`` to be reprocessed.
    """
    trigger = (
        {"processingTime": inbox.poll_every}
        if inbox.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", table.progress_folder("stream"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with session_settings(
        stream_df.sparkSession, {**_STREAM_SETTINGS, **(settings or {})}
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def add_to_stored_totals(table: StoredTable, deltas_df: DataFrame) -> DataFrame:
    """Return updated totals for the keys in ``deltas_df`` by adding its values to the stored ones."""
    key_cols = list(table.spec.primary_key)
    stored_df = table.read(matching=deltas_df.select(*key_cols)).select(
        *deltas_df.columns
    )
    totals_df = sum_by_key([stored_df, deltas_df], key_cols)
    return conform_schema(
        totals_df, StructType([table.spec.schema[name] for name in totals_df.columns])
    )
