"""Point-in-time (as-of) join that scales linearly when a key has many events and many versions.

A range join would compare every event of a hot key with each of its versions, and a window over
the key would put them all in one task. Instead, events and versions are range-partitioned together,
and each partition is seeded only with the version in effect at its start.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.combine import union_all
from starloom.runtime import materialize


def with_version_as_of(
    events: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add to each event the latest ``version`` of its key as of ``time_col``, or null if none.

    ``versions`` must contain the key, ``valid_from`` (null means no lower bound) and a ``version``
    that increases with ``valid_from``. Event times must not be null.
    """
    version_starts = versions.select(
        key, F.col("valid_from").alias(time_col), "version"
    )
    # Version rows have a null _event, so they sort before events with the same timestamp.
    timeline = union_all(
        [events.withColumn("_event", F.xxhash64(*events.columns)), version_starts]
    )
    partitioned = materialize(
        timeline.repartitionByRange(key, time_col, "_event", "version").withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_versions = (
        partitioned.groupBy(key, "_range")
        .agg(F.max("version").alias("version"))
        .withColumn("version", F.max("version").over(preceding_window))
        .dropna(subset="version")
    )
    running_window = Window.partitionBy(key, "_range").orderBy(time_col, "_event")
    return (
        union_all([partitioned, initial_versions])
        .withColumn("version", F.max("version").over(running_window))
        .filter(F.col("_event").isNotNull())
        .select(*events.columns, "version")
    )
