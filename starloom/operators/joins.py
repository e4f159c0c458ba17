"""Skew-aware joins for keys that may hold a large share of all rows, such as the busiest business.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case for a dimension that was just deduplicated. These joins do not depend on it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime import cached, is_broadcastable

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT = "_salt"

# Rows are counted by hash bucket of their join key, which bounds the size of the counts. There are
# far more buckets than salts, so few non-skewed keys get salted along with a hot key.
_BUCKETS = 16_384
_MAX_SALTS = 1024


def skew_aware_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``dimension`` with few rows per key.

    If either side is within the broadcast threshold, this is a plain join. Otherwise one pass
    over the key columns detects the hot keys, and only those are salted. If ``rows`` is expensive
    to compute, set ``skewed_like`` to a cheaper DataFrame with the same hot keys for that pass.

    Select only the needed columns first, and make sure the key types match on both sides.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    skew_reference = rows if skewed_like is None else skewed_like
    if is_broadcastable(dimension) or is_broadcastable(skew_reference):
        return rows.join(dimension, list(keys), how)
    salting_plan = _SaltingPlan(skew_reference, keys)
    return salting_plan.join(salting_plan.deal(rows), dimension, how)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs a skew-aware inner join of ``rows`` to a given dimension.

    Intended for iterative jobs. If too large to broadcast, ``rows`` is salted, repartitioned and
    sorted once and then cached, so each join shuffles only the dimension.
    """
    if is_broadcastable(rows):
        yield lambda dimension: rows.join(dimension, list(keys))
        return
    salting_plan = _SaltingPlan(rows, keys)
    salted = (
        salting_plan.deal(rows)
        .repartition(*salting_plan.columns)
        .sortWithinPartitions(*salting_plan.columns)
    )
    with cached(salted):
        yield lambda dimension: salting_plan.join(salted, dimension, "inner")


def semi_join(rows: DataFrame, filter_keys: DataFrame | None) -> DataFrame:
    """Left semi join ``rows`` on all columns of ``filter_keys``, if given. Assumes no hot keys."""
    if filter_keys is None:
        return rows
    return rows.join(filter_keys, filter_keys.columns, "left_semi").select(
        *rows.columns
    )


class _SaltingPlan:
    """Assigns each oversized key bucket a number of salts proportional to its row count."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS)).cast("int")
        bucket_sizes = dict(rows.groupBy(bucket).count().collect())
        # Target several salted splits per shuffle partition, because their hashes collide.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_salt = sum(bucket_sizes.values()) / min(4 * num_partitions, _MAX_SALTS)
        salt_counts = {
            key: math.ceil(size / rows_per_salt)
            for key, size in bucket_sizes.items()
            if size > rows_per_salt
        }
        salt_count_map = F.map_from_arrays(
            F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
        )
        self._parts = (
            F.coalesce(salt_count_map[bucket], F.lit(1)) if salt_counts else None
        )
        self.columns = [*keys, _SALT] if salt_counts else list(keys)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add a salt column derived from each row's values and partition id.

        This spreads out duplicate rows too, and a recomputed task assigns the same salts.
        """
        if self._parts is None:
            return rows
        row_hash = F.hash(*rows.columns, F.spark_partition_id())
        return rows.withColumn(_SALT, F.pmod(row_hash, self._parts))

    def join(self, salted: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
        """Join salted rows to the dimension, replicating its hot-key rows once per salt."""
        if self._parts is not None:
            all_salts = F.explode(F.sequence(F.lit(0), self._parts - 1))
            dimension = dimension.withColumn(_SALT, all_salts)
        # Neither side passed the size check, so Spark must not broadcast based on an underestimate.
        return salted.join(dimension.hint("merge"), self.columns, how).drop(_SALT)
