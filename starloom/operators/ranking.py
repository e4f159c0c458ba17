"""Ranking and row numbering that never shuffle a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import skew_aware_join
from starloom.runtime import materialize_with_metrics

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1
_MAX_ROWS_NUMBERED_IN_ONE_TASK = 10_000


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1; ties beyond ``k`` are dropped.

    For ``k`` up to 1,000 Spark applies the limit in every task before the shuffle, so even the
    largest group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols`` values."""
    newest_first = [F.desc(column) for column in version_cols]
    return top_k_per_group(df, keys, newest_first, 1, "_recency").drop("_recency")


def collect_ranked(value: Column, rank_col: str) -> Column:
    """Aggregate a group's values into an array sorted by rank. The group size must be bounded."""
    return F.sort_array(F.collect_list(F.struct(rank_col, value.alias("value"))))[
        "value"
    ]


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start`` in the given order.

    Rows are numbered within each sorted range partition, then offset by the row counts of the
    preceding partitions. Only those counts, one per partition, are collected to the driver.
    """
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            output_col,
            F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK),
        ),
        last=F.max("_range"),
    )
    size_by_partition = (
        dict(partitioned.groupBy("_range").count().collect()) if metrics["last"] else {}
    )
    sizes = [size_by_partition.get(index, 0) for index in range(metrics["last"] or 0)]
    offsets = ",".join(f"{offset}L" for offset in accumulate(sizes, initial=start))
    return partitioned.withColumn(
        output_col, F.col(output_col) + F.expr(f"array({offsets})[_range]")
    ).drop("_range")


def rank_in_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, regardless of group size. Keys must not be null."""
    numbered = number_rows(df, [*keys, *order_by], output_col)
    group_offsets = numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    ranked = skew_aware_join(numbered, group_offsets, keys).withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    )
    return ranked.drop("_first")


def limit_rows(
    df: DataFrame, n: int, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1; 0 means no limit."""
    if n < 0:
        raise ValueError(f"n must not be negative, but is {n}")
    if 0 < n <= _MAX_ROWS_NUMBERED_IN_ONE_TASK:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
        return df.orderBy(*order_by).limit(n).withColumn(output_col, row_number)
    numbered = number_rows(df, order_by, output_col)
    return numbered.filter(F.col(output_col) <= n) if n else numbered
