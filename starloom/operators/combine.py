"""Union-based operators that combine DataFrames without a join."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import coalesce_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key, including null keys, summing all other columns across the inputs.

    This replaces a chain of full outer joins with a single pre-aggregated shuffle.
    """
    combined = union_all(dfs)
    measures = [column for column in combined.columns if column not in keys]
    return combined.groupBy(*keys).agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in measures]
    )
