"""Checks for schema, primary key and foreign key constraints, which files do not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.operators.joins import skew_aware_join
from starloom.runtime import is_broadcastable, materialize, materialize_with_metrics
from starloom.spec import REJECT_REASON, ForeignKey, TableSpec

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated"


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order and cast them to the declared types.

    A missing column raises immediately. A value that cannot be cast fails the job that reads it.
    """
    actual_types = dict(df.dtypes)
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name)
        target_type = field.dataType.simpleString()
        if actual_types[field.name] == target_type:
            return value
        cast_error = F.raise_error(
            f"a value of {field.name} does not fit {target_type}"
        )
        cast_value = F.coalesce(value.try_cast(field.dataType), cast_error)
        return F.when(value.isNotNull(), cast_value).alias(field.name)

    return df.select(*map(cast_field, schema))


def find_primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key that is duplicated or contains a null, with ``row_count`` and ``problem``."""
    violation = F.when(_has_null(key), NULL_KEY).when(
        F.col("row_count") > 1, DUPLICATE_KEY
    )
    counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return counts.withColumn("problem", violation).filter(F.col("problem").isNotNull())


def find_foreign_key_violations(
    child: DataFrame, parent: DataFrame, column: str
) -> DataFrame:
    """Return each non-null value of ``column`` missing from the parent, with its ``row_count``."""
    counts = child.groupBy(column).agg(F.count(column).alias("row_count"))
    # An anti join would be pushed down below the aggregation, where hot keys still cause skew.
    joined = counts.join(_distinct_parent_keys(parent, column), column, "left")
    return joined.filter(F.col("_known").isNull() & (F.col("row_count") > 0)).drop(
        "_known"
    )


def flag_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Conform ``df`` to the table schema and add each row's first reject reason, or null if valid.

    The reasons are ``null_key``, ``repeated`` (all but one row of a duplicate key) and
    ``unknown_<column>``. ``parents`` maps each parent table name to its DataFrame.
    """
    df = conform_schema(df, spec.schema)
    key = spec.primary_key
    if spec.generated_key:
        with_duplicate_flag = df.withColumn("_surplus", F.lit(False))
    elif spec.grouped_by_key or is_broadcastable(df):
        with_duplicate_flag = _flag_duplicates_directly(df, key)
    else:
        with_duplicate_flag = _flag_duplicates_with_precheck(df, key)
    key_reason = F.when(_has_null(key), NULL_KEY).when(F.col("_surplus"), DUPLICATE_KEY)
    flagged = with_duplicate_flag.select(*spec.columns, key_reason.alias(REJECT_REASON))
    return flag_foreign_key_violations(flagged, spec, parents, same_keys=df)


def flag_foreign_key_violations(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Fill each null ``reject_reason`` with the row's first foreign key violation, if any.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same foreign key values as
    ``same_keys``.
    """
    flagged = df
    key_source = df if same_keys is None else same_keys
    for foreign_key in spec.foreign_keys:
        reason = F.coalesce(
            REJECT_REASON,
            F.when(F.col("_orphan"), foreign_key_reject_reason(foreign_key)),
        )
        with_orphan_flag = _flag_orphans(
            flagged, key_source, parents[foreign_key.parent], foreign_key
        )
        flagged = with_orphan_flag.withColumn(REJECT_REASON, reason).select(*df.columns)
    return flagged


def foreign_key_reject_reason(foreign_key: ForeignKey) -> str:
    """Return the reject reason for a row that violates this foreign key."""
    return f"unknown_{foreign_key.column}"


def _flag_orphans(
    df: DataFrame, key_source: DataFrame, parent: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Flag rows whose foreign key value is missing from the parent.

    For a skewed key and a large parent, first find the orphan keys from that one column of
    ``key_source``. They are usually few enough to broadcast, which avoids shuffling full rows.
    """
    column = foreign_key.column
    parent_keys = _distinct_parent_keys(parent, column)
    if not foreign_key.skewed or is_broadcastable(parent_keys):
        is_orphan = F.col(column).isNotNull() & F.col("_known").isNull()
        return df.join(parent_keys, column, "left").withColumn("_orphan", is_orphan)
    orphan_keys = find_foreign_key_violations(key_source, parent, column).select(
        column, F.lit(True).alias("_orphan")
    )
    return skew_aware_join(
        df, materialize(orphan_keys), [column], "left", skewed_like=key_source
    )


def _flag_duplicates_directly(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag duplicates with a window, for small tables or aggregates already partitioned by key."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*df.columns))
    return df.withColumn("_surplus", row_number > 1)


def _flag_duplicates_with_precheck(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag duplicates, finding duplicate keys first so only their rows are materialized and ranked.

    The smallest row of each duplicate key is kept. An aggregation finds it without shuffling all
    of the key's rows to one task.
    """
    duplicate_keys, metrics = materialize_with_metrics(
        find_primary_key_violations(df, key)
        .filter(F.col("problem") == DUPLICATE_KEY)
        .select(*key),
        keys=F.count("*"),
    )
    if not metrics["keys"]:
        return df.withColumn("_surplus", F.lit(False))
    unique_rows = skew_aware_join(df, duplicate_keys, key, "left_anti").withColumn(
        "_surplus", F.lit(False)
    )
    duplicate_rows = skew_aware_join(df, duplicate_keys, key, "left_semi").select(
        *df.columns
    )
    with_row_id = materialize(
        duplicate_rows.withColumn("_row", F.monotonically_increasing_id())
    )
    retained_ids = with_row_id.groupBy(*key).agg(
        F.min(F.struct(*with_row_id.columns))["_row"].alias("_keeper")
    )
    is_duplicate = (F.col("_row") != F.col("_keeper")).alias("_surplus")
    return (
        skew_aware_join(with_row_id, retained_ids, key)
        .select(*df.columns, is_duplicate)
        .unionByName(unique_rows)
    )


def _has_null(key: Sequence[str]) -> Column:
    return reduce(or_, [F.col(column).isNull() for column in key])


def _distinct_parent_keys(parent: DataFrame, column: str) -> DataFrame:
    return parent.select(column).distinct().withColumn("_known", F.lit(True))
