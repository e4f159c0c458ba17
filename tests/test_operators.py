"""Test the generic operators on both their small-data and large-scale code paths."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.integrity import (
    find_foreign_key_violations,
    find_primary_key_violations,
    conform_schema,
    flag_violations,
)
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import (
    limit_rows,
    number_rows,
    rank_in_group,
    top_k_per_group,
)
from starloom.runtime import create_literal_df
from starloom.spec import INT, STRING, ForeignKey, TableSpec, record
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows


def make_skewed_df(spark, num_rows):
    """Build skewed data: 1/3 of rows have key 0, 1/9 a null key, and the rest one of 500 keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 9 != 1, F.col("id") % 500)
    return spark.range(num_rows, numPartitions=4).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(either_spark, how):
    df = make_skewed_df(either_spark, 2000)
    dim_df = either_spark.range(400).select(
        (F.col("id") % 300).alias("key"), -F.col("id")
    )
    assert_same_rows(
        skew_aware_join(df, dim_df, ["key"], how), df.join(dim_df, "key", how)
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(large_scale_spark):
    df = make_skewed_df(large_scale_spark, 30_000)
    dim_df = large_scale_spark.range(500)
    joined_df = skew_aware_join(df, dim_df.toDF("key").distinct(), ["key"])
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.25 * sum(sizes)


def test_skew_aware_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="how must be"):
        skew_aware_join(spark.range(1), spark.range(1), ["id"], "full")


def test_rows_are_numbered_without_gaps_across_partitions(either_spark):
    numbered_df = number_rows(
        either_spark.range(5000).repartition(7), [F.desc("id")], "n", start=10
    )
    assert_same_rows(numbered_df, [(value, 5009 - value) for value in range(5000)])


def test_group_ranks_are_consecutive_across_partitions(large_scale_spark):
    df = make_skewed_df(large_scale_spark, 900).dropna()
    expected = top_k_per_group(df, ["key"], ["id"], 900, "n")
    assert_same_rows(
        rank_in_group(df, ["key"], ["id"], "n").select(*expected.columns), expected
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_k_per_group(make_skewed_df(spark, 1000), ["key"], ["id"], 15).explain()
    assert "15, Partial" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("n", "kept"), [(0, 20_000), (3, 3), (15_000, 15_000), (30_000, 20_000)]
)
def test_limit_returns_first_rows_with_row_numbers(spark, n, kept):
    limited_df = limit_rows(spark.range(20_000), n, [F.desc("id")])
    assert_same_rows(
        limited_df, [(20_000 - position, position) for position in range(1, kept + 1)]
    )


def test_conform_schema_resolves_columns_by_name_and_casts(either_spark):
    schema = record(a=INT, b=STRING)
    df = create_literal_df(
        either_spark, [("x", 1, 0), (None, None, 0)], "b string, a long, c int"
    )
    assert_same_rows(conform_schema(df, schema), [(1, "x"), (None, None)])
    with pytest.raises(ValueError, match="missing columns: a"):
        conform_schema(df.drop("a"), schema)
    with pytest.raises(SparkRuntimeException, match="a value of a does not fit int"):
        conform_schema(df.withColumn("a", F.col("a") + 2**40), schema).collect()


def test_finds_primary_and_foreign_key_violations(spark):
    parent_df = create_literal_df(spark, zip(["a", "a", None, "b"]), "key string")
    child_df = create_literal_df(spark, zip(["a", "z", "z", None]), "key string")
    expected = [("a", 2, "repeated"), (None, 1, "null_key")]
    assert_same_rows(find_primary_key_violations(parent_df, ["key"]), expected)
    assert_same_rows(
        find_foreign_key_violations(child_df, parent_df, "key"), [("z", 2)]
    )


@pytest.mark.parametrize("grouped_by_key", [True, False])
def test_flags_first_violation_per_row(either_spark, grouped_by_key):
    schema = record(id=STRING, owner=STRING)
    foreign_keys = (ForeignKey("owner", "owners"),)
    spec = TableSpec("things", schema, ("id",), foreign_keys, grouped_by_key)
    expected = [
        ("a", "known", None),
        ("a", "known", "repeated"),
        ("a", "known", "repeated"),
        ("b", None, None),
        ("c", "stranger", "unknown_owner"),
        (None, "stranger", "null_key"),
        (None, "known", "null_key"),
    ]
    df = create_literal_df(either_spark, [row[:2] for row in expected], schema)
    owners_df = create_literal_df(either_spark, zip(["known", "known"]), "owner string")
    assert_same_rows(flag_violations(df, spec, {"owners": owners_df}), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    components = defaultdict(set)
    for node, component_id in collect_sorted_rows(
        connected_components(create_literal_df(spark, edges, "a long, b long"))
    ):
        components[component_id].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, components.values())) == brute_force.components(
        nodes, edges
    )
