"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into a neighbor, shrinking the graph by a constant factor. The
number of iterations is logarithmic even for a long path graph, and the total work is linear.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import skew_aware_join
from starloom.runtime import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` ID of each ``node`` linked to another by an ``(a, b)`` edge."""
    components = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    mappings: list[DataFrame] = []
    with ScratchSpace() as scratch:
        current_edges, metrics = scratch.keep_measured(
            _symmetrize_edges(edges), edges=F.count("*")
        )
        while metrics["edges"]:
            mapping = scratch.keep(
                _compute_contraction_mapping(current_edges, seed=len(mappings))
            )
            mappings.append(mapping)
            contracted = _relabel_nodes(
                _relabel_nodes(current_edges, "a", mapping, current_edges),
                "b",
                mapping,
                current_edges,
            )
            previous_edges = current_edges
            current_edges, metrics = scratch.keep_measured(
                _symmetrize_edges(contracted), edges=F.count("*")
            )
            scratch.release(previous_edges)

        for mapping in reversed(mappings):
            components = _relabel_nodes(mapping, "component", components, mapping)
        return materialize(components)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return (
        edges.filter(F.col("a") != F.col("b")).select(F.inline(directions)).distinct()
    )


def _compute_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbors, then apply that mapping again.

    Nodes are ordered by a seeded hash, so each ``seed`` gives a new pseudorandom order.
    """

    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("height"),
            F.col(node_col).alias("node"),
        )

    representative = F.least(sort_key("a"), F.min(sort_key("b")))["node"]
    mapping = edges.groupBy("a").agg(representative).toDF("node", "component")
    return _relabel_nodes(mapping, "component", mapping, mapping)


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, skewed_like: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, if it has one."""
    lookup = mapping.select("node", "component").toDF(column, "_renamed")
    joined = skew_aware_join(df, lookup, [column], "left", skewed_like)
    return joined.withColumn(column, F.coalesce("_renamed", column)).select(*df.columns)
