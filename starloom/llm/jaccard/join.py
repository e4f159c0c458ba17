"""Groups near duplicates with an exact similarity join based on Quickjoin (Jacox and Samet, 2008).

Jaccard distance is a metric. Pivots partition a region into Voronoi zones, sets near a boundary are
replicated into the window between two zones, and zones and windows are joined recursively: across
the cluster while they are large (``regions``), then within one task (``local_join``). Identical
sets are deduplicated, and links (matching pairs) are counted rather than materialized, so a large
group of duplicates causes no pair explosion.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import classes_of, workspace
from starloom.llm.jaccard.local_join import (
    BOTH,
    LEFT,
    LINKS_SCHEMA,
    RIGHT,
    join_regions,
)
from starloom.llm.jaccard.regions import RegionPartitioner, build_initial_regions
from starloom.llm.jaccard.shingles import build_document_sets
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import ScratchSpace, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
MAX_REGION_LOAD = 1_000_000


def jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    max_region_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

    Returns each ``doc_id`` with ``n_shingles``, the smallest id in its connected component as
    ``component_id``, and its number of directly linked documents as ``n_links``. The result is
    exact except that shingles are compared by 64-bit hash. ``max_region_load`` limits the number of
    shingles per task and does not affect the result.

    Texts that are null or contain no words have no links. Rows with a null id are dropped, and
    duplicate ids keep the smallest text. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent must be from 1 to 100")
    with workspace(docs.sparkSession) as scratch:
        doc_sets = scratch.keep(build_document_sets(docs, width, percent, scratch))
        sets = scratch.keep(
            doc_sets.filter(F.col("shingles").isNotNull())
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("set_id"),
                F.count("*").alias("copies"),
                F.any_value("shingles").alias("shingles"),
            )
        )
        links = scratch.keep(_find_links(sets, percent, max_region_load, scratch))
        components = scratch.keep(_assign_components(sets, links))
        return materialize(
            skew_aware_join(
                doc_sets.drop("shingles"), components, ["digest"], "left"
            ).select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the full row with the smallest id in each component from ``jaccard_components``."""
    components = jaccard_components(docs, width, percent)
    min_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        min_ids, "doc_id", "left_semi"
    )
    return top_k_per_group(rows, ["doc_id"], [F.asc_nulls_last("row.text")], 1).select(
        "row.*"
    )


def _find_links(
    sets: DataFrame, percent: int, max_load: int, scratch: ScratchSpace
) -> DataFrame:
    """Return a link count and a partner in the same component for each linked set and region."""
    partitioner = RegionPartitioner(sets, percent, max_load, scratch)
    partitioner.add(scratch.keep(build_initial_regions(sets, percent, scratch)))
    leaf_links = (
        reduce(DataFrame.unionByName, partitioner.leaves)
        .select("region", "side", "set_id", "earlier_cells")
        .join(sets.select("set_id", "copies", "shingles"), "set_id")
        .repartition("region")
        .sortWithinPartitions("region")
        .mapInArrow(partial(join_regions, percent), LINKS_SCHEMA)
    )
    if not partitioner.cores:
        return leaf_links
    cores = reduce(DataFrame.unionByName, partitioner.cores).select(
        "region", "side", "set_id"
    )
    members = scratch.keep(cores.join(sets.select("set_id", "copies"), "set_id"))
    return leaf_links.unionByName(_find_core_links(members))


def _find_core_links(members: DataFrame) -> DataFrame:
    """Count links by aggregation alone, since every candidate pair in a core is known to match."""
    side, copies = F.col("side"), F.col("copies")
    totals = members.groupBy("region").agg(
        F.min("set_id").alias("partner"),
        F.sum(F.when(side != RIGHT, copies)).alias("on_left"),
        F.sum(F.when(side != LEFT, copies)).alias("on_right"),
    )
    other_side_count = F.when(side == LEFT, F.col("on_right")).otherwise(
        F.col("on_left")
    )
    n_links = other_side_count - F.when(side == BOTH, copies).otherwise(0)
    linked = skew_aware_join(members, totals, ["region"]).filter(n_links > 0)
    return linked.select("set_id", "partner", n_links.alias("n_links"))


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``component_id`` and per-document ``n_links`` for each shingle set ``digest``."""
    labels = classes_of(links.select("set_id", "partner").toDF("a", "b")).toDF(
        "set_id", "smallest"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("to_other_sets"))
    return (
        sets.join(labels, "set_id", "left")
        .join(degrees, "set_id", "left")
        .select(
            "digest",
            F.coalesce("smallest", "set_id").alias("component_id"),
            (F.coalesce("to_other_sets", F.lit(0)) + F.col("copies") - 1).alias(
                "n_links"
            ),
        )
    )
