"""Partitions the join into task-sized regions so that each link is counted in exactly one.

A *placement* assigns a set (``set_id``, ``n_shingles``, ``earlier_cells``) to a ``side`` of a
``region``. Placement rows are narrow; shingles are joined in only to compute distances.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import lengths_to_offsets
from starloom.llm.jaccard.local_join import BOTH, LEFT, RIGHT, to_numpy_arrays
from starloom.llm.jaccard.voronoi import (
    PIVOT_SAMPLE,
    assign_zones,
    choose_pivots,
    is_core,
)
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import ScratchSpace

_SET_COLUMNS = ("set_id", "n_shingles", "earlier_cells")
# Fixed overhead added to each member's shingle count, so the load limit also caps many small sets.
_LOAD_PER_MEMBER = 500
_ZONES_SCHEMA = """
    region string, side int, pairs double, set_id long, n_shingles long, earlier_cells array<long>,
    zone long, windows array<long>
"""


def build_initial_regions(
    sets: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign sets to initial regions by prefix filtering on their rarest shingles.

    Unrelated texts are all at distance 1, so a pivot cannot separate sets that it does not overlap.
    The recursion therefore starts with one *cell* per anchor, the smallest ``set_id`` containing a
    given shingle. With shingles ordered rarest first, the first one that two linked sets share is
    followed in both by enough others to reach the threshold, so both are assigned to its anchor's
    cell. A pair that shares several cells is counted in the first; the others skip it using
    ``earlier_cells``.
    """
    memberships = scratch.keep(_assign_cells(sets, percent))
    memberships = memberships.select(
        "*", F.posexplode("cells").alias("index", "cell")
    ).select(
        "set_id",
        "n_shingles",
        "cell",
        F.slice("cells", 1, F.col("index")).alias("earlier_cells"),
        F.col("cells")[0].alias("first_cell"),
    )

    # A cell's "party" is its largest group of members with the same earlier first cell. Their pairs
    # are covered in that cell, so here they only need to be compared with the other members.
    prior_group = F.when(
        F.col("first_cell") != F.col("cell"), F.struct("count", "first_cell")
    )
    cell_stats = (
        memberships.groupBy("cell", "first_cell")
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("members"),
            F.max(F.when(F.col("count") > 1, prior_group)).alias("party"),
        )
    )
    n_others = F.col("members") - F.coalesce("party.count", F.lit(0))
    in_largest_group = F.col("party.first_cell").eqNullSafe(F.col("first_cell"))

    def build_placement(condition: Column, kind: str, side: int) -> Column:
        region = F.concat_ws("/", "cell", F.lit(kind))
        return F.when(
            condition, F.struct(region.alias("region"), F.lit(side).alias("side"))
        )

    placements = F.array(
        build_placement(~in_largest_group & (n_others > 1), "rest", BOTH),
        build_placement(in_largest_group & (n_others > 0), "party", LEFT),
        build_placement(~in_largest_group & F.col("party").isNotNull(), "party", RIGHT),
    )
    return skew_aware_join(memberships, cell_stats, ["cell"]).select(
        F.inline(F.array_compact(placements)),
        *_SET_COLUMNS,
        F.lit(float("inf")).alias("parent_pairs"),
    )


def _assign_cells(sets: DataFrame, percent: int) -> DataFrame:
    postings = sets.select(
        "set_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("cell"))
        .filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("cell")
    )
    return (
        skew_aware_join(postings, shared_shingles, ["shingle"])
        .groupBy("set_id", "n_shingles", "holders", "cell")
        .count()
        .withColumn("from_here_on", F.sum("count").over(frequency_window))
        .filter(100 * F.col("from_here_on") >= percent * F.col("n_shingles"))
        .groupBy("set_id", "n_shingles")
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"))
    )


@dataclass
class RegionPartitioner:
    """Recursively splits regions by pivots until each holds at most about ``max_load`` shingles.

    ``leaves`` collects the placements of regions that still need to be joined. ``cores`` collects
    those of regions where the triangle inequality guarantees that every pair matches.
    """

    sets: DataFrame
    percent: int
    max_load: int
    scratch: ScratchSpace
    leaves: list[DataFrame] = field(default_factory=list)
    cores: list[DataFrame] = field(default_factory=list)

    def add(self, placements: DataFrame) -> None:
        """Add regions, splitting oversized ones while each level at least halves the pair count."""
        too_large = F.col("load") > self.max_load
        pairs_halved = 2 * F.col("pairs") <= F.col("parent_pairs")
        with_sizes, metrics = self.scratch.keep_measured(
            _with_region_sizes(placements),
            to_split=F.count_if(too_large & pairs_halved),
            to_tile=F.count_if(too_large & ~pairs_halved),
        )
        self.leaves.append(with_sizes.filter(~too_large).select(*placements.columns))
        if metrics["to_tile"]:
            tiles = self._tiles(with_sizes.filter(too_large & ~pairs_halved))
            self.leaves.append(_with_region_sizes(tiles).select(*placements.columns))
        if metrics["to_split"]:
            zones = self._voronoi_zones(with_sizes.filter(too_large & pairs_halved))
            subregions = self.scratch.keep(_assign_subregions(zones))
            self.cores.append(subregions.filter("in_core").drop("in_core"))
            self.add(subregions.filter("NOT in_core").drop("in_core"))

    def _voronoi_zones(self, members: DataFrame) -> DataFrame:
        """Assign zones and windows by distance to each region's pivots, in task-sized chunks."""
        radius = 1 - self.percent / 100

        def assign_chunk_zones(chunk: pa.Table) -> pa.Table:
            sample = chunk.filter(chunk["is_sample"]).sort_by("set_id")["shingles"]
            pivots = choose_pivots(to_numpy_arrays(sample.combine_chunks()), radius)
            rows = chunk.filter(pc.invert(chunk["is_sample"]))
            sets = to_numpy_arrays(rows["shingles"].combine_chunks())
            in_first_cell = pc.list_value_length(rows["earlier_cells"]).to_numpy() == 0
            zones, windows = assign_zones(sets, in_first_cell, pivots, radius)
            window_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(windows.sum(1)), np.nonzero(windows)[1]
            )
            passthrough = {
                name: rows[name] for name in ("region", "side", "pairs", *_SET_COLUMNS)
            }
            return pa.table({**passthrough, "zone": zones, "windows": window_lists})

        n_chunks = F.least(F.ceil(F.col("load") / self.max_load), F.col("members"))
        member_hash = F.xxhash64("region", "set_id")
        sample = top_k_per_group(
            members, ["region"], [member_hash, "set_id"], PIVOT_SAMPLE
        )
        shingles = self.sets.select("set_id", "shingles")
        chunked = members.join(shingles, "set_id").withColumns(
            {"chunk": F.pmod(member_hash, n_chunks), "is_sample": F.lit(False)}
        )
        replicated_sample = sample.join(shingles, "set_id").withColumns(
            {
                "chunk": F.explode(F.sequence(F.lit(0), n_chunks - 1)),
                "is_sample": F.lit(True),
            }
        )
        groups = chunked.unionByName(replicated_sample.drop("position")).groupBy(
            "region", "chunk"
        )
        return groups.applyInArrow(assign_chunk_zones, _ZONES_SCHEMA)

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition regions into block pairs when members are too evenly spaced for pivots."""
        other_load = F.when(F.col("side") == BOTH, F.col("load")).otherwise(
            F.col("load") - F.col("side_load")
        )

        def count_blocks(load: Column) -> Column:
            return F.ceil(2 * load / self.max_load)

        zone = F.pmod(F.xxhash64("region", "set_id"), count_blocks(F.col("side_load")))
        windows = F.sequence(F.lit(0), count_blocks(other_load) - 1)
        return _assign_subregions(
            members.withColumns({"zone": zone, "windows": windows})
        )


def _with_region_sizes(placements: DataFrame) -> DataFrame:
    """Add region and side sizes to each placement, dropping regions with no candidate pairs."""
    load = F.col("n_shingles") + _LOAD_PER_MEMBER
    side = F.col("side")
    n_both, n_left, n_right = (
        F.count_if(side == s).cast("double") for s in (BOTH, LEFT, RIGHT)
    )
    sizes = placements.groupBy("region").agg(
        (n_both * (n_both - 1) / 2 + n_left * n_right).alias("pairs"),
        F.count("*").alias("members"),
        F.sum(load).alias("load"),
        F.sum(F.when(side == LEFT, load).otherwise(0)).alias("left_load"),
    )
    left_load = F.col("left_load")
    side_load = F.when(side == LEFT, left_load).otherwise(F.col("load") - left_load)
    with_sizes = skew_aware_join(
        placements, sizes.filter(F.col("pairs") > 0), ["region"]
    )
    return with_sizes.withColumn("side_load", side_load).drop("left_load")


def _assign_subregions(members: DataFrame) -> DataFrame:
    """Emit one placement for each member's ``zone`` and one per other zone in its ``windows``."""
    zone, other = F.col("zone"), F.col("other")
    side = (
        F.when((F.col("side") != BOTH) | (zone == other), F.col("side"))
        .when(zone < other, LEFT)
        .otherwise(RIGHT)
    )
    zone_pair = F.when(side == RIGHT, F.array(other, zone)).otherwise(
        F.array(zone, other)
    )
    subregion_name = F.array_join(zone_pair.cast("array<string>"), "-")
    return members.withColumn("other", F.explode("windows")).select(
        F.concat_ws("/", "region", subregion_name).alias("region"),
        side.alias("side"),
        *_SET_COLUMNS,
        F.col("pairs").alias("parent_pairs"),
        ((zone == other) & is_core(zone)).alias("in_core"),
    )
