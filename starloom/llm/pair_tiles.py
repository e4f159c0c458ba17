"""Evaluates pair predicates on large document values, such as texts, without a per-pair shuffle.

Documents are hashed into blocks, and the pairs between two blocks form a tile. Each value is
replicated once per tile that needs it, so at most once per block, regardless of how many pairs
contain its document.
"""

import math
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime import ScratchSpace

# A task holds one tile in memory at a time: its pairs and the values from two blocks.
BLOCK_BYTES = 32 << 20
TILE_PAIRS = 1 << 20

_TILES_PER_CORE = 3
_PREDICATE_BATCH_BYTES = 4 << 20
_SIEVE_WORDS = 1 << 18

PairPredicate = Callable[[pa.Array, pa.Array], pa.Array]


def filter_candidate_pairs(
    candidates: DataFrame,
    values: DataFrame,
    predicate: PairPredicate,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``(a, b)`` pairs whose values satisfy ``predicate``, materialized in ``scratch``.

    ``values`` must have one string or binary ``value`` for each ``doc_id`` that appears in a pair.
    ``predicate`` takes the left and right values of a batch of pairs and returns a boolean per pair.
    """
    pairs, pair_metrics = scratch.keep_measured(candidates, pairs=F.count("*"))
    if not pair_metrics["pairs"]:
        return pairs
    pair_doc_ids = F.explode(F.array("a", "b")).alias("doc_id")
    filtered_values, value_metrics = scratch.keep_measured(
        _prefilter_by_id_bitmap(values, pairs.select(pair_doc_ids)),
        bytes=F.sum(F.octet_length("value")),
    )
    num_cores = pairs.sparkSession.sparkContext.defaultParallelism
    target_tiles = max(pair_metrics["pairs"] / TILE_PAIRS, _TILES_PER_CORE * num_cores)
    num_blocks = math.ceil(
        max(value_metrics["bytes"] / BLOCK_BYTES, math.sqrt(2 * target_tiles))
    )
    block_ids = [F.pmod(F.xxhash64(id_col), F.lit(num_blocks)) for id_col in ("a", "b")]
    tiled_pairs = pairs.withColumn(
        "tile", F.least(*block_ids) * num_blocks + F.greatest(*block_ids)
    )
    tiles_by_doc = (
        tiled_pairs.select("tile", pair_doc_ids)
        .groupBy("doc_id")
        .agg(F.collect_set("tile").alias("tiles"))
    )
    tiled_values = filtered_values.join(tiles_by_doc.hint("merge"), "doc_id").select(
        F.explode("tiles").alias("tile"), "doc_id", "value"
    )

    def filter_tile(pair_table: pa.Table, value_table: pa.Table) -> pa.Table:
        doc_ids = value_table["doc_id"].combine_chunks()
        doc_values = value_table["value"].combine_chunks()
        value_indices = [
            pc.index_in(pair_table[id_col].combine_chunks(), doc_ids)
            for id_col in ("a", "b")
        ]
        batch_size = (
            _PREDICATE_BATCH_BYTES // (pc.max(pc.binary_length(doc_values)).as_py() + 1)
            + 1
        )
        masks = [
            predicate(
                *(
                    doc_values.take(indices[start : start + batch_size])
                    for indices in value_indices
                )
            )
            for start in range(0, len(pair_table), batch_size)
        ]
        return pair_table.select(["a", "b"]).filter(pa.concat_arrays(masks))

    cogrouped = tiled_pairs.groupBy("tile").cogroup(tiled_values.groupBy("tile"))
    matched_pairs = scratch.keep(cogrouped.applyInArrow(filter_tile, "a long, b long"))
    scratch.release(filtered_values, pairs)
    return matched_pairs


def _prefilter_by_id_bitmap(rows: DataFrame, required_ids: DataFrame) -> DataFrame:
    """Return all rows whose ``doc_id`` is in ``required_ids``, plus possible false positives.

    The IDs are hashed into a bitmap of bounded size, so it can always be broadcast and ``rows`` is
    not shuffled.
    """
    bit_index = F.pmod(F.xxhash64("doc_id"), F.lit(64 * _SIEVE_WORDS))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = required_ids.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (F.col("word") == word_index) & (F.col("bits").bitwiseAND(bit_mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")
