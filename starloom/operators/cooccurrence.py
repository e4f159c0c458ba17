"""Exact top-k item co-occurrence by number of shared users, with no cap on items per user.

Only *light* users, who have a bounded number of items, are exploded into pairs. The rest are
*heavy*, and their contribution is looked up for candidate pairs only. A pair with no light user
depends on heavy users alone, and for such pairs, items with the same set of heavy users are
equivalent. These pairs are therefore found using a few representatives of each equivalence class,
which is much cheaper when heavy users overlap a lot. When they do not, their pairs must still be
counted, but in blocks distributed across the cluster, so no row holds more than a bounded number
of a user's items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.combine import sum_by_key
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import top_k_per_group
from starloom.runtime import materialize, materialize_with_metrics

MAX_LIGHT_ITEMS = 1000

_PAIR_COLUMNS = ["item", "partner"]


def top_cooccurring_items(
    edges: DataFrame, k: int, min_shared: int, max_light_items: int = MAX_LIGHT_ITEMS
) -> DataFrame:
    """Return each item's top ``k`` partners by ``shared`` user count, breaking ties by partner.

    ``edges`` must hold distinct ``(user, item)`` rows and is scanned several times. The result has
    the columns ``item``, ``partner``, ``shared`` and ``position``.
    """
    with_self_pairs = _top_pairs_including_self(
        edges, k + 1, min_shared, max_light_items
    )
    return _top_k_per_item(with_self_pairs.filter(F.col("item") != F.col("partner")), k)


def _top_k_per_item(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["item"], [F.desc("shared"), "partner"], k)


def _top_pairs_including_self(
    edges: DataFrame, k: int, min_shared: int, max_light_items: int
) -> DataFrame:
    """Return each item's top pairs, including self-pairs so equivalent items share a ranking."""
    degrees = edges.groupBy("user").count()
    heavy_users, metrics = materialize_with_metrics(
        degrees.filter(F.col("count") > max_light_items).select("user"),
        users=F.count("*"),
    )
    counts = _count_pairs(skew_aware_join(edges, heavy_users, ["user"], "left_anti"))
    if metrics["users"]:
        heavy_edges = materialize(
            skew_aware_join(edges, heavy_users, ["user"], "left_semi")
        )
        heavy_pairs = _top_heavy_user_pairs(heavy_edges, k, min_shared, max_light_items)
        candidates = materialize(sum_by_key([counts, heavy_pairs], _PAIR_COLUMNS))
        counts = sum_by_key(
            [candidates, _find_shared_heavy_users(candidates, heavy_edges)],
            _PAIR_COLUMNS,
        )
    return _top_symmetric_pairs(counts, k, min_shared)


def _top_symmetric_pairs(counts: DataFrame, k: int, min_shared: int) -> DataFrame:
    reversed_pair = F.struct(
        F.col("partner").alias("item"), F.col("item").alias("partner")
    )
    symmetric_pairs = F.inline(
        F.array_distinct(F.array(F.struct(*_PAIR_COLUMNS), reversed_pair))
    )
    return _top_k_per_item(
        counts.filter(F.col("shared") >= min_shared).select(symmetric_pairs, "shared"),
        k,
    )


def split_baskets_into_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Hash each user's ``items`` into blocks of about ``block_size``, with one row per block.

    ``block`` is the block index and ``blocks`` is the user's block count.
    """
    block_counts = edges.groupBy("user").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).alias("block")
    with_block_counts = skew_aware_join(edges, block_counts, ["user"])
    return with_block_counts.groupBy("user", "blocks", block).agg(
        F.collect_list("item").alias("items")
    )


def _count_pairs_by_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Count pairs like ``_count_pairs`` for any basket size, by self-joining each user's blocks."""
    blocks = materialize(split_baskets_into_blocks(edges, block_size))
    block = F.col("block")
    later_blocks = F.sequence(block, F.col("blocks") - 1)
    earlier_blocks = F.sequence(F.lit(0), block)
    left = blocks.select(
        "user", block.alias("a"), F.explode(later_blocks).alias("b"), "items"
    )
    right = blocks.select(
        "user", F.explode(earlier_blocks).alias("a"), block.alias("b"), "items"
    )
    # Blocks are small but explode into many pairs, so their partitions must not be coalesced.
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, "user", "a", "b") for side in (left, right)
    )
    return (
        left.join(
            right.withColumnRenamed("items", "partners").hint("merge"),
            ["user", "a", "b"],
        )
        .withColumn("item", F.explode("items"))
        .withColumn("partner", F.explode("partners"))
        .filter((F.col("a") < F.col("b")) | (F.col("item") <= F.col("partner")))
        .groupBy(
            F.least(*_PAIR_COLUMNS).alias("item"),
            F.greatest(*_PAIR_COLUMNS).alias("partner"),
        )
        .agg(F.count("*").alias("shared"))
    )


def _count_pairs(light_edges: DataFrame) -> DataFrame:
    """Count the ``shared`` light users of each pair with ``item <= partner``."""
    baskets = light_edges.groupBy("user").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    basket_suffix = F.slice("items", F.col("index") + 1, F.size("items"))
    return (
        baskets.select("items", F.posexplode("items").alias("index", "item"))
        .select("item", F.explode(basket_suffix).alias("partner"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _top_heavy_user_pairs(
    heavy_edges: DataFrame, k: int, min_shared: int, max_light_items: int
) -> DataFrame:
    """Return the top pairs, with ``item <= partner``, counting only heavy users."""
    # Fingerprint each item's user set by its size and two independent sums of 64-bit hashes.
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "user").cast("decimal(28, 0)")) for seed in (1, 2)
    ]
    fingerprints = materialize(
        heavy_edges.groupBy("item")
        .agg(F.count("*").alias("users"), F.array(*hash_sums).alias("hashes"))
        .filter(F.col("users") >= min_shared)
    )
    # Items with the same fingerprint tie, so only the first k of them can be in any item's top k.
    fingerprint_cols = ["users", "hashes"]
    representatives = materialize(
        top_k_per_group(fingerprints, fingerprint_cols, ["item"], k)
    )
    pruned_edges = materialize(
        skew_aware_join(
            heavy_edges, representatives.select("item"), ["item"], "left_semi"
        )
    )
    counts = _count_pairs_by_blocks(pruned_edges, max_light_items)
    top_pairs = _top_symmetric_pairs(counts, k, min_shared).select(*_PAIR_COLUMNS)
    partners_by_fingerprint = top_pairs.join(
        representatives.filter(F.col("position") == 1), "item"
    ).select(*fingerprint_cols, "partner")
    return skew_aware_join(
        fingerprints, partners_by_fingerprint, fingerprint_cols
    ).select(
        F.least(*_PAIR_COLUMNS).alias("item"),
        F.greatest(*_PAIR_COLUMNS).alias("partner"),
    )


def _find_shared_heavy_users(pairs: DataFrame, heavy_edges: DataFrame) -> DataFrame:
    """Return one row per pair and shared heavy user, probing from the lower-degree item."""
    degrees = heavy_edges.groupBy("item").count()
    with_degrees = skew_aware_join(
        pairs.select(*_PAIR_COLUMNS), degrees.toDF("item", "item_users"), ["item"]
    )
    with_degrees = skew_aware_join(
        with_degrees,
        degrees.toDF("partner", "partner_users"),
        ["partner"],
        skewed_like=pairs,
    )
    item_is_rarer = F.col("item_users") <= F.col("partner_users")
    oriented_pairs = materialize(
        with_degrees.select(
            F.when(item_is_rarer, F.col("item"))
            .otherwise(F.col("partner"))
            .alias("rare"),
            F.when(item_is_rarer, F.col("partner"))
            .otherwise(F.col("item"))
            .alias("common"),
        )
    )
    user_items = heavy_edges.select("user", "item")
    probes = materialize(
        skew_aware_join(oriented_pairs, user_items.toDF("user", "rare"), ["rare"])
    )
    return skew_aware_join(
        probes, user_items.toDF("user", "common"), ["user", "common"], "left_semi"
    ).select(
        F.least("rare", "common").alias("item"),
        F.greatest("rare", "common").alias("partner"),
        F.lit(1).alias("shared"),
    )
