"""Edit-tolerant text fingerprints and near-duplicate detection by edit distance.

The search follows EmbedJoin (Zhang and Zhang, KDD 2017): embed, bucket by LSH bands, verify.
Random walks diverge after many edits, so n-gram MinHash bands also generate candidate pairs.
"""

import random
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import binary_rows, raw_bytes, text_slices
from starloom.llm.corpus import (
    classes_of,
    select_texts_with_id,
    let,
    deduplicate_texts_by_id,
    workspace,
)
from starloom.llm.edit_embedding import (
    SAMPLES_PER_WALK,
    UNSAMPLED,
    WALKS,
    sketch,
    within_edits,
)
from starloom.llm.gram_sketch import (
    MIN_HASH,
    MIN_HASHES,
    min_jaccard_similarity,
    min_hashes,
)
from starloom.llm.pair_tiles import filter_candidate_pairs
from starloom.operators.joins import skew_aware_join
from starloom.runtime import ScratchSpace, materialize, repartition_if_small

BANDS_PER_WALK = 6
BAND_SAMPLES = 8
BAND_MIN_HASHES = 3
MAX_EDIT_SHARE = 0.1

# Each walk step is vectorized over a slice of texts, so large slices amortize the per-step cost.
_SKETCH_BATCH_BYTES = 12 << 20

# Enough MinHash values to filter out chance bucket collisions before fetching the full texts.
_SCREENED_MIN_HASHES = 128


def fingerprint(text: Column, seed: int = 0) -> Column:
    """Return a deterministic 128-byte fingerprint of the full text and seed; null counts as empty."""

    @F.arrow_udf("binary")
    def embed(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        slices = text_slices(texts, _SKETCH_BATCH_BYTES)
        return binary_rows(
            np.vstack([sketch(texts[rows].to_pylist(), seed) for rows in slices])
        )

    return embed(text)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints; two empty texts score 1."""

    def samples_match(position: Column) -> Column:
        left, right = (F.substring(samples, position, 1) for samples in (first, second))
        return F.when(
            F.greatest(left, right) != F.lit(bytes([UNSAMPLED])), left == right
        )

    def match_ratio(matches: Column) -> Column:
        n_matches = F.size(F.array_remove(matches, False))
        return F.coalesce(F.try_divide(n_matches, F.size(matches)), F.lit(1.0))

    positions = F.sequence(F.lit(1), F.lit(WALKS * SAMPLES_PER_WALK))
    return let(F.array_compact(F.transform(positions, samples_match)), match_ratio)


def lsh_bands(samples: Column) -> Column:
    """Return a fingerprint's LSH bucket keys, each a hash of a few random samples from one walk."""
    rng = random.Random(0)
    keys = []
    for walk in range(WALKS):
        positions = range(
            walk * SAMPLES_PER_WALK + 1, (walk + 1) * SAMPLES_PER_WALK + 1
        )
        for _ in range(BANDS_PER_WALK):
            sampled = [
                F.substring(samples, pos, 1)
                for pos in rng.sample(positions, BAND_SAMPLES)
            ]
            keys.append(F.xxhash64(F.lit(len(keys)), *sampled))
    return F.array(*keys)


def is_near_duplicate(
    first: Column, second: Column, *, max_share: float = MAX_EDIT_SHARE
) -> Column:
    """Check whether the edit distance is at most ``max_share`` of the longer text's length.

    The result is false if either text is null.
    """

    @F.arrow_udf("boolean")
    def verify(a: pa.Array, b: pa.Array) -> pa.Array:
        return _texts_are_near_duplicates(a, b, max_share)

    return verify(first, second)


def cluster_by_edit_distance(
    docs: DataFrame, *, max_share: float = MAX_EDIT_SHARE
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and its cluster's smallest id as ``class_id``.

    Clusters are connected components of near duplicates: texts whose edit distance is at most
    ``max_share`` of the longer one's length, with no absolute limit. Every match is verified on the
    texts, so there are no false positives. A pair is missed if it shares no LSH band or, by chance,
    too few MinHash values. The miss rate is below 10% when 10% of the characters are edited at
    random, and rises if those edits are evenly spaced or a larger fraction is edited.

    Null texts count as empty, and identical texts always get the same ``class_id``. Rows with a
    null id are dropped, and duplicate ids keep the smallest text. Other columns are ignored.
    ``docs`` is read several times, so materialize an expensive or nondeterministic input first.
    """
    with workspace(docs.sparkSession) as scratch:
        text = F.col("text")
        texts = _deduplicate_texts(docs, scratch).fillna({"text": ""})
        sketches = scratch.keep(
            repartition_if_small(texts, "doc_id").select(
                "doc_id",
                F.length(text).alias("n_chars"),
                F.unhex(F.sha2(text, 256)).alias("digest"),
                fingerprint(text).alias("fingerprint"),
                _gram_sketch(text).alias("grams"),
            )
        )
        node = F.min("doc_id").alias("node")
        distinct_docs = sketches.groupBy(
            "digest", "fingerprint", "grams", "n_chars"
        ).agg(node)
        # Skip texts too short to allow a single edit, even when compared with a longer text.
        eligible_docs = distinct_docs.filter((F.col("n_chars") + 1) * max_share >= 1)
        buckets = F.concat(lsh_bands(F.col("fingerprint")), _gram_bands(F.col("grams")))
        members = eligible_docs.select(
            "node", "n_chars", F.explode(buckets).alias("bucket")
        )
        verifier = _BucketVerifier(texts, sketches, max_share, scratch)
        clusters = verifier.classes(members)
        nodes = sketches.groupBy("digest").agg(node)
        labels = nodes.join(clusters, "node", "left").select(
            "digest", F.coalesce("class_id", "node").alias("class_id")
        )
        result = skew_aware_join(
            sketches.select("doc_id", "digest", "fingerprint"), labels, ["digest"]
        )
        return materialize(result.select("doc_id", "fingerprint", "class_id"))


def _deduplicate_texts(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Apply ``deduplicate_texts_by_id``, skipping the text shuffle if ids are already unique."""
    texts = select_texts_with_id(docs)
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1")
    return (
        texts
        if duplicate_ids.isEmpty()
        else scratch.keep(deduplicate_texts_by_id(texts))
    )


def _gram_sketch(text: Column) -> Column:
    @F.arrow_udf("binary")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return binary_rows(np.vstack([min_hashes(value.as_py()) for value in texts]))

    return compute_signatures(text)


def _gram_bands(signature: Column) -> Column:
    width = BAND_MIN_HASHES * MIN_HASH.itemsize
    starts = F.sequence(F.lit(1), F.lit(MIN_HASHES * MIN_HASH.itemsize), F.lit(width))
    return F.transform(
        starts, lambda pos: F.xxhash64(pos, F.substring(signature, pos, width))
    )


def _grams_agree(first: pa.Array, second: pa.Array, max_share: float) -> pa.Array:
    matches = raw_bytes(first)[0].view(MIN_HASH) == raw_bytes(second)[0].view(MIN_HASH)
    similarity = matches.reshape(-1, _SCREENED_MIN_HASHES).mean(axis=1)
    return pa.array(similarity >= min_jaccard_similarity(max_share))


def _texts_are_near_duplicates(
    first: pa.Array, second: pa.Array, max_share: float
) -> pa.Array:
    def is_match(a: str | None, b: str | None) -> bool:
        if a is None or b is None:
            return False
        return within_edits(a, b, int(max_share * max(len(a), len(b))))

    return pa.array(map(is_match, first.to_pylist(), second.to_pylist()), pa.bool_())


class _BucketVerifier:
    """Verifies candidate pairs in LSH buckets, skipping pairs already in the same cluster."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        max_share: float,
        scratch: ScratchSpace,
    ) -> None:
        self._texts = texts.select("doc_id", F.col("text").alias("value"))
        signature_prefix = F.substring(
            "grams", 1, _SCREENED_MIN_HASHES * MIN_HASH.itemsize
        )
        self._grams = sketches.select("doc_id", signature_prefix.alias("value"))
        lengths = F.col("n_chars"), F.col("other_chars")
        self._lengths_fit = F.abs(lengths[0] - lengths[1]) <= max_share * F.greatest(
            *lengths
        )
        self._grams_fit = partial(_grams_agree, max_share=max_share)
        self._is_near = partial(_texts_are_near_duplicates, max_share=max_share)
        self._scratch = scratch

    def classes(self, members: DataFrame) -> DataFrame:
        """Return the ``class_id`` of each ``node`` with a near duplicate in one of its buckets.

        Members are first compared with their bucket's leader (its smallest node), which clusters a
        group of duplicates in linear time. Only members outside the bucket's largest cluster are
        then compared with its other members.
        """
        # A bucket holds only ids and lengths from one band, so even the largest window partition
        # is a small fraction of the data.
        bucket_window = Window.partitionBy("bucket")
        with_leaders = members.select(
            "*",
            F.min("node").over(bucket_window).alias("a"),
            F.min_by("n_chars", "node").over(bucket_window).alias("other_chars"),
            F.count("*").over(bucket_window).alias("n"),
        )
        collisions = self._scratch.keep(with_leaders.filter("n > 1").drop("n"))
        candidates = collisions.filter(self._lengths_fit)
        leader_pairs = (
            candidates.select("a", F.col("node").alias("b")).filter("a < b").distinct()
        )
        links = self._verified(leader_pairs)

        labeled = collisions.join(classes_of(links), "node", "left").select(
            "bucket",
            "node",
            "n_chars",
            F.coalesce("class_id", "node").alias("class_id"),
        )
        is_mixed = F.min("class_id").over(bucket_window) < F.max("class_id").over(
            bucket_window
        )
        unresolved = self._scratch.keep(
            labeled.withColumn("mixed", is_mixed).filter("mixed").drop("mixed")
        )
        cluster_sizes = unresolved.groupBy("bucket", "class_id").count()
        largest = cluster_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "class_id"))["class_id"].alias("class_id")
        )
        outliers = skew_aware_join(
            unresolved, largest, ["bucket", "class_id"], "left_anti"
        ).select(
            "bucket",
            F.col("node").alias("stray"),
            F.col("n_chars").alias("other_chars"),
            F.col("class_id").alias("stray_class"),
        )
        outlier_pairs = (
            skew_aware_join(unresolved, outliers, ["bucket"])
            .filter((F.col("class_id") != F.col("stray_class")) & self._lengths_fit)
            .select(
                F.least("node", "stray").alias("a"),
                F.greatest("node", "stray").alias("b"),
            )
        )
        return classes_of(
            links.union(self._verified(outlier_pairs.subtract(leader_pairs)))
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        screened = filter_candidate_pairs(
            candidates, self._grams, self._grams_fit, self._scratch
        )
        return filter_candidate_pairs(
            screened, self._texts, self._is_near, self._scratch
        )
