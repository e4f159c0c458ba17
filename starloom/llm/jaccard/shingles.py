"""Converts texts to sets of 64-bit shingle hashes and prunes sets that cannot match any other.

Two sets can only match if the fraction of shingles each shares with the other meets the threshold.
Most documents fall short even against the whole corpus, which one count of packed hashes detects.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    binary_column,
    lengths_to_offsets,
    raw_bytes,
    split_batches,
)
from starloom.llm.corpus import select_texts_with_id, deduplicate_texts_by_id
from starloom.runtime import ScratchSpace

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BUCKET = 12 << 20
_SHARED_SENTINEL = 0


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    row_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Zero-pad each text so that one shorter than the shingle width still fills a shingle.
    n_words = np.bincount(row_idx, minlength=len(texts))
    starts = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(row_idx)) + row_idx * (width - 1)] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = hashes * _WORD_MULTIPLIER + padded[offset : offset + len(hashes)]

    ends = starts[:-1] + np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return [
        _distinct(hashes[start:end]) for start, end in zip(starts, ends, strict=False)
    ]


def build_document_sets(
    docs: DataFrame, width: int, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the set's ``digest`` and ``shingles`` (null if pruned)."""
    shared_counts = scratch.keep(_count_shared(select_texts_with_id(docs), width))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in sets])
            n_shared = batch["n_shared"].fill_null(0).to_numpy()
            can_match = (sizes > 0) & (100 * n_shared >= percent * sizes)
            candidate_sets = [
                s.view(np.int64) if keep else None
                for s, keep in zip(sets, can_match, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "shingles": pa.array(candidate_sets, pa.list_(pa.int64())),
                }
            )

    texts = deduplicate_texts_by_id(docs).join(shared_counts, "doc_id", "left")
    return texts.mapInArrow(
        shingle_batches,
        "doc_id long, n_shingles long, digest binary, shingles array<long>",
    )


def _count_shared(texts: DataFrame, width: int) -> DataFrame:
    """Return ``n_shared``, an upper bound on each document's shingles that occur in other rows.

    Hashes are truncated to a bucket id plus 32 bits for the shuffle. Collisions only raise the bound.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET), parallelism)
    return (
        texts.mapInArrow(
            partial(_pack_shingle_buckets, width, buckets),
            "bucket long, keys binary, owners binary",
        )
        .groupBy("bucket")
        .applyInArrow(_find_docs_with_shared_keys, "doc_id long")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_shared"))
    )


def _pack_shingle_buckets(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], width)
        hashes = np.concatenate(sets)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(shingles) for shingles in sets]
        )
        bucket = ((hashes >> 32) * buckets) >> 32
        keys = hashes.astype(np.uint32)

        # Two occurrences in a batch prove that a shingle is shared. Mark any others with a sentinel
        # and spread them across all buckets, so that a very common shingle does not cause skew.
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        excess_idx = order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]
        bucket[excess_idx], keys[excess_idx] = (
            doc_ids[excess_idx] % buckets,
            _SHARED_SENTINEL,
        )

        bucket, order = _stable_sort(bucket)
        bucket_ids, sizes = np.unique(bucket, return_counts=True)
        yield pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int64),
                "keys": binary_column(keys[order], lengths_to_offsets(sizes)),
                "owners": binary_column(doc_ids[order], lengths_to_offsets(sizes)),
            }
        )


def _find_docs_with_shared_keys(bucket: pa.Table) -> pa.Table:
    keys = raw_bytes(bucket["keys"].combine_chunks())[0].view(np.uint32)
    doc_ids = raw_bytes(bucket["owners"].combine_chunks())[0].view(np.int64)
    is_shared = keys == _SHARED_SENTINEL
    sorted_keys, order = _stable_sort(keys)
    duplicate_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx + 1]] = True
    return pa.table({"doc_id": doc_ids[is_shared]})


def _stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 32-bit values and their original indices; several times faster than argsort."""
    packed = values.astype(np.uint64) << 32
    packed |= np.arange(len(values), dtype=np.uint32)
    packed.sort()
    return (packed >> 32).astype(np.uint32), packed.astype(np.uint32)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
