"""Writes tokenized documents as raw id shards with a perfect hash index, and reads them by key.

The file format is described in ``token_files``. Only file metadata such as names and sizes is
collected to the driver, one row per file.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.batches import (
    binary_column,
    lengths_to_offsets,
    raw_bytes,
    split_batches,
)
from starloom.llm.corpus import select_texts_with_id, broadcast_model
from starloom.llm.token_files import Manifest, TokenReader, create_file, write_index
from starloom.llm.word_cache import TOKEN_ID, WordCache

SHARD_TOKENS = 1 << 28
KEYS_PER_INDEX = 1 << 18

_LISTING = "documents"
_WORDS_PER_CALL = 4096
_TOKENS_PER_BATCH = 1 << 21

# An encoded batch: document keys, concatenated token ids, and document offsets into the ids.
_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: Path | str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    keys_per_index: int = KEYS_PER_INDEX,
) -> Manifest:
    """Tokenize each full text, append ``end_id``, and store the ids in ascending ``doc_id`` order.

    ``folder`` must be new and shared by all executors. ``tokenizer_path`` points to a
    ``tokenizer.json`` whose tokens never cross word boundaries. A shard rolls over soon after it
    reaches ``shard_tokens`` ids.

    A null or empty text is stored as just ``end_id``. Rows with a null id are dropped, and rows
    with the same id are deduplicated by keeping the text that sorts first. Other columns are
    ignored. An empty table produces an empty store.
    """
    spark = docs.sparkSession
    encoder = _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_type = "<u2" if max(end_id, encoder.greatest_id) < 1 << 16 else "<u4"
    encoder_bc = broadcast_model(spark, encoder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(batches, encoder_bc.value, end_id)
        for first_batch in encoded:
            yield from _write_shard(
                chain([first_batch], encoded), folder, id_type, shard_tokens
            )

    partitioned = select_texts_with_id(docs).repartitionByRange("doc_id")
    ordered = partitioned.sortWithinPartitions("doc_id", F.asc_nulls_last("text"))
    locations = ordered.mapInArrow(
        write_shards, "doc_id long, file string, offset long, n_tokens long"
    )
    locations.write.parquet(f"{folder}/{_LISTING}")

    listing = spark.read.parquet(f"{folder}/{_LISTING}")
    shard_stats = listing.groupBy("file").agg(
        F.min("doc_id").alias("first"), F.sum("n_tokens")
    )
    shards = sorted(shard_stats.collect(), key=lambda shard: shard.first)
    shard_names = [name for name, _, _ in shards]
    shard_starts = lengths_to_offsets([n_tokens for _, _, n_tokens in shards])[
        :-1
    ].tolist()
    indexes = _write_indexes(listing, folder, shard_names, keys_per_index)
    manifest = Manifest(id_type, shard_names, shard_starts, indexes)
    manifest.write(folder)
    return manifest


def read_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``doc_id`` of every document in a store."""
    return spark.read.parquet(f"{folder}/{_LISTING}").select("doc_id")


def fetch_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """Look up each distinct ``doc_id`` in the index and read its token ids, skipping unknown keys.

    ``start`` is the document's global token offset, ``n_tokens`` is its length including the end
    token, and ``ids`` holds its token ids as little-endian unsigned 32-bit integers.
    """
    reader_bc = broadcast_model(keys.sparkSession, TokenReader(folder))

    def locate_keys(lookup_keys: pa.Table) -> pa.Table:
        partition = lookup_keys["partition"][0].as_py()
        found_keys, slots = reader_bc.value.locate(
            partition, lookup_keys["doc_id"].to_numpy()
        )
        fields = {
            name: slots[name].astype(np.int64)
            for name in ("shard", "offset", "n_tokens")
        }
        return pa.table({"doc_id": found_keys, **fields})

    def read_tokens(locations: pa.Table) -> pa.Table:
        locations = locations.sort_by("offset")
        reader = reader_bc.value
        shard_id = locations["shard"][0].as_py()
        lengths = locations["n_tokens"].to_pylist()
        with reader.open_shard(shard_id) as shard:
            spans = zip(locations["offset"].to_pylist(), lengths, strict=True)
            ids = np.concatenate(
                [reader.read_ids(shard, *span) for span in spans], dtype=TOKEN_ID
            )
        return pa.table(
            {
                "doc_id": locations["doc_id"],
                "start": locations["offset"].to_numpy()
                + reader.manifest.shard_starts[shard_id],
                "n_tokens": locations["n_tokens"],
                "ids": binary_column(ids, lengths_to_offsets(lengths)),
            }
        )

    return (
        keys.select(F.col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .withColumn(
            "partition", _partition_of_key(len(reader_bc.value.manifest.indexes))
        )
        .groupBy("partition")
        .applyInArrow(
            locate_keys, "doc_id long, shard long, offset long, n_tokens long"
        )
        .withColumn("stretch", F.floor(F.col("offset") / _TOKENS_PER_BATCH))
        # These rows are tiny but trigger large reads, so AQE must not coalesce their partitions.
        .repartition(max(len(reader_bc.value.manifest.shards), 1), "shard", "stretch")
        .groupBy("shard", "stretch")
        .applyInArrow(read_tokens, "doc_id long, start long, n_tokens long, ids binary")
    )


class _Encoder(WordCache):
    """A tokenizer with a word cache. Each Python worker builds one and reuses it across tasks."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.greatest_id = max(vocabulary.values())
        # In a byte-level vocabulary, each character of a token represents one byte of the text.
        self._is_byte_level = (
            isinstance(self._tokenizer.pre_tokenizer, ByteLevel)
            and self._tokenizer.normalizer is None
        )
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        super().__init__()

    def __reduce__(self) -> tuple:
        return _Encoder, (self._definition,)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, concatenating those the tokenizer will re-split to reduce call overhead."""
        batchable = [
            word for word in words if word[0] in " \n" and not word[-1].isspace()
        ]
        ids_by_word: dict[str, bytes] = {}
        for start in range(
            0, len(batchable) if self._is_byte_level else 0, _WORDS_PER_CALL
        ):
            chunk = batchable[start : start + _WORDS_PER_CALL]
            ids = self._ids("".join(chunk))
            token_starts = lengths_to_offsets(self._token_bytes[ids])
            word_starts = raw_bytes(pa.array(chunk))[1]
            if token_starts[-1] == word_starts[-1]:
                packed = binary_column(ids, np.searchsorted(token_starts, word_starts))
                ids_by_word.update(
                    zip(chunk, packed.to_numpy(zero_copy_only=False), strict=True)
                )
        return [ids_by_word.get(word) or self._ids(word).tobytes() for word in words]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID)


def _encode(
    batches: Iterator[pa.RecordBatch], cache: WordCache, end_id: int
) -> Iterator[_Encoded]:
    """Tokenize the first row for each key. Batches must be sorted by key."""
    previous_key = None
    for batch in split_batches(batches):
        keys = batch["doc_id"].to_numpy()
        is_first = np.concatenate([[keys[0] != previous_key], keys[1:] != keys[:-1]])
        previous_key = keys[-1]
        if is_first.any():
            ids, offsets = cache.encode(batch["text"].filter(is_first))
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield keys[is_first], terminated_ids, offsets + np.arange(len(offsets))


def _write_shard(
    encoded: Iterator[_Encoded], folder: str, id_type: str, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Write documents to a new shard until it is full, yielding each document's location."""
    name = f"shard-{uuid.uuid4().hex}.bin"
    tokens_written = 0
    with create_file(folder, name) as file:
        for keys, ids, offsets in encoded:
            file.write(ids.astype(id_type).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": keys,
                    "file": pa.repeat(name, len(keys)),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            tokens_written += len(ids)
            if tokens_written >= shard_tokens:
                return


def _write_indexes(
    listing: DataFrame, folder: str, shard_names: list[str], keys_per_index: int
) -> list[str | None]:
    n_partitions = 2 ** math.ceil(math.log2(max(listing.count() / keys_per_index, 1)))
    shard_ids = {name: shard_id for shard_id, name in enumerate(shard_names)}
    shard_ids_bc = listing.sparkSession.sparkContext.broadcast(shard_ids)

    def build_index(entries: pa.Table) -> pa.Table:
        name = write_index(
            folder,
            entries["doc_id"].to_numpy(),
            shard=np.array(
                [shard_ids_bc.value[file] for file in entries["file"].to_pylist()]
            ),
            offset=entries["offset"].to_numpy(),
            n_tokens=entries["n_tokens"].to_numpy(),
        )
        return pa.table({"partition": entries["partition"][:1], "name": [name]})

    groups = listing.withColumn("partition", _partition_of_key(n_partitions)).groupBy(
        "partition"
    )
    index_names = dict(
        groups.applyInArrow(build_index, "partition long, name string").collect()
    )
    return [index_names.get(partition) for partition in range(n_partitions)]


def _partition_of_key(n_partitions: int) -> Column:
    """Match the partitioning in ``TokenReader.get``; hash sign is irrelevant for a power of two."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_partitions))
