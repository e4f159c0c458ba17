"""Byte-pair encoding and decoding of documents with the vocabulary of a ``tokenizer.json`` file.

Token ids are packed in a binary column as little-endian unsigned 32-bit integers, ready for
``numpy.frombuffer``. Both directions are one pass over the rows, without a shuffle.
"""

import json
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.batches import binary_column, raw_bytes, split_batches, text_slices
from starloom.llm.bpe_merges import split_word
from starloom.llm.corpus import broadcast_model
from starloom.llm.word_cache import TOKEN_ID, WordCache

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode_documents(
    docs: DataFrame, tokenizer_path: Path | str, decoded: bool = False
) -> DataFrame:
    """Tokenize each document in full and return ``doc_id``, ``n_tokens`` and packed ``ids``.

    If ``decoded`` is true, also decode the ids back to text in a ``decoded`` column.

    Returns one row per input row, including rows with null or duplicate ids. Null text is treated
    as empty and has no tokens. Special tokens that appear in the text are mapped to their ids, but
    none are added. Other columns are ignored.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = codec.value.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": binary_column(ids, offsets),
            }
            if decoded:
                columns["decoded"] = codec.value.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if decoded else ""
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_partition, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    """Decode packed ``ids`` and return ``doc_id`` and ``decoded``; null ids produce no text."""
    codec = _broadcast_codec(encoded_df, tokenizer_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["ids"]):
                texts = codec.value.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": texts}
                )

    token_ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    return token_ids_df.mapInArrow(decode_partition, "doc_id long, decoded string")


def _broadcast_codec(df: DataFrame, tokenizer_path: Path | str) -> Broadcast:
    return broadcast_model(
        df.sparkSession, Codec(Path(tokenizer_path).read_text(encoding="utf-8"))
    )


class Codec(WordCache):
    """BPE encoder and decoder for a single vocabulary.

    Each Python worker builds the codec once and reuses its cache across tasks. Text is split into
    words by the tokenizer file's own normalizer and pre-tokenizer, so that their Unicode tables
    apply; ``split_word`` then applies the merges.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"the vocabulary must be a BPE model without {_UNSUPPORTED_OPTIONS}"
            )
        self._definition = tokenizer_json
        self._ids = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            index: token for token, index in (self._ids | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(index) for index in range(max(id_to_token) + 1)]
        )

        empty_model_config = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        pipeline = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._find_words = pipeline.pre_tokenizer.pre_tokenize_str
        self._decoder = pipeline.decoder
        super().__init__()

    def __reduce__(self) -> tuple:
        return Codec, (self._definition,)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word as packed token ids."""
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in map(self._encode, words)]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each id sequence to text, joining tokens with spaces if there is no decoder."""
        data, offsets = raw_bytes(packed_ids)
        tokens = pa.ListArray.from_arrays(
            (offsets // TOKEN_ID.itemsize).astype(np.int32),
            self._tokens.take(data.view(TOKEN_ID)),
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in tokens], pa.string()
        )

    def _encode(self, text: str) -> list[int]:
        ids = []
        for part in self._around_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for word, _ in self._find_words(self._normalize(part)):
                tokens = split_word(word, self._suffix, self._ranks)
                ids += [self._ids[token] for token in tokens if token in self._ids]
        return ids
