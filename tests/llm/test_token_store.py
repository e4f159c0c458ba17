"""Tests for token files against tokenizer output, and for lookups via the perfect hash index."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.corpus import tokenizer_file
from starloom.llm.perfect_hash import PerfectHash
from starloom.llm.queries import BYTE_VOCABULARY, token_store_checksums
from starloom.llm.token_files import TokenReader
from starloom.llm.token_store import fetch_tokens, read_stored_keys, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_input


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("count", [0, 1, 63, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.int64) * -(2**40) + 5
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) < 4 * count + 1000


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 1]))


def test_checksums_match_tokenizer_on_generated_documents(spark, data_root, encode):
    folder = str(data_root / "sf0.001")
    expected = []
    offset = 0
    for row in sorted(read_input(folder, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*encode(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(token_store_checksums(spark, folder), expected)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_across_multiple_shards_and_indexes(
    large_scale_spark, target, encode, end_id
):
    spark = large_scale_spark
    texts = {
        (index - 9) * 2**40: text
        for index, text in enumerate([*EDGE_CASE_TEXTS * 3, "so " * 800_000])
    }
    invalid_id_docs = make_documents(
        spark, {None: "no id", 2**40: "zz, a greater text under a known id"}
    )
    docs = with_clashing_columns(
        make_documents(spark, texts)
        .union(make_documents(spark, texts))
        .union(invalid_id_docs)
    )
    manifest = write_token_store(
        docs, target, tokenizer_file(BYTE_VOCABULARY), end_id, 100, 2
    )
    expected = {doc_id: [*encode(text), end_id] for doc_id, text in texts.items()}

    payload = b"".join(Path(target, name).read_bytes() for name in manifest.shards)
    all_tokens = np.frombuffer(payload, manifest.id_type)
    assert len(manifest.shards) > 1 and len(manifest.indexes) > 1
    assert all_tokens.tolist() == [token for ids in expected.values() for token in ids]

    rows_by_id = collect_by_key(
        fetch_tokens(docs.select("doc_id").union(spark.range(1, 500)), target)
    )
    assert rows_by_id.keys() == texts.keys()
    reader = TokenReader(target)
    for doc_id, row in rows_by_id.items():
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[doc_id]
        assert (
            all_tokens[row.start : row.start + row.n_tokens].tolist()
            == expected[doc_id]
        )
        assert reader.get(doc_id).tolist() == expected[doc_id]
    assert all(reader.get(unknown_id) is None for unknown_id in range(1, 200))


def test_empty_input(spark, target):
    write_token_store(
        make_documents(spark, []), target, tokenizer_file(BYTE_VOCABULARY), 2
    )
    assert fetch_tokens(read_stored_keys(spark, target), target).isEmpty()
    assert TokenReader(target).get(0) is None
