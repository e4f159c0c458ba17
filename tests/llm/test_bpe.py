"""Test byte-pair encoding against the ``tokenizers`` reference implementation."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.bpe import Codec, decode_documents, encode_documents
from starloom.llm.bpe_merges import merge_by_heap, merge_by_scanning
from starloom.llm.corpus import tokenizer_file
from starloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, bpe_digests
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import assert_same_rows, read_input

PIECES = st.sampled_from(
    [" ", "  ", "\n", "\t", "\u00a0", "'s", "the", "é", "<|endoftext|>", "7"]
)
TEXTS = st.lists(PIECES | st.text(st.characters(codec="utf-8"), max_size=4)).map(
    "".join
)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def vocabulary(request):
    path = tokenizer_file(request.param)
    return path, Tokenizer.from_file(str(path)), Codec(path.read_text(encoding="utf-8"))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, "<u4").tobytes(),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


def test_generated_documents_match_reference(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    expected = []
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_VOCABULARY)))
    for row in read_input(input_dir, "documents"):
        n_tokens, ids, decoded = round_trip(tokenizer, row["text"])
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode())]
        expected.append((row["doc_id"], n_tokens, *digests))
    assert_same_rows(bpe_digests(spark, input_dir), expected)


def test_edge_case_rows_match_reference(spark, vocabulary):
    path, tokenizer, _ = vocabulary
    texts = {
        index or None: text
        for index, text in enumerate([*EDGE_CASE_TEXTS, "there" * 20_000])
    }
    docs = with_clashing_columns(
        make_documents(spark, texts).union(make_documents(spark, texts))
    )
    expected = [
        (doc_id, *round_trip(tokenizer, text)) for doc_id, text in texts.items()
    ] * 2
    assert_same_rows(encode_documents(docs, path, decoded=True), expected)
    decoded = decode_documents(encode_documents(docs.coalesce(1), path), path)
    assert_same_rows(decoded, [(row[0], row[-1]) for row in expected])
    assert encode_documents(make_documents(spark, []), path).isEmpty()


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXTS)
def test_arbitrary_text_matches_reference(vocabulary, text):
    _, tokenizer, codec = vocabulary
    assert codec.encode(pa.array([text]))[0].tobytes() == round_trip(tokenizer, text)[1]


def test_splitting_before_punctuation_or_whitespace_preserves_token_ids(vocabulary):
    _, tokenizer, codec = vocabulary
    preceding_chars = [*map(chr, range(0x250)), "\u2003", "\u2028", "\u3000", "\u20e9"]
    for delimiter in " \n.,!?;:#$%&*":
        text = "".join(f"{char}{delimiter}{delimiter}'s a" for char in preceding_chars)
        assert (
            codec.encode(pa.array([text]))[0].tobytes()
            == round_trip(tokenizer, text)[1]
        )


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=40), st.randoms())
def test_heap_merge_matches_scan_merge(word, rng):
    tokens = ["a", "b", "aa", "ab", "ba", "bb", "aab", "aaaa"]
    pairs = rng.sample([(left, right) for left in tokens for right in tokens], 40)
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    bounds = range(len(word) + 1)
    assert merge_by_heap(word, [*bounds], ranks) == merge_by_scanning(
        word, [*bounds], ranks
    )


def test_rejects_unsupported_models(spark, tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps({"model": {"type": "BPE", "byte_fallback": True}}))
    with pytest.raises(ValueError, match="byte_fallback"):
        encode_documents(make_documents(spark, []), path)
