"""Encoding, decoding and token lengths against the tokenizers library."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from starledger.llm import bpe, token_lengths

PARTS = ["a", "ab", "the", "ing", "'", "'s", "'re", " ", "  ", "\n", "!", "é", "日本", "<|endoftext|>", "<|end", "2²",
         " ", "　", "🙂", "́", "_"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def pieces():
    return bpe.pieces_of(bpe.tokenizer_source())


def test_any_text_in_any_parts_encodes_and_decodes_like_the_library(library, pieces):
    draw = random.Random(1)
    for _ in range(400):
        chosen = draw.sample(PARTS, draw.choice([1, 2, 4, 10]))
        text = "".join(draw.choice(chosen) for _ in range(draw.choice([3, 30, 300])))
        ids = library.encode(text, add_special_tokens=False).ids
        for part in (5, 50, 1 << 16):
            assert bpe.encode_text(text, pieces, part) == bpe.pack(ids), repr(text)
        assert bpe.decode_ids(bpe.pack(ids), pieces.vocab, 8) == text


@pytest.mark.parametrize("text", ["etaoin" * 3000, " " * 5000 + "x", "!'" * 4000 + "s", "日" * 6000, "-" * 7001])
def test_a_single_endless_piece_is_encoded_through_a_window(library, pieces, text):
    assert bpe.encode_text(text, pieces, 1000) == bpe.pack(library.encode(text, add_special_tokens=False).ids)


def test_lookahead_is_the_longest_chain_of_merges():
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 1
    # "ab" may be taken up by "c", whose left part "bc" then leaves "a" free, and so on.
    assert bpe.sufficient_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3


def test_bytes_that_are_no_character_decode_to_the_replacement_mark(pieces):
    ids = bpe.pack([pieces.vocab.byte_ids[0xE6], pieces.vocab.byte_ids[0x41]])
    assert bpe.decode_ids(ids, pieces.vocab) == "�A"


def test_documents_with_nulls_repeats_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "Hello there", 5), (2, None, 6), (3, "", 7), (1, "Hello there", 5)],
                                 "doc_id long, text string, token_ids long")
    rows = sorted(tuple(r) for r in bpe.encode_and_decode(docs).collect())
    assert [r[0] for r in rows] == [1, 1, 2, 3]
    assert [r[2] for r in rows] == ["Hello there", "Hello there", "", ""]
    assert [len(r[1]) // 4 for r in rows] == [2, 2, 0, 0]
    assert bpe.encode_and_decode(docs.limit(0)).count() == 0


def test_context_limits_match_reference_sql(spark):
    draw = np.random.default_rng(3)
    lengths = sorted(set(draw.integers(0, 9000, 300).tolist()))
    histogram = spark.createDataFrame([(n, int(draw.integers(1, 50))) for n in lengths], "n_tokens long, n_docs long")
    with duckdb.connect() as db:
        db.register("histogram", histogram.toPandas())
        expected = db.sql(token_lengths.CONTEXT_LIMITS_SQL).fetchall()
    found = {r[0]: tuple(r) for r in token_lengths.context_limits(histogram).select(
        "n_tokens", "n_docs", "fitting_docs", "quantile", "fitting_tokens", "longer_docs", "truncated_tokens").collect()}
    assert len(found) == len(expected)
    for row in expected:
        assert found[row[0]] == pytest.approx(tuple(map(float, row)))


def test_lengths_count_null_texts_as_empty(spark):
    docs = spark.createDataFrame([("a b",), (None,), ("",)], "text string")
    assert sorted(map(tuple, token_lengths.length_histogram(docs).collect())) == [(0, 2), (2, 1)]
