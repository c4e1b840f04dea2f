"""Tokenizing in pieces gives what the libraries give for whole texts, and files come back whole."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revlens.llm import token_files
from revlens.llm.bpe import RANK_FILE, Bpe, decode_ids, encode_texts, read_file
from revlens.llm.token_files import TOKENIZER_FILE, WordEncoder, read_token_files, write_token_files

RANKS = read_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
WORDS = read_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
PLAIN_TOKENIZER = Tokenizer.from_str(WORDS.decode())
ODD = ["", " ", "\n\n  a", "don't  DON'T", "x" * 3000, "日本語のテキスト" * 90, "é é ́", "a b   c d", "<|endoftext|>",
       "Fin.,", "ẞß ÿŸ İi ΑΣ Σ", "...what?!", "1234 ²½", "tab\t\tand\r\n", "😀 👩‍👩‍👧 !", "a\x1cb\x1fc\x85d", "Straße, 'll", "naïve."]
anything = st.text(st.one_of(st.sampled_from(" \n\t'.,aàeÉsßt1!́ "), st.characters(exclude_categories=["Cs"])), max_size=200)


@pytest.fixture(scope="module")
def small_leaves():
    return Bpe(RANKS, leaf_chars=3)


@settings(max_examples=300, deadline=None)
@given(text=anything)
def test_joined_pieces_equal_the_whole(small_leaves, text):
    ids = small_leaves.encode(text)
    assert ids == small_leaves.encoding.encode_ordinary(text)
    assert small_leaves.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(text=anything)
def test_words_in_turn_equal_the_whole(text):
    assert np.frombuffer(WordEncoder.cached(WORDS).encode(text), "<u4").tolist() == PLAIN_TOKENIZER.encode(text, add_special_tokens=False).ids


def test_special_tokens_in_a_text():
    for text in ("so <|endoftext|> it", "x<|startoftext|>y.", "<|endoftext|><|endoftext|>", "<|EndOfText|> <|endoftext|"):
        test_words_in_turn_equal_the_whole.hypothesis.inner_test(text)


def docs_of(spark, n=60):
    r = random.Random(2)
    texts = ODD + [None] + [" ".join(r.choice(ODD) for _ in range(r.randint(0, 30))) for _ in range(n)]
    return texts, spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")


def test_round_trip_through_tables(spark):
    texts, docs = docs_of(spark)
    whole = Bpe(RANKS).encoding
    for r in encode_texts(docs, RANKS, decode=True).collect():
        text = texts[r["doc_id"] // 3] or ""
        assert r["ids"] == whole.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
    for r in decode_ids(encode_texts(docs.withColumnRenamed("ids", "decoded"), RANKS), RANKS).collect():
        text = texts[r["doc_id"] // 3] or ""
        assert r["ids"] == whole.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_token_files(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    texts, docs = docs_of(spark)
    write_token_files(docs.repartition(5), f"{scratch}/tokens", WORDS)
    encoder, start = PLAIN_TOKENIZER, 0
    rows = sorted(read_token_files(spark, f"{scratch}/tokens").collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (3 * texts.index(text) if texts.count(text) == 1 else row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert decode_ids(encode_texts(docs, RANKS), RANKS).collect() == []
    write_token_files(docs, f"{scratch}/none", WORDS)
    assert read_token_files(spark, f"{scratch}/none").collect() == []
