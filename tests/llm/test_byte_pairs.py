"""Byte-level BPE against the tiktoken library, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from givingpanels.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding(ranks):
    with open(ranks, "rb") as file:
        merges = byte_pairs.Vocabulary(file.read()).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    letters = [*"strevmld'''  \n\t-1é9a. 中", "\x1c", "\x85", " ", "🙂", "<|endoftext|>"]
    some = ["".join(draw.choices(letters, k=draw.randint(0, 12))) for _ in range(3000)]
    return [*some, "a" * 30_000, " " * 5000 + "x", "it's they're 'tis ''s \n's", None, "", "word, it's " * 250_000, some[5], some[5]]


def test_tokens_equal_those_of_the_library_and_decode(spark, texts, ranks, encoding):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "i int, text string, token_ids string")
    tokens = byte_pairs.encode(docs.repartition(3), ranks)
    rows = byte_pairs.decode(tokens, ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.i] or ""
        ids = encoding.encode_ordinary(text)
        assert r.token_ids == ids
        assert bytes(r.decoded) == text.encode()
        sizes = [len(encoding.decode_single_token_bytes(t)) for t in ids]
        assert r.token_starts == [sum(sizes[:i]) for i in range(len(ids))] if len(ids) < 99 else len(r.token_starts) == len(ids)
        assert r.token_digest == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_a_run_of_tokens_decodes_by_itself(spark, ranks):
    tokens = byte_pairs.encode(spark.createDataFrame([("One two three four",)], "text string"), ranks)
    middle = tokens.selectExpr("slice(token_ids, 2, 2) AS token_ids", "slice(token_starts, 2, 2) AS token_starts")
    assert bytes(byte_pairs.decode(middle, ranks).first().decoded) == b" two three"


def test_odd_tokens_and_no_rows(spark, ranks):
    tokens = spark.createDataFrame([([], []), (None, None), ([60_000, -1], [0, 0])], "token_ids array<int>, token_starts array<int>")
    assert [bytes(r.decoded) for r in byte_pairs.decode(tokens, ranks).collect()] == [b"", b"", b""]
    assert byte_pairs.encode(spark.createDataFrame([], "text string"), ranks).count() == 0
