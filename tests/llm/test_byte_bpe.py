"""Token ids against the tiktoken library, and texts back from their ids."""

import hashlib
import os
import random
import unicodedata

import numpy as np
import pytest
import tiktoken

from txnrisk.llm.byte_bpe import MULTILINGUAL, SPLIT, PerfectHash, Vocabulary, decode_tokens, document_tokens, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


def test_every_key_has_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    for n in (1, 2, 7, 5000):
        found = PerfectHash.over(keys[:n]).find(keys[:n])
        assert sorted(found.tolist()) == list(range(n))


def test_ids_and_bytes(spark, library, vocabulary):
    rng = random.Random(3)
    signs = "aabcdeé ßñ中文字かな😀\u0301'\t\n\r\x1c\x1f\x85\xa0\u2028\u200b0129½٣.,!?-_<|endoftext|>"
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 80))) for _ in range(400)]
    texts += [None, "", " ", "\n\n  x", "a" * 30_000, "xqzjk" * 3000, "it's we'LL they'd", "same", "same"]
    texts += ["".join(f"a{chr(c)}b {chr(c)}{chr(c)}" for c in range(start, start + 4096) if unicodedata.category(chr(c)) not in ("Cs", "Cn")) for start in range(0, 0x20000, 4096)]
    docs = spark.createDataFrame([(i, t, [1], "kept") for i, t in enumerate(texts)], "n int, text string, token_ids array<int>, decoded string").repartition(3)
    rows = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.n] or ""
        assert row.token_ids == library.encode_ordinary(text), row.n
        assert bytes(row.decoded) == text.encode()


def test_no_rows(spark, vocabulary):
    empty = spark.createDataFrame([], "text string")
    assert decode_tokens(encode_texts(empty, vocabulary), vocabulary).columns == ["text", "token_ids", "decoded"]
    assert encode_texts(empty, vocabulary).count() == 0


def test_table(spark, sf_small, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in document_tokens(spark, sf_small).collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
