"""Repeated passages and byte runs against plain loops over small invented texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from txnrisk.llm.substring_dedup import remove_repeated_passages, repeated_passage_report


def invented_docs(seed: int, n: int = 60):
    """Made-up texts with exact copies, shared passages, near copies and loops."""
    rng = random.Random(seed)
    words = ["re", "ti", "én", "or", "the", "of", "sh", "a", "ou", "ß", "nd"]
    passages = [" ".join(rng.choices(words, k=rng.randint(10, 60))) for _ in range(5)]
    rows = []
    for i in range(n):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 2)):
            parts += [rng.choice(passages), "\n\t" + " ".join(rng.choices(words, k=rng.randint(0, 9)))]
        text = " ".join(parts)
        if i % 9 == 4:
            text = rows[rng.randrange(len(rows))][1]
        if i % 11 == 5:
            near = (rows[rng.randrange(len(rows))][1] or "").split(" ")
            near[len(near) // 2] = "x"
            text = " ".join(near)
        rows.append((i * 3 % 101, text))
    rows += [(500, None), (501, ""), (502, "  "), (505, "\x00a" * 130), (506, "b" + "\x00a" * 90), (503, "re " * 300), (504, "one"), (None, passages[0]), (None, passages[0]), (7001, passages[1]), (7001, passages[2] + " " + passages[1])]
    rows += [(7002, passages[3] + " end"), (7002, passages[3] + " end")]
    return rows


def place(doc_id):
    return (1 << 63) - 1 if doc_id is None else doc_id


def words_expected(rows, window=13):
    docs = [(place(i), re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in docs:
        for s in range(len(w) - window + 1):
            key = tuple(w[s : s + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in docs:
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s : s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def bytes_expected(rows, window=100):
    docs = [(place(i), (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in docs:
        for s in range(len(b) - window + 1):
            first[b[s : s + window]] = min(first.get(b[s : s + window], i), i)
    out = []
    for i, b in docs:
        gone, own = np.zeros(len(b), bool), set()
        for s in range(len(b) - window + 1):
            key = b[s : s + window]
            if first[key] < i or key in own:
                gone[s : s + window] = True
            own.add(key)
        runs = int(np.sum(gone & ~np.r_[False, gone[:-1]])) if len(b) else 0
        out.append((i, len(b), int(gone.sum()), runs, bytes(np.frombuffer(b, np.uint8)[~gone])))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_words_match_plain_loops(spark, seed):
    rows = invented_docs(seed)
    df = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, start string").repartition(3)
    got = remove_repeated_passages(df).collect()
    assert sorted((place(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in got) == words_expected(rows)


def test_result_columns_replace_others(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, None, "x")], "doc_id long, text string, n_words string")
    out = remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "kept_text", "n_words", "n_removed"]
    assert sorted(r.n_words for r in out.collect()) == [0, 3]
