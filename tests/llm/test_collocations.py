"""Collocations against counting all word sequences in memory."""

import random
import re
from collections import Counter

import pytest

from txnrisk.llm import collocations
from txnrisk.llm.collocations import language_collocations, mine_collocations


def expected(docs, least=10, top=2000):
    counts, words = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        within = Counter()
        for p, n in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    within[part] = max(within[part], n)
        rows = []
        for p, a in frequent.items():
            if len(p) == 2 and p in within and 100 * within[p] >= 50 * a:
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1_000_000, 60])
def test_same_as_counting(spark, monkeypatch, size):
    monkeypatch.setattr(collocations, "SHARD_WORDS", size)
    rng = random.Random(size)
    words = ["a", "B", "b", "new", "York", "é", "É", "ﬀ", "x" * 40, "of", "the"]
    docs = []
    for i in range(200):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", " ; "]) for _ in range(rng.randint(0, 60)))
        docs.append((rng.choice(["en", "de", "", None]), text + " of the new York" * rng.randint(0, 2)))
    docs += [("en", None), ("xx", ""), ("xx", " .,"), ("und", "the the the " * 50), ("en", "a b " * 30), ("en", "a b " * 30)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(5)
    got = mine_collocations(df, top=30)
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, top=30)


def test_no_rows(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_table(spark, sf_mid):
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in language_collocations(spark, sf_mid).collect()) == expected(docs)
