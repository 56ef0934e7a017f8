"""Benchmark phrases in documents against a plain search, on small invented texts."""

import hashlib
import random
import re

from txnrisk.llm.decontamination import benchmark_overlap, contaminated_documents, find_phrases
from txnrisk.llm.tables import LAST_ID


def words(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for s in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[s : s + n]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for s in range(len(w) - n + 1):
                if (items_here := windows.get(tuple(w[s : s + n]))) is not None:
                    hit.update(range(s, s + n))
                    found |= items_here
        names = sorted(str(i) for i in found if i is not None)
        out.append((LAST_ID if doc is None else doc, len(w), len(hit), names, len(hit) > 0 and 20 * len(hit) >= len(w)))
    return sorted(out)


def test_invented_texts(spark):
    rng = random.Random(4)
    vocabulary = ["The", "of", "a", "thnd", "ÉTÉ", "x1", "ou", "re", "Sh", "ti"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.randint(3, 40))) for i in range(12)] + [(50, None), (51, "..."), (52, "lone"), (3, text(20)), (None, text(15)), (60, "the " * 30)]
    docs = []
    for i in range(60):
        parts = [text(rng.randint(0, 60))]
        if i % 2:
            w = (items[rng.randrange(12)][1]).split(" ")
            parts += [", ".join(w[rng.randint(0, 3) :]).upper().replace("É", "É"), text(rng.randint(0, 500))]
        docs.append((i, " - ".join(parts)))
    docs += [(100, None), (101, ""), (None, items[0][1]), (102, "Lone"), (103, "the " * 20), (7, items[1][1]), (104, items[14 + 2][1] or "")]
    df = spark.createDataFrame([(*d, "c") for d in docs], "doc_id long, text string, code string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in benchmark_overlap(df, bench).collect())
    assert got == expected(docs, items)
    assert benchmark_overlap(df, bench.where("false")).where("contaminated").count() == 0
    assert benchmark_overlap(df.where("false"), bench).count() == 0


def test_proximity(spark):
    docs = spark.createDataFrame([(1, 0, "red fox over lazy dogs the quick"), (2, 0, "red cat")], "id long, tag long, text string")
    items = spark.createDataFrame([(9, "the quick red fox over")], "item_id long, text string")
    assert find_phrases(docs, items)[0].count() == 0
    near = find_phrases(docs, items, proximity=True)[0].collect()
    assert {(r.id, r.item, r.exact) for r in near} == {(1, "9", False)}


def test_table(spark, sf_small):
    load = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{sf_small}/{name}.parquet").collect()]
    got = sorted(tuple(r) for r in contaminated_documents(spark, sf_small).collect())
    sha = lambda names: hashlib.sha256(",".join(names).encode()).hexdigest()
    assert got == [(d, n, k, len(names), sha(names), bad) for d, n, k, names, bad in expected(load("documents"), load("benchmark"))]
    assert any(r[5] for r in got)
