"""Near-duplicate groups against comparing all pairs, on small invented texts."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import jaccard_join
from txnrisk.llm.components import connected_components
from txnrisk.llm.jaccard_join import met_often, near_duplicate_groups, pairs_apart, similar_documents, split_rows
from txnrisk.llm.tables import LAST_ID, probably_in


def gram_set(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def expected(docs):
    sets = [gram_set(t) for _, t in docs]
    ids = [LAST_ID if i is None else i for i, _ in docs]
    group = list(range(len(docs)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[root(a)] = root(b)
    least = {}
    for k in range(len(docs)):
        least[root(k)] = min(least.get(root(k), ids[k]), ids[k])
    return sorted((ids[k], len(sets[k]), least[root(k)]) for k in range(len(docs)))


@pytest.mark.parametrize("seed", [1, 2])
def test_same_groups_as_all_pairs(spark, seed):
    rng = random.Random(seed)
    text = lambda n: rng.choices(["The", "of", "a", "é", "re", "x", "ou", "ti", "nd"], k=n)
    bases, passage = [text(rng.randint(3, 120)) for _ in range(12)], text(30)
    docs = []
    for i in range(150):
        w = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
            w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
        if i % 10 == 0:
            w = passage + text(rng.randint(0, 30))
        docs.append((i * 7 % 151, " ".join(w) if i % 3 else "\n ".join(w).upper().replace("É", "é")))
    docs += [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE"), (None, docs[3][1]), (205, "a " * 3000), (205, "x"), (206, "a " * 50)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, node int").repartition(4)
    got = sorted((r.id, r.n_grams, r.component) for r in similar_documents(df).collect())
    assert got == expected(docs)


def test_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    links = [(k * 37 % 101, (k + 1) * 37 % 101) for k in range(100)] + [(500, 501), (502, 501), (7000, 7000)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(101)} | {500: 500, 501: 500, 502: 500}


def test_table(spark, sf_small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in near_duplicate_groups(spark, sf_small).collect()) == expected(docs)


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_copies_of_one_set_do_not_share_grams(size):
    rows = [(None, 1), (None, 1), (5, 1), (5, 1), (5, 1), (6, 1), (6, 1), (6, 2), (6, 2), (6, 3), (7, 3), (8, 1), (8, 3)]
    table = pa.table({"gram": pa.array([g for g, _ in rows], pa.int64()), "node": pa.array([n for _, n in rows], pa.int64())})
    kept = [r for b in split_rows(iter(table.to_batches(max_chunksize=size))) for r in zip(*b.to_pydict().values())]
    assert kept == [(None, 1), (None, 1), (6, 1), (6, 2), (6, 3), (8, 1), (8, 3)]


@pytest.mark.parametrize("chunk", [1, 2, 3, 20])
def test_grams_count_only_among_sets_of_similar_size(chunk):
    rows = [(None, 10, 1), (5, 10, 1), (5, 14, 2), (6, 74, 3), (6, 100, 4), (7, 75, 5), (7, 75, 5), (7, 100, 4), (7, 133, 6), (7, 400, 7), (8, 20, 8), (9, 20, 9)]
    table = pa.table(dict(zip(("gram", "size", "node"), (pa.array(c, pa.int64()) for c in zip(*rows)))))
    kept = [r for b in split_rows(iter(table.to_batches(max_chunksize=chunk)), 75) for r in zip(*b.to_pydict().values())]
    assert kept == [(None, 10, 1), (7, 75, 5), (7, 100, 4), (7, 133, 6)]


def test_sets_of_one_component_are_not_compared_again(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)], "node long, label long")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 5), (5, 6), (6, 7), (7, 8)], "hub long, node long")
    assert sorted(map(tuple, pairs_apart(pairs, labels).collect())) == [(3, 5), (6, 7), (7, 8)]


def test_sets_that_share_a_short_passage_leave(spark):
    # a similar set has at least 300 of 400 grams, so its prefix has 9 spare ones
    rows = [(g, 1, 400) for g in range(9)] + [(g, 2, 400) for g in range(10)] + [(1, 3, 20)]
    kept = met_often(spark.createDataFrame(rows, "gram long, node long, size long"), 75)
    assert {r.node for r in kept.collect()} == {2, 3} and kept.count() == 11


def test_copies_of_one_text_are_tied_by_the_least_changed(spark, monkeypatch):
    # made-up copies with up to 10 new words each: two are similar if they have about 11 between them
    rng = random.Random(5)
    base, docs = [f"w{rng.randrange(5000)}" for _ in range(400)], []
    for i in range(150):
        w = list(base)
        for at in rng.sample(range(5, 395), i % 11):
            w[at] = f"new{rng.randrange(10**9)}"
        docs.append((i, " ".join(w)))
    left, saved = [], jaccard_join.saved

    def counted(df, name):
        table = saved(df, name)
        if "turn" in table.columns:
            left.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "saved", counted)
    got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    assert sorted((r.id, r.n_grams, r.component) for r in got.collect()) == expected(docs)
    assert len(left) == 1 and left[0] < 2 * len(docs)


def test_filter_keeps_all_named_rows(spark):
    rows = spark.range(100_000).withColumn("tag", F.col("id") % 7)
    kept = probably_in(rows, rows.where("id % 100 = 0"), ["id", "tag"])
    assert kept.columns == ["id", "tag"] and kept.where("id % 100 = 0").count() == 1000 and kept.count() < 3000
