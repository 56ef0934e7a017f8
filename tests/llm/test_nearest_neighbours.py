"""Neighbours against brute force: recall on the table, exact results on small rows."""

import numpy as np
from pyspark.sql import functions as F

from txnrisk.llm.nearest_neighbours import embedding_neighbours, nearest_neighbours


def brute(rows, queries, k):
    out = {}
    for q, v in queries:
        scores = sorted((-float(np.dot(np.float64(v), np.float64(w))), i) for i, w in rows if i != q)
        out[q] = scores[:k]
    return out


def test_recall_on_table(spark, sf_mid):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_mid}/embeddings.parquet").collect()]
    want = brute(rows, [r for r in rows if r[0] % 20 == 0], 20)
    got = {}
    for r in embedding_neighbours(spark, sf_mid).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert got.keys() == want.keys()
    known = dict(rows)
    for q, found in got.items():
        assert sorted(found) == list(range(1, 21))
        assert all(abs(s - np.dot(np.float64(known[q]), np.float64(known[i]))) < 1e-12 for i, s in found.values())
    recall = np.mean([len({i for _, i in want[q]} & {i for i, _ in got[q].values()}) / 20 for q in want])
    assert recall >= 0.9


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i % 5), 1.0, float(i % 3), -1.0]) for i in range(40)] + [(100 + i, [4.0, 4.0, 4.0, 4.0]) for i in range(60)]
    bad = [(200, None), (201, [0.0] * 4), (202, [1.0, None, 1.0, 1.0]), (203, [nan, 1.0, 1.0, 1.0]), (204, [inf, 1.0, 1.0, 1.0]), (None, [9.0] * 4), (205, [1.0, 1.0]), (5, good[5][1])]
    df = spark.createDataFrame([(*r, 1) for r in good + bad], "vec_id long, embedding array<float>, rank int")
    got = nearest_neighbours(df, df.where("vec_id in (0, 7, 130, 201)"), share=1.0).orderBy("query_id", "rank").collect()
    want = brute(good, [(q, dict(good)[q]) for q in (0, 7, 130)], 20)
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(q, i, -s) for q in want for s, i in want[q]]
    assert nearest_neighbours(df.where("false"), df).count() == 0
    assert nearest_neighbours(df.where("vec_id = 201"), df).count() == 0
    assert nearest_neighbours(df, df.where(F.lit(False))).count() == 0
    assert nearest_neighbours(df.where("vec_id in (1, 2)"), df.where("vec_id = 1")).count() == 1


def test_equal_scores_at_the_cut_go_to_the_smaller_id(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 0.0, *map(float, rng.integers(-50, 50, 2))]) for i in rng.permutation(300).tolist()]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(1000, [1.0, 0.0, 0.0, 0.0])], vectors.schema)
    got = nearest_neighbours(vectors, asked, k=5, share=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 2, 3, 4]
