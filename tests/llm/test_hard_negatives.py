"""Hard negatives against scoring all rows for every anchor."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import hard_negatives
from txnrisk.llm.hard_negatives import embedding_hard_negatives, mine_hard_negatives


def expected(rows, is_anchor, low=50, high=95):
    """``rows``: id -> (label, whole-number vector)."""
    ids = np.array(sorted(rows))
    labels = np.array([rows[i][0] for i in ids])
    vectors = np.array([rows[i][1] for i in ids], np.int64)
    out = []
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        order = order[order != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            band = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]][:3]
            out += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(band, 1)]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.mark.parametrize("blocks", [(4000, 25_000), (7, 40)])
def test_same_as_scoring_all(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", blocks[1])
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 50)
    rng = np.random.default_rng(5)
    centres = rng.integers(-40, 40, (6, 8))
    rows = {i: (f"l{rng.integers(4)}", (centres[i % 6] + rng.integers(-9, 9, 8)).tolist()) for i in range(300)}
    rows |= {i: ("l1", rows[4][1]) for i in range(300, 360)} | {i: ("l2", [0] * 8) for i in range(360, 365)}
    data = [(i, label, [float(x) for x in v], 1) for i, (label, v) in rows.items()]
    odd = [(None, "l1", [1.0] * 8, 1), (900, None, [1.0] * 8, 1), (901, "l1", None, 1), (902, "l1", [None] + [9.0] * 7, 1), (903, "l1", [float("nan")] * 8, 1), (904, "l1", [float("inf")] * 8, 1), (905, "l1", [99.0], 1), (906, "l1", [], 1)]
    df = spark.createDataFrame(data + odd + data[:9], "vec_id long, label string, embedding array<double>, anchor int").repartition(5)
    got = mine_hard_negatives(df, F.col("vec_id") % 3 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, lambda i: i % 3 == 0)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0


def test_table(spark, sf_mid):
    rows = {}
    for r in spark.read.parquet(f"{sf_mid}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding):
            rows[r.vec_id] = ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.floor(256 * np.array(r.embedding, float)).astype(int))
    assert sorted(tuple(r) for r in embedding_hard_negatives(spark, sf_mid).collect()) == expected(rows, lambda i: i % 50 == 0)
