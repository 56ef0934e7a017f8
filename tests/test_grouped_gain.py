"""Per-day and per-type gains against a brute-force pandas computation."""

import pandas as pd
import pytest

from tests import literal_tree
from txnrisk.plans import ranking
from txnrisk.schema import MEASURES, TRANSFER_FEATURES


def _gains(rows: pd.DataFrame, features) -> dict:
    h = literal_tree.entropy(rows["isFraud"])
    out = {}
    for f in features:
        parts = literal_tree.branches(rows, f, f == "type", 10)
        cond = sum(len(p) / len(rows) * literal_tree.entropy(p["isFraud"]) for p in parts.values())
        out[f] = max(0.0, h - cond)
    return out


def _labelled(spark, folder) -> pd.DataFrame:
    df = spark.read.parquet(f"{folder}/transfers.parquet").dropDuplicates(["txn_id"]).toPandas()
    return df[df.isFraud.notna()]


def test_gain_by_day(spark, sf_small):
    got = ranking.gain_by_day(spark, sf_small).toPandas()
    rows = _labelled(spark, sf_small)
    rows["day"] = pd.to_datetime(rows.event_time, utc=True).dt.date
    for day, part in rows.groupby("day"):
        want = _gains(part, TRANSFER_FEATURES)
        mine = got[got.day == day].set_index("feature")
        for f, g in want.items():
            assert mine.loc[f, "gain"] == pytest.approx(g, abs=1e-9)
        order = sorted(TRANSFER_FEATURES, key=lambda f: (-round(want[f], 9), TRANSFER_FEATURES.index(f)))
        assert list(mine.sort_values("rank").index) == order


def test_gain_within_type(spark, sf_small):
    got = ranking.gain_within_type(spark, sf_small).toPandas()
    rows = _labelled(spark, sf_small)
    rows["type_key"] = rows["type"].fillna("\0")
    for key, part in rows.groupby("type_key"):
        want = _gains(part, MEASURES)
        mine = got[got["type"].fillna("\0") == key].set_index("feature")
        assert (mine.n == len(part)).all()
        for f, g in want.items():
            assert mine.loc[f, "gain"] == pytest.approx(g, abs=1e-9)
        best = min(MEASURES, key=lambda f: (-round(want[f], 9), MEASURES.index(f)))
        assert mine.loc[best, "best"] and mine.best.sum() == 1


def test_embedding_dimension_gains(spark, sf_small):
    got = ranking_embeddings(spark, sf_small)
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").toPandas()
    rows = rows[rows.label.notna()]
    width = max((len(e) for e in rows.embedding if e is not None), default=0)
    table = pd.DataFrame({"isFraud": rows.label.to_numpy()})
    for d in range(width):
        table[str(d)] = [float(e[d]) if e is not None and len(e) > d and e[d] is not None else None for e in rows.embedding]
    for d in range(width):
        parts = literal_tree.branches(table, str(d), False, 10)
        h = literal_tree.entropy(table["isFraud"])
        cond = sum(len(p) / len(table) * literal_tree.entropy(p["isFraud"]) for p in parts.values())
        assert got[d] == pytest.approx(max(0.0, h - cond), abs=1e-9)


def ranking_embeddings(spark, folder) -> dict:
    from txnrisk.plans.other_tables import multiclass_gain_embeddings

    return {r.dim: r.gain for r in multiclass_gain_embeddings(spark, folder).collect()}


def test_root_splits(spark, sf_small):
    from txnrisk.plans import trees

    rows = _labelled(spark, sf_small)
    cats = trees.split_categorical(spark, sf_small).toPandas().set_index("path")
    assert cats.n.sum() == len(rows)
    cont = trees.split_continuous(spark, sf_small).toPandas()
    rows["type_key"] = rows["type"].fillna("\0")
    for key, part in rows.groupby("type_key"):
        path = "/type=" + ("<null>" if key == "\0" else key)
        assert cats.loc[path, "n"] == len(part) and cats.loc[path, "n_pos"] == (part.isFraud == 1).sum()
        mine = cont[cont["type"].fillna("\0") == key].set_index("bucket")
        for (_, bucket), child in literal_tree.branches(part, "amount", False, 10).items():
            assert mine.loc[bucket, "n"] == len(child)
            if bucket >= 0:
                assert mine.loc[bucket, "lo"] == child.amount.min() and mine.loc[bucket, "hi"] == child.amount.max()
