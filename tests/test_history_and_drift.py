"""Account histories, drift and alert thresholds on small rows that the tests make up."""

import datetime as dt
import math
import random

import pytest

from txnrisk.operators.evaluation import lowest_threshold
from txnrisk.operators.history import account_history
from txnrisk.plans.drift import feature_drift, upload_drift
from txnrisk.schema import FeatureSpec

START = dt.datetime(2026, 3, 1)


def test_history_equals_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        at = START + dt.timedelta(minutes=rng.choice([0, 1, 60, 1440, 2880]) + 10 * rng.randrange(300), microseconds=rng.choice([0, 0, 1]))
        amount = rng.choice([None, float("nan"), -3.25, 0.1, 1234.56, 7.0])
        rows.append((i, at, rng.choice(["C1", "C1", "C1", "C2", "C3"]), rng.choice(["M", "M", "C1", None]), amount))
    df = spark.createDataFrame(rows, "txn_id long, event_time timestamp, nameOrig string, nameDest string, amount double").repartition(5)
    day = dt.timedelta(hours=24)

    def past(t, k, name):
        found = [x for x in rows if name is not None and x[k] == name and t - day <= x[1] < t]
        return len(found), round(sum(x[4] for x in found if x[4] is not None and not math.isnan(x[4])), 2)

    want = {}
    for i, t, a, b, _ in rows:
        new = not any(x[1] < t and x[2] == a and x[3] == b for x in rows)
        want[i] = (*past(t, 2, a), *(past(t, 3, b) if b else (None, None)), new if b else None)
    got = {r.txn_id: (r.sender_n, r.sender_amount, r.receiver_n, r.receiver_amount, r.new_pair) for r in account_history(df).collect()}
    assert got == {i: (a, pytest.approx(b), c, d if d is None else pytest.approx(d), e) for i, (a, b, c, d, e) in want.items()}


def test_drift_bounds(spark):
    spec = FeatureSpec(("type", "amount"), frozenset(["type"]), "isFraud")
    schema = "f string, type string, amount double, isFraud int"
    base = [("", t, float(a), None) for t in ("A", "B", None) for a in range(20)]
    same = [("same", t, a, None) for _, t, a, _ in base]
    far = [("far", "Z", float("nan"), 1), ("far", "Y", None, 0)]
    half = [("half", "A", float(a), None) for a in range(20)]
    out = {(r.f, r.feature): (r.n, r.drift) for r in feature_drift(spark.createDataFrame(same + far + half, schema), "f", spark.createDataFrame(base, schema), spec).collect()}
    assert out["same", "type"] == (60, pytest.approx(0, abs=1e-12)) and out["same", "amount"] == (60, pytest.approx(0, abs=1e-12))
    assert out["far", "type"] == (2, pytest.approx(1)) and out["far", "amount"] == (2, pytest.approx(1))
    m = [2 / 3, 1 / 6, 1 / 6]
    entropy = lambda shares: -sum(x * math.log2(x) for x in shares)
    assert out["half", "type"] == (20, pytest.approx(entropy(m) - entropy([1 / 3] * 3) / 2))
    assert out["half", "amount"][1] == pytest.approx(0, abs=1e-12)


def test_drift_of_uploads(spark, sf_small):
    out = upload_drift(spark, sf_small).toPandas()
    assert not out.duplicated(["file_name", "feature"]).any() and out.drift.between(0, 1).all()
    assert (out.groupby("file_name").feature.nunique() == 6).all() and (out.groupby("file_name").n.nunique() == 1).all()


def test_threshold_below_a_dip(spark):
    scores = {0.1: (0, 6), 0.2: (5, 1), 0.3: (0, 3), 0.4: (0, 1), 0.5: (1, 0)}  # precision is 0.5 at 0.2 only after a dip
    rows = [("m", s, y) for s, (pos, neg) in scores.items() for y in [1] * pos + [0] * neg]
    rows += [("never", 0.5, 0), ("never", float("nan"), 1), ("never", None, 1)]
    out = lowest_threshold(spark.createDataFrame(rows, "model string, score double, label int"), ["model"], 0.5).collect()
    assert [tuple(r) for r in out] == [("m", 0.2, 11, pytest.approx(6 / 11), 1.0)]
