"""Metrics on small built tables with known answers, and ROC laws on score data."""

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import evaluation as E
from txnrisk.plans import scores

# (label, prediction) with tp = 3, fp = 1, fn = 2, tn = 4
PAIRS = [(1, 1.0)] * 3 + [(0, 1.0)] + [(1, 0.0)] * 2 + [(0, 0.0)] * 4


def test_known_metrics(spark):
    df = spark.createDataFrame(PAIRS, "label int, predict double").withColumn("model", F.lit("m"))
    cells = E.with_rates(E.confusion_cells(df, ["model"])).first()
    assert (cells.tp, cells.fp, cells.fn, cells.tn) == (3, 1, 2, 4)
    assert cells.precision == pytest.approx(0.75) and cells.recall == pytest.approx(0.6)
    assert cells.accuracy == pytest.approx(0.7)
    assert cells.f1 == pytest.approx(2 / 3)
    assert cells.f_beta == pytest.approx(0.74999995, abs=1e-8)
    auc = E.roc_auc(df, ["model"], "predict", "label").first().roc_auc
    assert auc == pytest.approx(0.7)
    dense = E.confusion_dense(E.confusion_counts(df, ["model"]), ["model"]).orderBy("label").collect()
    assert [(r.pred_0, r.pred_1) for r in dense] == [(4, 1), (2, 3)]
    norm = E.confusion_normalized(E.confusion_dense(E.confusion_counts(df, ["model"]), ["model"]), ["model"])
    assert [(r.pred_0, r.pred_1) for r in norm.orderBy("label").collect()] == [(0.8, 0.2), (0.4, 0.6)]


def test_tied_scores_and_one_class(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (1, 0.3), (0, 0.2), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, score double").withColumn("g", F.lit(1))
    assert E.roc_auc(df, ["g"]).first().roc_auc == pytest.approx(0.833333, abs=1e-6)
    assert E.roc_auc(df, ["g"], blocks=3).first().roc_auc == pytest.approx(0.833333, abs=1e-6)
    one = df.where("label = 1")
    assert E.roc_auc(one, ["g"]).first().roc_auc is None
    assert E.roc_auc_binned(df, ["g"]).first().roc_auc == pytest.approx(0.833333, abs=1e-6)


def test_zero_divisions(spark):
    none_predicted = spark.createDataFrame([(1, 0.0), (0, 0.0)], "label int, predict double").withColumn("m", F.lit(1))
    r = E.with_rates(E.confusion_cells(none_predicted, ["m"])).first()
    assert r.precision is None and r.f_beta == 0.0
    r = E.with_rates(E.confusion_cells(none_predicted, ["m"]), zero_division=0.1).first()
    assert r.precision == pytest.approx(0.1)


def test_binned_auc_close_to_exact(spark, sf_mid):
    exact = {r.model: r.roc_auc for r in scores.roc_auc(spark, sf_mid).collect()}
    binned = {r.model: r.roc_auc for r in scores.roc_auc_binned(spark, sf_mid).collect()}
    assert exact.keys() == binned.keys()
    for m in exact:
        assert abs(exact[m] - binned[m]) <= 0.01


def test_roc_curve_laws(spark, sf_mid):
    pts = scores.roc_curve_points(spark, sf_mid).toPandas()
    for _, g in pts.groupby("model"):
        g = g.sort_values("threshold", ascending=False)
        assert g.tpr.is_monotonic_increasing and g.fpr.is_monotonic_increasing
        last = g.iloc[-1]
        assert last.tpr == 1.0 and last.fpr == 1.0


def test_daily_cells_sum_to_model_cells(spark, sf_mid):
    daily = scores.metrics_by_day(spark, sf_mid).groupBy("model").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")])
    whole = scores.confusion_cells(spark, sf_mid)
    a = {r.model: tuple(r)[1:] for r in daily.collect()}
    b = {r.model: tuple(r)[1:] for r in whole.collect()}
    assert a == b


def test_unscored_report_adds_up(spark, sf_mid):
    report = {r.model: r for r in scores.unscored_report(spark, sf_mid).collect()}
    raw = spark.read.parquet(f"{sf_mid}/risk_scores.parquet")
    totals = {r.model: r["count"] for r in raw.groupBy("model").count().collect()}
    assert {m: r.kept + r.dropped for m, r in report.items()} == totals
    assert sum(r.kept for r in report.values()) == scores.drop_unscored(spark, sf_mid).count()
