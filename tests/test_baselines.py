"""Laws of the MLlib baselines; their exact values depend on MLlib and are not pinned."""

import math

import pandas as pd
from pyspark.sql import functions as F

from txnrisk.operators.baselines import in_bounded_partitions
from txnrisk.plans import baselines


def test_baseline_predictions(spark, sf_mid):
    rows = baselines.complete_rows(spark, sf_mid).count()
    for job in (baselines.binary_tree_classifier, baselines.random_forest_classifier):
        out = job(spark, sf_mid).toPandas()
        assert len(out) == math.ceil(rows / 10) and out.txn_id.is_unique
        assert out.probability.between(0, 1).all()
        assert ((out.probability > 0.5) == (out.prediction == 1)).all()


def test_baseline_summary(spark, sf_mid):
    rows = baselines.complete_rows(spark, sf_mid)
    test_size = math.ceil(rows.count() / 10)
    out = baselines.baseline_classifiers(spark, sf_mid).toPandas().set_index("model")
    for model in ("decision_tree", "random_forest"):
        r = out.loc[model]
        assert r.tp + r.fp + r.tn + r.fn == test_size
        negatives_share = (r.tn + r.fp) / test_size
        assert r.accuracy >= negatives_share - 0.01


def test_model_comparison_laws(spark, sf_small):
    out = baselines.model_comparison(spark, sf_small).toPandas().set_index("model")
    sizes = (out.n_scored + out.n_unscored).unique()
    assert len(sizes) == 1
    assert out.loc["decision_tree"].n_unscored == 0 and out.loc["random_forest"].n_unscored == 0
    again = baselines.model_comparison(spark, sf_small).toPandas().set_index("model")
    pd.testing.assert_series_equal(again.loc["multiway_tree"], out.loc["multiway_tree"])


def test_training_rows_are_spread(spark):
    rows = spark.range(0, 1000, 1, 2)
    assert in_bounded_partitions(rows, 500) is rows
    spread = in_bounded_partitions(rows, 100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
