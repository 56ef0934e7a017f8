"""Exact cuts, AUC and F-scores agree with MLlib's implementations."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import functions as F

from txnrisk.operators.evaluation import confusion_cells, with_rates
from txnrisk.plans import ranking, scores, trees
from txnrisk.schema import MEASURES
from txnrisk.sources.tables import model_table


def test_exact_cuts_equal_quantile_discretizer(spark, sf_mid):
    ours = {r.feature: r.cuts for r in ranking.quantile_cuts(spark, sf_mid).collect()}
    rows = model_table(spark.read.parquet(f"{sf_mid}/transfers.parquet"))
    for m in MEASURES:
        present = rows.where(F.col(m).isNotNull()).select(m)
        fitted = QuantileDiscretizer(numBuckets=10, inputCol=m, outputCol="b", relativeError=0.0).fit(present)
        assert ours[m] == [float(x) for x in fitted.getSplits()[1:-1]]


def test_auc_equals_binary_evaluator(spark, sf_mid):
    ours = {r.model: r.roc_auc for r in scores.roc_auc(spark, sf_mid).collect()}
    scored = scores.labelled_scores(spark, sf_mid).where(F.col("score").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", metricName="areaUnderROC", numBins=0)
    for model, auc in ours.items():
        subset = scored.where(F.col("model") == model).select(F.col("score").cast("double"), F.col("label").cast("double").alias("y"))
        assert auc == pytest.approx(evaluator.evaluate(subset), abs=1e-9)


@pytest.mark.parametrize("beta", [1.0, 0.0005])
def test_f_scores_equal_multiclass_evaluator(spark, sf_mid, beta):
    scored = trees.tree_predict(spark, sf_mid).where(F.col("prediction").isNotNull())
    labels = model_table(spark.read.parquet(f"{sf_mid}/transfers.parquet")).select("txn_id", "isFraud")
    pairs = scored.join(labels, "txn_id").where(F.col("isFraud").isNotNull()).select(
        F.col("prediction").cast("double").alias("predict"), F.col("isFraud").cast("double").alias("label")
    )
    cells = with_rates(confusion_cells(pairs.withColumn("g", F.lit(1)), ["g"]), beta=beta).first()
    evaluator = MulticlassClassificationEvaluator(
        predictionCol="predict", labelCol="label", metricName="fMeasureByLabel", metricLabel=1.0, beta=beta
    )
    expected = evaluator.evaluate(pairs)
    assert (cells.f_beta or 0.0) == pytest.approx(expected, abs=1e-9)


def test_training_and_scoring_stay_in_the_jvm(spark, sf_small):
    model = trees.stored_tree(spark, sf_small)
    plan = model.transform(trees._transactions(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    nodes_plan = trees.tree_fit(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in nodes_plan
