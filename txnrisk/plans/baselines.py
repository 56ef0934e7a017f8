"""Library baselines and the three-way model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.baselines import fit_predict_forest, fit_predict_tree
from txnrisk.operators.evaluation import confusion_cells, with_rates
from txnrisk.operators.materialize import checkpointed
from txnrisk.operators.splitting import holdout_condition
from txnrisk.operators.tree import fit_tree
from txnrisk.plans.trees import MAIN_PARAMS, TRAIN_SALT, holdout_metrics, train_side, test_side
from txnrisk.schema import KEY, LABEL, MEASURES, TRANSFER_FEATURES, TRANSFER_SPEC
from txnrisk.sources.tables import labelled, model_table, read_table

HOLDOUT_SALT = 0
HOLDOUT_SHARE = 0.1


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transactions (each once) with all five measures present."""
    rows = labelled(model_table(read_table(spark, data_dir, "transfers")))
    for m in MEASURES:
        rows = rows.where(F.col(m).isNotNull())
    return rows


def _holdout(spark: SparkSession, data_dir: str):
    rows = checkpointed(complete_rows(spark, data_dir).select(KEY, *MEASURES, LABEL))
    test = holdout_condition(rows, KEY, HOLDOUT_SALT, HOLDOUT_SHARE)
    return rows.where(~test), rows.where(test)


def binary_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-4 entropy tree on the five measures; prediction for each holdout row."""
    train, test = _holdout(spark, data_dir)
    return fit_predict_tree(train, test, list(MEASURES), LABEL, [KEY])


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree depth-4 forest on the five measures; prediction for each holdout row."""
    train, test = _holdout(spark, data_dir)
    return fit_predict_forest(train, test, list(MEASURES), LABEL, [KEY])


def _model_cells(predictions: DataFrame, model: str) -> DataFrame:
    return confusion_cells(predictions.withColumn("model", F.lit(model)), ["model"], "prediction", LABEL)


def baseline_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, F1 and confusion cells of both library baselines on the 10% holdout."""
    train, test = _holdout(spark, data_dir)
    tree = fit_predict_tree(train, test, list(MEASURES), LABEL, [KEY, LABEL])
    forest = fit_predict_forest(train, test, list(MEASURES), LABEL, [KEY, LABEL])
    cells = _model_cells(tree, "decision_tree").unionByName(_model_cells(forest, "random_forest"))
    return with_rates(cells).select("model", "tp", "fp", "tn", "fn", "accuracy", "f1")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The multiway tree beside the library tree and forest on one 80:20 split of one row set."""
    rows = checkpointed(complete_rows(spark, data_dir).select(KEY, *TRANSFER_FEATURES, LABEL))
    train, test = train_side(rows, TRAIN_SALT, 0.8), test_side(rows, TRAIN_SALT, 0.8)
    multiway = fit_tree(train, TRANSFER_SPEC, MAIN_PARAMS).transform(test).select(KEY, LABEL, "prediction")
    tree = fit_predict_tree(train, test, list(MEASURES), LABEL, [KEY, LABEL])
    forest = fit_predict_forest(train, test, list(MEASURES), LABEL, [KEY, LABEL])
    scored = (
        multiway.withColumn("model", F.lit("multiway_tree"))
        .unionByName(tree.drop("probability").withColumn("model", F.lit("decision_tree")))
        .unionByName(forest.drop("probability").withColumn("model", F.lit("random_forest")))
    )
    out = holdout_metrics(scored, ["model"])
    return out.select(
        "model", "n_scored", "n_unscored", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "accuracy", "roc_auc"
    )
