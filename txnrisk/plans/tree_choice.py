"""Trees that are chosen or cut back by rows they were not trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.hashing import keyed_hash
from txnrisk.operators.evaluation import roc_auc
from txnrisk.operators.materialize import checkpointed
from txnrisk.operators.pruning import loss_table, prune
from txnrisk.operators.tree import TreeModel, TreeParams, fit_tree, fit_trees
from txnrisk.plans.trees import MAIN_PARAMS, TRAIN_SALT, labelled_transactions, write_tree
from txnrisk.schema import KEY, LABEL, TRANSFER_FEATURES, TRANSFER_SPEC
from txnrisk.session import run_dir
from txnrisk.sources.tables import read_table

#: Of 10,000 parts of all transfers: those below the first train, those below the second choose, the rest test.
TRAIN_PARTS, CHOICE_PARTS = 6000, 8000


def part() -> Column:
    return F.pmod(keyed_hash(TRAIN_SALT, KEY), F.lit(10000)).cast("int")


def parted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transfers with their part of 10,000, written once for all that read them."""
    return checkpointed(labelled_transactions(spark, data_dir).select(*TRANSFER_FEATURES, LABEL, part().alias("part")))


def prune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main tree on 60% of the transfers and prune it on the next 20%.

    Writes the pruned node table as the model. Returns its nodes with their losses.
    """
    rows = parted_rows(spark, data_dir)
    grown = fit_tree(rows.where(F.col("part") < TRAIN_PARTS), TRANSFER_SPEC, MAIN_PARAMS)
    pruned, losses = prune(grown, rows.where((F.col("part") >= TRAIN_PARTS) & (F.col("part") < CHOICE_PARTS)))
    write_tree(spark, pruned, f"{run_dir(spark, 'pruned-tree')}/nodes")
    return loss_table(pruned, losses, spark)


def aucs(models: dict[int, TreeModel], rows: DataFrame) -> DataFrame:
    """(config_id, roc_auc) of each tree's scores on ``rows``; a stuck walk takes its last node's score."""
    scored = None
    for config_id, model in models.items():
        own = model.transform(rows, unmatched="majority").select(F.lit(config_id).cast("long").alias("config_id"), "score", LABEL)
        scored = own if scored is None else scored.union(own)
    return roc_auc(scored, ["config_id"], "score", LABEL, blocks=1)  # a tree has few distinct scores


def select_tree_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree settings on validation rows, retrain the best with them, and test it.

    All settings are trained in one level-wise pass. Writes the retrained tree's node table.
    """
    configs = {
        int(c["config_id"]): TreeParams(int(c["buckets"]), int(c["max_depth"]), int(c["max_nodes"]))
        for c in read_table(spark, data_dir, "sweep_configs").orderBy("config_id").collect()
    }
    rows = parted_rows(spark, data_dir)
    train = rows.where(F.col("part") < TRAIN_PARTS)
    models = dict(zip(configs, fit_trees([(train, params) for params in configs.values()], TRANSFER_SPEC)))
    sizes = spark.createDataFrame([(c, len(m.node_list)) for c, m in models.items()], "config_id long, nodes long")
    compared = sizes.join(aucs(models, rows.where((F.col("part") >= TRAIN_PARTS) & (F.col("part") < CHOICE_PARTS))), "config_id", "left")
    order = Window.orderBy(F.desc_nulls_last(F.round("roc_auc", 9)), "nodes", "config_id")
    ranked = compared.withColumn("rank", F.row_number().over(order)).collect()  # a row per setting

    best = next(r["config_id"] for r in ranked if r["rank"] == 1)
    final = fit_tree(rows.where(F.col("part") < CHOICE_PARTS), TRANSFER_SPEC, configs[best])
    write_tree(spark, final, f"{run_dir(spark, 'chosen-tree')}/nodes")
    tested = aucs({best: final}, rows.where(F.col("part") >= CHOICE_PARTS)).first()
    out = [(r["config_id"], r["nodes"], r["roc_auc"], r["rank"], tested["roc_auc"] if tested and r["rank"] == 1 else None) for r in ranked]
    return spark.createDataFrame(out, "config_id long, nodes long, roc_auc double, rank int, test_auc double")
