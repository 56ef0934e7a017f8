"""Tree training, scoring, inspection and experiment jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.hashing import in_train_side
from txnrisk.operators.evaluation import binary_auc, with_rates
from txnrisk.operators.gain import bin_features, branch_totals
from txnrisk.operators.tree import STOP_REASONS, TreeModel, TreeParams, fit_tree, fit_trees
from txnrisk.schema import KEY, LABEL, TRANSFER_FEATURES, TRANSFER_SPEC, TREE_NODE_COLUMNS
from txnrisk.reports import report
from txnrisk.session import run_dir, work_dir
from txnrisk.sources.tables import labelled, model_table, read_table

TRAIN_SALT = 13241
STORED_TREE = "b10_n400_d12"
MAIN_PARAMS = TreeParams(buckets=10, max_depth=12, max_nodes=400, relative_error=0.0)
LIMITED_PARAMS = TreeParams(buckets=5, max_depth=6, max_nodes=50, relative_error=0.0)
SWEEP_RATIOS = (0.6, 0.7, 0.8, 0.9)


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(model_table(read_table(spark, data_dir, "transfers")))


def train_side(rows: DataFrame, salt, share: float) -> DataFrame:
    return rows.where(in_train_side(salt, KEY, share))


def test_side(rows: DataFrame, salt, share: float) -> DataFrame:
    return rows.where(~in_train_side(salt, KEY, share))


def _node_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    return model.nodes_frame(spark).select(*TREE_NODE_COLUMNS)


def fit_main_tree(spark: SparkSession, data_dir: str, share: float = 0.8, params: TreeParams = MAIN_PARAMS) -> TreeModel:
    """Train on one side of the split.

    The levels are kept in a folder named for the rows and settings, so a run
    that was stopped continues at its last finished level when started again.
    """
    rows = train_side(labelled_transactions(spark, data_dir), TRAIN_SALT, share)
    return fit_tree(rows, TRANSFER_SPEC, params, f"{work_dir(spark)}/tree-fit-{fingerprint(rows, params)}")


def fingerprint(rows: DataFrame, params: TreeParams) -> str:
    """Name for these training rows, in any order, and settings."""
    content = F.xxhash64(*TRANSFER_FEATURES, LABEL).cast("decimal(38,0)")
    n, total = rows.agg(F.count("*"), F.sum(content)).first()
    return hashlib.sha256(f"{n} {total} {params}".encode()).hexdigest()[:24]


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 80% side (10 buckets, depth 12, 400 nodes); write and return the node table."""
    model = fit_main_tree(spark, data_dir)
    return write_tree(spark, model, f"{run_dir(spark, 'tree-model')}/nodes")


def tree_fit_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the small pre-pruned tree (5 buckets, depth 6, 50 nodes, 90% side); write and return it."""
    model = fit_main_tree(spark, data_dir, 0.9, LIMITED_PARAMS)
    return write_tree(spark, model, f"{run_dir(spark, 'tree-model')}/nodes")


def write_tree(spark: SparkSession, model: TreeModel, out_path: str) -> DataFrame:
    """Save a node table as the model and return it as read back."""
    _node_table(spark, model).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def stored_tree(spark: SparkSession, data_dir: str, name: str = STORED_TREE) -> TreeModel:
    return TreeModel.from_table(read_table(spark, data_dir, "tree_nodes"), TRANSFER_SPEC, name)


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table(read_table(spark, data_dir, "transfers"))


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with the stored tree and write the scored table.

    Unmatched rows get no prediction; how many there are is logged.
    """
    scored = stored_tree(spark, data_dir).transform(_transactions(spark, data_dir))
    out = f"{run_dir(spark, 'tree-scores')}/rows"
    scored.select(KEY, "path", "prediction", "score").write.parquet(out)
    written = spark.read.parquet(out)
    report("scored rows", written.agg(F.count("*").alias("rows"), F.count_if(F.col("prediction").isNull()).alias("without_prediction")))
    return written


def tree_predict_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the stored tree; a stuck walk takes its last node's majority class."""
    scored = stored_tree(spark, data_dir).transform(_transactions(spark, data_dir), unmatched="majority")
    return scored.select(KEY, "path", "prediction", "score", "matched")


def _all_stored_trees(spark: SparkSession, data_dir: str) -> dict[str, TreeModel]:
    nodes = read_table(spark, data_dir, "tree_nodes")
    names = sorted(r["tree_name"] for r in nodes.select("tree_name").distinct().collect())
    return {name: TreeModel.from_table(nodes, TRANSFER_SPEC, name) for name in names}


def _walks_per_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """(isFraud, tree_name, path, is_leaf, cause) per transaction and stored tree, in one scan."""
    rows = _transactions(spark, data_dir).select(KEY, *TRANSFER_FEATURES, LABEL)
    walked = [
        model.walks(rows).select(F.lit(name).alias("tree_name"), LABEL, "path", "is_leaf", "cause")
        for name, model in _all_stored_trees(spark, data_dir).items()
    ]
    out = walked[0]
    for w in walked[1:]:
        out = out.unionByName(w)
    return out


def tree_leaf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walks that stopped at each node of each stored tree, with fraud counts."""
    walks = _walks_per_tree(spark, data_dir)
    out = walks.groupBy("tree_name", "path", "is_leaf").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(LABEL) == 1).alias("n_fraud"),
        F.count_if(F.col(LABEL).isNull()).alias("n_unlabelled"),
    )
    return out.withColumn(
        "fraud_rate", F.try_divide(F.col("n_fraud"), F.col("n") - F.col("n_unlabelled")).cast("double")
    )


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored tree: transactions scored, and why the others were not."""
    walks = _walks_per_tree(spark, data_dir)
    out = walks.groupBy("tree_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cause") == "scored").alias("scored"),
        F.count_if(F.col("cause") == "range_gap").alias("range_gap"),
        F.count_if(F.col("cause") == "unseen_category").alias("unseen_category"),
        F.count_if(F.col("cause") == "missing_branch").alias("missing_branch"),
    )
    return out.withColumn("coverage", (F.col("scored") / F.col("n")).cast("double"))


def tree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of every stored tree with branch text and class counts; roots have no parent."""
    nodes = read_table(spark, data_dir, "tree_nodes")
    branch = (
        F.when(F.col("parent_path").isNull(), F.lit(None).cast("string"))
        .when(F.col("bucket") == -1, F.lit("missing"))
        .when(
            F.col("lo").isNotNull(),
            F.concat(F.format_string("%.2f", F.col("lo")), F.lit(" to "), F.format_string("%.2f", F.col("hi"))),
        )
        .otherwise(F.col("category"))
    )
    return nodes.select(
        "tree_name",
        "parent_path",
        F.col("path").alias("child_path"),
        F.col("branch_feature").alias("feature"),
        branch.alias("branch"),
        "n",
        "n_pos",
        F.col("split_feature").isNull().alias("is_leaf"),
    )


def tree_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, leaves, depth, features used and leaves per stop reason of each stored tree."""
    nodes = read_table(spark, data_dir, "tree_nodes")
    return _shape(nodes, ["tree_name"])


def _shape(nodes: DataFrame, group_cols) -> DataFrame:
    leaf = F.col("split_feature").isNull()
    return nodes.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(leaf).alias("leaves"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_distinct("split_feature").cast("int").alias("features_used"),
        *[F.count_if(leaf & (F.col("stop_reason") == r)).alias(f"leaves_{r}") for r in STOP_REASONS],
    )


def split_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children of a root split on type: one per stored value, NULL its own child."""
    rows = labelled_transactions(spark, data_dir)
    out = rows.groupBy("type").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("n_pos"))
    return out.select(
        F.concat(F.lit("/type="), F.coalesce(F.col("type"), F.lit("<null>"))).alias("path"),
        F.col("type").alias("category"),
        "n",
        "n_pos",
        (F.col("n_pos") > F.col("n") - F.col("n_pos")).cast("int").alias("prediction"),
    )


def split_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children of a split on amount inside each type node, cuts refitted per node."""
    rows = labelled_transactions(spark, data_dir)
    stats = bin_features(rows, ["type"], TRANSFER_SPEC.only(["amount"]), 10).stats
    totals = branch_totals(stats, ["type"], LABEL)
    return totals.select(
        "type",
        F.col("bucket").cast("int").alias("bucket"),
        "lo",
        "hi",
        F.col("n").cast("long").alias("n"),
        F.col("n_pos").cast("long").alias("n_pos"),
        (F.col("n_pos") > F.col("n") - F.col("n_pos")).cast("int").alias("prediction"),
    )


HOLDOUT_COLUMNS = (
    "n_scored", "n_unscored", "tp", "fp", "tn", "fn", "precision", "recall", "f_beta", "accuracy", "roc_auc",
)


def holdout_metrics(scored: DataFrame, group_cols=()) -> DataFrame:
    """Cells and metrics of scored test rows in one aggregation; rows without
    prediction only count as unscored."""
    g = list(group_cols)
    p, y = F.col("prediction"), F.col(LABEL)
    scored_row = p.isNotNull()
    counts = scored.groupBy(*g).agg(
        F.count_if(scored_row).alias("n_scored"),
        F.count_if(~scored_row).alias("n_unscored"),
        F.count_if(scored_row & (p == 1) & (y == 1)).alias("tp"),
        F.count_if(scored_row & (p == 1) & (y != 1)).alias("fp"),
        F.count_if(scored_row & (p != 1) & (y != 1)).alias("tn"),
        F.count_if(scored_row & (p != 1) & (y == 1)).alias("fn"),
    )
    out = with_rates(counts)
    out = out.withColumn("roc_auc", binary_auc(*(F.col(c) for c in ("tp", "fp", "tn", "fn"))))
    return out.withColumn("accuracy", F.try_divide(F.col("tp") + F.col("tn"), F.col("n_scored")).cast("double"))


def evaluate_holdout_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 80% side, score the labelled 20% side and report held-out metrics."""
    rows = labelled_transactions(spark, data_dir)
    model = fit_tree(train_side(rows, TRAIN_SALT, 0.8), TRANSFER_SPEC, MAIN_PARAMS)
    out = run_dir(spark, "holdout")
    write_tree(spark, model, f"{out}/nodes")
    scored = model.transform(test_side(rows, TRAIN_SALT, 0.8)).select(KEY, LABEL, "path", "prediction", "score")
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    return holdout_metrics(spark.read.parquet(f"{out}/scored")).select(*HOLDOUT_COLUMNS)


def split_ratio_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the tree at train shares 0.6, 0.7, 0.8 and 0.9.

    The four trees are trained together in one level-wise pass.
    """
    rows = labelled_transactions(spark, data_dir)
    models = fit_trees([(train_side(rows, TRAIN_SALT, share), MAIN_PARAMS) for share in SWEEP_RATIOS], TRANSFER_SPEC)
    results = []
    for share, model in zip(SWEEP_RATIOS, models):
        scored = model.transform(test_side(rows, TRAIN_SALT, share))
        results.append(holdout_metrics(scored).select(F.lit(share).alias("train_share"), *HOLDOUT_COLUMNS))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def hyperparameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree per sweep setting, all trained in one level-wise pass; size and
    shape of each, with each node table written per config."""
    configs = read_table(spark, data_dir, "sweep_configs").orderBy("config_id").collect()
    rows = labelled_transactions(spark, data_dir)
    runs = []
    for c in configs:
        params = TreeParams(int(c["buckets"]), int(c["max_depth"]), int(c["max_nodes"]), float(c["relative_error"]))
        runs.append((train_side(rows, int(c["split_salt"]), float(c["train_share"])), params))
    models = fit_trees(runs, TRANSFER_SPEC)
    out_dir = run_dir(spark, "sweep")
    shapes = []
    for c, model in zip(configs, models):
        nodes = write_tree(spark, model, f"{out_dir}/config_id={int(c['config_id'])}")
        root_n = next(n.n for n in model.node_list if n.parent_path is None)
        shape = _shape(nodes, []).select(
            F.lit(int(c["config_id"])).cast("long").alias("config_id"),
            F.lit(root_n).cast("long").alias("n_train"),
            F.col("nodes").cast("long"),
            F.col("leaves").cast("long"),
            F.col("max_depth").alias("max_depth_reached"),
            "features_used",
        )
        shapes.append(shape)
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out
