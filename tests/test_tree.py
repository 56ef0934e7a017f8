"""The distributed multiway tree against a literal statement of its rules, on real and built rows."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import literal_tree
from tests.conftest import assert_same
from txnrisk.functions.hashing import in_train_side
from txnrisk.operators.tree import TreeModel, TreeParams, fit_tree, fit_trees
from txnrisk.plans import trees
from txnrisk.schema import KEY, TRANSFER_FEATURES, TRANSFER_SPEC, TREE_NODE_COLUMNS, FeatureSpec

WEATHER = [
    ("sunny", "hot", "high", "false", 0), ("sunny", "hot", "high", "true", 0),
    ("overcast", "hot", "high", "false", 1), ("rain", "mild", "high", "false", 1),
    ("rain", "cool", "normal", "false", 1), ("rain", "cool", "normal", "true", 0),
    ("overcast", "cool", "normal", "true", 1), ("sunny", "mild", "high", "false", 0),
    ("sunny", "cool", "normal", "false", 1), ("rain", "mild", "normal", "false", 1),
    ("sunny", "mild", "normal", "true", 1), ("overcast", "mild", "high", "true", 1),
    ("overcast", "hot", "normal", "false", 1), ("rain", "mild", "high", "true", 0),
]
WEATHER_SPEC = FeatureSpec(("outlook", "temperature", "humidity", "windy"),
                           frozenset({"outlook", "temperature", "humidity", "windy"}), "play")

# One feature under two branches with opposite outcomes; 2 buckets.
TWO_BRANCHES = [("A", 1.0, 1)] + [("A", 9.0, 0)] * 3 + [("B", 1.0, 0)] + [("B", 9.0, 1)] * 3
TWO_SPEC = FeatureSpec(("type", "amount"), frozenset({"type"}), "isFraud")


def nodes_pdf(spark, model):
    return model.nodes_frame(spark).select(*TREE_NODE_COLUMNS).toPandas()


def test_weather_tree(spark, tmp_path):
    df = spark.createDataFrame(WEATHER, "outlook string, temperature string, humidity string, windy string, play int")
    model = fit_tree(df, WEATHER_SPEC, TreeParams(buckets=10), str(tmp_path / "w"))
    nodes = nodes_pdf(spark, model)
    assert len(nodes) == 8 and int(nodes["split_feature"].isna().sum()) == 5
    root = nodes[nodes.path == "/"].iloc[0]
    assert root.split_feature == "outlook" and round(root.gain, 6) == 0.24675
    splits = dict(zip(nodes.path, nodes.split_feature))
    assert splits["/outlook=sunny"] == "humidity" and splits["/outlook=rain"] == "windy"
    assert pd.isna(splits["/outlook=overcast"])


def _two_branch_model(spark, tmp_path, **params):
    df = spark.createDataFrame(TWO_BRANCHES, "type string, amount double, isFraud int")
    return df, fit_tree(df, TWO_SPEC, TreeParams(buckets=2, **params), str(tmp_path / "t"))


def _correct(model, df):
    scored = model.transform(df)
    return scored.where(F.col("prediction") == F.col("isFraud")).count()


def test_repeated_feature_under_two_branches(spark, tmp_path):
    df, model = _two_branch_model(spark, tmp_path)
    nodes = nodes_pdf(spark, model)
    assert len(nodes) == 7 and int(nodes["split_feature"].isna().sum()) == 4
    assert round(nodes[nodes.path == "/"].gain.iloc[0], 6) == 0.188722
    assert _correct(model, df) == 8


def test_depth_and_node_limits(spark, tmp_path):
    df, shallow = _two_branch_model(spark, tmp_path / "a", max_depth=1)
    assert len(shallow.node_list) == 3 and _correct(shallow, df) == 6
    df, capped = _two_branch_model(spark, tmp_path / "b", max_nodes=5)
    nodes = nodes_pdf(spark, capped)
    assert len(nodes) == 5
    assert nodes[nodes.path == "/type=B"].stop_reason.iloc[0] == "max_nodes"
    assert nodes[nodes.path == "/type=A"].split_feature.iloc[0] == "amount"
    assert _correct(capped, df) == 7


def test_unmatched_rows(spark, tmp_path):
    _, model = _two_branch_model(spark, tmp_path)
    probe = spark.createDataFrame([("A", 5.0), ("C", 1.0)], "type string, amount double")
    plain = {r["type"]: r for r in model.transform(probe).collect()}
    assert plain["A"]["prediction"] is None and plain["C"]["prediction"] is None
    majority = {r["type"]: r for r in model.transform(probe, unmatched="majority").collect()}
    assert majority["A"]["prediction"] == 0 and majority["C"]["prediction"] == 0
    assert majority["A"]["matched"] is False


def test_one_class_and_empty_and_bad_labels(spark, tmp_path):
    one = spark.createDataFrame([("A", 1.0, 0), ("B", 2.0, 0)], "type string, amount double, isFraud int")
    model = fit_tree(one, TWO_SPEC, TreeParams(), str(tmp_path / "one"))
    assert len(model.node_list) == 1 and model.node_list[0].stop_reason == "pure"
    empty = one.where("false")
    with pytest.raises(ValueError, match="empty"):
        fit_tree(empty, TWO_SPEC, TreeParams(), str(tmp_path / "empty"))
    three = spark.createDataFrame([("A", 1.0, 0), ("B", 2.0, 2)], "type string, amount double, isFraud int")
    with pytest.raises(ValueError, match="0 or 1"):
        fit_tree(three, TWO_SPEC, TreeParams(), str(tmp_path / "three"))


def _train_rows(spark, folder, share=0.8):
    rows = trees.labelled_transactions(spark, folder)
    return rows.where(in_train_side(13241, KEY, share))


@pytest.mark.parametrize(
    "params",
    [TreeParams(10, 12, 400), TreeParams(5, 6, 50), TreeParams(5, 3, 20), TreeParams(2, 2, 400)],
    ids=["main", "limited", "capped", "shallow"],
)
def test_matches_literal_rules_on_transfers(spark, sf_small, tmp_path, params):
    train = _train_rows(spark, sf_small)
    model = fit_tree(train, TRANSFER_SPEC, params, str(tmp_path / "fit"))
    got = nodes_pdf(spark, model)
    pdf = train.select(*TRANSFER_FEATURES, "isFraud").toPandas()
    want = literal_tree.fit(pdf, list(TRANSFER_FEATURES), {"type"}, "isFraud",
                              params.buckets, params.max_depth, params.max_nodes)
    assert_same(got, want)
    assert len(got) <= params.max_nodes and got.depth.max() <= params.max_depth


def test_tree_laws(spark, sf_mid, tmp_path):
    model = fit_tree(_train_rows(spark, sf_mid), TRANSFER_SPEC, TreeParams(), str(tmp_path / "laws"))
    nodes = nodes_pdf(spark, model)
    by_parent = nodes.dropna(subset=["parent_path"]).groupby("parent_path").n.sum()
    inner = nodes.set_index("path").loc[by_parent.index]
    assert (inner.n == by_parent).all()
    for path in nodes.path:
        names = [part.split("=")[0] for part in path.strip("/").split("/") if part]
        assert len(names) == len(set(names))
    assert len(nodes) <= 400


def test_resume_gives_same_tree(spark, sf_small, tmp_path):
    train = _train_rows(spark, sf_small)
    full = nodes_pdf(spark, fit_tree(train, TRANSFER_SPEC, TreeParams(), str(tmp_path / "full")))
    work = str(tmp_path / "stopped")
    fit_tree(train, TRANSFER_SPEC, TreeParams(max_depth=1), work)
    # the stopped run finished level 0; a new run in the same folder continues from it
    resumed = nodes_pdf(spark, fit_tree(train, TRANSFER_SPEC, TreeParams(), work))
    assert_same(resumed, full)


def test_exact_partitioning_does_not_matter(spark, sf_small, tmp_path):
    train = _train_rows(spark, sf_small)
    a = nodes_pdf(spark, fit_tree(train, TRANSFER_SPEC, TreeParams(), str(tmp_path / "a")))
    b = nodes_pdf(spark, fit_tree(train.repartition(7), TRANSFER_SPEC, TreeParams(), str(tmp_path / "b")))
    assert_same(a, b)


def test_stored_tree_scoring_laws(spark, sf_mid):
    scored = trees.tree_predict(spark, sf_mid).toPandas()
    nodes = spark.read.parquet(f"{sf_mid}/tree_nodes.parquet").where("tree_name = 'b10_n400_d12'").toPandas()
    leaves = set(nodes[nodes.split_feature.isna()].path)
    assert scored.txn_id.is_unique
    assert set(scored.path) <= set(nodes.path)
    assert set(scored[scored.prediction.notna()].path) <= leaves
    coverage = trees.scoring_coverage(spark, sf_mid).toPandas()
    parts = coverage.scored + coverage.range_gap + coverage.unseen_category + coverage.missing_branch
    assert (parts == coverage.n).all()
    row = coverage[coverage.tree_name == "b10_n400_d12"].iloc[0]
    assert row.scored == scored.prediction.notna().sum()


def test_scoring_matches_row_by_row_walk(spark, sf_small):
    model = trees.stored_tree(spark, sf_small)
    rows = trees._transactions(spark, sf_small)
    got = model.transform(rows).select(KEY, "path").toPandas().set_index(KEY).path
    kids = model.children()
    for r in rows.toPandas().itertuples():
        node = next(n for n in model.node_list if n.parent_path is None)
        while node.split_feature:
            value = getattr(r, node.split_feature)
            nxt = None
            for c in kids.get(node.path, []):
                if node.split_feature == "type":
                    if (c.category is None and value is None) or (c.category is not None and c.category == value):
                        nxt = c
                elif value is None or pd.isna(value):
                    nxt = c if c.bucket == -1 else nxt
                elif c.lo is not None and c.lo <= value <= c.hi:
                    nxt = c
            if nxt is None:
                break
            node = nxt
        assert got[r.txn_id] == node.path


def test_stored_model_round_trip(spark, sf_small, tmp_path):
    model = fit_tree(_train_rows(spark, sf_small), TRANSFER_SPEC, TreeParams(), str(tmp_path / "m"))
    saved = trees.write_tree(spark, model, str(tmp_path / "model"))
    again = TreeModel.from_table(saved, TRANSFER_SPEC)
    rows = trees._transactions(spark, sf_small)
    a = model.transform(rows).select(KEY, "path", "prediction").toPandas()
    b = again.transform(rows).select(KEY, "path", "prediction").toPandas()
    assert_same(a, b)


def test_trees_trained_together_equal_trees_trained_alone(spark, sf_small, tmp_path):
    rows = trees.labelled_transactions(spark, sf_small)
    runs = [
        (rows.where(in_train_side(13241, KEY, 0.8)), TreeParams(10, 12, 400)),
        (rows.where(in_train_side(7, KEY, 0.6)), TreeParams(5, 3, 30)),
        (rows.where(in_train_side(13241, KEY, 0.9)), TreeParams(2, 2, 400)),
    ]
    together = fit_trees(runs, TRANSFER_SPEC, str(tmp_path / "together"))
    for i, (train, params) in enumerate(runs):
        alone = fit_tree(train, TRANSFER_SPEC, params, str(tmp_path / f"alone{i}"))
        assert_same(nodes_pdf(spark, together[i]), nodes_pdf(spark, alone))


def test_approximate_cuts_respect_limits(spark, sf_small, tmp_path):
    train = _train_rows(spark, sf_small)
    model = fit_tree(train, TRANSFER_SPEC, TreeParams(10, 4, 60, 0.01), str(tmp_path / "approx"))
    nodes = nodes_pdf(spark, model)
    assert len(nodes) <= 60 and nodes.depth.max() <= 4
    by_parent = nodes.dropna(subset=["parent_path"]).groupby("parent_path").n.sum()
    assert (nodes.set_index("path").loc[by_parent.index].n == by_parent).all()
