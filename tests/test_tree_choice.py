"""Pruning and choosing trees against literal statements of their rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_tree import nodes_pdf
from txnrisk.operators.pruning import prune
from txnrisk.operators.tree import TreeParams, fit_tree
from txnrisk.plans import tree_choice
from txnrisk.schema import KEY, LABEL, TRANSFER_FEATURES, TRANSFER_SPEC


def literal_pruning(nodes, stops):
    """``nodes``: path -> row; ``stops``: (path, label) of each pruning row. Returns path -> (n, leaf loss, kept loss)."""
    kids = {p: [c for c in nodes if nodes[c].parent_path == p] for p in nodes}
    out = {}

    def under(path):
        return [y for p, y in stops if p == path] + [y for c in kids[path] for y in under(c)]

    def loss(path, labels):
        return sum((y - nodes[path].n_pos / nodes[path].n) ** 2 for y in labels)

    def kept(path):
        leaf = loss(path, under(path))
        if kids[path]:
            below = loss(path, [y for p, y in stops if p == path]) + sum(kept(c) for c in kids[path])
            if leaf > below + 0.000001:
                out[path] = (len(under(path)), leaf, below)
                return below
            for gone in [p for p in out if p.startswith(path.rstrip("/") + "/")]:
                del out[gone]
        out[path] = (len(under(path)), leaf, leaf)
        return leaf

    kept("/")
    return out


def test_prune_equals_literal_rules(spark, sf_small):
    rows = tree_choice.parted_rows(spark, sf_small)
    model = fit_tree(rows.where("part < 6000"), TRANSFER_SPEC, TreeParams(5, 4, 60))
    held_out = rows.where("part >= 6000 and part < 8000")
    stops = [(r.path, r[LABEL]) for r in model.transform(held_out).select("path", LABEL).collect()]
    nodes = {r.path: r for r in nodes_pdf(spark, model).itertuples()}
    pruned, losses = prune(model, held_out)
    want = literal_pruning(nodes, stops)
    assert {p: (x.n, pytest.approx(x.leaf_loss), pytest.approx(x.kept_loss)) for p, x in losses.items()} == want
    assert 1 <= len(want) < len(nodes)
    assert {n.path for n in pruned.node_list if n.split_feature} == {r.parent_path for p, r in nodes.items() if p in want and r.parent_path}
    alone, _ = prune(model, held_out.limit(0))
    assert [n.path for n in alone.node_list] == ["/"]


def test_pruned_tree_laws(spark, sf_mid):
    out = tree_choice.prune_tree(spark, sf_mid).toPandas().set_index("path")
    assert "/" in out.index and out.index.is_unique
    assert (out.kept_loss <= out.leaf_loss + 1e-9).all()
    assert set(out.parent_path.dropna()) == set(out.index[out.split_feature.notna()])


def auc(scores, labels):
    pos, neg = scores[labels == 1], scores[labels != 1]
    return ((pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()) / (len(pos) * len(neg)) if len(pos) and len(neg) else None


def test_selected_config(spark, sf_small):
    out = tree_choice.select_tree_config(spark, sf_small).toPandas().set_index("config_id")
    configs = spark.read.parquet(f"{sf_small}/sweep_configs.parquet").toPandas().set_index("config_id")
    assert set(out.index) == set(configs.index) and sorted(out["rank"]) == list(range(1, len(out) + 1))
    ordered = out.reset_index().assign(roc_auc=lambda d: -d.roc_auc.round(9)).sort_values(["roc_auc", "nodes", "config_id"])
    assert list(ordered["rank"]) == list(range(1, len(out) + 1))
    best = out.index[out["rank"] == 1][0]
    c = configs.loc[best]
    rows = tree_choice.parted_rows(spark, sf_small)
    params = TreeParams(int(c.buckets), int(c.max_depth), int(c.max_nodes))

    def measured(limit, low, high):
        model = fit_tree(rows.where(F.col("part") < limit), TRANSFER_SPEC, params)
        s = model.transform(rows.where((F.col("part") >= low) & (F.col("part") < high)), unmatched="majority").toPandas()
        return len(model.node_list), auc(s.score.to_numpy(float), s[LABEL].to_numpy())

    nodes, value = measured(6000, 6000, 8000)
    assert nodes == out.nodes[best] and value == pytest.approx(out.roc_auc[best])
    assert measured(8000, 8000, 10000)[1] == pytest.approx(out.test_auc[best])
    assert out.test_auc.drop(best).isna().all()
