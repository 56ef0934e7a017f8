"""Reduced-error pruning: drop the splits of a tree that do not pay off on other rows.

A row's loss at a node is the squared difference between its label and the
node's share of positives. From the leaves up, a split stays only if the
rows of its branch lose less below it than at the node itself. The rows are
routed and counted on Spark; what is decided is one number per node.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.tree import Node, TreeModel

#: A split must lower the loss by more than this to stay.
LEAST_GAIN = 0.000001
PRUNED_DDL = "path string, parent_path string, split_feature string, n bigint, n_pos bigint, n_prune bigint, leaf_loss double, kept_loss double"


@dataclass(frozen=True)
class NodeLoss:
    n: int
    leaf_loss: float
    kept_loss: float


def squared_loss(node: Node, positives: int, others: int) -> float:
    share = node.n_pos / node.n
    return positives * (1 - share) ** 2 + others * share**2


def prune(model: TreeModel, rows: DataFrame, least_gain: float = LEAST_GAIN) -> tuple[TreeModel, dict[str, NodeLoss]]:
    """The pruned tree, and per path that is left its number of ``rows`` and its losses.

    ``rows`` have the tree's features and label; rows without a label do not count. A
    row that no child matches counts at the node where it stops. Without any rows all
    splits go and the root is left.
    """
    label = F.col(model.spec.label)
    stops = model.route_frame(rows.where(label.isNotNull())).groupBy("_node").agg(F.count_if(label == 1).alias("pos"), F.count_if(label != 1).alias("neg"))
    stopped = {r["_node"]: (r["pos"], r["neg"]) for r in stops.collect()}  # at most one row per node
    children = model.children()
    reached, losses, cut = {}, {}, set()
    for node in sorted(model.node_list, key=lambda n: -n.depth):
        kids = children.get(node.path, [])
        own = stopped.get(node.node_id, (0, 0))
        total = tuple(sum(x) for x in zip(own, *(reached[k.path] for k in kids)))
        reached[node.path] = total
        leaf_loss = squared_loss(node, *total)
        kept_loss = squared_loss(node, *own) + sum(losses[k.path].kept_loss for k in kids) if kids else leaf_loss
        if kids and leaf_loss <= kept_loss + least_gain:
            cut.add(node.path)
            kept_loss = leaf_loss
        losses[node.path] = NodeLoss(sum(total), leaf_loss, kept_loss)

    left, gone = [], set()
    for node in sorted(model.node_list, key=lambda n: n.depth):
        if node.parent_path in cut or node.parent_path in gone:
            gone.add(node.path)
        elif node.path in cut:
            left.append(replace(node, split_feature=None, gain=None, stop_reason="pruned", cuts=[]))
        else:
            left.append(node)
    return TreeModel(left, model.spec), {n.path: losses[n.path] for n in left}


def loss_table(model: TreeModel, losses: dict[str, NodeLoss], spark) -> DataFrame:
    """One row per node with its training counts and its losses on the pruning rows."""
    rows = [(n.path, n.parent_path, n.split_feature, n.n, n.n_pos, losses[n.path].n, losses[n.path].leaf_loss, losses[n.path].kept_loss) for n in model.node_list]
    return spark.createDataFrame(rows, PRUNED_DDL)
