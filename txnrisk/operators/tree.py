"""Multiway information-gain decision trees, trained level by level on Spark.

Training keeps every row tagged with the id of the node it has reached. Each
level handles all open nodes at once:

1. rows of the nodes that may split are unpivoted to (node, feature, value,
   label), skipping features already used on the node's path;
2. cuts per (node, feature) are selected from the rows (exact by default), and
   one grouped aggregation counts the rows per bucket and label, which gives
   gains per (node, feature);
3. the best feature per node (highest gain, ties to the earlier feature) and
   its branch count reach the driver: at most one row per open node;
4. the node cap is applied in (n descending, path) order, and the children of
   accepted splits (at most ``max_nodes`` rows) are collected with their
   counts and observed ranges;
5. rows move to their child by maps of the accepted splits and are
   written to the run folder, which cuts the lineage and lets a stopped fit
   resume from the last finished level.

Spark jobs therefore grow with the depth of the tree, not with its node count.

Scoring joins rows, level by level, to the table of splits, whose size the node
cap bounds: a category matches by equality (NULL matches a NULL
branch), a number matches a child when lo <= value <= hi, and a missing value
takes the bucket -1 child. A row that matches no child stops at the inner
node it reached.
"""

from __future__ import annotations

import json
import logging
import time
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.binning import approx_cuts, bucket_of, exact_cuts
from txnrisk.operators.gain import Binned, branch_totals, count_branches, feature_ordinal, gains, long_features, rank_features
from txnrisk.operators.prefix import VALUES_PER_BLOCK
from txnrisk.schema import TREE_NODE_COLUMNS, TREE_NODE_DDL, FeatureSpec
from txnrisk.session import run_dir

log = logging.getLogger(__name__)

NULL_CATEGORY = "<null>"
STOP_REASONS = ("pure", "max_depth", "no_features", "max_nodes")
# Largest node table that scoring compiles into one expression.
MAX_SCORING_NODES = 50_000


@dataclass(frozen=True)
class TreeParams:
    buckets: int = 10
    max_depth: int = 12
    max_nodes: int = 400
    relative_error: float = 0.0


@dataclass
class Node:
    node_id: int
    path: str
    parent_path: str | None
    depth: int
    n: int
    n_pos: int
    branch_feature: str | None = None
    category: str | None = None
    bucket: int | None = None
    lo: float | None = None
    hi: float | None = None
    used: tuple = ()
    split_feature: str | None = None
    gain: float | None = None
    stop_reason: str | None = None
    cuts: list = field(default_factory=list)
    tree: int = 0

    @property
    def prediction(self) -> int:
        return 1 if self.n_pos > self.n - self.n_pos else 0

    def row(self) -> tuple:
        return (
            self.path,
            self.parent_path,
            self.depth,
            self.branch_feature,
            self.category,
            self.bucket,
            self.lo,
            self.hi,
            self.split_feature,
            self.gain,
            self.n,
            self.n_pos,
            self.prediction,
            self.stop_reason,
        )


def _child_path(parent: str, feature: str, category, bucket) -> str:
    value = str(bucket) if bucket is not None else (NULL_CATEGORY if category is None else str(category))
    return f"{parent.rstrip('/')}/{feature}={value}"


def _stop_reason(node: Node, params: TreeParams, spec: FeatureSpec) -> str | None:
    if node.n_pos == 0 or node.n_pos == node.n:
        return "pure"
    if node.depth >= params.max_depth:
        return "max_depth"
    if len(node.used) >= len(spec.features):
        return "no_features"
    return None


def _feature_value(feature_col: Column, spec: FeatureSpec, numeric: bool) -> Column:
    """The value of the feature named in ``feature_col`` for each row."""
    names = spec.numeric if numeric else tuple(spec.categorical)
    expr = F.lit(None).cast("double" if numeric else "string")
    for f in names:
        v = F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")) if numeric else F.col(f).cast("string")
        expr = F.when(feature_col == f, v).otherwise(expr)
    return expr


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _step_sql(spec: FeatureSpec, max_ranges: int) -> str:
    """SQL for one routing step: the child of ``_node`` that a row moves to,
    or ``_node`` itself at a leaf or when no child matches."""
    num_cases = " ".join(
        f"WHEN '{f}' THEN nanvl(CAST({_quote(f)} AS DOUBLE), CAST(NULL AS DOUBLE))" for f in spec.numeric
    )
    num = f"(CASE _feature {num_cases} END)" if spec.numeric else "CAST(NULL AS DOUBLE)"
    cat_cases = " ".join(f"WHEN '{f}' THEN CAST({_quote(f)} AS STRING)" for f in sorted(spec.categorical))
    cat = f"(CASE _feature {cat_cases} END)" if spec.categorical else "CAST(NULL AS STRING)"
    steps, step = [], 1
    while step * 2 <= max(1, max_ranges):
        step *= 2
    while step >= 1:
        steps.append(str(step))
        step //= 2
    idx = (
        f"aggregate(array({', '.join(steps)}), 0, (p, s) -> "
        f"IF(p + s <= size(_los) AND try_element_at(_los, p + s) <= {num}, p + s, p))"
    )
    in_range = (
        f"(CASE WHEN {idx} > 0 AND {num} <= try_element_at(_his, {idx}) "
        f"THEN try_element_at(_range_children, {idx}) END)"
    )
    cats = ", ".join(f"'{f}'" for f in sorted(spec.categorical)) or "NULL"
    child = (
        f"CASE WHEN _feature IN ({cats}) THEN "
        f"(CASE WHEN {cat} IS NULL THEN _null_child ELSE try_element_at(_cat_children, {cat}) END) "
        f"ELSE (CASE WHEN {num} IS NULL THEN _missing_child ELSE {in_range} END) END"
    )
    return f"CASE WHEN _feature IS NULL THEN _node ELSE coalesce({child}, _node) END"


class TreeModel:
    """A trained or stored multiway tree; the node table is the whole model."""

    def __init__(self, nodes: list[Node], spec: FeatureSpec):
        self.node_list = sorted(nodes, key=lambda x: x.node_id)
        self.spec = spec

    @classmethod
    def from_rows(cls, rows, spec: FeatureSpec) -> "TreeModel":
        """Build from node-table rows (dicts or Rows with the node-table columns)."""
        rows = [r.asDict() if hasattr(r, "asDict") else dict(r) for r in rows]
        if len(rows) > MAX_SCORING_NODES:
            raise ValueError(f"tree has {len(rows)} nodes; at most {MAX_SCORING_NODES} can be scored")
        rows.sort(key=lambda r: (r["depth"], r["path"]))
        nodes = []
        for i, r in enumerate(rows):
            nodes.append(
                Node(
                    node_id=i,
                    path=r["path"],
                    parent_path=r["parent_path"],
                    depth=int(r["depth"]),
                    n=int(r["n"]),
                    n_pos=int(r["n_pos"]),
                    branch_feature=r["branch_feature"],
                    category=r["category"],
                    bucket=None if r["bucket"] is None else int(r["bucket"]),
                    lo=r["lo"],
                    hi=r["hi"],
                    split_feature=r["split_feature"],
                    gain=r["gain"],
                    stop_reason=r["stop_reason"],
                )
            )
        model = cls(nodes, spec)
        model._stored_predictions = {n.node_id: int(r["prediction"]) for n, r in zip(nodes, rows)}
        return model

    @classmethod
    def from_table(cls, nodes: DataFrame, spec: FeatureSpec, tree_name: str | None = None) -> "TreeModel":
        if tree_name is not None:
            nodes = nodes.where(F.col("tree_name") == tree_name)
        rows = nodes.select(*TREE_NODE_COLUMNS).limit(MAX_SCORING_NODES + 1).collect()
        if not rows:
            raise ValueError(f"no nodes for tree {tree_name!r}")
        return cls.from_rows(rows, spec)

    _stored_predictions: dict | None = None

    def prediction_of(self, node: Node) -> int:
        if self._stored_predictions is not None:
            return self._stored_predictions[node.node_id]
        return node.prediction

    def nodes_frame(self, spark: SparkSession) -> DataFrame:
        rows = [n.row()[:12] + (self.prediction_of(n), n.stop_reason) for n in self.node_list]
        return spark.createDataFrame(rows, TREE_NODE_DDL)

    def children(self) -> dict[str, list[Node]]:
        kids: dict[str, list[Node]] = {}
        for n in self.node_list:
            if n.parent_path is not None:
                kids.setdefault(n.parent_path, []).append(n)
        return kids

    def split_table(self, spark: SparkSession) -> DataFrame:
        """One row per inner node: how a row at that node finds its child.

        Categories map to children through ``cat_children`` (a NULL category
        through ``null_child``); numeric children are sorted by ``lo`` so a
        binary search finds the only child whose range can hold a value, and
        ``missing_child`` takes NULL and NaN values.
        """
        kids = self.children()
        rows = []
        for node in self.node_list:
            children = kids.get(node.path, [])
            if not node.split_feature or not children:
                continue
            cat_children, null_child, ranges, missing_child = {}, None, [], None
            for c in children:
                if node.split_feature in self.spec.categorical:
                    if c.category is None:
                        null_child = c.node_id
                    else:
                        cat_children[c.category] = c.node_id
                elif c.bucket is not None and c.bucket < 0:
                    missing_child = c.node_id
                elif c.lo is not None and c.hi is not None:
                    ranges.append((float(c.lo), float(c.hi), c.node_id))
            ranges.sort()
            rows.append(
                (
                    node.node_id,
                    node.split_feature,
                    cat_children,
                    null_child,
                    [r[0] for r in ranges],
                    [r[1] for r in ranges],
                    [r[2] for r in ranges],
                    missing_child,
                )
            )
        schema = (
            "_node int, _feature string, _cat_children map<string,int>, _null_child int, "
            "_los array<double>, _his array<double>, _range_children array<int>, _missing_child int"
        )
        return spark.createDataFrame(rows, schema)

    def depth(self) -> int:
        return max(n.depth for n in self.node_list)

    def route_frame(self, df: DataFrame) -> DataFrame:
        """``df`` with ``_node``, the id of the node where each row's walk stops.

        One broadcast equi-join per tree level against the split table, whose
        size the tree bounds; the walk stays in one scan stage.
        """
        spark = df.sparkSession
        table = self.split_table(spark)
        splits = F.broadcast(table)
        root = next(n for n in self.node_list if n.parent_path is None)
        cols = list(df.columns)
        max_ranges = max([len(k) for k in self.children().values()] + [1])
        step = F.expr(_step_sql(self.spec, max_ranges)).alias("_node")
        first = table.where(F.col("_node") == root.node_id).collect()
        if not first:
            return df.withColumn("_node", F.lit(root.node_id))
        # every row starts at the root, so its split row is attached as literals
        root_split = {name: F.lit(value) for name, value in first[0].asDict().items()}
        root_split["_cat_children"] = F.create_map(
            *[x for k, v in (first[0]["_cat_children"] or {}).items() for x in (F.lit(k), F.lit(v))]
        ).cast("map<string,int>")
        for name in ("_los", "_his"):
            root_split[name] = F.array(*[F.lit(float(v)) for v in first[0][name]]).cast("array<double>")
        root_split["_range_children"] = F.array(*[F.lit(int(v)) for v in first[0]["_range_children"]]).cast("array<int>")
        for name, kind in (("_null_child", "int"), ("_missing_child", "int"), ("_node", "int"), ("_feature", "string")):
            root_split[name] = F.lit(first[0][name]).cast(kind)
        out = df.withColumns(root_split).select(*cols, step)
        for _ in range(self.depth() - 1):
            out = out.join(splits, "_node", "left").select(*cols, step)
        return out

    def node_info(self, spark: SparkSession) -> DataFrame:
        """Per node: path, leaf flag, prediction, leaf score (n_pos / n), split
        feature and whether it has a missing-value child. Bounded by the tree size."""
        kids = self.children()
        rows = [
            (
                n.node_id,
                n.path,
                n.split_feature is None,
                self.prediction_of(n),
                n.n_pos / n.n if n.n else None,
                n.split_feature,
                any(c.bucket == -1 for c in kids.get(n.path, [])),
            )
            for n in self.node_list
        ]
        schema = "_node int, path string, _leaf boolean, _prediction int, _score double, _split string, _has_missing boolean"
        return spark.createDataFrame(rows, schema)

    def transform(self, df: DataFrame, unmatched: str = "null") -> DataFrame:
        """Append path, prediction, score and matched.

        A walk that ends on a leaf gets the leaf's prediction and score
        (n_pos / n). A walk stuck at an inner node gets NULL prediction and
        score, or with ``unmatched='majority'`` that node's prediction and score.
        """
        spark = df.sparkSession
        routed = self.route_frame(df).join(F.broadcast(self.node_info(spark)), "_node")
        leaf = F.col("_leaf")
        pred, score = F.col("_prediction"), F.col("_score")
        if unmatched != "majority":
            pred, score = F.when(leaf, pred), F.when(leaf, score)
        return routed.select(
            *df.columns, "path", pred.alias("prediction"), score.alias("score"), leaf.alias("matched")
        )

    def walks(self, df: DataFrame) -> DataFrame:
        """``df`` with path and is_leaf of the node where each walk stops, and
        the cause: 'scored' (a leaf), 'unseen_category', 'missing_branch' (a
        missing value with no bucket -1 child) or 'range_gap'."""
        spark = df.sparkSession
        routed = self.route_frame(df).join(F.broadcast(self.node_info(spark)), "_node")
        num = _feature_value(F.col("_split"), self.spec, numeric=True)
        cause = (
            F.when(F.col("_leaf"), F.lit("scored"))
            .when(F.col("_split").isin(list(self.spec.categorical)), F.lit("unseen_category"))
            .when(num.isNull() & ~F.col("_has_missing"), F.lit("missing_branch"))
            .otherwise(F.lit("range_gap"))
        )
        return routed.select(*df.columns, "path", F.col("_leaf").alias("is_leaf"), cause.alias("cause"))


# ---------------------------------------------------------------------------
# Training


def _check_labels(rows: DataFrame, label: str, runs: int) -> list[tuple[int, int]]:
    """(n, n_pos) per training set; rejects labels other than 0/1 and empty sets."""
    stats = {
        r["_tree"]: r
        for r in rows.groupBy("_tree")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(label) == 1).alias("n_pos"),
            F.count_if(~F.col(label).isin(0, 1)).alias("bad"),
        )
        .collect()
    }
    out = []
    for t in range(runs):
        r = stats.get(t)
        if r is None or r["n"] == 0:
            raise ValueError("cannot fit a tree on an empty training set")
        if r["bad"]:
            raise ValueError(f"tree labels must be 0 or 1; {r['bad']} rows have other values")
        out.append((int(r["n"]), int(r["n_pos"])))
    return out


def _save_level(spark: SparkSession, work_path: str, level: int, nodes: dict[int, Node], frontier: list[int]) -> None:
    """Record the node table after a finished level; written after the level's rows."""
    state = {
        "level": level,
        "frontier": frontier,
        "nodes": [{**n.__dict__, "used": list(n.used)} for n in nodes.values()],
    }
    frame = spark.createDataFrame([(json.dumps(state),)], "state string")
    frame.coalesce(1).write.mode("overwrite").text(f"{work_path}/state-{level:03d}")


def _load_latest(spark: SparkSession, work_path: str):
    """State and rows of the last finished level under ``work_path``, if any."""
    found = None
    level = 0
    while True:
        try:
            text = spark.read.text(f"{work_path}/state-{level:03d}").first()
        except AnalysisException:
            break
        if text is None:
            break
        found = (level, text["value"])
        level += 1
    if found is None:
        return None
    level, raw = found
    state = json.loads(raw)
    nodes = {}
    for d in state["nodes"]:
        d["used"] = tuple(d["used"])
        nodes[d["node_id"]] = Node(**d)
    return level, nodes, state["frontier"], f"{work_path}/rows-{level:03d}"


def fit_tree(
    rows: DataFrame,
    spec: FeatureSpec,
    params: TreeParams = TreeParams(),
    work_path: str | None = None,
) -> TreeModel:
    """Train a multiway tree on labelled rows (label 0/1) with the features of ``spec``.

    Splits use the feature of highest information gain not yet used on the
    path (ties to the earlier feature, gain 0 included). A node is a leaf when
    pure, at ``max_depth``, or out of features. The node cap admits splits
    level by level in (n descending, path) order while the node count stays
    within ``max_nodes``; the remaining nodes become leaves.

    ``work_path`` is a folder for the per-level state; a fit restarted with
    the same folder resumes after the last finished level. It defaults to a
    new folder under the session's checkpoint folder.
    """
    return fit_trees([(rows, params)], spec, work_path)[0]


def fit_trees(runs: list[tuple[DataFrame, TreeParams]], spec: FeatureSpec, work_path: str | None = None) -> list[TreeModel]:
    """Train one tree per (rows, params) pair, all in the same level-wise pass.

    The trees share every Spark job: a level aggregates the open nodes of all
    trees at once, so a sweep over settings costs about as many jobs as one
    tree. Each tree keeps its own rows, bucket count, cut accuracy, depth
    limit and node cap; the result equals fitting each tree alone.
    """
    spark = runs[0][0].sparkSession
    label = spec.label
    work_path = work_path or run_dir(spark, "tree")
    features = list(spec.features)
    bit = {f: 1 << i for i, f in enumerate(features)}
    params = [p for _, p in runs]

    resumed = _load_latest(spark, work_path)
    if resumed:
        level, nodes, frontier, rows_path = resumed
        level_rows = spark.read.parquet(rows_path)
        level += 1
    else:
        parts = [
            r.select(*features, F.col(label).cast("int").alias(label)).withColumn("_tree", F.lit(t))
            for t, (r, _) in enumerate(runs)
        ]
        base = parts[0]
        for part in parts[1:]:
            base = base.unionByName(part)
        roots = _check_labels(base, label, len(runs))
        nodes = {t: Node(t, "/", None, 0, n, n_pos, tree=t) for t, (n, n_pos) in enumerate(roots)}
        frontier = list(nodes)
        level_rows = base.withColumnRenamed("_tree", "_node")
        level = 0

    while frontier:
        open_nodes = []
        for nid in frontier:
            node = nodes[nid]
            reason = _stop_reason(node, params[node.tree], spec)
            if reason:
                node.stop_reason = reason
            else:
                open_nodes.append(node)
        if not open_nodes:
            break
        started = time.time()
        counts = {t: sum(1 for n in nodes.values() if n.tree == t) for t in range(len(runs))}
        rooms = {t: params[t].max_nodes - counts[t] for t in counts}
        decisions = _best_splits(spark, level_rows, open_nodes, spec, params, bit, rooms)
        accepted = []
        for t in range(len(runs)):
            mine = [n for n in open_nodes if n.tree == t]
            if mine:
                accepted += _apply_node_cap(mine, decisions, counts[t], params[t].max_nodes)
        decided = time.time()
        if not accepted:
            break
        next_id = max(nodes) + 1
        child_rows = []
        new_frontier = []
        for parent in sorted(accepted, key=lambda x: (x.tree, x.path)):
            feature = parent.split_feature
            kids = sorted(
                decisions[parent.node_id].get("children", []),
                key=lambda c: (c["bucket"] is None, c["bucket"] if c["bucket"] is not None else 0,
                               c["cat"] is not None, c["cat"] or ""),
            )
            for c in kids:
                categorical = feature in spec.categorical
                bucket = None if categorical else int(c["bucket"])
                category = c["cat"] if categorical else None
                missing = bucket is not None and bucket < 0
                child = Node(
                    node_id=next_id,
                    path=_child_path(parent.path, feature, category, bucket),
                    parent_path=parent.path,
                    depth=parent.depth + 1,
                    n=int(c["n"]),
                    n_pos=int(c["n_pos"]),
                    branch_feature=feature,
                    category=category,
                    bucket=bucket,
                    lo=None if categorical or missing else c["lo"],
                    hi=None if categorical or missing else c["hi"],
                    used=tuple(parent.used) + (feature,),
                    tree=parent.tree,
                )
                nodes[next_id] = child
                child_rows.append((parent.node_id, category, bucket, next_id))
                new_frontier.append(next_id)
                next_id += 1
        max_buckets = max(p.buckets for p in params)
        level_rows = _route_rows(spark, level_rows, accepted, child_rows, spec, max_buckets)
        rows_path = f"{work_path}/rows-{level:03d}"
        level_rows.write.mode("overwrite").parquet(rows_path)
        level_rows = spark.read.parquet(rows_path)
        frontier = new_frontier
        _save_level(spark, work_path, level, nodes, frontier)
        log.debug(
            "level %d: %d open, %d split; decide %.2fs, route %.2fs",
            level, len(open_nodes), len(accepted), decided - started, time.time() - decided,
        )
        level += 1

    for nid in frontier:
        node = nodes[nid]
        if node.stop_reason is None and node.split_feature is None:
            node.stop_reason = _stop_reason(node, params[node.tree], spec) or "max_nodes"
    return [TreeModel([n for n in nodes.values() if n.tree == t], spec) for t in range(len(runs))]


def _level_binning(long: DataFrame, open_nodes, params, spec, label) -> Binned:
    """Branch label counts and cuts per (node, feature) for the open nodes of all trees.

    Each row carries its node's bucket count in ``_buckets``. Nodes of trees with
    approximate cuts get them from the percentile sketch, one aggregation per
    (buckets, error) setting. Both results are cached, as several decisions read them.
    """
    g = ["_node", "_buckets"]
    by_feature = [*g, "feature"]
    numeric = long.where(F.col("num").isNotNull()).select(*by_feature, "num")
    size = len(open_nodes) * len(spec.numeric)
    parts = []
    for buckets, error in sorted({(params[n.tree].buckets if params[n.tree].relative_error else 0, params[n.tree].relative_error) for n in open_nodes}):
        mine = [n for n in open_nodes if params[n.tree].relative_error == error and buckets in (0, params[n.tree].buckets)]
        rows = numeric if len(mine) == len(open_nodes) else numeric.where(F.col("_node").isin([n.node_id for n in mine]))
        if error:
            parts.append(approx_cuts(rows, by_feature, "num", buckets, error))
        else:
            few = max(n.n for n in mine) <= VALUES_PER_BLOCK
            parts.append(exact_cuts(rows, by_feature, "num", "_buckets", size, 1 if few else None))
    cuts = reduce(DataFrame.unionByName, parts).persist(StorageLevel.MEMORY_AND_DISK)
    stats = count_branches(long, cuts, g, spec, label, max(p.buckets for p in params), size)
    return Binned(stats.persist(StorageLevel.MEMORY_AND_DISK), cuts)


def _literal_map(mapping: dict, value_type: str) -> Column:
    """A small driver-side lookup (string keys) as a constant map column.

    The JSON literal is folded to a constant by the optimizer, so the lookup
    costs neither a join nor a broadcast. Callers pass maps bounded by the
    node cap.
    """
    text = json.dumps({str(k): v for k, v in mapping.items()})
    return F.from_json(F.lit(text), f"map<string,{value_type}>")


def _lookup(mapping: Column, node: Column) -> Column:
    return F.element_at(mapping, node.cast("string"))


def _best_splits(spark, level_rows, open_nodes, spec, params, bit, rooms: dict) -> dict:
    """Best split of every open node, with the cuts and children of every
    split that could still fit under its tree's node cap."""
    label = spec.label
    node = F.col("_node")
    used = _literal_map({n.node_id: sum(bit[f] for f in n.used) for n in open_nodes}, "int")
    buckets = _literal_map({n.node_id: params[n.tree].buckets for n in open_nodes}, "int")
    rows = level_rows.withColumns({"_used": _lookup(used, node), "_buckets": _lookup(buckets, node)})
    rows = rows.where(F.col("_used").isNotNull())
    long = long_features(rows, spec, ["_node", "_used", "_buckets", label])
    feature_bit = F.element_at(F.array(*[F.lit(bit[f]) for f in spec.features]), feature_ordinal(spec))
    long = long.where((F.col("_used").bitwiseAND(feature_bit)) == 0).drop("_used")
    binned = _level_binning(long, open_nodes, params, spec, label)
    try:
        stats = binned.stats.drop("_buckets")
        gain_df = gains(stats, ["_node"], label)
        best_rows = (
            rank_features(gain_df, ["_node"], spec)
            .where(F.col("rank") == 1)
            .select("_node", "feature", "gain", "groups")
            .collect()
        )
        best = {r["_node"]: r.asDict() for r in best_rows}
        room = {n.node_id: max(0, rooms[n.tree]) for n in open_nodes}
        fitting = {k: v["feature"] for k, v in best.items() if v["groups"] <= room[k]}
        if fitting:
            chosen = _literal_map(fitting, "string")
            picked = F.col("feature") == _lookup(chosen, node)
            for r in branch_totals(stats.where(picked), ["_node"], label).collect():
                best[r["_node"]].setdefault("children", []).append(r.asDict())
            for r in binned.cuts.drop("_buckets").where(picked).collect():
                best[r["_node"]]["cuts"] = list(r["cuts"] or [])
    finally:
        binned.stats.unpersist()
        binned.cuts.unpersist()
    return best


def _apply_node_cap(open_nodes, best, node_count, max_nodes) -> list[Node]:
    accepted = []
    total = node_count
    stopped = False
    for node in sorted(open_nodes, key=lambda x: (-x.n, x.path)):
        d = best.get(node.node_id)
        if d is None:
            node.stop_reason = "no_features"
            continue
        if not stopped and total + int(d["groups"]) <= max_nodes:
            total += int(d["groups"])
            node.split_feature = d["feature"]
            node.gain = float(d["gain"])
            node.cuts = list(d.get("cuts") or [])
            accepted.append(node)
        else:
            stopped = True
            node.stop_reason = "max_nodes"
    return accepted


def _route_rows(spark, level_rows, accepted, child_rows, spec, max_buckets) -> DataFrame:
    """Move rows of split nodes to their child; rows of other nodes leave.

    The split features, cuts and child ids of the accepted splits (bounded by
    the node cap) travel as constant maps, so routing is one projection.
    """
    node = F.col("_node")
    features = _literal_map({n.node_id: n.split_feature for n in accepted}, "string")
    cuts = _literal_map({n.node_id: [float(c) for c in n.cuts] for n in accepted}, "array<double>")
    children = _literal_map({_branch_key(p, c, b): child for p, c, b, child in child_rows}, "int")
    feature = _lookup(features, node)
    is_cat = feature.isin(list(spec.categorical)) if spec.categorical else F.lit(False)
    num = _feature_value(feature, spec, numeric=True)
    cat = _feature_value(feature, spec, numeric=False)
    key = F.concat(
        node.cast("string"),
        F.when(is_cat, F.when(cat.isNull(), F.lit("|null")).otherwise(F.concat(F.lit("|c:"), cat))).otherwise(
            F.concat(F.lit("|b:"), bucket_of(_lookup(cuts, node), num, max_buckets).cast("string"))
        ),
    )
    moved = level_rows.withColumn("_child", F.element_at(children, key)).where(F.col("_child").isNotNull())
    return moved.select(*[c for c in level_rows.columns if c != "_node"], F.col("_child").alias("_node"))


def _branch_key(parent: int, category, bucket) -> str:
    if bucket is not None:
        return f"{parent}|b:{bucket}"
    return f"{parent}|null" if category is None else f"{parent}|c:{category}"
