"""A direct, single-machine statement of the multiway tree rules, for tests.

It follows the rules literally (per-node exact cuts, gain in bits, ties to
the earlier feature, the node cap in (n descending, path) order) with no
attempt at efficiency, so the distributed trainer can be compared with it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def entropy(labels: pd.Series) -> float:
    n = len(labels)
    if n == 0:
        return 0.0
    h = 0.0
    for c in labels.value_counts().values:
        p = c / n
        h -= p * math.log2(p)
    return h


def exact_cuts(values: pd.Series, buckets: int) -> list[float]:
    v = np.sort(values.dropna().to_numpy(dtype=float))
    v = v[~np.isnan(v)]
    n = len(v)
    cuts = []
    for k in range(1, buckets):
        # smallest value whose count of values <= it, times B, reaches k*n
        for x in np.unique(v):
            if np.searchsorted(v, x, side="right") * buckets >= k * n:
                cuts.append(float(x))
                break
    return sorted(set(cuts))


def branches(rows: pd.DataFrame, feature: str, categorical: bool, buckets: int) -> dict:
    if categorical:
        keys = rows[feature].map(lambda x: ("cat", x) if isinstance(x, str) else ("cat", None))
    else:
        vals = rows[feature].astype(float)
        cuts = exact_cuts(vals, buckets)
        keys = vals.map(lambda x: ("bucket", -1) if pd.isna(x) else ("bucket", int(np.searchsorted(cuts, x, side="right"))))
    return {k: rows[keys == k] for k in keys.unique()}


def fit(df: pd.DataFrame, features, categorical, label, buckets=10, max_depth=12, max_nodes=400) -> pd.DataFrame:
    root = {"path": "/", "parent_path": None, "depth": 0, "rows": df, "used": (), "branch_feature": None,
            "category": None, "bucket": None, "lo": None, "hi": None}
    nodes = [root]
    frontier = [root]
    while frontier:
        open_nodes = []
        for nd in frontier:
            n, pos = len(nd["rows"]), int((nd["rows"][label] == 1).sum())
            nd["n"], nd["n_pos"] = n, pos
            if pos in (0, n):
                nd["stop_reason"] = "pure"
            elif nd["depth"] >= max_depth:
                nd["stop_reason"] = "max_depth"
            elif len(nd["used"]) >= len(features):
                nd["stop_reason"] = "no_features"
            else:
                open_nodes.append(nd)
        for nd in open_nodes:
            h = entropy(nd["rows"][label])
            best = None
            for f in features:
                if f in nd["used"]:
                    continue
                parts = branches(nd["rows"], f, f in categorical, buckets)
                cond = sum(len(p) / len(nd["rows"]) * entropy(p[label]) for p in parts.values())
                gain = max(0.0, h - cond)
                if best is None or round(gain, 9) > round(best[1], 9):
                    best = (f, gain, parts)
            nd["best"] = best
        total = len(nodes)
        stopped = False
        new = []
        for nd in sorted(open_nodes, key=lambda x: (-x["n"], x["path"])):
            f, gain, parts = nd["best"]
            if not stopped and total + len(parts) <= max_nodes:
                total += len(parts)
                nd["split_feature"], nd["gain"] = f, gain
                for (kind, key), part in parts.items():
                    value = key if kind == "bucket" else ("<null>" if key is None else key)
                    vals = part[f].astype(float) if kind == "bucket" else None
                    child = {
                        "path": f"{nd['path'].rstrip('/')}/{f}={value}",
                        "parent_path": nd["path"],
                        "depth": nd["depth"] + 1,
                        "rows": part,
                        "used": nd["used"] + (f,),
                        "branch_feature": f,
                        "category": key if kind == "cat" else None,
                        "bucket": key if kind == "bucket" else None,
                        "lo": float(vals.min()) if kind == "bucket" and key >= 0 else None,
                        "hi": float(vals.max()) if kind == "bucket" and key >= 0 else None,
                    }
                    nodes.append(child)
                    new.append(child)
            else:
                stopped = True
                nd["stop_reason"] = "max_nodes"
        frontier = new
    out = []
    for nd in nodes:
        out.append({
            "path": nd["path"], "parent_path": nd["parent_path"], "depth": nd["depth"],
            "branch_feature": nd["branch_feature"], "category": nd["category"], "bucket": nd["bucket"],
            "lo": nd["lo"], "hi": nd["hi"], "split_feature": nd.get("split_feature"), "gain": nd.get("gain"),
            "n": nd["n"], "n_pos": nd["n_pos"], "prediction": int(nd["n_pos"] > nd["n"] - nd["n_pos"]),
            "stop_reason": nd.get("stop_reason"),
        })
    return pd.DataFrame(out)
