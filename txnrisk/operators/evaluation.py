"""Classifier evaluation over (label, prediction, score) tables, per group.

Everything is an aggregation: confusion cells are conditional counts, and the
exact ROC AUC and ROC curve use per-score class counts with block-parallel
running totals, so no group is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.prefix import running_totals

PROJECT_BETA = 0.0005


def confusion_counts(pairs: DataFrame, group_cols: list[str], pred: str = "predict", label: str = "label") -> DataFrame:
    """Count of each (prediction, label) pair that occurs, NULLs left out."""
    present = pairs.where(F.col(pred).isNotNull() & F.col(label).isNotNull())
    return present.groupBy(*group_cols, pred, label).agg(F.count(F.lit(1)).alias("count"))


def confusion_cells(pairs: DataFrame, group_cols: list[str], pred: str = "predict", label: str = "label", positive=1) -> DataFrame:
    """tp, fp, tn, fn per group; missing cells are 0."""
    present = pairs.where(F.col(pred).isNotNull() & F.col(label).isNotNull())
    p, y = F.col(pred) == positive, F.col(label) == positive
    return present.groupBy(*group_cols).agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & ~y).alias("tn"),
        F.count_if(~p & y).alias("fn"),
    )


def precision(tp: Column, fp: Column) -> Column:
    return F.try_divide(tp, tp + fp).cast("double")


def recall(tp: Column, fn: Column) -> Column:
    return F.try_divide(tp, tp + fn).cast("double")


def f_beta(tp: Column, fp: Column, fn: Column, beta: float = PROJECT_BETA) -> Column:
    """(1+b^2)tp / ((1+b^2)tp + b^2 fn + fp); 0 when tp = 0 < fp+fn; NULL when all are 0."""
    b2 = float(beta) * float(beta)
    num = (1.0 + b2) * tp
    return F.try_divide(num, num + b2 * fn + fp).cast("double")


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    return F.try_divide(2 * tp, 2 * tp + fp + fn).cast("double")


def accuracy(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    return F.try_divide(tp + tn, tp + fp + tn + fn).cast("double")


def binary_auc(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    """AUC of a 0/1 score with ties counting half: (TPR + TNR) / 2; NULL if a class is absent."""
    tpr = F.try_divide(tp, tp + fn)
    tnr = F.try_divide(tn, tn + fp)
    return ((tpr + tnr) / 2).cast("double")


def with_rates(cells: DataFrame, beta: float = PROJECT_BETA, zero_division: float | None = None) -> DataFrame:
    """Add precision, recall, f1, f_beta and accuracy to a cells table.

    ``zero_division`` replaces an undefined precision or recall (the project's
    historical choice was 0.1); by default they stay NULL.
    """
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p, r = precision(tp, fp), recall(tp, fn)
    if zero_division is not None:
        p, r = F.coalesce(p, F.lit(float(zero_division))), F.coalesce(r, F.lit(float(zero_division)))
    return cells.withColumns(
        {
            "precision": p,
            "recall": r,
            "f1": f1(tp, fp, fn),
            "f_beta": f_beta(tp, fp, fn, beta),
            "accuracy": accuracy(tp, fp, tn, fn),
        }
    )


def _score_class_counts(scored: DataFrame, group_cols: list[str], score: str, label: str, positive=1) -> DataFrame:
    present = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return present.groupBy(*group_cols, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == positive).alias("pos"), F.count_if(F.col(label) != positive).alias("neg")
    )


def roc_auc(scored: DataFrame, group_cols: list[str], score: str = "score", label: str = "label", positive=1, blocks=None) -> DataFrame:
    """Exact AUC per group: share of (positive, negative) pairs ranked correctly, ties half."""
    counts = _score_class_counts(scored, group_cols, score, label, positive)
    return auc_from_counts(counts, group_cols, "_s", blocks)


def auc_from_counts(counts: DataFrame, group_cols: list[str], score: str, blocks=None) -> DataFrame:
    """Exact AUC per group from (group, score, pos, neg) class counts per distinct score."""
    rt = running_totals(counts, group_cols, score, ["pos", "neg"], blocks)
    below = F.col("cum_neg") - F.col("neg")
    return rt.groupBy(*group_cols).agg(
        F.try_divide(
            F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))),
            F.first("total_pos").cast("double") * F.first("total_neg"),
        ).cast("double").alias("roc_auc")
    )


def roc_auc_binned(scored: DataFrame, group_cols: list[str], score: str = "score", label: str = "label", positive=1, bins: int = 100_000) -> DataFrame:
    """Approximate AUC per group from ``bins`` equal-width score bins on [0, 1].

    Pairs in the same bin count as ties, so the error is at most half the
    share of positive-negative pairs that share a bin. The bin table is
    bounded by ``bins`` rows per group whatever the data size.
    """
    present = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins)).cast("long")
    counts = present.groupBy(*group_cols, b.alias("_b")).agg(
        F.count_if(F.col(label) == positive).alias("pos"), F.count_if(F.col(label) != positive).alias("neg")
    )
    rt = running_totals(counts, group_cols, "_b", ["pos", "neg"], 1)
    below = F.col("cum_neg") - F.col("neg")
    return rt.groupBy(*group_cols).agg(
        F.first("total_pos").cast("long").alias("n_pos"),
        F.first("total_neg").cast("long").alias("n_neg"),
        F.try_divide(F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))), F.first("total_pos").cast("double") * F.first("total_neg"))
        .cast("double")
        .alias("roc_auc"),
    )


def roc_curve(scored: DataFrame, group_cols: list[str], score: str = "score", label: str = "label", positive=1, blocks=None) -> DataFrame:
    """TPR and FPR at every distinct score threshold t (rows with score >= t predicted positive)."""
    counts = _score_class_counts(scored, group_cols, score, label, positive)
    rt = running_totals(counts, group_cols, "_s", ["pos", "neg"], blocks)
    pos_above = F.col("total_pos") - F.col("cum_pos") + F.col("pos")
    neg_above = F.col("total_neg") - F.col("cum_neg") + F.col("neg")
    return rt.select(
        *group_cols,
        F.col("_s").alias("threshold"),
        (pos_above + neg_above).cast("long").alias("n_above"),
        F.try_divide(pos_above, F.col("total_pos")).cast("double").alias("tpr"),
        F.try_divide(neg_above, F.col("total_neg")).cast("double").alias("fpr"),
    )


def lowest_threshold(scored: DataFrame, group_cols: list[str], target: float, score: str = "score", label: str = "label", positive=1, blocks=None) -> DataFrame:
    """Per group, the lowest score t at which the rows with score >= t reach the target precision.

    Precision need not fall or rise with the threshold, so every distinct score is
    tried. Columns: threshold, n_alerts, precision, recall. Groups that never reach the
    target have no row.
    """
    counts = _score_class_counts(scored.where(~F.isnan(score)), group_cols, score, label, positive)
    rt = running_totals(counts, group_cols, "_s", ["pos", "neg"], blocks)
    hits = F.col("total_pos") - F.col("cum_pos") + F.col("at_pos")
    alerts = hits + F.col("total_neg") - F.col("cum_neg") + F.col("at_neg")
    good = rt.select(*group_cols, F.col("_s").alias("threshold"), alerts.alias("n_alerts"), hits.alias("hits"), "total_pos").where(F.col("hits") >= target * F.col("n_alerts"))
    first = good.groupBy(*group_cols).agg(F.min(F.struct("threshold", "n_alerts", "hits", "total_pos")).alias("t"))
    return first.select(
        *group_cols, "t.threshold", F.col("t.n_alerts").cast("long").alias("n_alerts"),
        (F.col("t.hits") / F.col("t.n_alerts")).cast("double").alias("precision"), F.try_divide("t.hits", "t.total_pos").cast("double").alias("recall"),
    )


def paired_decisions(decided: DataFrame, key: str, model: str = "model", predicted: str = "predicted", label: str = "label") -> DataFrame:
    """How each pair of models decided on the rows that both have, per label.

    ``decided`` has one row per key and model. All decisions on a key meet in one row, in
    which its pairs are formed; so scores are not joined with themselves.
    """
    rows = decided.groupBy(key, label).agg(F.array_sort(F.collect_list(F.struct(F.col(model).alias("m"), (F.col(predicted) == 1).alias("flag")))).alias("d"))
    pairs = F.expr("flatten(transform(d, (a, i) -> transform(slice(d, i + 2, size(d)), b -> struct(a.m as model_a, b.m as model_b, a.flag as a, b.flag as b))))")
    a, b = F.col("a"), F.col("b")
    return rows.select(F.col(label).cast("int").alias("label"), F.inline(pairs)).groupBy("model_a", "model_b", "label").agg(
        F.count("*").alias("n"), F.count_if(a & b).alias("both_flag"), F.count_if(a & ~b).alias("only_a"), F.count_if(b & ~a).alias("only_b"), F.count_if(~a & ~b).alias("neither"),
    )


def confusion_dense(counts: DataFrame, group_cols: list[str], pred: str = "predict", label: str = "label", labels=(0, 1)) -> DataFrame:
    """Zero-filled matrix: one row per group and true label, one column per predicted label."""
    per = counts.groupBy(*group_cols, label).agg(
        *[F.sum(F.when(F.col(pred) == v, F.col("count")).otherwise(0)).alias(f"pred_{v}") for v in labels]
    )
    grid = counts.select(*group_cols).distinct().select(
        *group_cols, F.explode(F.array(*[F.lit(v) for v in labels])).alias(label)
    )
    out = grid.join(per, [*group_cols, label], "left")
    return out.select(
        *group_cols, F.col(label).cast("int").alias(label),
        *[F.coalesce(F.col(f"pred_{v}"), F.lit(0)).cast("long").alias(f"pred_{v}") for v in labels]
    )


def confusion_normalized(dense: DataFrame, group_cols: list[str], label: str = "label", labels=(0, 1)) -> DataFrame:
    total = sum((F.col(f"pred_{v}") for v in labels), F.lit(0))
    return dense.select(
        *group_cols, label, *[F.try_divide(F.col(f"pred_{v}"), total).cast("double").alias(f"pred_{v}") for v in labels]
    )
