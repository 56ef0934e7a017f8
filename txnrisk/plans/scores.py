"""Evaluation jobs for the scores that existing models gave to transfers.

Score rows are deduplicated (repeats are identical copies) and joined to the
transfer labels by txn_id. The label side is reduced to (txn_id, isFraud)
with each txn_id once before the join, so the join shuffles two narrow
tables on a well-spread key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators import evaluation as E
from txnrisk.operators.evaluation import lowest_threshold, paired_decisions
from txnrisk.schema import KEY, LABEL
from txnrisk.reports import report
from txnrisk.sources.tables import read_table, transfers_once

TOP_K = 100
#: Share of alerts that must be fraud: the majority by which the tree's leaves decide.
ALERT_PRECISION = 0.5


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_scores").dropDuplicates()


def labels_once(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return transfers_once(spark, data_dir, [LABEL, *extra])


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(txn_id, model, predict, label) for every distinct score row; label NULL when unknown."""
    scores = distinct_scores(spark, data_dir)
    pairs = scores.join(labels_once(spark, data_dir), KEY, "left")
    return pairs.select(KEY, "model", F.col("predicted").cast("double").alias("predict"), F.col(LABEL).alias("label"))


def labelled_scores(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Distinct score rows of labelled transfers, with the label as ``label``."""
    scores = distinct_scores(spark, data_dir)
    labels = labels_once(spark, data_dir, extra).where(F.col(LABEL).isNotNull())
    return scores.join(labels, KEY).withColumnRenamed(LABEL, "label")


def drop_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows that carry a prediction, repeats included; logs how many each model loses."""
    report("unscored rows", unscored_report(spark, data_dir))
    return read_table(spark, data_dir, "risk_scores").where(F.col("predicted").isNotNull())


def unscored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and dropped score rows per model."""
    scores = read_table(spark, data_dir, "risk_scores")
    return scores.groupBy("model").agg(
        F.count_if(F.col("predicted").isNotNull()).alias("kept"),
        F.count_if(F.col("predicted").isNull()).alias("dropped"),
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(spark, data_dir).withColumn("predict", F.col("predicted").cast("double"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_counts(_pairs(spark, data_dir), ["model"])


def confusion_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_dense(confusion_counts(spark, data_dir), ["model"])


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_normalized(confusion_dense(spark, data_dir), ["model"])


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.with_rates(E.confusion_cells(_pairs(spark, data_dir), ["model"]))


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(spark, data_dir).select("model", "tp", "fp", "tn", "fn")


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(spark, data_dir).select("model", "precision", "recall")


def f_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(spark, data_dir).select("model", "f_beta")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(spark, data_dir).select("model", "f1")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells(spark, data_dir)
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return cells.select("model", n.cast("long").alias("n"), "accuracy")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per model from its scores, ties counting half."""
    return E.roc_auc(labelled_scores(spark, data_dir), ["model"], "score", "label")


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, precision, recall, F1, F-beta, accuracy and exact AUC per model.

    Score rows are first reduced to counts per (model, score, prediction,
    label); every metric is derived from that one table, so the scores are
    read, deduplicated and joined to the labels once.
    """
    scored = labelled_scores(spark, data_dir)
    counts = scored.groupBy("model", "score", "predicted", "label").agg(F.count(F.lit(1)).alias("c"))
    present = F.col("score").isNotNull()
    p, y = F.col("predicted"), F.col("label")

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("c")).otherwise(0)).cast("long")

    cells = counts.groupBy("model").agg(
        rows_where(~present).alias("n_unscored"),
        rows_where(present & (p == 1) & (y == 1)).alias("tp"),
        rows_where(present & (p == 1) & (y == 0)).alias("fp"),
        rows_where(present & (p == 0) & (y == 0)).alias("tn"),
        rows_where(present & (p == 0) & (y == 1)).alias("fn"),
    )
    # conditional sums instead of a filter keep both consumers on one shared
    # aggregation; the NULL-score group carries zero weight
    per_score = counts.groupBy("model", "score").agg(
        rows_where(present & (y == 1)).alias("pos"), rows_where(present & (y != 1)).alias("neg")
    )
    auc = E.auc_from_counts(per_score, ["model"], "score")
    out = E.with_rates(cells).join(auc, "model", "left")
    return out.select(
        "model", "n_unscored", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "f_beta", "accuracy", "roc_auc"
    )


def metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cells, precision, recall and accuracy per model by the transfer's UTC event date."""
    scored = labelled_scores(spark, data_dir, extra=("event_time",))
    scored = scored.where(F.col("predicted").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    scored = scored.withColumns({"day": day, "predict": F.col("predicted").cast("double")})
    cells = E.with_rates(E.confusion_cells(scored, ["model", "day"]))
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return cells.select("model", "day", n.cast("long").alias("n"), "tp", "fp", "tn", "fn", "precision", "recall", "accuracy")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """TPR and FPR of each model at every distinct score threshold."""
    return E.roc_curve(labelled_scores(spark, data_dir), ["model"], "score", "label")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model from 100,000 score bins; bounded work per model at any scale."""
    return E.roc_auc_binned(labelled_scores(spark, data_dir), ["model"], "score", "label")


def top_risky_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest-scored transfers per model (ties by txn_id) with amount, type and label.

    The rank filter becomes a partial per-partition top-k before the shuffle,
    so a model with most of the rows still ships only k rows per partition.
    """
    scores = distinct_scores(spark, data_dir).where(F.col("score").isNotNull())
    order = Window.partitionBy("model").orderBy(F.desc("score"), F.asc(KEY))
    top = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_K)
    wanted = top.select(KEY).distinct()
    details = read_table(spark, data_dir, "transfers").select(KEY, "amount", "type", LABEL)
    details = details.join(wanted, KEY, "left_semi").dropDuplicates([KEY])
    out = top.join(details, KEY, "left")
    return out.select("model", KEY, F.col("rank").cast("int"), "score", "amount", "type", LABEL)


def alert_threshold_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring model, the lowest threshold whose alerts are mostly fraud; NULL if there is none."""
    scored = labelled_scores(spark, data_dir).select("model", "score", "label")
    found = lowest_threshold(scored, ["model"], ALERT_PRECISION)
    models = read_table(spark, data_dir, "risk_scores").select("model").distinct()
    return models.join(found, "model", "left").select("model", "threshold", F.coalesce("n_alerts", F.lit(0)).cast("long").alias("n_alerts"), "precision", "recall")


def model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of scoring models and label, which transfers both, one or neither flagged."""
    decided = labelled_scores(spark, data_dir).where(F.col("predicted").isNotNull())
    return paired_decisions(decided.select(KEY, "model", "predicted", "label"), KEY)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over views named after the tables).

_BASE = """t AS (SELECT txn_id, any_value(isFraud) AS isFraud, any_value(event_time) AS event_time,
                any_value(amount) AS amount, any_value(type) AS type FROM transfers GROUP BY txn_id),
s AS (SELECT DISTINCT * FROM risk_scores),
p AS (SELECT s.*, t.isFraud AS label, t.event_time FROM s JOIN t USING (txn_id) WHERE t.isFraud IS NOT NULL),
c AS (SELECT model, count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp,
        count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
        count(*) FILTER (WHERE predicted = 0 AND label = 0) AS tn,
        count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn
      FROM p WHERE predicted IS NOT NULL GROUP BY model),
auc AS (SELECT model, CASE WHEN sum(label) = 0 OR sum(1 - label) = 0 THEN NULL ELSE
          (sum(r) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2) / (sum(label) * sum(1 - label)) END AS roc_auc
        FROM (SELECT model, label, rank() OVER w + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS r
              FROM p WHERE score IS NOT NULL WINDOW w AS (PARTITION BY model ORDER BY score)) GROUP BY model)"""

PREDICTION_PAIRS_SQL = """WITH t AS (SELECT txn_id, any_value(isFraud) AS isFraud FROM transfers GROUP BY txn_id),
s AS (SELECT DISTINCT * FROM risk_scores)
SELECT s.txn_id, s.model, CAST(s.predicted AS DOUBLE) AS predict, t.isFraud AS label FROM s LEFT JOIN t USING (txn_id)"""
DROP_UNSCORED_SQL = "SELECT * FROM risk_scores WHERE predicted IS NOT NULL"
CONFUSION_COUNTS_SQL = f"""WITH {_BASE} SELECT model, CAST(predicted AS DOUBLE) AS predict, label, CAST(count(*) AS BIGINT) AS count
FROM p WHERE predicted IS NOT NULL GROUP BY ALL"""
CONFUSION_DENSE_SQL = f"""WITH {_BASE}, g AS (SELECT model, l AS label FROM c, (VALUES (0), (1)) v(l))
SELECT g.model, CAST(g.label AS INTEGER) AS label,
  CAST(CASE WHEN g.label = 0 THEN tn ELSE fn END AS BIGINT) AS pred_0,
  CAST(CASE WHEN g.label = 0 THEN fp ELSE tp END AS BIGINT) AS pred_1 FROM g JOIN c USING (model)"""
CONFUSION_NORMALIZED_SQL = f"""WITH {_BASE}, g AS (SELECT model, l AS label FROM c, (VALUES (0), (1)) v(l)),
d AS (SELECT g.model, g.label, CASE WHEN g.label = 0 THEN tn ELSE fn END AS a, CASE WHEN g.label = 0 THEN fp ELSE tp END AS b
      FROM g JOIN c USING (model))
SELECT model, CAST(label AS INTEGER) AS label, CASE WHEN a + b = 0 THEN NULL ELSE a / (a + b) END AS pred_0,
  CASE WHEN a + b = 0 THEN NULL ELSE b / (a + b) END AS pred_1 FROM d"""
CONFUSION_CELLS_SQL = f"""WITH {_BASE} SELECT model, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn FROM c"""
PRECISION_RECALL_SQL = f"""WITH {_BASE} SELECT model, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall FROM c"""
F_BETA_SQL = f"""WITH {_BASE} SELECT model, CASE WHEN tp + fp + fn = 0 THEN NULL ELSE
  (1 + 0.0005 * 0.0005) * tp / ((1 + 0.0005 * 0.0005) * tp + 0.0005 * 0.0005 * fn + fp) END AS f_beta FROM c"""
F1_SCORE_SQL = f"""WITH {_BASE} SELECT model, CASE WHEN tp + fp + fn = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c"""
ACCURACY_SQL = f"""WITH {_BASE} SELECT model, CAST(tp + fp + tn + fn AS BIGINT) AS n,
  CASE WHEN tp + fp + tn + fn = 0 THEN NULL ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy FROM c"""
ROC_AUC_SQL = f"WITH {_BASE} SELECT model, roc_auc FROM auc"
METRICS_BY_MODEL_SQL = f"""WITH {_BASE}, u AS (SELECT model, count(*) FILTER (WHERE score IS NULL) AS n_unscored FROM p GROUP BY model),
c2 AS (SELECT model, count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp,
        count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
        count(*) FILTER (WHERE predicted = 0 AND label = 0) AS tn,
        count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn FROM p WHERE score IS NOT NULL GROUP BY model)
SELECT u.model, CAST(n_unscored AS BIGINT) AS n_unscored, CAST(coalesce(tp, 0) AS BIGINT) AS tp, CAST(coalesce(fp, 0) AS BIGINT) AS fp,
  CAST(coalesce(tn, 0) AS BIGINT) AS tn, CAST(coalesce(fn, 0) AS BIGINT) AS fn,
  CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp + fn = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN tp + fp + fn = 0 THEN NULL ELSE (1 + 0.0005 * 0.0005) * tp / ((1 + 0.0005 * 0.0005) * tp + 0.0005 * 0.0005 * fn + fp) END AS f_beta,
  CASE WHEN tp + fp + tn + fn = 0 THEN NULL ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy, roc_auc
FROM u LEFT JOIN c2 USING (model) LEFT JOIN auc USING (model)"""
METRICS_BY_DAY_SQL = f"""WITH {_BASE}, d AS (SELECT model, CAST(timezone('UTC', event_time) AS DATE) AS day,
  count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp, count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
  count(*) FILTER (WHERE predicted = 0 AND label = 0) AS tn, count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn
  FROM p WHERE predicted IS NOT NULL GROUP BY ALL)
SELECT model, day, CAST(tp + fp + tn + fn AS BIGINT) AS n, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
  CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall, (tp + tn) / (tp + fp + tn + fn) AS accuracy FROM d"""
ROC_CURVE_POINTS_SQL = f"""WITH {_BASE}, q AS (SELECT * FROM p WHERE score IS NOT NULL),
th AS (SELECT DISTINCT model, score AS threshold FROM q)
SELECT th.model, th.threshold, CAST(count(*) AS BIGINT) AS n_above,
  CASE WHEN (SELECT count(*) FROM q q2 WHERE q2.model = th.model AND label = 1) = 0 THEN NULL ELSE
    count(*) FILTER (WHERE label = 1) / (SELECT count(*) FROM q q2 WHERE q2.model = th.model AND label = 1) END AS tpr,
  CASE WHEN (SELECT count(*) FROM q q2 WHERE q2.model = th.model AND label = 0) = 0 THEN NULL ELSE
    count(*) FILTER (WHERE label = 0) / (SELECT count(*) FROM q q2 WHERE q2.model = th.model AND label = 0) END AS fpr
FROM th JOIN q ON q.model = th.model AND q.score >= th.threshold GROUP BY th.model, th.threshold"""
TOP_RISKY_TRANSFERS_SQL = """WITH t AS (SELECT txn_id, any_value(isFraud) AS isFraud, any_value(amount) AS amount,
    any_value(type) AS type FROM transfers GROUP BY txn_id),
s AS (SELECT DISTINCT * FROM risk_scores WHERE score IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, txn_id) AS rank FROM s)
SELECT r.model, r.txn_id, CAST(r.rank AS INTEGER) AS rank, r.score, t.amount, t.type, t.isFraud
FROM r LEFT JOIN t USING (txn_id) WHERE r.rank <= 100"""

ALERT_THRESHOLD_BY_MODEL_SQL = f"""WITH {_BASE}, v AS (SELECT model, score, label FROM p WHERE score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT model, score, sum(count(*)) OVER w AS n_alerts, sum(count(*) FILTER (WHERE label = 1)) OVER w AS hits,
      sum(count(*) FILTER (WHERE label = 1)) OVER (PARTITION BY model) AS fraud
      FROM v GROUP BY model, score WINDOW w AS (PARTITION BY model ORDER BY score DESC)),
f AS (SELECT model, min(score) AS threshold FROM r WHERE hits >= 0.5 * n_alerts GROUP BY model)
SELECT m.model, f.threshold, CAST(coalesce(r.n_alerts, 0) AS BIGINT) AS n_alerts, CAST(r.hits / r.n_alerts AS DOUBLE) AS precision,
  CASE WHEN r.fraud > 0 THEN CAST(r.hits / r.fraud AS DOUBLE) END AS recall
FROM (SELECT DISTINCT model FROM risk_scores) m LEFT JOIN f USING (model) LEFT JOIN r ON r.model = f.model AND r.score = f.threshold"""
MODEL_OVERLAP_SQL = f"""WITH {_BASE}, d AS (SELECT txn_id, model, predicted = 1 AS flag, label FROM p WHERE predicted IS NOT NULL)
SELECT a.model AS model_a, b.model AS model_b, CAST(a.label AS INTEGER) AS label, count(*) AS n, count(*) FILTER (WHERE a.flag AND b.flag) AS both_flag,
  count(*) FILTER (WHERE a.flag AND NOT b.flag) AS only_a, count(*) FILTER (WHERE b.flag AND NOT a.flag) AS only_b,
  count(*) FILTER (WHERE NOT a.flag AND NOT b.flag) AS neither
FROM d a JOIN d b ON a.txn_id = b.txn_id AND a.model < b.model GROUP BY ALL"""
