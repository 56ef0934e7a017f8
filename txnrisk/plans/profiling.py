"""Model-table, profiling and splitting jobs over the transfer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import profile as P
from txnrisk.operators.evaluation import binary_auc, with_rates, confusion_cells
from txnrisk.operators.splitting import exact_holdout as exact_holdout_split
from txnrisk.operators.splitting import hash_split, split_summary as summarize_split
from txnrisk.reports import report
from txnrisk.schema import FLAG, KEY, KNOWN_TYPES, LABEL, MEASURES, TRANSFER_FEATURES
from txnrisk.session import run_dir
from txnrisk.sources.tables import model_table, read_table, transfers_once

TRAIN_SALT = 13241
TRAIN_SHARE = 0.8
HOLDOUT_SALT = 0
HOLDOUT_SHARE = 0.1


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfers")


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id, the six features and the label; one row per transaction, NaN measures as NULL."""
    return model_table(_transfers(spark, data_dir))


def load_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model table for training and ranking jobs and return it as written."""
    return write_model_table(spark, data_dir, f"{run_dir(spark, 'model-table')}/rows")


def write_model_table(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Persist the model table for training and ranking jobs; returns the written table."""
    model_rows(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features and the label of every delivered row, values unchanged."""
    return _transfers(spark, data_dir).select(*TRANSFER_FEATURES, LABEL)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row without the category and both account identifiers."""
    return _transfers(spark, data_dir).drop("type", "nameOrig", "nameDest")


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows whose type is exactly 'TRANSFER'."""
    df = _transfers(spark, data_dir)
    return df.where((F.col(LABEL) == 1) & (F.col("type") == "TRANSFER"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transactions with all five measures present, packed into one array."""
    rows = transfers_once(spark, data_dir, [*MEASURES, LABEL]).where(F.col(LABEL).isNotNull())
    for m in MEASURES:
        rows = rows.where(F.col(m).isNotNull() & ~F.isnan(m))
    return rows.select(KEY, F.array(*[F.col(m) for m in MEASURES]).alias("features"), F.col(LABEL).alias("label"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_counts(transfers_once(spark, data_dir, [LABEL]), LABEL)


def category_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_label_counts(transfers_once(spark, data_dir, ["type", LABEL]), "type", LABEL)


def positives_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.positives_by_category(transfers_once(spark, data_dir, ["type", LABEL]), "type", LABEL)


def positive_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.positive_mean(transfers_once(spark, data_dir, ["oldbalanceOrg", LABEL]), "oldbalanceOrg", LABEL)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction types as stored, each once; repeated rows add nothing."""
    return P.distinct_values(_transfers(spark, data_dir), "type")


def majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.majority_class(transfers_once(spark, data_dir, ["type", LABEL]), "type", LABEL)


def class_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows, unlabelled rows, fraud share and mean sender balance of fraud per type."""
    rows = transfers_once(spark, data_dir, ["type", "oldbalanceOrg", LABEL])
    return P.class_balance(rows, "type", LABEL, "oldbalanceOrg")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = transfers_once(spark, data_dir, [*TRANSFER_FEATURES, LABEL])
    return P.missing_value_profile(rows, list(MEASURES), ["type", LABEL])


def validate_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each model-table expectation, as a gate before training."""
    return P.validation_counts(_transfers(spark, data_dir), KEY, LABEL, "type", list(KNOWN_TYPES), list(MEASURES))


def gate_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate before training and ranking: stop when any label is other than 0 or 1,
    else return the validation counts."""
    P.require_binary_labels(_transfers(spark, data_dir), LABEL)
    return validate_model_table(spark, data_dir)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test model tables of the 80:20 keyed split (salt 13241)
    and return the side of every transaction; logs rows and fraud rows per side."""
    out = f"{run_dir(spark, 'train-test')}/rows"
    report("train and test rows", write_train_test(spark, data_dir, out))
    return spark.read.parquet(out).select(KEY, "split")


def write_train_test(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the train and test model tables and return rows and fraud rows per side."""
    rows = hash_split(model_rows(spark, data_dir), KEY, TRAIN_SALT, TRAIN_SHARE)
    rows.write.mode("overwrite").partitionBy("split").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return summarize_split(written, LABEL).where(F.col("split").isNotNull())


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = hash_split(transfers_once(spark, data_dir, [LABEL]), KEY, TRAIN_SALT, TRAIN_SHARE)
    return summarize_split(rows, LABEL)


def exact_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(0.1*n) transactions as 'test', the first by (H(0, txn_id), txn_id)."""
    rows = transfers_once(spark, data_dir, [])
    return exact_holdout_split(rows, KEY, HOLDOUT_SALT, HOLDOUT_SHARE).select(KEY, "split")


def flagged_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule flag isFlaggedFraud judged as a fraud predictor."""
    rows = transfers_once(spark, data_dir, [FLAG, LABEL]).where(F.col(LABEL).isNotNull())
    cells = confusion_cells(rows, [], FLAG, LABEL)
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    out = with_rates(cells).withColumn("roc_auc", binary_auc(tp, fp, tn, fn))
    return out.select("tp", "fp", "tn", "fn", "precision", "recall", "f1", "accuracy", "roc_auc")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over views named after the tables).

_ONCE = "t AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)"
_H = "CAST('0x' || substr(md5('{salt}:' || CAST(txn_id AS VARCHAR)), 1, 8) AS BIGINT)"

CLASS_COUNTS_SQL = f"""WITH {_ONCE}, c AS (SELECT isFraud, count(*) AS n FROM t GROUP BY isFraud)
SELECT isFraud, CAST(n AS BIGINT) AS n,
  CAST((SELECT sum(n) FROM c WHERE isFraud IS NOT NULL) AS BIGINT) AS total,
  CAST((SELECT count(*) FROM c WHERE isFraud IS NOT NULL) AS INTEGER) AS classes FROM c"""
CATEGORY_LABEL_COUNTS_SQL = f"WITH {_ONCE} SELECT type, isFraud, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY ALL"
POSITIVES_BY_CATEGORY_SQL = f"WITH {_ONCE} SELECT type, CAST(count(*) AS BIGINT) AS n_fraud FROM t WHERE isFraud = 1 GROUP BY ALL"
POSITIVE_MEAN_SQL = f"""WITH {_ONCE}, v AS (SELECT CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS x
  FROM t WHERE isFraud = 1) SELECT avg(x) AS mean_oldbalance, CAST(count(x) AS BIGINT) AS n FROM v"""
DISTINCT_VALUES_SQL = "SELECT DISTINCT type FROM transfers"
MAJORITY_CLASS_SQL = f"""WITH {_ONCE}, c AS (SELECT type, isFraud, count(*) AS c FROM t WHERE isFraud IS NOT NULL GROUP BY ALL)
SELECT type, arg_max(isFraud, c * 10 - isFraud) AS majority, CAST(sum(c) AS BIGINT) AS n, CAST(max(c) AS BIGINT) AS n_majority
FROM c GROUP BY type"""
CLASS_BALANCE_REPORT_SQL = f"""WITH {_ONCE} SELECT type, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS n_fraud,
  CAST(count(*) FILTER (WHERE isFraud IS NULL) AS BIGINT) AS n_unlabelled,
  CASE WHEN count(*) FILTER (WHERE isFraud IS NOT NULL) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE isFraud = 1) / count(*) FILTER (WHERE isFraud IS NOT NULL) END AS fraud_share,
  avg(CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END) FILTER (WHERE isFraud = 1) AS mean_oldbalance_fraud
FROM t GROUP BY type"""
SELECT_FEATURES_SQL = "SELECT type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, isFraud FROM transfers"
DROP_COLUMNS_SQL = (
    "SELECT txn_id, step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, isFraud,"
    " isFlaggedFraud, event_time, received_at FROM transfers"
)
FILTER_ROWS_SQL = "SELECT * FROM transfers WHERE isFraud = 1 AND type = 'TRANSFER'"
LOAD_MODEL_TABLE_SQL = f"""WITH {_ONCE} SELECT txn_id, type,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
  CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
  CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
  CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
  CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest, isFraud FROM t"""
ASSEMBLE_FEATURES_SQL = f"""WITH {_ONCE} SELECT txn_id, [amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest] AS features,
  isFraud AS label FROM t WHERE isFraud IS NOT NULL
  AND NOT (amount IS NULL OR isnan(amount) OR oldbalanceOrg IS NULL OR isnan(oldbalanceOrg)
    OR newbalanceOrig IS NULL OR isnan(newbalanceOrig) OR oldbalanceDest IS NULL OR isnan(oldbalanceDest)
    OR newbalanceDest IS NULL OR isnan(newbalanceDest))"""
SPLIT_TRAIN_TEST_SQL = f"""SELECT DISTINCT txn_id,
  CASE WHEN {_H.format(salt=13241)} % 10000 < 8000 THEN 'train' ELSE 'test' END AS split FROM transfers"""
SPLIT_SUMMARY_SQL = f"""WITH {_ONCE}, s AS (SELECT *, CASE WHEN {_H.format(salt=13241)} % 10000 < 8000 THEN 'train' ELSE 'test' END AS split FROM t)
SELECT split, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS n_fraud,
  CAST(count(*) FILTER (WHERE isFraud IS NULL) AS BIGINT) AS n_unlabelled FROM s GROUP BY ROLLUP (split)"""
EXACT_HOLDOUT_SQL = f"""WITH k AS (SELECT DISTINCT txn_id FROM transfers),
r AS (SELECT txn_id, row_number() OVER (ORDER BY {_H.format(salt=0)}, txn_id) AS r FROM k)
SELECT txn_id, CASE WHEN r <= ceil((SELECT count(*) FROM k) / 10) THEN 'test' ELSE 'train' END AS split FROM r"""
FLAGGED_RULE_EVALUATION_SQL = f"""WITH {_ONCE}, c AS (SELECT
  count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) AS tp, count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 0) AS fp,
  count(*) FILTER (WHERE isFlaggedFraud = 0 AND isFraud = 0) AS tn, count(*) FILTER (WHERE isFlaggedFraud = 0 AND isFraud = 1) AS fn
  FROM t WHERE isFraud IS NOT NULL)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
  CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  (tp + tn) / (tp + fp + tn + fn) AS accuracy,
  CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS roc_auc FROM c"""
