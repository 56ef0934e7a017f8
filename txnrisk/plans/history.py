"""Behaviour of accounts as features for fraud models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.history import account_history
from txnrisk.session import run_dir
from txnrisk.sources.tables import transfers_once


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each transfer's sender and receiver activity of the 24 hours before it."""
    transfers = transfers_once(spark, data_dir, ["event_time", "nameOrig", "nameDest", "amount"])
    out = f"{run_dir(spark, 'account-history')}/rows"
    account_history(transfers).write.parquet(out)
    return spark.read.parquet(out)


ACCOUNT_HISTORY_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT txn_id, event_time, nameOrig, nameDest,
             CAST(CASE WHEN isnan(amount) THEN 0 ELSE coalesce(amount, 0) END AS DECIMAL(20, 4)) AS a FROM transfers)
SELECT txn_id, count(*) OVER s AS sender_n, CAST(round(coalesce(sum(a) OVER s, 0), 2) AS DOUBLE) AS sender_amount,
  CASE WHEN nameDest IS NOT NULL THEN count(*) OVER r END AS receiver_n,
  CASE WHEN nameDest IS NOT NULL THEN CAST(round(coalesce(sum(a) OVER r, 0), 2) AS DOUBLE) END AS receiver_amount,
  CASE WHEN nameDest IS NOT NULL THEN event_time = min(event_time) OVER (PARTITION BY nameOrig, nameDest) END AS new_pair
FROM t
WINDOW s AS (PARTITION BY nameOrig ORDER BY event_time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  r AS (PARTITION BY nameDest ORDER BY event_time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
