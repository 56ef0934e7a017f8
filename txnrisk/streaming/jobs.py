"""Streaming jobs over the transfer feed and the score feed.

Each job has a builder that turns a streaming DataFrame into the result
stream, and a runner that writes it with a checkpoint so that a restart
continues where the last run stopped without losing or repeating rows.
Re-deliveries are removed with a watermark on event time, so deduplication
state stays bounded: a copy can only arrive while its original is within the
lateness bound, and no row within that bound is dropped.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.tree import TreeModel
from txnrisk.schema import FLAG, KEY, LABEL, TRANSFER_SPEC
from txnrisk.session import run_dir
from txnrisk.sources.tables import read_table, transfers_once
from txnrisk.streaming.feed import run_to_end, table_feed

LATENESS = "72 hours"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
STORED_TREE = "b10_n400_d12"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep the keys they have seen on disk, not in executor memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def once_per_transaction(feed: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Drop re-deliveries of a txn_id that arrive within ``lateness`` of its event time."""
    return feed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark([KEY])


# --- scoring --------------------------------------------------------------


def scored_transfer_stream(feed: DataFrame, model: TreeModel, lateness: str = LATENESS) -> DataFrame:
    scored = model.transform(once_per_transaction(feed, lateness))
    return scored.select(KEY, "event_time", "path", "prediction", "score")


def run_scoring(feed: DataFrame, model: TreeModel, out_dir: str, checkpoint: str) -> None:
    with state_on_disk(feed.sparkSession):
        query = (
            scored_transfer_stream(feed, model)
            .writeStream.format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(query)


def stream_score_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transfer feed with the stored tree; each transaction is written once."""
    model = TreeModel.from_table(read_table(spark, data_dir, "tree_nodes"), TRANSFER_SPEC, STORED_TREE)
    base = run_dir(spark, "stream-score")
    run_scoring(table_feed(spark, data_dir, "transfers"), model, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


# --- hourly counts --------------------------------------------------------


def hourly_count_stream(feed: DataFrame, lateness: str = LATENESS) -> DataFrame:
    rows = once_per_transaction(feed, lateness)
    return rows.groupBy(F.window("event_time", "1 hour").alias("w"), "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(LABEL) == 1).alias("n_fraud"),
        F.count_if(F.col(FLAG) == 1).alias("n_flagged"),
    ).select(F.col("w.start").alias("window_start"), "type", "n", "n_fraud", "n_flagged")


def run_hourly_counts(feed: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Emit updated windows; each micro-batch lands in its own folder, replaced on replay."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    with state_on_disk(feed.sparkSession):
        query = (
            hourly_count_stream(feed)
            .writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(query)


def latest_counts(updates: DataFrame) -> DataFrame:
    """Current count per (window_start, type): the row of the latest batch that updated it."""
    latest = updates.groupBy("window_start", "type").agg(
        F.max_by(F.struct("n", "n_fraud", "n_flagged"), "batch_id").alias("c")
    )
    return latest.select("window_start", "type", "c.n", "c.n_fraud", "c.n_flagged")


def stream_hourly_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour, per-type transfer, fraud and flag counts kept by a stream over the feed."""
    base = run_dir(spark, "stream-hourly")
    run_hourly_counts(table_feed(spark, data_dir, "transfers"), f"{base}/out", f"{base}/checkpoint")
    return latest_counts(spark.read.parquet(f"{base}/out"))


# --- model metrics --------------------------------------------------------


def model_cells_stream(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion cells per model from a score stream joined to static labels.

    Scores may arrive at any time, so repeats are recognised without a watermark
    and no score is dropped for being late.
    """
    once = scores.dropDuplicates(["model", KEY, "scored_at"])
    joined = once.join(labels, KEY).where(F.col("predicted").isNotNull())
    p, y = F.col("predicted") == 1, F.col(LABEL) == 1
    return joined.groupBy("model").agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & ~y).alias("tn"),
        F.count_if(~p & y).alias("fn"),
    )


def run_model_cells(scores: DataFrame, labels: DataFrame, out_dir: str, checkpoint: str) -> None:
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    with state_on_disk(scores.sparkSession):
        query = (
            model_cells_stream(scores, labels)
            .writeStream.outputMode("complete")
            .foreachBatch(replace)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(query)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells per scoring model, kept current as score rows stream in."""
    labels = transfers_once(spark, data_dir, [LABEL]).where(F.col(LABEL).isNotNull())
    base = run_dir(spark, "stream-metrics")
    run_model_cells(table_feed(spark, data_dir, "risk_scores"), labels, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the final result of each stream equals a batch query.

STREAM_HOURLY_FRAUD_COUNTS_SQL = """WITH t AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, type, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS n_fraud,
  CAST(count(*) FILTER (WHERE isFlaggedFraud = 1) AS BIGINT) AS n_flagged FROM t GROUP BY ALL"""
STREAM_MODEL_METRICS_SQL = """WITH t AS (SELECT txn_id, any_value(isFraud) AS isFraud FROM transfers GROUP BY txn_id),
p AS (SELECT s.*, t.isFraud AS label FROM (SELECT DISTINCT * FROM risk_scores) s JOIN t USING (txn_id)
      WHERE t.isFraud IS NOT NULL AND s.predicted IS NOT NULL)
SELECT model, CAST(count(*) FILTER (WHERE predicted = 1 AND label = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE predicted = 1 AND label = 0) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE predicted = 0 AND label = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE predicted = 0 AND label = 1) AS BIGINT) AS fn FROM p GROUP BY model"""
