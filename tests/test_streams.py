"""Streaming jobs end where the batch jobs are, and restart from their checkpoints."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same
from txnrisk.plans import scores, trees
from txnrisk.schema import LABEL, TRANSFER_SPEC
from txnrisk.operators.tree import TreeModel
from txnrisk.streaming import jobs
from txnrisk.streaming.feed import read_feed


def _feed_folder(spark, sf, tmp_path, name="transfers", parts=3):
    """The table split into ``parts`` files in arrival order, as a feed folder."""
    folder = tmp_path / f"{name}-feed"
    df = spark.read.parquet(f"{sf}/{name}.parquet")
    order = "received_at" if name == "transfers" else "scored_at"
    numbered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, "txn_id")) - 1)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        part = numbered.where(F.col("_part") == i).drop("_part").coalesce(1).sortWithinPartitions(order)
        part.write.parquet(str(tmp_path / f"{name}-part{i}"))
    return folder


def _stage(tmp_path, name, folder, i):
    src = tmp_path / f"{name}-part{i}"
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            shutil.copy(src / f, folder / f"part{i}-{f}")


def test_scoring_stream_equals_batch_and_restarts(spark, sf_small, tmp_path):
    folder = _feed_folder(spark, sf_small, tmp_path)
    model = TreeModel.from_table(spark.read.parquet(f"{sf_small}/tree_nodes.parquet"), TRANSFER_SPEC, "b10_n400_d12")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _stage(tmp_path, "transfers", folder, 0)
    jobs.run_scoring(read_feed(spark, str(folder), files_per_trigger=1), model, out, ck)
    first = spark.read.parquet(out).count()
    for i in (1, 2):
        _stage(tmp_path, "transfers", folder, i)
    jobs.run_scoring(read_feed(spark, str(folder), files_per_trigger=1), model, out, ck)
    got = spark.read.parquet(out)
    assert 0 < first < got.count()
    want = trees.tree_predict(spark, sf_small)
    events = spark.read.parquet(f"{sf_small}/transfers.parquet").select("txn_id", "event_time").dropDuplicates(["txn_id"])
    assert_same(got.toPandas(), want.join(events, "txn_id").toPandas())


def test_hourly_counts_stream_equals_batch(spark, sf_small, tmp_path):
    folder = _feed_folder(spark, sf_small, tmp_path)
    out, ck = str(tmp_path / "hourly"), str(tmp_path / "hourly-ck")
    for i in range(3):
        _stage(tmp_path, "transfers", folder, i)
        jobs.run_hourly_counts(read_feed(spark, str(folder), files_per_trigger=1), out, ck)
    got = jobs.latest_counts(spark.read.parquet(out)).toPandas()
    rows = spark.read.parquet(f"{sf_small}/transfers.parquet").dropDuplicates(["txn_id"])
    want = rows.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(LABEL) == 1).alias("n_fraud"),
        F.count_if(F.col("isFlaggedFraud") == 1).alias("n_flagged"),
    )
    assert_same(got, want.toPandas())


def test_model_metrics_stream_equals_batch(spark, sf_small, tmp_path):
    folder = _feed_folder(spark, sf_small, tmp_path, "risk_scores")
    labels = spark.read.parquet(f"{sf_small}/transfers.parquet").select("txn_id", LABEL).dropDuplicates(["txn_id"])
    labels = labels.where(F.col(LABEL).isNotNull())
    out, ck = str(tmp_path / "cells"), str(tmp_path / "cells-ck")
    for i in range(3):
        _stage(tmp_path, "risk_scores", folder, i)
        jobs.run_model_cells(read_feed(spark, str(folder), files_per_trigger=1), labels, out, ck)
    assert_same(spark.read.parquet(out).toPandas(), scores.confusion_cells(spark, sf_small).toPandas())


@pytest.mark.parametrize("job", [jobs.stream_hourly_fraud_counts, jobs.stream_model_metrics, jobs.stream_score_transfers])
def test_tables_may_be_folders_of_files(spark, sf_small, tmp_path, job):
    for name in ("transfers", "risk_scores", "tree_nodes"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got, want = job(spark, str(tmp_path)), job(spark, sf_small)
    assert want.count() > 0
    assert_same(got.toPandas(), want.toPandas())
