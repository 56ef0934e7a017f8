"""Steps of the registered jobs besides their result, and inputs with missing keys."""

import datetime
import logging

import pytest
from pyspark.sql import functions as F

from tests.test_grouped_gain import _gains
from txnrisk.operators import tree
from txnrisk.operators.gain import bin_features, gains
from txnrisk.operators.profile import missing_value_profile
from txnrisk.plans import profiling, ranking, scores, trees
from txnrisk.schema import MEASURES, TRANSFER_SPEC
from txnrisk.sources.csv_upload import read_csv_files
from txnrisk.streaming import jobs
from txnrisk.streaming.feed import read_feed


def test_csv_columns_follow_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("step,type,amount\n1,PAYMENT,2.5\n2,DEBIT,3\n")
    (tmp_path / "b %2F.csv").write_text("amount,step,type,channel\r\n7,3,CASH_IN,web\r\n")
    rows = read_csv_files(spark, str(tmp_path)).select("step", "type", "amount", "channel").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "PAYMENT", 2.5, None), (2, "DEBIT", 3.0, None), (3, "CASH_IN", 7.0, "web")]


def test_late_scores_count(spark, tmp_path):
    at = lambda hour: datetime.datetime(2026, 3, 2, hour)
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "txn_id long, isFraud int")
    schema = "txn_id long, model string, score double, predicted int, scored_at timestamp"
    feed = tmp_path / "feed"
    for rows in ([(1, "m", 0.9, 1, at(20)), (2, "m", 0.1, 0, at(21))], [(3, "m", 0.8, 1, at(2)), (1, "m", 0.9, 1, at(20))]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(feed))
        jobs.run_model_cells(read_feed(spark, str(feed)), labels, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [("m", 2, 0, 1, 0)]


@pytest.mark.parametrize("blocks", [None, 5])
def test_missing_group_keys_are_a_group(spark, blocks):
    rows = [(None if i % 3 == 0 else "A", float(i * 37 % 50), i % 2 if i % 5 else 1) for i in range(200)]
    df = spark.createDataFrame([(k, *[v + d for d in range(len(MEASURES))], y) for k, v, y in rows], ["kind", *MEASURES, "isFraud"]).withColumn("type", F.lit("A"))
    got = gains(bin_features(df, ["kind"], TRANSFER_SPEC, blocks=blocks).stats, ["kind"], "isFraud").toPandas()
    data = df.toPandas()
    for key, part in data.groupby(data["kind"].fillna("none")):
        mine = got[got["kind"].fillna("none") == key].set_index("feature")
        for feature, gain in _gains(part, MEASURES).items():
            assert mine.loc[feature, "gain"] == pytest.approx(gain, abs=1e-9)


def test_jobs_report_and_write(spark, sf_small, caplog):
    caplog.set_level(logging.INFO, "txnrisk")
    scored = trees.tree_predict(spark, sf_small)
    assert "tree-scores" in scored.inputFiles()[0]
    scores.drop_unscored(spark, sf_small)
    profiling.split_train_test(spark, sf_small)
    for name in ("scored rows", "unscored rows", "train and test rows"):
        assert name in caplog.text


def test_ranking_stops_on_other_labels(spark, sf_small, tmp_path):
    bad = spark.read.parquet(f"{sf_small}/transfers.parquet").withColumn("isFraud", F.lit(3))
    bad.write.parquet(str(tmp_path / "transfers.parquet"))
    with pytest.raises(ValueError):
        ranking.feature_ranking(spark, str(tmp_path))


def test_stopped_training_continues(spark, sf_small, monkeypatch):
    params = tree.TreeParams(buckets=4, max_depth=3, max_nodes=60)
    saved, levels = tree._save_level, []

    def stop_after_first(spark, path, level, *rest):
        saved(spark, path, level, *rest)
        levels.append(level)
        if len(levels) == 1:
            raise KeyboardInterrupt

    monkeypatch.setattr(tree, "_save_level", stop_after_first)
    with pytest.raises(KeyboardInterrupt):
        trees.fit_main_tree(spark, sf_small, 0.7, params)
    trees.fit_main_tree(spark, sf_small, 0.7, params)
    assert levels[0] == 0 and 0 not in levels[1:]


def test_profile_counts_each_column_on_its_own(spark, capsys):
    nan = float("nan")
    rows = [("a", 0.0, 1), ("a", -0.0, 0), ("b", nan, None), (None, None, 0), ("b", 2.5, 0)]
    out = missing_value_profile(spark.createDataFrame(rows, "kind string, x double, y int"), ["x"], ["kind", "y"])
    out.explain()
    assert "Expand" not in capsys.readouterr().out
    assert [tuple(r) for r in out.collect()] == [("kind", 1, 0, 0, 2), ("x", 1, 1, 2, 2), ("y", 1, 0, 3, 2)]
