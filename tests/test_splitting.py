"""Split laws: exact sizes, disjoint sides, independence from layout."""

import math

from pyspark.sql import functions as F

from txnrisk.operators.splitting import exact_holdout, hash_split, random_split
from txnrisk.plans import ingest, profiling


def test_exact_holdout_size(spark):
    for n in (1, 9, 10, 11, 30, 1234):
        df = spark.range(n).withColumnRenamed("id", "k")
        out = exact_holdout(df, "k", 0, 0.1)
        assert out.where("split = 'test'").count() == math.ceil(n / 10)


def test_exact_holdout_matches_sorted_order(spark, sf_small):
    out = profiling.exact_holdout(spark, sf_small).toPandas()
    assert out.txn_id.is_unique
    assert (out.split == "test").sum() == math.ceil(len(out) / 10)


def test_hash_split_ignores_layout(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/transfers.parquet").select("txn_id")
    a = hash_split(rows, "txn_id", 13241, 0.8).toPandas().drop_duplicates().set_index("txn_id").split
    b = hash_split(rows.repartition(5), "txn_id", 13241, 0.8).toPandas().drop_duplicates().set_index("txn_id").split
    assert (a.sort_index() == b.sort_index()).all()


def test_random_split_laws(spark, sf_mid):
    out = ingest.random_split(spark, sf_mid).toPandas()
    n = len(out)
    train = (out.split == "train").sum()
    assert abs(train - 0.8 * n) <= max(0.01 * n, 3 * math.sqrt(n))
    again = ingest.random_split(spark, sf_mid).toPandas()
    merged = out.merge(again, on=["file_name", "line_no"])
    assert (merged.split_x == merged.split_y).all()


def test_seeded_split_weights(spark):
    df = spark.range(20000).withColumn("f", F.lit("x"))
    out = random_split(df, (0.8, 0.2), 7, order_cols=["id"])
    share = out.where("split = 'train'").count() / 20000
    assert abs(share - 0.8) < 0.02


def test_split_summary_adds_up(spark, sf_mid):
    rows = {r.split: r for r in profiling.split_summary(spark, sf_mid).collect()}
    assert rows["train"].n + rows["test"].n == rows[None].n
    assert rows["train"].n_fraud + rows["test"].n_fraud == rows[None].n_fraud


def test_gate_stops_on_labels_other_than_binary(spark, tmp_path, sf_small):
    import pytest

    assert profiling.gate_model_table(spark, sf_small).count() == 8
    # made up for the test: a transfer labelled 2
    bad = spark.read.parquet(f"{sf_small}/transfers.parquet").limit(3).withColumn("isFraud", F.lit(2))
    folder = tmp_path / "bad"
    bad.write.parquet(str(folder / "transfers.parquet"))
    with pytest.raises(ValueError, match="0 or 1"):
        profiling.gate_model_table(spark, str(folder))
