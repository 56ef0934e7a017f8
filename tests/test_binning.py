"""Quantile cuts and buckets on small built columns, and the block-parallel path."""

import math

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.binning import bucket_of, cuts_for, exact_cuts
from txnrisk.plans import ranking

NAN = float("nan")
CASES = [
    (list(map(float, range(1, 11))), 5, [2.0, 4.0, 6.0, 8.0], [0, 1, 1, 2, 2, 3, 3, 4, 4, 4]),
    ([0.0] * 6 + [1.0, 2.0, 3.0, 4.0], 5, [0.0, 2.0], [1] * 7 + [2, 2, 2]),
    ([7.0] * 4, 5, [7.0], [1] * 4),
    ([1.0, 2.0, 3.0, None], 2, [2.0], [0, 1, 1, -1]),
    ([1.0, 2.0, 3.0, NAN], 2, [2.0], [0, 1, 1, -1]),
    ([None, None], 2, [], [-1, -1]),
]


@pytest.mark.parametrize("values,buckets,cuts,expected", CASES)
def test_cuts_and_buckets(spark, values, buckets, cuts, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double").withColumn("g", F.lit(1))
    got = cuts_for(df, ["g"], "x", buckets).collect()
    assert (got[0].cuts if got else []) == cuts
    with_cuts = df.join(cuts_for(df, ["g"], "x", buckets), "g", "left")
    rows = with_cuts.select("i", bucket_of(F.col("cuts"), F.col("x"), buckets).alias("b")).orderBy("i").collect()
    assert [r.b for r in rows] == expected


def test_blocks_give_the_same_cuts(spark):
    values = [(g, float((i * 7919) % 1000) / 10.0) for g in range(3) for i in range(2000 + 500 * g)]
    df = spark.createDataFrame(values, "g int, x double")
    one = {r.g: r.cuts for r in cuts_for(df, ["g"], "x", 10, blocks=1).collect()}
    many = {r.g: r.cuts for r in cuts_for(df, ["g"], "x", 10, blocks=16).collect()}
    assert one == many


def test_cuts_equal_sorted_values(spark):
    """Many distinct values, one value that half of the rows have, and a NULL group."""
    values = [(None, (i * 7919 % 10007) / 7 - 500) for i in range(6000)]
    values += [(1, 0.0 if i % 2 else float(i * i % 4999)) for i in range(5000)]
    df = spark.createDataFrame(values, "g int, x double").repartition(5)
    got = {r.g: r.cuts for r in cuts_for(df, ["g"], "x", 7).collect()}
    for g in (None, 1):
        v = sorted(x for h, x in values if h == g)
        assert got[g] == sorted({v[-(-k * len(v) // 7) - 1] for k in range(1, 7)})


def test_approx_cuts_rank_error(spark, sf_mid):
    approx = {r.feature: r.cuts for r in ranking.quantile_cuts_approx(spark, sf_mid).collect()}
    values = ranking._measure_values(spark, sf_mid, label_only=False).where("value is not null and not isnan(value)")
    for feature, cuts in approx.items():
        v = sorted(r.value for r in values.where(F.col("feature") == feature).collect())
        n = len(v)
        assert cuts == sorted(set(cuts))
        for c in cuts:
            lo = v.index(c) + 1
            hi = len(v) - v[::-1].index(c)
            assert any(lo - 0.01 * n - 1 <= k * n / 10 <= hi + 0.01 * n + 1 for k in range(1, 10))


def test_ranking_laws(spark, sf_mid):
    gains = ranking.information_gain(spark, sf_mid).collect()
    for r in gains:
        assert 0.0 <= r.gain <= r.entropy + 1e-12
        assert math.isclose(r.gain, r.entropy - r.cond_entropy, abs_tol=1e-12)


def test_approx_ranking_matches_type_gain_and_bounds(spark, sf_mid):
    exact = {r.feature: r for r in ranking.feature_ranking(spark, sf_mid).collect()}
    approx = {r.feature: r for r in ranking.feature_ranking_approx(spark, sf_mid).collect()}
    assert sorted(r.rank for r in approx.values()) == list(range(1, 7))
    # the category has no cuts, so its gain is the same either way
    assert approx["type"].gain == pytest.approx(exact["type"].gain, abs=1e-12)
    entropy = ranking.label_entropy(spark, sf_mid).first().entropy
    for r in approx.values():
        assert 0.0 <= r.gain <= entropy + 1e-12


def test_many_small_groups_do_not_shuffle_a_large_one(spark, capsys):
    large = spark.range(20_000).select(F.lit(-1).cast("long").alias("g"), (F.col("id") % 10_000).cast("double").alias("x"))
    small = spark.range(30_000).select("id", F.explode(F.array(F.lit(1.0), F.lit(2.0))))
    cuts = exact_cuts(large.union(small), ["g"], "x", 2, blocks=1)
    cuts.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    got = {r.g: r.cuts for r in cuts.collect()}
    assert len(got) == 30_001 and got.pop(-1) == [4999.0]
    assert all(c == [1.0] for c in got.values())
