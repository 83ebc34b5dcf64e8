"""Ordered buckets: they follow the order of values and keep close values apart."""

import numpy as np
from pyspark.sql import functions as F

from gatewise.functions import ordering
from gatewise.functions.ordering import value_bucket
from gatewise.operators.metrics import approx_roc_auc, roc_auc, roc_curve


def test_buckets_follow_the_order_of_values(spark):
    rng = np.random.default_rng(1)
    near = 10.0 ** rng.uniform(-20, 0, 500)
    values = np.unique(np.concatenate([near, 1 - near, 1 + near, -near, 1e9 * near, [0, 0.5, 1, 5e-324, 1e308, np.inf, -np.inf]]))
    rows = spark.createDataFrame([(float(v),) for v in values], "v double")
    buckets = [r.b for r in rows.select("v", value_bucket("v").alias("b")).orderBy("v").collect()]
    assert buckets == sorted(buckets)


def test_confident_scores_fill_many_buckets(spark):
    close = spark.range(10_000).select((1 - (F.col("id") + 1) * 1e-9).alias("v"))
    assert close.select(value_bucket("v")).distinct().count() > 5_000


def test_approximate_auc_of_tiny_scores(spark):
    rows = spark.range(4000).select(F.lit(1).alias("m"), (F.rand(3) * 1e-7).alias("score"), F.rand(4).alias("u")) \
        .select("m", "score", (F.col("u") < F.col("score") * 1e7).cast("int").alias("y")).cache()
    exact, approx = roc_auc(rows, ["m"]).first().roc_auc, approx_roc_auc(rows, ["m"]).first().roc_auc_approx
    rows.unpersist()
    assert 0.7 < exact < 0.95 and abs(exact - approx) < 0.005


def test_scores_close_together_are_dealt_out_evenly(spark, monkeypatch):
    close = spark.range(20_000).select(F.lit(1).alias("m"), (0.5 + F.rand(5) * 1e-4).alias("score"),
                                       (F.col("id") % 3 == 0).cast("int").alias("y")).cache()
    whole, curve = roc_auc(close, ["m"]).first(), sorted(map(str, roc_curve(close, ["m"]).collect()))
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 500)
    sizes = [r["count"] for r in ordering.with_balanced_buckets(close, "score", "b").groupBy("b").count().collect()]
    assert len(sizes) == 40 and max(sizes) <= 2 * 500
    again = roc_auc(close, ["m"]).first()
    assert abs(whole.roc_auc - again.roc_auc) < 1e-12 and curve == sorted(map(str, roc_curve(close, ["m"]).collect()))
    close.unpersist()


def test_random_ranks_take_more_slices_for_more_rows(spark, monkeypatch):
    rows = spark.range(5_000)
    ranks = lambda: {r.id: r["rank"] for r in ordering.random_rank(rows, [], ["id"], 1, 5_000).collect()}
    one = ranks()
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 100)
    assert sorted(one.values()) == list(range(1, 5_001)) and sorted(ranks().values()) == sorted(one.values())
