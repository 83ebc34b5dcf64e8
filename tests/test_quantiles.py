"""Exact quantiles and distinct counts that never shuffle the values themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatewise.operators import profile, quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("listed", [0, 100, quantiles.LISTED])
def test_quantiles_equal_numpy(spark, monkeypatch, listed):
    monkeypatch.setattr(quantiles, "LISTED", listed)
    rng = np.random.default_rng(4)
    columns = {"normal": rng.standard_normal(3001), "wide": 10.0 ** rng.uniform(-300, 300, 3001) * rng.choice([-1, 1], 3001),
               "ties": rng.integers(0, 3, 3001) * 1.0, "ids": 10.0 ** 12 + np.arange(3001), "same": np.full(3001, 7.5),
               "ends": np.r_[[-1.7e308, 1.7e308], rng.random(2999)]}
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())], [*columns]).repartition(4)
    got = quantiles.exact_quantiles(rows, {c: F.col(c) for c in columns}, PROBS)
    for name, values in columns.items():
        assert np.allclose(got[name], np.quantile(values, PROBS), rtol=1e-12), name


def test_infinite_missing_and_single_values(spark):
    inf = float("inf")
    rows = spark.createDataFrame([(-inf, None, 5.0), (1.0, None, None), (2.0, None, None), (3.0, None, None), (inf, None, None)],
                                 "a double, none double, one double")
    got = quantiles.exact_quantiles(rows, {c: F.col(c) for c in rows.columns}, [0.25, 0.5, 0.75, 1.0])
    assert got == {"a": [1.0, 2.0, 3.0, inf], "none": [None] * 4, "one": [5.0] * 4}
    assert quantiles.exact_quantiles(rows.limit(0), {"a": F.col("a")}, [0.5]) == {"a": [None]}


def test_only_counts_are_shuffled(spark, monkeypatch):
    """Whatever the number of values, a pass sends at most one row for each slice and task."""
    seen = []
    count = quantiles._count_slices

    def watched(df, values, stretches):
        out = count(df, values, stretches)
        seen.append(sum(map(len, out.values())))
        return out

    monkeypatch.setattr(quantiles, "_count_slices", watched)
    rows = spark.range(200_000).select(F.rand(1).alias("x"))
    quantiles.exact_quantiles(rows, {"x": F.col("x")}, [0.25, 0.5, 0.75])
    assert max(seen) <= 3 * quantiles.SLICES and len(seen) <= 2


@pytest.mark.parametrize("low", [-5, 0, 10 ** 12, -(1 << 63), (1 << 63) - 1001])
def test_distinct_whole_numbers_are_counted_with_bitmaps(spark, low):
    rows = spark.range(1000).select((F.col("id") + F.lit(low)).alias("dense"), (F.col("id") * 1_000_003).alias("sparse"),
                                    (F.col("id") % 7).cast("int").alias("few")).union(
        spark.createDataFrame([(None, 0, 3)], "dense long, sparse long, few int"))
    assert {r.column: r.n_unique for r in profile.distinct_counts(rows).collect()} == {"dense": 1000, "sparse": 1000, "few": 7}
    assert set(profile._dense_counts(rows, rows.columns)) == {"dense", "few"}
