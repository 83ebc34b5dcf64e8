"""Profiling, correlation and distribution operators on small hand-made inputs."""

import math

import numpy as np
import pandas as pd
import pytest

from gatewise.operators import correlation as C
from gatewise.operators import distribution as D
from gatewise.operators import profile as P
from gatewise.operators import trials as T


def test_describe_numeric_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),)], "x double")
    r = P.describe_numeric(df).first()
    assert (r["count"], r["mean"], r["p25"], r["p50"], r["p75"]) == (4, 2.5, 1.75, 2.5, 3.25)
    assert r["std"] == pytest.approx(1.290994, abs=1e-6)


def test_describe_categorical_example(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,), ("b",)], "s string")
    r = P.describe_categorical(df).first()
    assert (r["count"], r["unique"], r["top"], r["freq"]) == (4, 2, "a", 2)


def test_correlation_example_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 5.0, 7.0), (4.0, 9.0, 7.0),
                                (float("nan"), 10.0, 7.0)], "x double, y double, k double")
    cells = {(r["a"], r["b"]): (r["n"], r["r"]) for r in C.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert cells[("x", "y")][0] == 4 and cells[("x", "y")][1] == pytest.approx(0.964764, abs=1e-6)
    assert cells[("x", "x")][1] == 1.0
    assert all(cells[(a, "k")][1] is None for a in ("x", "y", "k"))


def test_p_value_example():
    p = C.t_test_p_value(pd.Series([0.5]), pd.Series([12]))
    assert p[0] == pytest.approx(0.097855, abs=1e-6)


def test_correlation_matches_pandas(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=400)
    data = pd.DataFrame({"a": a, "b": a * 2 + rng.normal(size=400), "c": rng.normal(size=400) * 1e6 + 5e9})
    data.loc[::7, "b"] = np.nan
    cells = {(r["a"], r["b"]): r["r"] for r in C.correlation_matrix(spark.createDataFrame(data), ["a", "b", "c"]).collect()}
    expected = data.corr()
    for x in "abc":
        for y in "abc":
            assert cells[(x, y)] == pytest.approx(expected.loc[x, y], abs=1e-9)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "v double")
    bins = {r["bin"]: r["n"] for r in D.histograms(df, ["v"], 4).collect()}
    assert bins == {0: 1, 1: 0, 2: 1, 3: 1}


def test_kernel_density_integrates_to_one(spark):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame(pd.DataFrame({"v": rng.normal(size=500)}))
    pts = sorted((r["x"], r["density"]) for r in D.kernel_density(df, ["v"], 200).collect())
    area = sum((pts[i + 1][0] - pts[i][0]) * (pts[i + 1][1] + pts[i][1]) / 2 for i in range(len(pts) - 1))
    assert area == pytest.approx(1.0, abs=0.01)


def test_rank_trials_example(spark):
    values = [0.980386, 0.969072, 0.988112, 0.981722, 0.984442]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "study_name string, trial_number int, value double")
    best = [r["trial_number"] for r in T.rank_trials(df).collect() if r["is_best"]]
    assert best == [2]


def test_empty_profile_raises(spark):
    df = spark.createDataFrame([], "x double")
    with pytest.raises(P.EmptyInputError):
        P.profile(df)
    with pytest.raises(P.EmptyInputError):
        P.table_overview(df)


def test_kernel_density_equals_the_sum_over_single_values(spark):
    import numpy as np
    rng = np.random.default_rng(8)
    values = np.r_[rng.standard_normal(2000), rng.standard_t(2, 500) * 3, [40.0, -60.0]]
    got = D.kernel_density(spark.createDataFrame([(float(v), 1.0) for v in values], "v double, same double"), ["v", "same"]).collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    assert len(got) == 200
    for r in got:
        want = np.exp(-0.5 * ((r.x - values) / h) ** 2).sum() / (len(values) * h * np.sqrt(2 * np.pi))
        assert np.isclose(r.density, want, rtol=1e-9, atol=1e-100)
