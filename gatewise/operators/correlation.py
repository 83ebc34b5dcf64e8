"""Pairwise Pearson correlation on pairwise-complete rows, its significance and
the reports built on it.

For d columns there are d^2 pairs; one aggregate expression per pair and
statistic would not fit generated code for 31 columns. Instead each task
accumulates masked Gram matrices over its Arrow batches with NumPy and emits
one row per pair; only those d^2 rows per task are shuffled and summed.
Values are shifted by the column means first, so the sums do not cancel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewise.functions.columns import nan_to_null

PAIR_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("sa", T.DoubleType()), T.StructField("sb", T.DoubleType()),
    T.StructField("saa", T.DoubleType()), T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType()),
    T.StructField("min_a", T.DoubleType()), T.StructField("max_a", T.DoubleType()),
    T.StructField("min_b", T.DoubleType()), T.StructField("max_b", T.DoubleType()),
])


def _pair_sums(columns: list[str], shift: np.ndarray):
    d = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((d, d))
        sa = np.zeros((d, d))
        saa = np.zeros((d, d))
        sab = np.zeros((d, d))
        mn = np.full((d, d), np.inf)
        mx = np.full((d, d), -np.inf)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for c in columns])
            present = ~np.isnan(x)
            m = present.astype(np.float64)
            xs = np.where(present, x - shift, 0.0)
            n += m.T @ m
            sa += xs.T @ m            # [a, b]: sum of a over rows where a and b are present
            saa += (xs * xs).T @ m
            sab += xs.T @ xs
            for b in range(d):
                rows = present[:, b]
                if not rows.any():
                    continue
                both = present[rows]
                mn[:, b] = np.minimum(mn[:, b], np.where(both, x[rows], np.inf).min(axis=0))
                mx[:, b] = np.maximum(mx[:, b], np.where(both, x[rows], -np.inf).max(axis=0))
        ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        ii, jj = ii.ravel(), jj.ravel()
        out = pd.DataFrame({
            "i": ii.astype(np.int32), "j": jj.astype(np.int32), "n": n.ravel().astype(np.int64),
            "sa": sa.ravel(), "sb": sa.T.ravel(), "saa": saa.ravel(), "sbb": saa.T.ravel(), "sab": sab.ravel(),
            "min_a": mn.ravel(), "max_a": mx.ravel(), "min_b": mn.T.ravel(), "max_b": mx.T.ravel()})
        yield pa.RecordBatch.from_pandas(out, preserve_index=False)

    return run


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(a, b, n, r) for every ordered pair, diagonal included.

    n counts rows where both values are present (neither NULL nor NaN); r is
    NULL when n < 2 or either column is constant over those rows.
    """
    columns = list(columns)
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    means = clean.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shift = np.array([means[c] if means[c] is not None else 0.0 for c in columns])
    sums = clean.mapInArrow(_pair_sums(columns, shift), PAIR_SCHEMA).groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("sb").alias("sb"), F.sum("saa").alias("saa"),
        F.sum("sbb").alias("sbb"), F.sum("sab").alias("sab"), F.min("min_a").alias("min_a"),
        F.max("max_a").alias("max_a"), F.min("min_b").alias("min_b"), F.max("max_b").alias("max_b"))
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    defined = (F.col("n") >= 2) & (F.col("max_a") > F.col("min_a")) & (F.col("max_b") > F.col("min_b"))
    r = F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)) \
        .when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(va * vb))))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "pos int, name string")
    a = names.select(F.col("pos").alias("i"), F.col("name").alias("a"))
    b = names.select(F.col("pos").alias("j"), F.col("name").alias("b"))
    return sums.select("i", "j", F.col("n").cast("long").alias("n"), r.alias("r")) \
        .join(a, "i").join(b, "j").select("a", "b", "n", "r", "i", "j")


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def regularized_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays, by the continued fraction on the side where it converges."""
    x = np.asarray(x, dtype=np.float64)
    a = np.asarray(a, dtype=np.float64)
    b = np.asarray(b, dtype=np.float64)
    out = np.zeros_like(x)
    inner = (x > 0) & (x < 1)
    out[x >= 1] = 1.0
    if inner.any():
        xi, ai, bi = x[inner], a[inner], b[inner]
        lbeta = np.array([math.lgamma(p + q) - math.lgamma(p) - math.lgamma(q) for p, q in zip(ai, bi)])
        front = np.exp(lbeta + ai * np.log(xi) + bi * np.log1p(-xi))
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.where(direct, front * _betacf(ai, bi, xi) / ai,
                       1.0 - front * _betacf(bi, ai, 1.0 - xi) / bi)
        out[inner] = res
    return out


def t_test_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    """Two-sided p-value of a Pearson r on n rows: I_(1 - r^2)((n - 2) / 2, 1 / 2)."""
    rv = r.to_numpy(dtype=np.float64, na_value=np.nan)
    nv = n.to_numpy(dtype=np.float64, na_value=np.nan)
    ok = ~np.isnan(rv) & ~np.isnan(nv) & (nv >= 3)
    p = np.full(rv.shape, np.nan)
    if ok.any():
        x = np.clip(1.0 - rv[ok] ** 2, 0.0, 1.0)
        p[ok] = np.clip(regularized_beta(x, (nv[ok] - 2.0) / 2.0, np.full(x.shape, 0.5)), 0.0, 1.0)
    return pd.Series(p)


@F.pandas_udf(T.DoubleType())
def _p_value_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    return t_test_p_value(r, n)


def correlation_significance(corr: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add the two-sided p-value (0 on the diagonal) and ``significant`` (p <= alpha).

    Runs on the d^2-row correlation table, never on data rows.
    """
    p = F.when(F.col("r").isNull() | (F.col("n") < 3), F.lit(None).cast("double")) \
        .when(F.col("i") == F.col("j"), F.lit(0.0)).otherwise(_p_value_udf("r", "n"))
    return corr.withColumn("p", p).withColumn("significant", F.when(F.col("p").isNotNull(), F.col("p") <= alpha))


def high_correlations(corr: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(rank, a, b, r, i, j): unordered pairs (a before b) with |r| >= threshold, strongest first."""
    strong = corr.filter((F.col("i") < F.col("j")) & F.col("r").isNotNull() & (F.abs("r") >= threshold))
    # At most d (d - 1) / 2 rows: a global window over them is small.
    order = Window.orderBy(F.abs("r").desc(), "i", "j")
    return strong.withColumn("rank", F.row_number().over(order).cast("int"))


def classify_correlations(corr: DataFrame, threshold: float = 0.7) -> DataFrame:
    """High correlations labelled by strength and direction."""
    hi = high_correlations(corr, threshold)
    strength = (F.when(F.abs("r") >= 0.9, "Very Strong").when(F.abs("r") >= 0.7, "Strong")
                .when(F.abs("r") >= 0.5, "Moderate").otherwise("Weak"))
    direction = F.when(F.col("r") > 0, "Positive").otherwise("Negative")
    return hi.select("rank", F.col("a").alias("feature_1"), F.col("b").alias("feature_2"),
                     F.col("r").alias("correlation"), strength.alias("strength"), direction.alias("direction"))


def top_variance(df: DataFrame, columns: Sequence[str], k: int = 8) -> DataFrame:
    """(rank, column, variance): the k columns of highest sample variance; ties by column position."""
    columns = list(columns)
    wide = df.agg(*[F.var_samp(nan_to_null(F.col(c).cast("double"))).alias(c) for c in columns])
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"),
                                                   F.col(f"`{c}`").alias("variance"))
                                          for i, c in enumerate(columns)]))).filter(F.col("variance").isNotNull())
    order = Window.orderBy(F.col("variance").desc(), "pos")
    return long.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k) \
        .select("rank", "column", "variance")


def rank_by_label_correlation(df: DataFrame, candidates: Sequence[str], label: str, k: int = 12) -> DataFrame:
    """(rank, column, r): the k candidates most correlated (in absolute value) with the label.

    Undefined correlations rank last; ties go to the earlier column.
    """
    candidates = list(candidates)
    corr = correlation_matrix(df, [*candidates, label])
    with_label = corr.filter((F.col("b") == label) & (F.col("a") != label))
    order = Window.orderBy(F.col("r").isNull(), F.abs("r").desc(), "i")
    return with_label.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k) \
        .select("rank", F.col("a").alias("column"), "r")
