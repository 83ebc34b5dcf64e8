"""Metric operators on small hand-made inputs, and goldens from stored evaluation results."""

import math

import pytest
from pyspark.sql import functions as F

from gatewise.operators import metrics as M


def frame(spark, rows, schema="y int, score double"):
    return spark.createDataFrame(rows, schema).withColumn("g", F.lit("m"))


def expand(spark, cells):
    """(y, pred) rows from confusion counts {(y, pred): n}, built with Spark."""
    parts = [spark.range(n).select(F.lit(y).alias("y"), F.lit(p).alias("pred")) for (y, p), n in cells.items() if n]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("g", F.lit("m"))


def test_auc_and_ap_example(spark):
    df = frame(spark, [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)])
    auc = M.roc_auc(df, ["g"]).first()
    ap = M.average_precision(df, ["g"]).first()
    assert auc["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert (auc["n_pos"], auc["n_neg"]) == (3, 3)
    assert ap["average_precision"] == pytest.approx(0.805556, abs=1e-6)


def test_positive_column_swaps(spark):
    rows = [(1, 0.1, 0.9), (1, 0.2, 0.8), (0, 0.2, 0.8), (1, 0.6, 0.4), (0, 0.7, 0.3), (0, 0.9, 0.1)]
    df = spark.createDataFrame(rows, "y int, p0 double, p1 double").withColumn("g", F.lit("m"))
    first = M.positive_column(df, ["g"]).first()
    swapped = M.positive_column(df.select("g", "y", F.col("p1").alias("p0"), F.col("p0").alias("p1")), ["g"]).first()
    assert first["pos_index"] == 1 and swapped["pos_index"] == 0
    assert first["auc_col1"] == pytest.approx(swapped["auc_col0"])


def test_one_class_gives_nulls_and_no_rows(spark):
    df = frame(spark, [(1, 0.9), (1, 0.2), (1, 0.5)])
    assert M.roc_auc(df, ["g"]).first()["roc_auc"] is None
    assert M.average_precision(df, ["g"]).first()["average_precision"] is None
    assert M.roc_curve(df, ["g"]).count() == 0
    assert M.pr_curve(df, ["g"]).count() == 0
    assert M.threshold_sweep(df, ["g"]).count() == 0


def test_scores_equal_to_a_threshold_are_positive(spark):
    df = frame(spark, [(1, 0.29), (0, 0.57), (1, 0.58), (0, 0.1)])
    sweep = {round(r["threshold"], 2): r for r in M.threshold_sweep(df, ["g"]).collect()}
    assert len(sweep) == 99
    # At t = 0.29 all three scores at or above it count as positive.
    assert sweep[0.29]["recall"] == 1.0 and sweep[0.29]["precision"] == pytest.approx(2 / 3)
    assert sweep[0.57]["precision"] == pytest.approx(0.5)
    assert sweep[0.58]["precision"] == 1.0 and sweep[0.58]["recall"] == 0.5


def test_sweep_equals_brute_force(spark):
    rows = [(i % 3 == 0 and 1 or 0, (i * 37 % 101) / 100.0) for i in range(300)]
    df = frame(spark, rows)
    for r in M.threshold_sweep(df, ["g"]).collect():
        t = r["threshold"]
        tp = sum(1 for y, s in rows if y == 1 and s >= t)
        fp = sum(1 for y, s in rows if y == 0 and s >= t)
        fn = sum(1 for y, s in rows if y == 1 and s < t)
        tn = sum(1 for y, s in rows if y == 0 and s < t)
        assert r["accuracy"] == pytest.approx((tp + tn) / len(rows))
        assert r["precision"] == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)


def test_curves_match_brute_force(spark):
    rows = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.1), (0, 0.1), (1, 0.7), (1, 0.6)]
    df = frame(spark, rows)
    roc = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in M.roc_curve(df, ["g"]).collect())
    assert roc[0] == (0, None, 0.0, 0.0)
    assert roc[-1][2:] == (1.0, 1.0)
    pr = sorted((r["point"], r["threshold"], r["precision"], r["recall"]) for r in M.pr_curve(df, ["g"]).collect())
    assert [p[1] for p in pr[:-1]] == sorted({s for _, s in rows})
    assert pr[-1][1:] == (None, 1.0, 0.0)


GOLDEN = {
    "final": ({(0, 0): 42196, (0, 1): 452, (1, 0): 717, (1, 1): 41930},
              {"accuracy": 0.9862946245383668, "precision_weighted": 0.9863134003101733,
               "f1_weighted": 0.9862944917452622, "precision_macro": 0.9863134357361578}),
    "at_best": ({(0, 0): 41933, (0, 1): 715, (1, 0): 347, (1, 1): 42300},
                {"f1_weighted": 0.9875488631793892, "precision_pos": 0.983377891433221,
                 "recall_pos": 0.9918634370530166}),
    "all_one": ({(0, 1): 42648, (1, 1): 42647},
                {"precision_weighted": 0.24999413802603912, "f1_weighted": 0.3333268200111145,
                 "f1_macro": 0.33333072798611874}),
    "all_zero": ({(0, 0): 42648, (1, 0): 42647},
                 {"f1_weighted": 0.33333984669627886, "precision_pos": 0.0, "recall_pos": 0.0}),
}


@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_goldens_from_stored_results(spark, case):
    cells, expected = GOLDEN[case]
    df = expand(spark, cells)
    row = M.averaged_from_stats(M.class_stats(M.confusion_counts(df, ["g"]), ["g"]), ["g"]).first()
    for key, value in expected.items():
        assert math.isclose(row[key], value, rel_tol=1e-12, abs_tol=1e-12), (case, key)


def test_confusion_matrix_dense_with_empty_row(spark):
    df = expand(spark, {(0, 1): 3, (1, 1): 2})
    cells = {(r["actual"], r["predicted"]): (r["n"], r["row_pct"]) for r in M.confusion_matrix(df, ["g"]).collect()}
    assert cells == {(0, 0): (0, 0.0), (0, 1): (3, 100.0), (1, 0): (0, 0.0), (1, 1): (2, 100.0)}


def test_results_survive_repartitioning(spark):
    rows = [(i % 2, ((i * 7919) % 1000) / 1000.0) for i in range(2000)]
    df = frame(spark, rows)
    a = M.roc_auc(df, ["g"]).first()["roc_auc"]
    b = M.roc_auc(df.repartition(13), ["g"]).first()["roc_auc"]
    assert a == pytest.approx(b, abs=1e-12)


def test_approx_auc_is_close(spark):
    rows = [(i % 2, ((i * 7919) % 10007) / 10007.0 * (0.7 if i % 2 == 0 else 1.0)) for i in range(5000)]
    df = frame(spark, rows)
    exact = M.roc_auc(df, ["g"]).first()["roc_auc"]
    approx = M.approx_roc_auc(df, ["g"]).first()["roc_auc_approx"]
    assert abs(exact - approx) <= max(0.005, 0.01 * exact)
