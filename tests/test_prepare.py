"""Exact splits, samples and batches, scaling, class weights and transaction cleaning."""

import math

import pytest
from pyspark.sql import functions as F

from gatewise.operators import prepare as R
from gatewise.operators import transactions as X
from gatewise.plans import preparation


def labelled(spark, counts):
    rows = [(i * 1000 + k, c) for c, n in counts.items() for k in range(n) for i in [c + 1]]
    return spark.createDataFrame(rows, "id long, Class int")


def test_split_sizes_of_stored_run():
    quotas = R.split_quotas({0: 284315, 1: 284315})
    sizes = {s: sum(q[s] for q in quotas.values()) for s in ("train", "val", "test")}
    assert sizes == {"train": 398040, "val": 85295, "test": 85295}


def test_split_is_exact_disjoint_and_partition_independent(spark):
    df = labelled(spark, {0: 700, 1: 300})
    a = R.stratified_split(df, "Class", "id")
    b = R.stratified_split(df.repartition(7), "Class", "id")
    rows_a = {(r["id"], r["split"]) for r in a.collect()}
    rows_b = {(r["id"], r["split"]) for r in b.collect()}
    assert rows_a == rows_b and len(rows_a) == 1000
    quotas = R.split_quotas({0: 700, 1: 300})
    got = {}
    for r in a.collect():
        got[(r["Class"], r["split"])] = got.get((r["Class"], r["split"]), 0) + 1
    for c, q in quotas.items():
        for s, n in q.items():
            assert got.get((c, s), 0) == n


def test_sample_sizes_round_half_to_even(spark):
    df = labelled(spark, {0: 1, 1: 3, 2: 5, 3: 7})
    got = {r["Class"]: r["count"] for r in R.stratified_sample(df, "Class", "id", 0.5).groupBy("Class").count().collect()}
    assert {c: got.get(c, 0) for c in range(4)} == {0: 0, 1: 2, 2: 2, 3: 4}


def test_class_weights_example(spark):
    df = labelled(spark, {0: 8, 1: 2})
    w = {r["Class"]: r["weight"] for r in R.class_weights(df, "Class").collect()}
    assert w == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}


def test_batches_are_full_except_last(spark):
    df = spark.range(1000).withColumnRenamed("id", "id")
    sizes = sorted((r["batch"], r["count"]) for r in R.assign_batches(df, "id", 64).groupBy("batch").count().collect())
    assert [b for b, _ in sizes] == list(range(math.ceil(1000 / 64)))
    assert all(n == 64 for _, n in sizes[:-1]) and sizes[-1][1] == 1000 - 64 * 15


def test_minmax_constant_and_out_of_range(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (float("nan"), 5.0)], "a double, k double")
    fitted = [(r["feature"], r["min"], r["max"]) for r in R.fit_minmax(df, ["a", "k"]).collect()]
    assert fitted == [("a", 1.0, 2.0), ("k", 5.0, 5.0)]
    new = spark.createDataFrame([(3.0, 5.0), (None, 4.0)], "a double, k double")
    out = R.apply_minmax(new, fitted).collect()
    assert out[0]["a"] == 2.0 and out[0]["k"] == 0.0 and out[1]["a"] is None


def test_upsert_is_idempotent_and_merges_deliveries(spark, small_dir):
    from gatewise.sources.tables import read_table
    raw = read_table(spark, small_dir, "card_txns")
    once, _ = X.upsert_transactions(raw)
    first = raw.filter(F.col("ingested_at") < F.lit("2026-03-08").cast("timestamp"))
    rest = raw.filter(F.col("ingested_at") >= F.lit("2026-03-08").cast("timestamp"))
    step1, _ = X.upsert_transactions(first)
    merged, _ = X.upsert(step1, rest, "second")
    again, _ = X.upsert(once, raw.limit(0), "second")

    def key(df):
        return sorted(tuple(r) for r in df.drop("deliveries").select(*[c for c in once.columns if c != "deliveries"]).collect())

    assert key(merged) == key(once)
    assert key(again) == key(once)


def test_prepared_table_reports_reconcile(spark, small_dir, tmp_path):
    from gatewise.sources.tables import read_table
    report = preparation.write_prepared(spark, read_table(spark, small_dir, "card_txns"), str(tmp_path))
    rows = {(r["split"], r["Class"]): r["n"] for r in report.collect()}
    total = rows[("total", None)]
    assert sum(rows[(s, None)] for s in ("train", "val", "test")) == total
    assert {p.name for p in (tmp_path / "processed").iterdir() if p.is_dir()} == {"split=train", "split=val", "split=test"}


def test_monitoring_tables_are_written(spark, small_dir, tmp_path):
    from gatewise.plans import monitoring
    written = monitoring.write_monitoring(spark, small_dir, str(tmp_path / "monitoring"), "r1")
    assert spark.read.parquet(written["evaluation"]).count() == 3
