"""What jobs leave behind beside the rows they return."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatewise.operators.transactions import broken_rules
from gatewise.plans import models, preparation, tuning, uploads
from gatewise.session import checkpoint_dir
from gatewise.sources.tables import read_table


@pytest.fixture
def left_by(spark):
    """Runs a job and gives the table that it wrote under a label, read back."""
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))

    def run(job, label, part=""):
        before = set(folder.glob(f"{label}-*"))
        rows = job().collect()
        new = [p for p in folder.glob(f"{label}-*") if p not in before]
        assert len(new) == 1, (label, new)
        return rows, spark.read.parquet(f"{new[0]}{part}")

    return run


def test_split_has_a_folder_for_each_split(spark, odd_dir, left_by):
    for split in ("train", "val", "test"):
        rows, part = left_by(lambda: preparation.stratified_split(spark, odd_dir), "split", f"/split={split}")
        assert {r.id for r in part.collect()} == {r.id for r in rows if r.split == split}


def test_upsert_keeps_rejected_rows_with_their_reason(spark, odd_dir, left_by):
    rejected = left_by(lambda: preparation.upsert_transactions(spark, odd_dir), "transaction-quarantine")[1]
    raw = read_table(spark, odd_dir, "card_txns").withColumns(broken_rules()).filter("bad_time OR bad_class OR no_values")
    key = lambda df: Counter(map(str, df.select("id", "ingested_at", "bad_time", "bad_class", "no_values").collect()))
    assert key(rejected) == key(raw)


def test_usable_bundles_are_kept_for_scoring(spark, small_dir, left_by):
    report, kept = left_by(lambda: models.check_model_bundle(spark, small_dir), "checked-bundles", "/model_bundles.parquet")
    assert {r.model_id for r in kept.collect()} == {r.model_id for r in report if r.width_ok and r.shapes_ok} != set()


def test_uploads_keep_bad_lines_and_header_reports(spark, odd_dir, left_by):
    lines = read_table(spark, odd_dir, "csv_uploads")
    good, bad = left_by(lambda: uploads.load_csv_uploads(spark, odd_dir), "uploads", "/quarantine")
    assert bad.filter("reason IS NULL").count() == 0
    assert not {(r.upload_id, r.line_no) for r in bad.collect()} & {(r.upload_id, r.line_no) for r in good}
    report = left_by(lambda: uploads.load_csv_uploads(spark, odd_dir), "uploads", "/header_report")[1]
    assert report.count() == lines.filter("line_no = 0").select("upload_id").distinct().count()


def test_upload_scores_come_with_the_reason_for_refusals(spark, odd_dir, left_by):
    rows, report = left_by(lambda: uploads.score_uploads(spark, odd_dir), "upload-report")
    verdicts = {r.upload_id: r for r in report.collect()}
    assert all(verdicts[r.upload_id].accepted for r in rows)
    assert all(bool(r.missing) != r.accepted for r in verdicts.values())


def test_sample_evaluation_reports_its_classes(spark, small_dir, left_by):
    (record,), classes = left_by(lambda: models.evaluate_sample(spark, small_dir), "sample-classes")
    assert {r["Class"]: r["n"] for r in classes.collect()} == {0: record.n_neg_sampled, 1: record.n_pos_sampled}
    (record,), report = left_by(lambda: models.evaluate_sample(spark, small_dir), "sample-report")
    rows = {r["row"]: r for r in report.collect()} if "row" in report.columns else {}
    assert record.tn + record.fp + record.fn + record.tp == record.n_scored
    assert abs(rows["1"].precision - record.precision) < 1e-12 and abs(rows["1"].recall - record.recall) < 1e-12


def test_evaluation_writes_all_its_tables(spark, small_dir, left_by):
    folder = []
    records, matrix = left_by(lambda: models.evaluate_model(spark, small_dir), "model-evaluation", "/confusion_matrix")
    folder = matrix.inputFiles()[0].split("/confusion_matrix")[0]
    table = lambda name: spark.read.parquet(f"{folder}/{name}")
    counts = matrix.groupBy("model_id").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("right"))
    found = {r.model_id: r for r in counts.collect()}
    sweep, predictions = table("threshold_sweep"), table("predictions").groupBy("model_id").count()
    assert {r.model_id: r["count"] for r in predictions.collect()} == {r.model_id: r.n for r in records}
    for r in records:
        assert found[r.model_id].n == r.n and abs(found[r.model_id].right / r.n - r.accuracy) < 1e-12
        best = sweep.filter((F.col("model_id") == r.model_id) & (F.abs(F.col("threshold") - r.best_threshold) < 1e-9)).first()
        assert abs(best.f1_weighted - r.f1_weighted_at_best_threshold) < 1e-12
    assert table("roc_curve").count() and table("pr_curve").count() and table("classification_report").count()


def test_prepared_data_come_with_scaler_and_report(spark, small_dir, left_by):
    rows, report = left_by(lambda: preparation.prepare_training_data(spark, small_dir), "prepared", "/report")
    sizes = {r.split: r.n for r in report.filter("Class IS NULL").collect()}
    assert sizes == dict(Counter(r.split for r in rows)) | {"total": len(rows)}


def test_trial_records_are_appended_and_read_back(spark, small_dir, tmp_path):
    table = str(tmp_path / "trials")
    first = tuning.consolidate_trial_records(spark, small_dir, table)
    again = tuning.consolidate_trial_records(spark, small_dir, table)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
