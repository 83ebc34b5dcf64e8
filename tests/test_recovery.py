"""Merges and streams that stop and start again, and inputs that earlier versions got wrong."""

import datetime

import pytest
from pyspark.sql import functions as F

from gatewise.functions.columns import event_day, utc_day
from gatewise.operators import transactions as X
from gatewise.operators.distribution import range_drift
from gatewise.operators.profile import distinct_counts, profile
from gatewise.sources.bundles import load_bundles
from gatewise.sources.csv_uploads import load_uploads
from gatewise.sources.tables import current_transactions
from gatewise.streaming import pipelines
from gatewise.streaming.pipelines import committed, epoch_writer


def delivery(spark, label, day):
    """One made-up version of transaction 7."""
    row = spark.range(1).select(F.lit(7).cast("long").alias("id"), F.lit(5.0).alias("Time"),
                                *[F.lit(0.5).alias(c) for c in X.V_COLUMNS], F.lit(label).cast("int").alias("Class"))
    return row.withColumn("ingested_at", F.lit(f"2026-03-0{day}").cast("timestamp"))


def test_a_label_seen_before_a_missing_one_still_counts(spark):
    clean, _ = X.upsert_transactions(delivery(spark, 1, 1))
    for label, day in ((None, 2), (0, 3)):
        clean, _ = X.upsert(clean, delivery(spark, label, day), f"day {day}")
    row = clean.first()
    assert (row.Class, row.versions, row.class_changed) == (0, 3, True)


def test_a_repeated_delivery_changes_nothing(spark):
    clean, _ = X.upsert_transactions(delivery(spark, 1, 1))
    once, _ = X.upsert(clean, delivery(spark, 0, 2), "second")
    twice, _ = X.upsert(once, delivery(spark, 0, 2), "second")
    assert once.collect() == twice.collect() and once.first().versions == 2


def test_a_torn_attempt_is_never_read(spark, tmp_path):
    out = str(tmp_path / "sink")
    epoch_writer(out)(spark.range(10), 0)
    spark.range(1).write.parquet(f"{out}/epoch=0/attempt=a0")  # sorts before the complete attempt
    spark.range(3).write.parquet(f"{out}/epoch=1/attempt=a1")
    epoch_writer(out)(spark.range(10), 0)  # a replay
    assert sorted(r.id for r in committed(spark, out).collect()) == list(range(10))


def test_current_rows_are_not_sorted(spark, small_dir):
    plan = current_transactions(spark.read.parquet(f"{small_dir}/card_txns.parquet"))._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "Sort" not in plan.split("Physical Plan")[1]


def test_profiles_of_one_kind_of_column(spark):
    big = 2 ** 53
    numbers = spark.createDataFrame([(big, None), (big + 1, None)], "a long, b double")
    assert {r.column: r.n_unique for r in distinct_counts(numbers).collect()} == {"a": 2, "b": 0}
    assert [(r.column, r.n_unique) for r in profile(numbers).orderBy("position").collect()] == [("a", 2), ("b", 0)]
    text = spark.createDataFrame([("x",), ("x",), (None,)], "t string")
    assert [(r.column, r.non_null, r.n_unique, r.mean) for r in profile(text).collect()] == [("t", 2, 1, None)]


def test_drift_needs_every_scaled_feature(spark):
    scalers = spark.createDataFrame([("m", "Amount", 0.0, 1.0), ("m", "x", 0.0, 1.0)],
                                    "model_id string, feature string, min double, max double")
    rows = spark.createDataFrame([(1, 2.0, -1.0)], "day int, Amount double, x double")
    assert {(r.feature, r.n_below, r.n_above) for r in range_drift(rows, scalers, ["day"]).collect()} == \
        {("Amount", 0, 1), ("x", 1, 0)}
    with pytest.raises(ValueError, match="x"):
        range_drift(rows.drop("x"), scalers, ["day"])


def test_upload_names_and_labels(spark):
    lines = ["\tid ,V1\t,Class", "1,2.5,1.0", "2,\t3,1.", "3,4,0.000", "4,5,0"]
    uploads = spark.createDataFrame([(9 * 10 ** 12, i, x) for i, x in enumerate(lines)],
                                    "upload_id long, line_no int, line string")
    good, bad = load_uploads(uploads)
    assert [(r.id, r.V1, r.Class) for r in good.orderBy("line_no").collect()] == [(1, 2.5, 1), (4, 5.0, 0)]
    assert bad.count() == 2


def test_days_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(event_day(F.lit(3600.0)).alias("event"),
                                    utc_day(F.timestamp_seconds(F.lit(1772323200 + 3600))).alias("time")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.event == row.time == datetime.date(2026, 3, 1)


def scores(spark, *rows):
    """Made-up score-log rows (transaction, minute, fraud probability) of model m."""
    return spark.createDataFrame([("m", t, datetime.datetime(2026, 3, 1, 0, at), None if p is None else [1 - p, p])
                                  for t, at, p in rows], "model_id string, txn_id long, scored_at timestamp, probs array<double>")


def test_later_scores_merge_once(spark):
    txns = spark.range(1, 3)
    clean = X.merge_scores(scores(spark, (1, 5, 0.5), (2, 1, 0.25)), txns)
    later = scores(spark, (1, 3, 0.75), (1, 6, None), (9, 1, 0.5))
    once = X.merge_later_scores(clean, later, txns, "second")
    twice = X.merge_later_scores(once, later, txns, "second")
    got = {r.txn_id: (r.scored_at.minute, r.prob1, r.attempts, r.known_txn) for r in twice.collect()}
    assert got == {1: (6, None, 3, True), 2: (1, 0.25, 1, True), 9: (1, 0.5, 1, False)}


def run_stream(spark, batches, folder, start):
    """Deliver ``batches`` one after the other to a stream that stops in between."""
    for i, batch in enumerate(batches):
        batch.write.parquet(f"{folder}/in/{i}")
        source = spark.readStream.schema(batch.schema).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
        start(source, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return f"{folder}/out"


def test_a_score_may_arrive_before_its_label(spark, tmp_path):
    out = run_stream(spark, [scores(spark, (1, 5, 0.9), (2, 5, 0.9)), scores(spark, (1, 4, 0.1), (2, 6, 0.1))],
                     tmp_path, pipelines.start_model_confusion)
    labels = spark.createDataFrame([(1, 1), (2, 1)], "id long, Class int")
    cells = {(r.actual, r.predicted): r.n for r in pipelines.read_model_confusion(spark, out, labels).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    assert pipelines.read_model_confusion(spark, out, labels.limit(0)).count() == 0


def test_only_first_versions_are_scored(spark, small_dir, tmp_path):
    bundles = list(load_bundles(spark, small_dir).values())
    features = sorted({f for b in bundles for f in b.feature_names})

    def versions(*rows):
        return spark.createDataFrame([(i, datetime.datetime(2026, 3, day)) for i, day in rows], "id long, ingested_at timestamp") \
            .select("*", *[F.lit(0.5).alias(f) for f in features])

    out = run_stream(spark, [versions((1, 3), (1, 2)), versions((1, 1), (2, 4))], tmp_path,
                     lambda source, out, checkpoint: pipelines.start_first_scoring(source, bundles, out, checkpoint))
    got = sorted((r.id, r.scored_from.day) for r in pipelines.read_first_scores(spark, out).collect())
    assert got == sorted([(1, 2), (2, 4)] * len(bundles))
