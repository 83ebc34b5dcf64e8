"""Jobs that load saved model bundles: checks, batch scoring, evaluation and loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise import LABEL
from gatewise.operators import metrics as M
from gatewise.operators import network as N
from gatewise.operators import prepare as R
from gatewise.plans.monitoring import evaluation_counts, record_of_counts
from gatewise.session import new_folder, stored
from gatewise.sources.bundles import load_bundles
from gatewise.sources.registry import newest_model, shared_registry
from gatewise.sources.runs import write_outputs
from gatewise.sources.tables import current_transactions, labelled_transactions, read_table

SAMPLE_MODEL = "gru_ln_h16_l2"


def _features(bundles) -> list[str]:
    return sorted({f for b in bundles.values() for f in b.feature_names})


def feature_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bundle's ordered features and label, and whether the raw table has them (schema only)."""
    source_cols = read_table(spark, base_dir, "card_txns").columns
    bundles = read_table(spark, base_dir, "model_bundles")
    feats = bundles.select("model_id", F.posexplode("feature_names").alias("position", "column"),
                           F.lit("feature").alias("role"))
    label = bundles.select("model_id", F.size("feature_names").alias("position"), F.col("label_col").alias("column"),
                           F.lit("label").alias("role"))
    return feats.unionByName(label).select(
        "model_id", F.col("position").cast("int").alias("position"), "column", "role",
        F.col("column").isin(source_cols).alias("in_source"))


def check_model_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Norm kind, widths and consistency flags of every saved bundle; the usable ones are written for scoring jobs to load."""
    return save_checked_bundles(spark, base_dir, new_folder(spark, "checked-bundles"))


def save_checked_bundles(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Persist bundles whose tensors fit their features, with the report, for scoring jobs to load."""
    report = stored(N.bundle_report(read_table(spark, base_dir, "model_bundles"),
                                    read_table(spark, base_dir, "model_weights")), "bundle-report")
    ok = report.filter("width_ok AND shapes_ok").select("model_id")
    read_table(spark, base_dir, "model_bundles").join(ok, "model_id", "left_semi") \
        .write.mode("errorifexists").parquet(f"{out_dir}/model_bundles.parquet")
    read_table(spark, base_dir, "model_weights").join(ok, "model_id", "left_semi") \
        .write.mode("errorifexists").parquet(f"{out_dir}/model_weights.parquet")
    report.write.mode("errorifexists").parquet(f"{out_dir}/bundle_report.parquet")
    return report


def score_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logits, probabilities and prediction of every current transaction under every saved model, written as a table."""
    bundles = load_bundles(spark, base_dir)
    cur = current_transactions(read_table(spark, base_dir, "card_txns"), _features(bundles))
    return stored(N.score(cur, list(bundles.values())), "scored-transactions")


def score_with_newest(spark: SparkSession, base_dir: str, registry: str | None = None) -> DataFrame:
    """Probabilities and prediction of every current transaction under the model published last, written as a table."""
    bundle = newest_model(spark, registry or shared_registry(spark))
    cur = current_transactions(read_table(spark, base_dir, "card_txns"), bundle.feature_names)
    return stored(N.score(cur, [bundle]).select("model_id", "id", "prob0", "prob1", "y_pred"), "scored-transactions")


def _scored_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    bundles = load_bundles(spark, base_dir)
    lab = labelled_transactions(read_table(spark, base_dir, "card_txns"), _features(bundles))
    return N.score(lab, list(bundles.values()), extra=[LABEL])


def evaluate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation record of every saved model over labelled current transactions.

    Its sweep, predictions, confusion matrix, class report and curves are written beside it.
    """
    written = evaluate_and_write(spark, base_dir, new_folder(spark, "model-evaluation"), "latest")
    return spark.read.parquet(written["evaluation"])


def evaluate_sample(spark: SparkSession, base_dir: str, model_id: str = SAMPLE_MODEL,
                    fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Spot-check evaluation of one model on an exact stratified sample: sample sizes, confusion counts, class-1 metrics.

    The sample's class distribution and classification report are written as tables.
    """
    bundle = load_bundles(spark, base_dir, [model_id])[model_id]
    cur = current_transactions(read_table(spark, base_dir, "card_txns"), [LABEL, *bundle.feature_names])
    sample = stored(R.stratified_sample(cur, LABEL, "id", fraction, seed), "sample")
    stored(R.class_distribution(sample, LABEL), "sample-classes")
    sizes = sample.agg(F.count_if(F.col(LABEL) == 0).alias("n_neg_sampled"),
                       F.count_if(F.col(LABEL) == 1).alias("n_pos_sampled"))
    scored = stored(N.score(sample, [bundle], extra=[LABEL]).filter(F.col("prob1").isNotNull()) \
                    .select(F.lit(1).alias("_g"), F.col(LABEL).alias("y"), F.col("y_pred").alias("pred")), "sample-scores")
    stored(M.classification_report(scored, ["_g"]).drop("_g"), "sample-report")
    counts = M.binary_counts(scored, ["_g"])
    quality = M.binary_metrics(scored, ["_g"])
    out = counts.join(quality, "_g").select(
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_scored"),
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")
    return _one_row(sizes, out)


def _one_row(sizes: DataFrame, body: DataFrame) -> DataFrame:
    """Sample sizes beside the (possibly empty) one-row metrics; missing counts become 0."""
    cols = body.columns
    joined = sizes.withColumn("_k", F.lit(1)).join(body.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")
    return joined.select("n_neg_sampled", "n_pos_sampled",
                         *[F.coalesce(F.col(c), F.lit(0).cast(body.schema[c].dataType)).alias(c) for c in cols])


def class_weighted_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class-weighted cross-entropy of every saved model on labelled current transactions."""
    scored = _scored_labelled(spark, base_dir)
    return N.cross_entropy(scored, ["model_id"], y=LABEL)


def mean_batch_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss of every saved model as a training run reports it: the mean over batches of 64 labelled transactions."""
    scored = _scored_labelled(spark, base_dir).filter(F.col(LABEL).isin(0, 1))
    return N.batch_loss(scored, ["model_id"], y=LABEL)


def evaluate_model_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC and precision-recall curves of every saved model over labelled current transactions, written as tables.

    Scores are those of the detected positive column in single precision, so
    probabilities that differ only by rounding share a threshold.
    """
    by = ["model_id"]
    scored = stored(_scored_labelled(spark, base_dir).filter(F.col("prob1").isNotNull()).select(
        *by, F.col(LABEL).alias("y"), F.col("prob0").alias("p0"), F.col("prob1").alias("p1")), "scored")
    positive = F.when(F.col("pos_index") == 0, F.col("p0")).otherwise(F.col("p1"))
    ranked = scored.join(M.positive_column(scored, by).select(*by, "pos_index"), by) \
        .select(*by, "y", positive.cast("float").cast("double").alias("score"))
    ranked = stored(ranked, "ranked")

    def curve(points: DataFrame, name: str, x: str, y: str) -> DataFrame:
        return stored(points.select(*by, F.lit(name).alias("curve"), "point", "threshold", F.col(x).alias("x"),
                                    F.col(y).alias("y")), f"{name}-curve")

    return curve(M.roc_curve(ranked, by), "roc", "fpr", "tpr") \
        .unionByName(curve(M.pr_curve(ranked, by), "pr", "recall", "precision"))


def evaluate_and_write(spark: SparkSession, base_dir: str, out_dir: str, run_id: str) -> dict[str, str]:
    """Score labelled current transactions once and write every evaluation table of the run.

    Tables: evaluation record, threshold sweep, predictions, confusion matrix,
    classification report, ROC and PR curves, each per model on the detected
    positive column. Rows without a score are only counted. The scored rows are read
    once for the counts behind all tables and once for the predictions.
    """
    scored = stored(_scored_labelled(spark, base_dir).select(
        "model_id", F.col("id").alias("txn_id"), F.col(LABEL).alias("y"), F.col("y_pred").alias("pred"),
        F.col("prob0").alias("p0"), F.col("prob1").alias("p1")), "scored")
    by = ["model_id"]
    skipped = scored.groupBy(*by).agg(F.count_if(F.col("p1").isNull()).alias("n_skipped"))
    scored = scored.filter(F.col("p1").isNotNull())
    confusion, ranked = evaluation_counts(scored, by)
    record = record_of_counts(confusion, ranked, by)
    record = stored(record.join(skipped, by, "right").select(
        *by, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "n_skipped",
        *[c for c in record.columns if c not in ("model_id", "n")]), "evaluation")
    with_pos = scored.join(record.select(*by, "pos_index"), by).withColumn(
        "prob_pos", F.when(F.col("pos_index") == 0, F.col("p0")).otherwise(F.col("p1")))
    positive = ranked.join(record.select(*by, F.col("pos_index").alias("_col")), [*by, "_col"]).drop("_col")
    best = record.select(*by, F.col("best_threshold").alias("_t"))
    predictions = with_pos.join(best, by, "left").select(
        "model_id", "txn_id", F.col("y").alias("y_true"), F.col("pred").alias("y_pred"), "prob_pos",
        F.when(F.col("_t").isNotNull(), (F.col("prob_pos") >= F.col("_t")).cast("int")).alias("y_pred_at_best"))
    return write_outputs({
        "evaluation": record, "threshold_sweep": M.sweep_of_counts(positive, by), "predictions": predictions,
        "confusion_matrix": M.matrix_of_counts(confusion, by), "classification_report": M.report_of_counts(confusion, by),
        "roc_curve": M.roc_curve_of_ranked(positive, by), "pr_curve": M.pr_curve_of_ranked(positive, by),
    }, out_dir, run_id)


def write_scored(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the batch-scored table, partitioned by model."""
    score_transactions(spark, base_dir).write.mode("errorifexists").partitionBy("model_id").parquet(out_dir)
