"""Production monitoring jobs over the score log.

Each job takes a Spark session and the folder holding the tables. All start
from the scored set: per model and transaction the latest logged score, joined
to the transaction's current label (see :func:`gatewise.sources.tables.scored_set`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise.functions.columns import event_day, utc_day
from gatewise.operators import metrics as M
from gatewise.operators.transactions import merge_changes, merge_later_scores, merge_scores, unreconciled_scores
from gatewise.session import stored
from gatewise.sources.tables import latest_scores, read_table, scored_set

MODEL = ["model_id"]
# The production model every transaction is scored with.
MAIN_MODEL = "gru_ln_h16_l2"


def load_scored(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ()) -> DataFrame:
    return scored_set(read_table(spark, base_dir, "score_log"), read_table(spark, base_dir, "card_txns"), columns)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model dense confusion counts with row percentages."""
    return M.confusion_matrix(load_scored(spark, base_dir), MODEL)


def accuracy_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model row count, accuracy and label supports."""
    return M.accuracy_summary(load_scored(spark, base_dir), MODEL)


def averaged_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model weighted and macro precision, recall and F1."""
    return M.averaged_metrics(load_scored(spark, base_dir), MODEL)


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model accuracy and fraud-class precision, recall and F1."""
    return M.binary_metrics(load_scored(spark, base_dir), MODEL)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model classification report rows."""
    return M.classification_report(load_scored(spark, base_dir), MODEL)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact per-model ROC-AUC of the stored class-1 probability."""
    return M.roc_auc(load_scored(spark, base_dir), MODEL, score="p1")


def positive_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which probability column of each model ranks fraud higher."""
    return M.positive_column(load_scored(spark, base_dir), MODEL)


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact per-model average precision of the stored class-1 probability."""
    return M.average_precision(load_scored(spark, base_dir), MODEL, score="p1")


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model ROC curve points without collinear interior points."""
    return M.roc_curve(load_scored(spark, base_dir), MODEL, score="p1")


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model precision-recall curve points."""
    return M.pr_curve(load_scored(spark, base_dir), MODEL, score="p1")


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model 99-threshold sweep on the stored class-1 probability."""
    return M.threshold_sweep(load_scored(spark, base_dir), MODEL, score="p1")


def best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model threshold of highest weighted F1."""
    return M.best_threshold(threshold_sweep(spark, base_dir), MODEL)


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binned per-model ROC-AUC for very large score logs."""
    return M.approx_roc_auc(load_scored(spark, base_dir), MODEL, score="p1")


def evaluation_counts(scored: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Confusion counts, and the ranked label counts of both probability columns (``_col`` 0 and 1), each stored.

    Every evaluation table of ``scored`` but its row-wise predictions comes from these two.
    """
    return (stored(M.confusion_counts(scored, by), "confusion-counts"),
            stored(M.ranked_scores(M.probability_columns(scored, by), [*by, "_col"]), "ranked-scores"))


def evaluation_record(scored: DataFrame, by: list[str]) -> DataFrame:
    """The evaluation record of each group: argmax metrics, detected positive
    column, AUC and AP of that column and the best sweep threshold."""
    scored = stored(scored.select(*by, "y", "pred", "p0", "p1"), "scored")
    return record_of_counts(*evaluation_counts(scored, by), by)


def record_of_counts(confusion: DataFrame, ranked: DataFrame, by: list[str]) -> DataFrame:
    """The evaluation record from :func:`evaluation_counts`."""
    avg = M.averaged_from_stats(M.class_stats(confusion, by), by)
    picked = stored(M.pick_positive(M.summary_of_ranked(ranked, [*by, "_col"]), by), "ranking")
    sweep = M.sweep_of_counts(ranked, [*by, "_col"]) \
        .join(picked.select(*by, F.col("pos_index").alias("_col")), [*by, "_col"], "inner")
    best = _rename_best(M.best_threshold(sweep, by), by)
    roc = F.when(F.col("pos_index") == 0, F.col("auc_col0")).otherwise(F.col("auc_col1"))
    return (avg.join(picked, by, "left").join(best, by, "left")
            .select(*by, F.col("n").cast("long").alias("n"), "support_pos", "support_neg", "auc_col0", "auc_col1",
                    "pos_index", "accuracy", "precision_weighted", "recall_weighted", "f1_weighted",
                    "precision_macro", "recall_macro", "f1_macro", roc.alias("roc_auc"), "average_precision",
                    F.col("threshold").alias("best_threshold"),
                    F.col("f1_weighted_b").alias("f1_weighted_at_best_threshold"),
                    F.col("precision_b").alias("precision_at_best_threshold"),
                    F.col("recall_b").alias("recall_at_best_threshold"),
                    F.col("accuracy_b").alias("accuracy_at_best_threshold")))


def _rename_best(best: DataFrame, by: list[str]) -> DataFrame:
    return best.select(*by, "threshold", *[F.col(c).alias(f"{c}_b")
                                           for c in ("f1_weighted", "precision", "recall", "accuracy")])


def evaluate_score_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model evaluation record over logged scores and current labels, written as a table."""
    return stored(evaluation_record(load_scored(spark, base_dir), MODEL), "score-log-evaluation")


def prediction_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-row predictions with the positive-column probability and the
    prediction at the model's best threshold, written as a table."""
    scored = stored(load_scored(spark, base_dir).drop("probs"), "scored")
    cols = M.positive_column(scored, MODEL).select("model_id", "pos_index")
    with_pos = scored.join(cols, MODEL, "inner") \
        .withColumn("prob_pos", F.when(F.col("pos_index") == 0, F.col("p0")).otherwise(F.col("p1")))
    best = M.best_threshold(M.threshold_sweep(with_pos, MODEL, score="prob_pos"), MODEL) \
        .select("model_id", F.col("threshold").alias("_t"))
    predictions = with_pos.join(best, MODEL, "left").select(
        "model_id", "txn_id", F.col("y").alias("y_true"), F.col("pred").alias("y_pred"), "prob_pos",
        F.when(F.col("_t").isNotNull(), (F.col("prob_pos") >= F.col("_t")).cast("int")).alias("y_pred_at_best"))
    return stored(predictions, "predictions")


def metrics_by_merchant(spark: SparkSession, base_dir: str, model_id: str = MAIN_MODEL) -> DataFrame:
    """Quality of one model per merchant.

    One merchant carries about a tenth of all traffic; every step here is a
    partially aggregated group-by or a bucketed ranking, so that merchant is
    never handled by a single task.
    """
    scored = stored(load_scored(spark, base_dir, ("merchant_id",)).filter(F.col("model_id") == model_id), "scored")
    by = ["merchant_id"]
    base = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("n_fraud"),
                                   (F.count_if(F.col("y") == F.col("pred")) / F.count(F.lit(1))).alias("accuracy"))
    ranks = M.ranking_summary(scored, by, score="p1").select(*by, "roc_auc", "average_precision")
    return base.join(ranks, by, "left")


def daily_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and event day: volume, fraud rate, accuracy, ROC-AUC and mean fraud probability."""
    scored = stored(load_scored(spark, base_dir, ("Time",)).withColumn("day", event_day("Time")), "scored")
    by = ["model_id", "day"]
    base = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(F.col("y") == 1) / F.count(F.lit(1))).alias("fraud_rate"),
        (F.count_if(F.col("y") == F.col("pred")) / F.count(F.lit(1))).alias("accuracy"),
        F.avg("p1").alias("mean_score"))
    auc = M.roc_auc(scored, by, score="p1").select(*by, "roc_auc")
    return base.join(auc, by, "left").select(*by, "n", "fraud_rate", "accuracy", "roc_auc", "mean_score")


def score_distribution_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-bin histogram of the latest class-1 probability per model and scoring day."""
    scores = latest_scores(read_table(spark, base_dir, "score_log")).filter(F.col("probs").isNotNull())
    p1 = F.get("probs", 1)
    b = F.least(F.floor(p1 * 20), F.lit(19)).cast("int")
    return (scores.filter(p1.isNotNull())
            .groupBy("model_id", utc_day("scored_at").alias("day"), b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def merge_score_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean score table: one row per model and transaction, the latest attempt winning.

    Written as a table, beside a count per model of scores whose transaction is
    unknown. Later deliveries merge with :func:`gatewise.operators.transactions.merge_later_scores`.
    """
    clean = stored(merge_scores(read_table(spark, base_dir, "score_log"), read_table(spark, base_dir, "card_txns")),
                   "clean-scores")
    stored(clean.filter(~F.col("known_txn")).groupBy("model_id").count(), "unknown-transactions")
    return clean.drop("deliveries")


def merge_deliveries(first: DataFrame, retries: DataFrame) -> DataFrame:
    """Store the scores of a first delivery, merge a later one into them and report per model what that changed."""
    before = stored(merge_scores(first), "clean-scores")
    after = stored(merge_later_scores(before, retries, None, "retries"), "clean-scores")
    return merge_changes(before, after)


def reconcile_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores for unknown transactions, failed scorings, and transactions the main model never scored."""
    return unreconciled_scores(read_table(spark, base_dir, "score_log"), read_table(spark, base_dir, "card_txns"), MAIN_MODEL)


def _positive_score(scored: DataFrame, columns: DataFrame) -> DataFrame:
    """``scored`` with ``score``, the probability in the column that ``columns`` (model_id, pos_index) names."""
    return scored.join(columns, MODEL).withColumn(
        "score", F.when(F.col("pos_index") == 0, F.col("p0")).otherwise(F.col("p1")))


def backtest_thresholds(spark: SparkSession, base_dir: str, choose_before: float = 7 * 24 * 3600) -> DataFrame:
    """Each model's decision threshold, chosen on early transactions and measured on those that follow.

    The positive column and the threshold of highest weighted F1 come only from
    transactions before ``choose_before`` (seconds of event time).
    """
    early = F.coalesce(F.col("Time") < choose_before, F.lit(False))
    scored = stored(load_scored(spark, base_dir, ("Time",)).select(*MODEL, "y", "p0", "p1", early.alias("early")), "scored")
    choosing = scored.filter("early")
    chosen = _positive_score(choosing, M.positive_column(choosing, MODEL).select(*MODEL, "pos_index"))
    best = M.best_threshold(M.threshold_sweep(chosen, [*MODEL, "pos_index"]), [*MODEL, "pos_index"]) \
        .select(*MODEL, "pos_index", "threshold", F.col("f1_weighted").alias("f1_chosen"))
    by = [*MODEL, "pos_index", "threshold", "f1_chosen"]
    hit = F.col("score") >= F.col("threshold")
    counts = _positive_score(scored.filter("NOT early"), best).groupBy(*by).agg(
        F.count_if(hit & (F.col("y") == 1)).alias("tp"), F.count_if(hit & (F.col("y") == 0)).alias("fp"),
        F.count_if(F.col("y") == 1).alias("P"), F.count_if(F.col("y") == 0).alias("N"))
    return counts.select(*by, (F.col("P") + F.col("N")).alias("n"), *M.threshold_quality())


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fraud probability against the observed fraud share in ten equal bands of scores, per model.

    In a well calibrated model the two are close. Empty bands give no row.
    """
    scored = stored(load_scored(spark, base_dir).select(*MODEL, "y", "p0", "p1"), "scored")
    ranked = _positive_score(scored, M.positive_column(scored, MODEL).select(*MODEL, "pos_index"))
    band = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    return ranked.groupBy(*MODEL, band.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg(F.col("y").cast("double")).alias("fraud_rate"))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of models on the labelled transactions both scored: agreement, accuracy and ROC-AUC of each."""
    scored = stored(load_scored(spark, base_dir).select(*MODEL, "txn_id", "y", "pred", "p0", "p1"), "scored")
    ranked = _positive_score(scored, M.positive_column(scored, MODEL).select(*MODEL, "pos_index"))
    side = lambda s: ranked.select("txn_id", F.col("model_id").alias(f"model_{s}"), F.col("pred").alias(f"pred_{s}"),
                                   F.col("score").alias(f"score_{s}"), *(["y"] if s == "a" else []))
    shared = stored(side("a").join(side("b"), "txn_id").filter("model_a < model_b"), "shared-scores")
    by = ["model_a", "model_b"]
    n, right_a, right_b = F.count(F.lit(1)), F.col("pred_a") == F.col("y"), F.col("pred_b") == F.col("y")
    counts = shared.groupBy(*by).agg(
        n.alias("n"), F.count_if(F.col("y") == 1).alias("n_pos"),
        (F.count_if(F.col("pred_a") == F.col("pred_b")) / n).alias("agreement"),
        (F.count_if(right_a) / n).alias("accuracy_a"), (F.count_if(right_b) / n).alias("accuracy_b"),
        F.count_if(right_a & ~right_b).alias("only_a_right"), F.count_if(right_b & ~right_a).alias("only_b_right"))
    aucs = M.roc_auc(M.probability_columns(shared, by, scores=("score_a", "score_b")), [*by, "_col"]).groupBy(*by).agg(
        *[F.max(F.when(F.col("_col") == i, F.col("roc_auc"))).alias(f"roc_auc_{s}") for i, s in enumerate("ab")])
    return counts.join(aucs, by, "left")


def write_monitoring(spark: SparkSession, base_dir: str, out_dir: str, run_id: str) -> dict[str, str]:
    """Write the score-log evaluation record per model, the sweep and the per-row predictions of one run."""
    from gatewise.sources.runs import write_outputs
    scored = load_scored(spark, base_dir).checkpoint()
    record = evaluation_record(scored, MODEL)
    columns = record.select("model_id", F.col("pos_index").alias("_col"))
    sweep = M.threshold_sweep(M.probability_columns(scored, MODEL), [*MODEL, "_col"], score="score") \
        .join(columns, [*MODEL, "_col"]).drop("_col")
    return write_outputs({"evaluation": record, "threshold_sweep": sweep,
                          "predictions": prediction_table(spark, base_dir)}, out_dir, run_id)
