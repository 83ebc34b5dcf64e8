"""Classifier evaluation as aggregations.

Every metric comes from one of three small reductions of the scored rows:

* confusion counts per (group, actual, predicted),
* positive and negative counts per (group, distinct score), ordered with the
  bucketed running totals of :mod:`gatewise.functions.ordering`,
* positive and negative counts per (group, threshold bin) for the sweep.

An evaluation that needs several of them stores the second once
(:func:`ranked_scores`) and takes ranks, curves and sweep from there.

``by`` names the grouping columns (a model, a merchant, a day ...), so one job
evaluates many models or segments at once. Any ratio with a zero denominator
is 0; curve metrics need both labels in a group and are NULL (or give no rows)
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewise.functions.columns import ratio
from gatewise.functions.ordering import running_totals, value_bucket, with_balanced_buckets
from gatewise.session import stored

SWEEP_STEPS = 100  # thresholds k / 100 for k = 1 .. 99


# ---------------------------------------------------------------------------
# Confusion counts and the metrics derived from them
# ---------------------------------------------------------------------------

def confusion_counts(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """Non-empty cells (by..., actual, predicted, n)."""
    return (df.groupBy(*by, F.col(y).alias("actual"), F.col(pred).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred",
                     labels: Sequence[int] | None = None) -> DataFrame:
    """Dense confusion matrix with row percentages.

    Cells run over the labels seen in either column of each group (or the
    fixed ``labels``); empty cells have n = 0 and an empty actual row gives 0%.
    """
    return matrix_of_counts(confusion_counts(df, by, y, pred), by, labels)


def matrix_of_counts(counts: DataFrame, by: Sequence[str], labels: Sequence[int] | None = None) -> DataFrame:
    """:func:`confusion_matrix` from :func:`confusion_counts`."""
    by = list(by)
    if labels is None:
        seen = counts.select(*by, F.explode(F.array("actual", "predicted")).alias("label"))
        label_sets = seen.groupBy(*by).agg(F.array_sort(F.collect_set("label")).alias("labels"))
    else:
        label_sets = counts.select(*by).distinct().withColumn("labels", F.array(*[F.lit(int(v)) for v in labels]))
    grid = (label_sets.select(*by, F.explode("labels").alias("actual"), "labels")
            .select(*by, "actual", F.explode("labels").alias("predicted")))
    dense = grid.join(counts, [*by, "actual", "predicted"], "left").fillna(0, subset=["n"])
    row_total = F.sum("n").over(Window.partitionBy(*by, "actual"))
    return dense.select(*by, "actual", "predicted", F.col("n").cast("long").alias("n"),
                        ratio(F.col("n") * 100.0, row_total).alias("row_pct"))


def class_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (group, class): tp, support (true count), predicted count, precision, recall, f1.

    Classes are the labels seen as actual or predicted in the group.
    """
    by = list(by)
    actual = counts.groupBy(*by, F.col("actual").alias("cls")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = counts.groupBy(*by, F.col("predicted").alias("cls")).agg(F.sum("n").alias("n_pred"))
    stats = actual.join(predicted, [*by, "cls"], "full").fillna(0, subset=["support", "tp", "n_pred"])
    precision = ratio(F.col("tp"), F.col("n_pred"))
    recall = ratio(F.col("tp"), F.col("support"))
    stats = stats.select(*by, "cls", "support", "tp", "n_pred",
                         precision.alias("precision"), recall.alias("recall"))
    return stats.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall")))


def averaged_from_stats(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Support-weighted and macro precision, recall and F1, plus accuracy and n."""
    n = F.sum("support")
    return stats.groupBy(*by).agg(
        n.alias("n"),
        ratio(F.sum("tp"), n).alias("accuracy"),
        ratio(F.sum(F.col("precision") * F.col("support")), n).alias("precision_weighted"),
        ratio(F.sum(F.col("recall") * F.col("support")), n).alias("recall_weighted"),
        ratio(F.sum(F.col("f1") * F.col("support")), n).alias("f1_weighted"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1").alias("f1_macro"),
        F.sum(F.when(F.col("cls") == 1, F.col("support")).otherwise(0)).cast("long").alias("support_pos"),
        F.sum(F.when(F.col("cls") == 0, F.col("support")).otherwise(0)).cast("long").alias("support_neg"),
        F.coalesce(F.max(F.when(F.col("cls") == 1, F.col("precision"))), F.lit(0.0)).alias("precision_pos"),
        F.coalesce(F.max(F.when(F.col("cls") == 1, F.col("recall"))), F.lit(0.0)).alias("recall_pos"),
        F.coalesce(F.max(F.when(F.col("cls") == 1, F.col("f1"))), F.lit(0.0)).alias("f1_pos"),
    )


def averaged_metrics(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    by = list(by)
    avg = averaged_from_stats(class_stats(confusion_counts(df, by, y, pred), by), by)
    return avg.select(*by, "precision_weighted", "recall_weighted", "f1_weighted",
                      "precision_macro", "recall_macro", "f1_macro")


def accuracy_summary(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """n, accuracy and the supports of labels 1 and 0."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        ratio(F.count_if(F.col(y) == F.col(pred)), F.count(F.lit(1))).alias("accuracy"),
        F.count_if(F.col(y) == 1).alias("support_pos"),
        F.count_if(F.col(y) == 0).alias("support_neg"))


def binary_metrics(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """Accuracy and class-1 precision, recall and F1."""
    tp = F.count_if((F.col(y) == 1) & (F.col(pred) == 1))
    fp = F.count_if((F.col(y) != 1) & (F.col(pred) == 1))
    fn = F.count_if((F.col(y) == 1) & (F.col(pred) != 1))
    agg = df.groupBy(*by).agg(
        ratio(F.count_if(F.col(y) == F.col(pred)), F.count(F.lit(1))).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"))
    return agg.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")))


def binary_counts(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """tn, fp, fn, tp of a binary prediction."""
    return df.groupBy(*by).agg(
        F.count_if((F.col(y) == 0) & (F.col(pred) == 0)).alias("tn"),
        F.count_if((F.col(y) == 0) & (F.col(pred) == 1)).alias("fp"),
        F.count_if((F.col(y) == 1) & (F.col(pred) == 0)).alias("fn"),
        F.count_if((F.col(y) == 1) & (F.col(pred) == 1)).alias("tp"))


def classification_report(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """Rows per class (named by decimal value), then accuracy, macro avg and weighted avg."""
    return report_of_counts(confusion_counts(df, by, y, pred), by)


def report_of_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`classification_report` from :func:`confusion_counts`."""
    by = list(by)
    stats = stored(class_stats(counts, by), "class-stats")
    per_class = stats.select(*by, F.col("cls").cast("string").alias("row"), "precision", "recall", "f1",
                             F.col("support").cast("long").alias("support"))
    avg = averaged_from_stats(stats, by)
    def row(name: str, p: F.Column, r: F.Column, f: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"))
    summary = avg.select(*by, F.inline(F.array(
        row("accuracy", F.lit(None), F.lit(None), F.col("accuracy")),
        row("macro avg", F.col("precision_macro"), F.col("recall_macro"), F.col("f1_macro")),
        row("weighted avg", F.col("precision_weighted"), F.col("recall_weighted"), F.col("f1_weighted")))),
        F.col("n").cast("long").alias("support"))
    return per_class.unionByName(summary)


# ---------------------------------------------------------------------------
# Ranking metrics over distinct scores
# ---------------------------------------------------------------------------

def score_counts(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """(by..., score, pos, neg): labels 1 and 0 per distinct score; NULL scores are left out."""
    return (df.filter(F.col(score).isNotNull() & ~F.isnan(score))
            .groupBy(*by, F.col(score).alias("score"))
            .agg(F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) == 0).alias("neg")))


def _descending_totals(counts: DataFrame, by: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Running positive and negative counts over the scores of a stored table from high to low (inclusive)."""
    return running_totals(with_balanced_buckets(counts, "score", "_sb"), by, "_sb", ["score"], ["pos", "neg", *extra], descending=True)


def _class_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                   F.count(F.lit(1)).alias("D"))


def ranked_scores(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """Label counts of every distinct score with their running totals from high to low.

    (by..., score, pos, neg, _sb, cum_pos, cum_neg, cum__one); the ``*_of_ranked``
    functions read it, so store it to use several of them.
    """
    counts = stored(score_counts(df, by, y, score), "score-counts").withColumn("_one", F.lit(1).cast("long"))
    return _descending_totals(counts, list(by), ["_one"]).drop("_one")


def ranking_summary(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """(by..., n_pos, n_neg, roc_auc, average_precision) from one ranking of distinct scores."""
    return summary_of_ranked(_descending_totals(stored(score_counts(df, by, y, score), "score-counts"), list(by)), by)


def summary_of_ranked(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., n_pos, n_neg, roc_auc, average_precision) of :func:`ranked_scores`.

    With cum_pos and cum_neg counting labels scoring at least s:
    AUC = 1 - (sum pos * cum_neg - sum pos * neg / 2) / (P N), since the
    negatives strictly below s are N - cum_neg(s); AP = sum over s of
    (pos(s) / P) * cum_pos / (cum_pos + cum_neg). Both are NULL unless both
    labels occur.
    """
    by = list(by)
    sums = ranked.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * F.col("cum_neg")).alias("_s1"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_s2"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("_s3"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return sums.select(*by, F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
                       F.when(both, 1.0 - (F.col("_s1") - 0.5 * F.col("_s2")) / pairs).alias("roc_auc"),
                       F.when(both, F.col("_s3") / F.col("n_pos")).alias("average_precision"))


def roc_auc(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """Exact ROC-AUC: share of (positive, negative) pairs ranked correctly, ties counting half.

    (by..., n_pos, n_neg, roc_auc), roc_auc NULL unless both labels occur.
    """
    return ranking_summary(df, by, y, score).drop("average_precision")


def probability_columns(df: DataFrame, by: Sequence[str], y: str = "y", scores: Sequence[str] = ("p0", "p1")) -> DataFrame:
    """Long form (by..., y, _col, score) with one row per probability column."""
    return df.select(*by, y, F.inline(F.array(*[F.struct(F.lit(i).alias("_col"), F.col(c).alias("score"))
                                                for i, c in enumerate(scores)])))


def pick_positive(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """From per-column rankings: auc_col0, auc_col1, pos_index and the AP of the chosen column.

    Column 0 is chosen only when its AUC is defined and strictly higher than
    column 1's (or column 1's is undefined); otherwise column 1.
    """
    wide = summary.groupBy(*by).agg(
        F.max(F.when(F.col("_col") == 0, F.col("roc_auc"))).alias("auc_col0"),
        F.max(F.when(F.col("_col") == 1, F.col("roc_auc"))).alias("auc_col1"),
        F.max(F.when(F.col("_col") == 0, F.col("average_precision"))).alias("_ap0"),
        F.max(F.when(F.col("_col") == 1, F.col("average_precision"))).alias("_ap1"))
    pos = F.when(F.col("auc_col0").isNotNull()
                 & (F.col("auc_col1").isNull() | (F.col("auc_col0") > F.col("auc_col1"))), 0).otherwise(1)
    return wide.withColumn("pos_index", pos.cast("int")).withColumn(
        "average_precision", F.when(F.col("pos_index") == 0, F.col("_ap0")).otherwise(F.col("_ap1"))) \
        .drop("_ap0", "_ap1")


def positive_column(df: DataFrame, by: Sequence[str], y: str = "y", scores: Sequence[str] = ("p0", "p1")) -> DataFrame:
    """AUC of each probability column and the detected positive column."""
    by = list(by)
    summary = ranking_summary(probability_columns(df, by, y, scores), [*by, "_col"], y, "score")
    return pick_positive(summary, by).select(*by, "auc_col0", "auc_col1", "pos_index")


def average_precision(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """Step-wise area under the precision-recall curve: sum over distinct scores of
    (positives at s / P) * precision at s. NULL unless both labels occur."""
    return ranking_summary(df, by, y, score).select(*by, "average_precision")


def _with_next_counts(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach (pos, neg) of the next lower distinct score, NULL for the lowest."""
    within = Window.partitionBy(*by, "_sb").orderBy(F.col("score").desc())
    firsts = ranked.groupBy(*by, "_sb").agg(F.max_by(F.struct("pos", "neg"), F.col("score")).alias("_first"))
    following = Window.partitionBy(*by).orderBy(F.col("_sb").desc())
    firsts = firsts.select(*by, "_sb", F.lead("_first").over(following).alias("_next_bucket_first"))
    nxt = F.lead(F.struct("pos", "neg")).over(within)
    return (ranked.withColumn("_next", nxt)
            .join(firsts, [*by, "_sb"], "inner")
            .withColumn("_next", F.coalesce("_next", "_next_bucket_first"))
            .drop("_next_bucket_first"))


def roc_curve(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """ROC points (by..., point, threshold, fpr, tpr).

    After the origin comes one point per distinct score, high to low. A score
    between the highest and the lowest is dropped when the second differences
    of both the false and the true positive counts around it are 0, i.e. when
    its own counts equal those of the next score.
    """
    return roc_curve_of_ranked(stored(ranked_scores(df, by, y, score), "ranked-scores"), by)


def roc_curve_of_ranked(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """The points of :func:`roc_curve` from :func:`ranked_scores`."""
    by = list(by)
    totals = _class_totals(ranked, by).filter((F.col("P") > 0) & (F.col("N") > 0))
    ranked = _with_next_counts(ranked, by)
    highest = (F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))
    keep = (highest | F.col("_next").isNull() | (F.col("_next.pos") != F.col("pos")) | (F.col("_next.neg") != F.col("neg")))
    kept = ranked.withColumn("_keep", keep.cast("long"))
    numbered = running_totals(kept, by, "_sb", ["score"], ["_keep"], descending=True, prefix="_n")
    points = (numbered.filter(F.col("_keep") == 1)
              .join(totals, by, "inner")
              .select(*by, F.col("_n_keep").cast("int").alias("point"), F.col("score").alias("threshold"),
                      (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr")))
    origin = totals.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def pr_curve(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """Precision-recall points (by..., point, threshold, precision, recall).

    One point per distinct score, numbered from the lowest score, then an end
    point with no threshold, precision 1 and recall 0.
    """
    return pr_curve_of_ranked(stored(ranked_scores(df, by, y, score), "ranked-scores"), by)


def pr_curve_of_ranked(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """The points of :func:`pr_curve` from :func:`ranked_scores`."""
    by = list(by)
    totals = _class_totals(ranked, by).filter((F.col("P") > 0) & (F.col("N") > 0))
    points = ranked.join(totals, by, "inner").select(
        *by, (F.col("D") - F.col("cum__one")).cast("int").alias("point"), F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        (F.col("cum_pos") / F.col("P")).alias("recall"))
    end = totals.select(*by, F.col("D").cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(end)


def approx_roc_auc(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """ROC-AUC from log-scaled score buckets; pairs in one bucket count half.

    One aggregation to a bounded number of buckets per group replaces the
    distinct score ranking. Buckets narrow towards 0 and 1, where classifiers
    pile up their scores; the error is at most half the share of mixed pairs
    that share a bucket. Only groups with both labels are returned.
    """
    by = list(by)
    hist = (df.filter(F.col(score).isNotNull() & ~F.isnan(score))
            .groupBy(*by, value_bucket(score).alias("_bin"))
            .agg(F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) == 0).alias("neg")))
    w = Window.partitionBy(*by).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumn("cum_neg", F.sum("neg").over(w))
    sums = ranked.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * F.col("cum_neg")).alias("_s1"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_s2"))
    sums = sums.filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    return sums.select(*by, F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
                       (1.0 - (F.col("_s1") - 0.5 * F.col("_s2")) / (F.col("n_pos").cast("double") * F.col("n_neg")))
                       .alias("roc_auc_approx"))


# ---------------------------------------------------------------------------
# Threshold sweep
# ---------------------------------------------------------------------------

def threshold_bin(score: str) -> F.Column:
    """Number of thresholds k / 100 (k = 1..99) that ``score`` reaches (score >= k / 100).

    floor(100 s) can be off by one through rounding, so both neighbours are
    checked against the exact double threshold.
    """
    s = F.col(score)
    j0 = F.least(F.greatest(F.floor(s * SWEEP_STEPS), F.lit(0)), F.lit(SWEEP_STEPS - 1)).cast("int")
    up = F.when((j0 < SWEEP_STEPS - 1) & (s >= (j0 + 1) / F.lit(float(SWEEP_STEPS))), 1).otherwise(0)
    down = F.when((j0 >= 1) & (s < j0 / F.lit(float(SWEEP_STEPS))), 1).otherwise(0)
    return (j0 + up - down).cast("int")


def threshold_sweep(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """Metrics at thresholds 0.01 .. 0.99, predicting 1 when score >= t.

    (by..., threshold, f1_weighted, precision, recall, accuracy): F1 is
    averaged over the labels seen in y or in the predictions, weighted by true
    support; precision and recall are those of label 1. Groups with one label
    give no rows.
    """
    labels = df.select(*by, F.col(score).alias("score"), (F.col(y) == 1).cast("long").alias("pos"), (F.col(y) == 0).cast("long").alias("neg"))
    return sweep_of_counts(labels, by)


def sweep_of_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`threshold_sweep` of a table with counts of both labels (by..., score, pos, neg)."""
    by = list(by)
    binned = (counts.filter(F.col("score").isNotNull())
              .groupBy(*by, threshold_bin("score").alias("_j"))
              .agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("pos"), F.coalesce(F.sum("neg"), F.lit(0)).alias("neg")))
    totals = binned.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")) \
        .filter((F.col("P") > 0) & (F.col("N") > 0))
    grid = totals.select(*by, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(SWEEP_STEPS - 1))).alias("k"))
    # Rows predicted positive at threshold k are those with bin >= k: a
    # running sum from the top bin down over a dense 100-row grid per group.
    dense = grid.join(binned.withColumnRenamed("_j", "k"), [*by, "k"], "left").fillna(0, subset=["pos", "neg"])
    down = Window.partitionBy(*by).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    full = dense.select(*by, "P", "N", "k", F.sum("pos").over(down).alias("tp"),
                        F.sum("neg").over(down).alias("fp")).filter(F.col("k") >= 1)
    return full.select(*by, (F.col("k") / F.lit(float(SWEEP_STEPS))).alias("threshold"), *threshold_quality())


def threshold_quality() -> list[F.Column]:
    """Weighted F1, class-1 precision and recall, and accuracy from the columns tp, fp, P and N."""
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("P"), F.col("N")
    fn, tn = pos - tp, neg - fp
    p1, r1 = ratio(tp, tp + fp), ratio(tp, pos)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, neg)
    f1_1 = ratio(2 * p1 * r1, p1 + r1)
    f1_0 = ratio(2 * p0 * r0, p0 + r0)
    return [((f1_1 * pos + f1_0 * neg) / (pos + neg)).alias("f1_weighted"), p1.alias("precision"), r1.alias("recall"),
            ((tp + tn) / (pos + neg)).alias("accuracy")]


def best_threshold(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, the sweep row of highest weighted F1; the lowest threshold wins ties."""
    best = F.max_by(F.struct("threshold", "f1_weighted", "precision", "recall", "accuracy"),
                    F.struct(F.col("f1_weighted"), -F.col("threshold")))
    return sweep.groupBy(*by).agg(best.alias("_b")).select(*by, "_b.*")
