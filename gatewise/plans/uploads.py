"""Jobs over uploaded CSV files: parsing, header checks and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise import LABEL
from gatewise.operators import metrics as M
from gatewise.operators import network as N
from gatewise.session import new_folder, stored
from gatewise.sources import csv_uploads as U
from gatewise.sources.bundles import load_bundles
from gatewise.sources.runs import write_outputs
from gatewise.sources.tables import read_table

UPLOAD_MODEL = "gru_ln_h16_l2"


def _uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_uploads")


def load_csv_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transaction rows of every good upload line.

    They are written as a table, as are the lines that can't be parsed, with the
    reason, and which columns each header lacks or has beyond the known ones.
    """
    written = write_uploads(_uploads(spark, base_dir), new_folder(spark, "uploads"))
    return spark.read.parquet(written["parsed"])


def upload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload lines that could not be parsed, with the reason."""
    return U.load_uploads(_uploads(spark, base_dir))[1]


def upload_schema_report(spark: SparkSession, base_dir: str, model_id: str = UPLOAD_MODEL) -> DataFrame:
    """Each upload's header against a saved model's features."""
    bundle = load_bundles(spark, base_dir, [model_id], with_tensors=False)[model_id]
    return U.schema_report(U.headers(_uploads(spark, base_dir)), bundle.feature_names, bundle.label_col)


def score_uploads(spark: SparkSession, base_dir: str, model_id: str = UPLOAD_MODEL) -> DataFrame:
    """Scores of the good lines of every upload whose header has all the model's features.

    Uploads lacking a feature are rejected whole. The missing and extra columns of
    every upload, and whether it was accepted, are written as a table. Values are
    model-ready, so no scaler is applied.
    """
    bundle = load_bundles(spark, base_dir, [model_id])[model_id]
    uploads = _uploads(spark, base_dir)
    header_table = U.headers(uploads)
    report = stored(U.schema_report(header_table, bundle.feature_names, bundle.label_col), "upload-report")
    accepted = report.filter("accepted").select("upload_id")
    # Lines of rejected uploads are dropped before parsing.
    lines = U.data_lines(uploads).join(accepted, "upload_id", "left_semi")
    good, _ = U.parse_lines(lines, header_table)
    rows = good.withColumn("_key", F.col("line_no").cast("long"))
    scored = N.score(rows, [bundle], key="_key", scale=False, extra=["upload_id", "line_no", "Class"])
    return scored.select("upload_id", "line_no", "prob1", "y_pred", F.col("Class").alias("y_true"))


def evaluate_uploads(spark: SparkSession, base_dir: str, model_id: str = UPLOAD_MODEL) -> DataFrame:
    """One row per upload: whether it can be evaluated, its good lines, and confusion counts and class-1 metrics.

    An upload needs a label column (else ``no_label``) and all the model's
    features (else ``missing_features``). What each refused upload lacks is
    written as a table. Lines without a label or a score are left out.
    """
    bundle = load_bundles(spark, base_dir, [model_id])[model_id]
    uploads = _uploads(spark, base_dir)
    header_table = U.headers(uploads)
    report = uploads.select("upload_id").distinct().join(
        U.schema_report(header_table, bundle.feature_names, bundle.label_col), "upload_id", "left")
    status = (F.when(F.coalesce("has_label", F.lit(False)), F.when(F.col("accepted"), "evaluated").otherwise("missing_features"))
              .otherwise("no_label"))
    everything = F.array(*[F.lit(c) for c in [*bundle.feature_names, bundle.label_col]])
    absent = F.when(F.col("missing").isNull(), everything).when(F.col("has_label"), F.col("missing")) \
        .otherwise(F.array_append("missing", F.lit(bundle.label_col)))
    verdicts = stored(report.select("upload_id", status.alias("status"), absent.alias("absent")), "upload-verdicts")
    good = stored(U.load_uploads(uploads)[0], "parsed-uploads")

    evaluated = good.join(verdicts.filter("status = 'evaluated'"), "upload_id", "left_semi")
    scored = N.score(evaluated.withColumn("_key", F.col("line_no").cast("long")), [bundle], key="_key", scale=False,
                     extra=["upload_id", "Class"]).filter("Class IS NOT NULL AND y_pred IS NOT NULL")
    counts = M.binary_counts(scored, ["upload_id"], "Class", "y_pred")
    quality = M.binary_metrics(scored, ["upload_id"], "Class", "y_pred")
    measured = counts.join(quality, "upload_id").withColumn("n_scored", F.expr("tn + fp + fn + tp"))
    n_rows = good.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))
    # An evaluated upload may have no line that counts: zeros, where a refused one has nulls.
    zero = lambda c: F.when(F.col("status") == "evaluated", F.coalesce(c, F.lit(0).cast(measured.schema[c].dataType)))
    return verdicts.join(n_rows, "upload_id", "left").join(measured, "upload_id", "left").select(
        "upload_id", "status", F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
        *[zero(c).alias(c) for c in ("n_scored", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")])


def write_uploads(uploads: DataFrame, out_dir: str) -> dict[str, str]:
    """Write parsed rows, the quarantine with reasons and the per-upload header report."""
    good, bad = U.load_uploads(uploads)
    known = [c for c in good.columns if c not in ("upload_id", "line_no", LABEL)]
    return write_outputs({"parsed": good, "quarantine": bad,
                          "header_report": U.schema_report(U.headers(uploads), known, LABEL)}, out_dir, "uploads")
