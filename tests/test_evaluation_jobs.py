"""Evaluation jobs against plain Python over the same scored rows."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gatewise.plans import models, profiling, uploads
from gatewise.sources.bundles import load_bundles
from gatewise.sources.tables import labelled_transactions, read_table
from helpers import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def scored(spark, base):
    """Per model, (id, label, logits, probabilities) of labelled transactions with a score, by ascending id."""
    labels = {r["id"]: r["Class"] for r in labelled_transactions(read_table(spark, base, "card_txns")).collect()}
    rows = defaultdict(list)
    for r in models.score_transactions(spark, base).orderBy("id").collect():
        if labels.get(r["id"]) is not None and r["prob1"] is not None:
            rows[r["model_id"]].append((r["id"], labels[r["id"]], r["logit0"], r["logit1"], r["prob0"], r["prob1"]))
    return rows


def test_mean_batch_loss(spark, base, scored):
    want = []
    for model, rows in scored.items():
        y = np.array([r[1] for r in rows])
        logits = np.array([r[2:4] for r in rows])
        nll = np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(y)), y]
        weight = (len(y) / (len(set(y)) * np.bincount(y)))[y]
        batches = [slice(i, i + 64) for i in range(0, len(y), 64)]
        want.append((model, len(y), len(batches), float(np.mean([np.average(nll[b], weights=weight[b]) for b in batches]))))
    assert same_rows(models.mean_batch_loss(spark, base).collect(), want)


def _auc(y, score):
    pos, neg = score[y == 1], score[y == 0]
    return ((pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()) / (len(pos) * len(neg))


def test_model_curves(spark, base, scored):
    want = []
    for model, rows in scored.items():
        y, p0, p1 = (np.array([r[i] for r in rows]) for i in (1, 4, 5))
        score = (p0 if _auc(y, p0) > _auc(y, p1) else p1).astype(np.float32).astype(float)
        P, N = (y == 1).sum(), (y == 0).sum()
        points = [(t, int(((score >= t) & (y == 0)).sum()), int(((score >= t) & (y == 1)).sum()))
                  for t in sorted(set(score), reverse=True)]
        roc = [(None, 0.0, 0.0)]
        for i, (t, fp, tp) in enumerate(points):
            if 0 < i < len(points) - 1:
                before, after = points[i - 1], points[i + 1]
                if before[1] + after[1] == 2 * fp and before[2] + after[2] == 2 * tp:
                    continue
            roc.append((t, fp / N, tp / P))
        pr = [(t, tp / P, tp / (tp + fp)) for t, fp, tp in reversed(points)] + [(None, 0.0, 1.0)]
        for name, curve in (("roc", roc), ("pr", pr)):
            want += [(model, name, i, *map(lambda v: v if v is None else float(v), point)) for i, point in enumerate(curve)]
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in models.evaluate_model_curves(spark, base).collect()}
    assert len(got) == len(want)
    for *key, threshold, x, y in want:
        assert got[tuple(key)] == pytest.approx((threshold, x, y), abs=1e-12), key


def test_upload_evaluation(spark, base):
    headers = {r["upload_id"]: r for r in uploads.upload_schema_report(spark, base).collect()}
    good = Counter(r["upload_id"] for r in uploads.load_csv_uploads(spark, base).collect())
    cells = defaultdict(Counter)
    for r in uploads.score_uploads(spark, base).collect():
        if r["y_true"] is not None and r["y_pred"] is not None:
            cells[r["upload_id"]][r["y_true"], r["y_pred"]] += 1
    want = []
    for (upload,) in read_table(spark, base, "csv_uploads").select("upload_id").distinct().collect():
        header = headers.get(upload)
        if header is None or not header["has_label"]:
            want.append((upload, "no_label", good[upload], *[None] * 9))
        elif not header["accepted"]:
            want.append((upload, "missing_features", good[upload], *[None] * 9))
        else:
            tn, fp, fn, tp = (cells[upload][c] for c in ((0, 0), (0, 1), (1, 0), (1, 1)))
            n = tn + fp + fn + tp
            share = lambda a, b: a / b if b else 0.0
            want.append((upload, "evaluated", good[upload], n, tn, fp, fn, tp, share(tn + tp, n), share(tp, tp + fp),
                         share(tp, tp + fn), share(2 * tp, 2 * tp + fp + fn)))
    assert same_rows(uploads.evaluate_uploads(spark, base).collect(), want)


def test_refused_uploads(spark, small_dir, tmp_path):
    features = load_bundles(spark, small_dir, ["gru_ln_h16_l2"])["gru_ln_h16_l2"].feature_names
    # Upload lines made up for this test.
    files = {1: [",".join([*features, "Class"])],
             2: [",".join(features), ",".join("1" * len(features))],
             3: [",".join([*features[1:], "Class"]), ",".join("1" * len(features))],
             4: [None, "1,2"]}
    spark.createDataFrame([(i, n, line) for i, lines in files.items() for n, line in enumerate(lines) if line],
                          "upload_id long, line_no int, line string").write.parquet(f"{tmp_path}/csv_uploads.parquet")
    for name in ("model_bundles", "model_weights"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r[0]: tuple(r[1:]) for r in uploads.evaluate_uploads(spark, str(tmp_path)).collect()}
    assert got == {1: ("evaluated", *[0] * 10), 2: ("no_label", 1, *[None] * 9), 3: ("missing_features", 1, *[None] * 9),
                   4: ("no_label", 0, *[None] * 9)}


def test_missing_value_audit(spark, base):
    want = {}
    for name in profiling.RECEIVED_TABLES:
        table = pq.read_table(f"{base}/{name}.parquet")
        for column, field in zip(table.columns, table.schema):
            missing = column.null_count
            if str(field.type) in ("float", "double"):
                missing += pc.sum(pc.is_nan(column)).as_py() or 0
            if missing:
                want[name, field.name] = (missing, 100 * missing / table.num_rows)
    got = profiling.audit_missing_values(spark, base).collect()
    assert {(r["table_name"], r["column"]): (r["missing"], pytest.approx(r["pct"])) for r in got} == want
    kinds = {(r["table_name"], r["column"]): r["type_class"] for r in got}
    assert kinds["score_log", "probs"] == "other" and kinds["card_txns", "Class"] == "numeric"
