"""Network scoring against a plain per-row restatement, gradient checks and bundle checks."""

import math

import numpy as np
import pytest

from gatewise.operators import network as N
from gatewise.sources.bundles import ModelBundle, load_bundles


def row_forward(x, t):
    """One row through the network with Python lists only."""
    def mv(w, v, b):
        return [sum(w[i][j] * v[j] for j in range(len(v))) + b[i] for i in range(len(b))]

    def sig(v):
        return 1.0 / (1.0 + math.exp(-v))

    def norm(a, k):
        if f"ln{k}.weight" in t:
            mu = sum(a) / len(a)
            var = sum((v - mu) ** 2 for v in a) / len(a)
            return [(v - mu) / math.sqrt(var + 1e-5) * t[f"ln{k}.weight"][i] + t[f"ln{k}.bias"][i] for i, v in enumerate(a)]
        if f"bn{k}.weight" in t:
            return [(v - t[f"bn{k}.running_mean"][i]) / math.sqrt(t[f"bn{k}.running_var"][i] + 1e-5)
                    * t[f"bn{k}.weight"][i] + t[f"bn{k}.bias"][i] for i, v in enumerate(a)]
        return a

    h = [max(v, 0.0) for v in mv(t["input_projection.weight"], x, t["input_projection.bias"])]
    k = 0
    while f"gru.weight_ih_l{k}" in t:
        gi = mv(t[f"gru.weight_ih_l{k}"], h, t[f"gru.bias_ih_l{k}"])
        gh = t[f"gru.bias_hh_l{k}"]
        n_h = len(gh) // 3
        r = [sig(gi[i] + gh[i]) for i in range(n_h)]
        z = [sig(gi[n_h + i] + gh[n_h + i]) for i in range(n_h)]
        n = [math.tanh(gi[2 * n_h + i] + r[i] * gh[2 * n_h + i]) for i in range(n_h)]
        h = [(1 - z[i]) * n[i] for i in range(n_h)]
        k += 1
    a = [max(v, 0.0) for v in norm(mv(t["fc1.weight"], h, t["fc1.bias"]), 1)]
    a = [max(v, 0.0) for v in norm(mv(t["fc2.weight"], a, t["fc2.bias"]), 2)]
    return mv(t["fc3.weight"], a, t["fc3.bias"])


def test_scores_equal_row_by_row_restatement(spark, small_dir):
    from gatewise.plans import models
    bundles = load_bundles(spark, small_dir)
    scored = {(r["model_id"], r["id"]): r for r in models.score_transactions(spark, small_dir).collect()}
    from gatewise.sources.tables import current_transactions, read_table
    cur = current_transactions(read_table(spark, small_dir, "card_txns"),
                               sorted({f for b in bundles.values() for f in b.feature_names})).limit(40).collect()
    checked = 0
    for row in cur:
        for b in bundles.values():
            got = scored[(b.model_id, row["id"])]
            values = [row[f] for f in b.feature_names]
            if any(v is None or v != v for v in values):
                assert got["logit0"] is None and got["y_pred"] is None
                continue
            x = [float(np.float32((v - lo) / (hi - lo))) for v, (_, lo, hi) in zip(values, b.scaler_for(b.feature_names))]
            t = {k: v.astype(float).tolist() for k, v in b.tensors.items()}
            l0, l1 = row_forward(x, t)
            assert got["logit0"] == pytest.approx(l0, abs=1e-9) and got["logit1"] == pytest.approx(l1, abs=1e-9)
            assert got["y_pred"] == (1 if got["prob1"] > got["prob0"] else 0)
            checked += 1
    assert checked > 50


def test_bundle_report_flags_stored_size(spark, small_dir):
    from gatewise.plans import models
    report = {r["model_id"]: r for r in models.check_model_bundle(spark, small_dir).collect()}
    for r in report.values():
        assert r["width_ok"] and r["shapes_ok"]
    assert any(not r["stored_size_ok"] for r in report.values())


def test_shape_check_rejects_wrong_width():
    b = ModelBundle("m", ["a", "b"], "Class", 2, 2, [], {}, tensors={"input_projection.weight": np.zeros((4, 3))})
    with pytest.raises(N.ShapeError):
        N.check_shapes(b)
