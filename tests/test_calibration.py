"""Calibration bands against a plain recount of the scored rows."""

from collections import defaultdict

import pytest

from gatewise.plans import monitoring


def test_bands_equal_a_recount(spark, monkeypatch):
    rows = [("up", 0, 0.95, 0.05), ("up", 0, 0.91, 0.09), ("up", 1, 0.0, 1.0), ("up", 1, 0.08, 0.92), ("up", 0, 0.05, 0.95),
            ("flipped", 1, 0.75, 0.25), ("flipped", 0, 0.25, 0.75), ("one label", 0, 0.5, 0.5)]
    monkeypatch.setattr(monitoring, "load_scored", lambda *_: spark.createDataFrame(rows, "model_id string, y int, p0 double, p1 double"))
    bands = defaultdict(list)
    for model, y, p0, p1 in rows:
        score = p0 if model == "flipped" else p1
        bands[model, min(int(score * 10), 9)].append((score, y))
    got = {(r.model_id, r.bin): (r.n, r.mean_score, r.fraud_rate) for r in monitoring.score_calibration(spark, "").collect()}
    assert got.keys() == bands.keys()
    for key, own in bands.items():
        assert got[key] == pytest.approx((len(own), sum(s for s, _ in own) / len(own), sum(y for _, y in own) / len(own)))
