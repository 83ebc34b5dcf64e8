"""Jobs start on a Spark installation without any settings."""

import os
import subprocess
import sys
from pathlib import Path

PROGRAM = """
import sys
from gatewise.plans import preparation
from gatewise.session import build_session, checkpoint_dir
spark = build_session("local[2]", 2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert checkpoint_dir(spark) == checkpoint_dir(spark)
print("rows", preparation.fit_scaler(spark, sys.argv[1]).count())
"""


def test_a_job_that_stores_tables_runs_without_settings(tmp_path, small_dir):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    run = subprocess.run([sys.executable, "-c", PROGRAM, small_dir], env=env, capture_output=True, text=True, timeout=300)
    assert "rows 12" in run.stdout, run.stderr[-2000:]
