"""Jobs that write still run in a local session that names no checkpoint folder."""

import os
import subprocess
import sys
import textwrap

from tests.conftest import data_root

SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    from ridership.plans import jobs
    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    assert not spark.conf.get("spark.checkpoint.dir", None)
    out = jobs.gender_hourly_job(spark, sys.argv[1])
    print("rows", out.count(), spark.sparkContext.getCheckpointDir() is not None)
    """
)


def test_local_session_without_checkpoint_setting(tmp_path):
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = repo + os.pathsep + env.get("PYTHONPATH", "")
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, f"{data_root()}/sf0.001"],
        env=env, capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows 1 True" in done.stdout
