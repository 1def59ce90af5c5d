"""Where jobs keep checkpoints, outboxes and written tables.

Everything a job writes lives under the shared folder named by ``spark.checkpoint.dir``, so
that every executor and a restarted driver see the same files. When the setting is absent
and Spark runs in local mode, a private folder is created and registered once; on a cluster
an absent setting is an error, because a machine-local folder would not survive the loss
of that machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and written tables.

    ``spark.checkpoint.dir`` when set; otherwise the SparkContext's checkpoint folder
    when one was registered; otherwise, in local mode only, a private folder registered
    as the checkpoint folder (``spark.checkpoint.dir`` cannot be set on a running
    session).
    """
    path = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridership-"))
        path = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared one and read back.

    What is read several times is then computed once, and a lost executor costs one read.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
