"""Where jobs keep stored tables, ledgers and streaming progress.

Stored outputs live under a shared folder named by the session: the
``tidewatch.workspace`` setting if present, otherwise the cluster's
``spark.checkpoint.dir``.  Only a local-mode session with neither setting
gets a fresh temporary folder (that is the test setup); a cluster session
without a shared folder is refused rather than writing to one machine's disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "tidewatch.workspace"


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or tidewatch.workspace) to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="tidewatch-")
        spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def job_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """A folder for one job's stored tables, distinct per input source."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12] if source else "default"
    return os.path.join(workspace_root(spark), "tidewatch", job, tag)


def stored_profile(profile: DataFrame) -> DataFrame:
    """A small aggregate, such as one row per series, computed once and read back from a stored table.

    Its size is then known before a join with it is planned: below the session's broadcast
    threshold the larger side isn't shuffled, above it a dominant key is still split.
    """
    spark = profile.sparkSession
    path = os.path.join(job_dir(spark, "profiles"), uuid.uuid4().hex)
    profile.write.parquet(path)
    return spark.read.schema(profile.schema).parquet(path)
