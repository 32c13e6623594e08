"""Session settings and shared-folder helpers.

Every job runs with the session time zone set to UTC, so that snapshot ids,
log stamps and dates mean the same thing on every machine.  Jobs that write
files take their folders as arguments; ``work_dir`` only hands out a fresh
folder below the shared ``spark.checkpoint.dir`` for callers that need one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_CONF = "spark.sql.session.timeZone"


def build_session(master: str | None = None, app: str = "tidemark",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs are planned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config(UTC_CONF, "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every stamp in the history is UTC."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local-mode session names none, a folder is created once and
    registered as the context's checkpoint directory, so later calls agree.
    On a cluster the setting is required: a machine-local folder would not be
    seen by the other executors and would not survive losing one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # the context keeps checkpoints in a uuid folder below the one it was given
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
