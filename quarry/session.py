"""Session construction and the shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep streaming progress
need a folder every executor can reach.  Clusters name it in
``spark.checkpoint.dir``; this module reads that setting and never invents
a machine-local one there.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Re-plan joins and aggregations from runtime statistics: coalesce small
    # shuffle partitions, split skewed join partitions, demote joins to
    # broadcast once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "quarry", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on.

    ``master`` is left to the launcher (spark-submit) unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Also makes sure the SparkContext uses it for ``DataFrame.checkpoint``.
    A local session without one gets a fresh temporary folder; a cluster that
    names none is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if root is None and sc.getCheckpointDir() is not None:
        # Set with SparkContext.setCheckpointDir; that call adds a unique
        # sub-folder, whose parent is the configured folder.
        root = sc.getCheckpointDir().rsplit("/", 1)[0]
    if not root and re.match(r"local(\[|$)", sc.master):
        root = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all "
            "executors (for example on HDFS or object storage)")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/quarry/{purpose}-{uuid.uuid4().hex}"
