"""Session settings and shared working folders.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage, and a job fails fast when it is missing.  Only a local-mode session (a
laptop or a test run) may leave it unset; then a private folder is created once
per application.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC session time (epoch arithmetic on
# timestamps), adaptive execution (partition coalescing and skew-join splits).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "sensorflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the settings that results depend on (time zone) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Private folders by application id: a running session refuses to take the setting itself.
_private_roots: dict[str, str] = {}


def _private_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder on storage shared by all executors")
    if context.applicationId not in _private_roots:
        _private_roots[context.applicationId] = tempfile.mkdtemp(prefix="sensorflow-")
    return _private_roots[context.applicationId]


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and intermediate tables.

    Reads ``spark.checkpoint.dir``.  When it is unset on a local-mode session a
    private folder is created once per application;
    on a cluster, where executors cannot share a machine-local folder, the
    missing setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = _private_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
