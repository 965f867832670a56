"""Session settings and shared working folders.

Jobs that write stage tables or stream checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). A local
session without one gets a fresh temporary folder; a cluster session without
one is an error, because machine-local folders vanish with their executor.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC wall clock for timestamp_ntz maths,
# adaptive execution for skewed plants, and last-wins duplicate JSON keys.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "heliokit",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the per-session options the jobs depend on (idempotent)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and checkpoints."""
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so stage tables survive executor loss")
    local = tempfile.mkdtemp(prefix="heliokit-")
    spark.sparkContext.setCheckpointDir(local)
    log.warning("spark.checkpoint.dir unset in local mode; using %s", local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used folder for one job run."""
    return f"{shared_root(spark)}/heliokit-runs/{label}-{uuid.uuid4().hex[:12]}"
