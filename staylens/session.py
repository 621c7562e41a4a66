"""Session settings and the shared work folder.

Jobs that write intermediate data (checkpoints, streaming progress, exported
folders) put it under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting names shared, fault-tolerant storage; it is read from the
session and never overridden.  Only a local session without the setting gets
a fresh private folder, which keeps tests and single-machine runs working.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution to coalesce small shuffle
# partitions, split skewed join partitions and turn joins with a small side
# into broadcasts at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "staylens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session with neither gets a new private folder; a cluster session
    without one is an error, because machine-local folders do not survive the
    loss of an executor.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="staylens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not context_dir:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "staylens", f"{purpose}-{uuid.uuid4().hex}")


def without_old_shuffles(job: Callable) -> Callable:
    """Let each query that a job runs delete its shuffle files when it ends.

    Spark otherwise keeps them until the driver collects garbage, so the disks hold those of all steps
    at once.  This suits jobs that store each step and read it back.  The job's first argument is
    a DataFrame; its session's own setting returns afterwards.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    @wraps(job)
    def run(rows: DataFrame, *args, **kwargs):
        conf = rows.sparkSession.conf
        before = conf.get(setting, "false")
        conf.set(setting, "true")
        try:
            return job(rows, *args, **kwargs)
        finally:
            conf.set(setting, before)

    return run
