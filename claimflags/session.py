"""Spark session settings and shared storage locations.

The measure is written for a large cluster: adaptive query execution
re-plans joins from runtime sizes (a broadcast only when a side is measured
to be small) and splits skewed member partitions. Jobs that write tables or
keep streaming state put them under the cluster's shared checkpoint folder,
read from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on; a cluster deployment passes them with spark-submit.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "claimflags",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set (``spark.checkpoint.dir``): job state in a
    machine-local folder would not survive the loss of an executor, so the
    call raises. Only a local-mode session without one gets a fresh
    temporary folder, since there every task shares the one machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder that every "
                "executor shares before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="claimflags-checkpoint-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder under the checkpoint root for one job run.

    Passing the same ``run_id`` again resumes that run (streams continue from
    their checkpoint); leaving it out starts a fresh run.
    """
    run = run_id or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/claimflags/{job}/{run}"
