"""Session settings and the shared work folder.

Jobs that store intermediate tables, streaming checkpoints or text output
need a folder every executor can reach. That folder is the one the cluster
names in `spark.checkpoint.dir`; it is read from the session and never
guessed. Only a local-mode session without that setting (a laptop or a test
run) gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the library relies on: UTC rendering of timestamps and adaptive
# execution (runtime re-planning, skew splitting, partition coalescing). Day
# boundaries are computed in UTC whatever the session time zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reviewlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared work folder: `spark.checkpoint.dir` of the session.

    A local-mode session without the setting gets a new private folder, which
    is then recorded as its checkpoint folder. Any other session without it
    is refused, because a machine-local folder is not shared by a cluster.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="run-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder + "/rdd")
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the work folder, for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `checkpoint()` has a reliable folder (the work folder's `rdd`)."""
    folder = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder + "/rdd")
    return folder
