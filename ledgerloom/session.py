"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerloom", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for (AQE, skew joins, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage that every executor and the driver can
    reach; it is read from the session and never invented. Only a local session (master
    ``local``, one machine) without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        configured = tempfile.mkdtemp(prefix="run-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return a DataFrame reading it.

    Used by iterative jobs so that a lost executor recomputes from the last checkpoint instead of
    replaying every earlier round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one job's written tables inside the shared checkpoint
    folder, which every executor and the driver can reach."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
