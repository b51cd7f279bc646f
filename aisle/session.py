"""Session settings and the shared work folder.

Jobs that write tables (product table, postings, vector store, quarantine,
stream sinks) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is on shared storage on a real cluster,
so written tables survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces partitions at run time and splits skewed join partitions (hot
# product ids, hot terms); UTC keeps timestamps engine-independent.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state on disk, with memory only for what is in use.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "aisle",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster an unset folder is an error, since a machine-local folder
    would not survive the loss of an executor. In local mode, where one
    machine is the whole cluster, an unset folder is replaced by a new
    temporary one.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write tables need a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aisle-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{checkpoint_dir(spark)}/aisle/{job}/{uuid.uuid4().hex}"
