"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables need a folder every executor can reach.  On a cluster
that is the folder named by ``spark.checkpoint.dir`` (shared storage such as
HDFS or an object store).  Only a local-mode session without that setting gets
a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
WAREHOUSE_KEY = "spark.terrace.warehouse"


def local_session(cores: int = 8, app_name: str = "terrace") -> SparkSession:
    """A local-mode session configured the way the jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new folder is created under the system
    temporary directory and registered as the checkpoint directory.  On a
    cluster an unset value is an error: a machine-local folder is not visible
    to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            # Spark appends a random child folder; its parent is the setting.
            configured = current.rsplit("/", 1)[0]
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="terrace-")
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, area: str) -> str:
    """Where the tables of ``area`` last: a folder of the warehouse that ``spark.terrace.warehouse`` names.

    A rerun then replaces the tables of the run before. Without the setting every
    run gets a folder of its own.
    """
    warehouse = spark.conf.get(WAREHOUSE_KEY, None)
    return f"{warehouse.rstrip('/')}/{area}" if warehouse else run_folder(spark, area)
