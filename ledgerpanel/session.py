"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ledgerpanel") -> SparkSession:
    """A local session tuned for small runs: few shuffle partitions, AQE, UTC, no UI.

    On a cluster, build the session with the cluster's own settings instead;
    the library reads everything it needs from the active session.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "12g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without one gets a private folder; on a cluster the
    executors could not read it, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ledgerpanel-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared work area for tables this library writes.

    ``ledgerpanel.output.dir`` overrides the location; otherwise tables go
    under ``<checkpoint dir>/ledgerpanel``.
    """
    root = spark.conf.get("ledgerpanel.output.dir", None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/ledgerpanel"
    return root.rstrip("/") + "/" + name


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the work area, for one run's output."""
    return work_dir(spark, f"{name}/run-{uuid.uuid4().hex[:12]}")

