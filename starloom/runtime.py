"""Session-level helpers: the shared work folder and a session builder for local runs.

Everything a job must keep beyond one task (checkpoints, warehouse runs built on the fly) lives under the folder the
cluster names in `spark.checkpoint.dir`, which is shared storage on a cluster. A folder of our own is only created
when that setting is unset in local mode, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        return spark.conf.get(key, None)
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; in local mode without one, a fresh folder is made and registered."""
    sc = spark.sparkContext
    configured = _conf(spark, "spark.checkpoint.dir") or sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage before running a load")
    folder = tempfile.mkdtemp(prefix="starloom-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back, so that it is never computed again."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def application_id(spark: SparkSession) -> str:
    """The running application's id, which scopes work shared between jobs of one application."""
    return _conf(spark, "spark.app.id") or spark.sparkContext.applicationId


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of `label`."""
    return f"{shared_dir(spark)}/starloom/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app_name: str = "starloom") -> SparkSession:
    """A local session tuned for these loads: AQE with skew handling, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs from driver threads; results in order, first error raised.

    Steps that share no data (two dimensions, several tables) can then use the cluster at the same time instead of
    one after the other.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
