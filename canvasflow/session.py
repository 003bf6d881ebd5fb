"""Session helpers: a sensible local session and a shared scratch location.

Jobs that cut lineage or keep streaming progress need a folder every executor
can reach.  That folder is the cluster's ``spark.checkpoint.dir``; the helpers
here read it from the session and only fall back to a fresh local folder when
the setting is absent (as in local tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "canvasflow", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC session zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Fall back from whole-stage code generation when a generated method exceeds
        # the JVM's JIT limit (8000 bytes); larger methods would run interpreted.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def submitted_session(app_name: str) -> SparkSession:
    """The session of a submitted job: master, memory and partitions stay as given from outside."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only on a local master without one."""
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="canvasflow-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for ``purpose``."""
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, "canvasflow", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in base:
        os.makedirs(path, exist_ok=True)
    return path
