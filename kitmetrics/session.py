"""Session settings the jobs rely on: checkpoint folder and output folder.

Both are read from the session. A checkpoint folder is only set here when the
session has none and runs in local mode (tests, a laptop); on a cluster the
session must name a shared folder in ``spark.checkpoint.dir``, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.kitmetrics.outputDir"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="kitmetrics-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where jobs write their tables: the argument, else the session's setting.

    The fallback is a ``kitmetrics`` folder in the session's warehouse folder,
    which is where Spark keeps managed tables.
    """
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/kitmetrics"


def stream_source_path(path: str) -> str:
    """A path a file stream can watch.

    File streams watch folders. A single local file is turned into a glob
    that matches just that file, so the same table can also be replayed as a
    stream.
    """
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        return path[:-1] + "[" + path[-1] + "]"
    return path
