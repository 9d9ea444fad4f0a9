"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import posixpath
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_folder_lock = threading.Lock()


def checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, setting it if necessary.

    Only local mode may fall back to a temporary directory: on a cluster, other nodes
    could not read it and it would be lost along with its host.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and _is_subfolder(current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurewatch-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new shared scratch directory."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to a reliable checkpoint that survives executor loss."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def _is_subfolder(uri: str, parent_dir: str) -> bool:
    """Match the parent directory by suffix: Spark reports a full URI, but the setting may omit the scheme."""
    return posixpath.dirname(posixpath.normpath(uri)).endswith(
        posixpath.normpath(parent_dir)
    )
