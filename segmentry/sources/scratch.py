"""Shared scratch directory for checkpoints and for outputs with no explicit destination."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from segmentry.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, after making sure that checkpoints can go there.

    Only a single-machine session falls back to a temporary folder. On a cluster such a folder would be
    invisible to other executors and lost with its machine.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if scratch_root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_root = tempfile.mkdtemp(prefix="segmentry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique, empty directory under the scratch root."""
    return files.ensure_dir(
        spark, files.child(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir``, creating it if needed, or a new scratch directory if it is ``None``."""
    return (
        create_scratch_dir(spark, prefix)
        if output_dir is None
        else files.ensure_dir(spark, output_dir)
    )
