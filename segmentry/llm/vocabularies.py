"""Locate tokenizer vocabulary files and broadcast them to the executors."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from segmentry.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 * 2**20


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the local directory set in ``TOKENIZER_DIR``."""
    if folder is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return files.child(
        folder or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}", name
    )


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the contents of a vocabulary file so that executors do not need access to its path."""
    content = files.read_bytes(spark, path)
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(content)
