"""Cached and checkpointed state for iterative jobs that tolerates executor loss."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from segmentry.sources import files, scratch

_VERSIONS_PER_CHECKPOINT = 8


class CachedState:
    """Caches the latest version of an RDD and checkpoints periodically, so lost partitions are cheap to recompute.

    Use as a context manager; on exit it unpersists its RDDs and deletes its checkpoints.
    """

    def __init__(self, spark: SparkSession, first: RDD):
        scratch.get_scratch_root(spark)
        self._spark = spark
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._n_versions = 0
        self._keep(first)

    @property
    def current(self) -> RDD:
        """The latest version of the RDD."""
        return self._cached[-1]

    def advance(self, update_fn: Callable) -> None:
        """Create the next version by mapping ``update_fn`` over the current one. It is evaluated lazily."""
        self._keep(self.current.map(update_fn))

    def release_earlier(self) -> None:
        """Release obsolete caches and checkpoints. Call only after a job has materialized the latest version."""
        self._release(keep=1)

    def _keep(self, version: RDD) -> None:
        # The elements are already pickled. A serialized storage level would make every job decompress them again.
        self._cached.append(version.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._n_versions % _VERSIONS_PER_CHECKPOINT == 0:
            version.checkpoint()
            self._checkpointed.append(version)
        self._n_versions += 1

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                files.delete_temp_dir(self._spark, checkpoint_path)

    def __enter__(self) -> CachedState:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)
