"""Spark session setup."""

from __future__ import annotations

import gc
import threading
import uuid
import zipfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which makes a 50-column scan ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression costs several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Saves about 30 ms per Python task, and boosting runs thousands of tasks. On a cluster this also requires a
# short spark.python.unix.domain.socket.dir path, so enabling it there is left to the cluster administrator.
LOCAL_MODE_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}
MAX_CONCURRENT_JOBS = 8

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library's results do not depend on them."""
    local_settings = (
        LOCAL_MODE_SETTINGS if master and master.partition("[")[0] == "local" else {}
    )
    merged_settings = {**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application.

    Spark distributes the archive to every executor, including those added later. If the package was itself
    imported from an archive, it was already distributed with ``--py-files`` and is skipped.
    """
    package_dir = Path(__file__).parent
    with _ship_lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        staging_dir = Path(SparkFiles.getRootDirectory()) / "outbox"
        staging_dir.mkdir(exist_ok=True)
        with zipfile.ZipFile(
            staging_dir / f"{package_dir.name}-{uuid.uuid4().hex}.zip", "w"
        ) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        spark.sparkContext.addPyFile(archive.filename)
        _shipped_app_ids.add(app_id)


@cache
def freeze_imports() -> None:
    """Exclude a Python worker's already loaded objects from garbage collection. Call at the start of a short task.

    Workers run garbage collection after every task and would otherwise traverse all imported libraries each time.
    """
    gc.collect()
    gc.freeze()


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that short stages do not leave the cluster idle."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
