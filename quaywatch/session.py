"""Spark session setup and shared execution helpers."""

from __future__ import annotations

import atexit
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Every sort and aggregation allocates at least one memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Scheduled and streaming jobs reuse more codegen stages than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName("quaywatch").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and its own temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder until the process ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="quaywatch-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder for the tables of a single run."""
    return f"{get_shared_folder(spark)}/quaywatch-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder to truncate its lineage and survive executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep ``frame`` cached for the actions inside the ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
