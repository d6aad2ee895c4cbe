"""Spark session setup and helpers for materializing intermediate results in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the properties partitions are small, to avoid sorting the prices.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A job or micro-batch has more stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets Spark drop a checkpoint once no DataFrame uses it, which matters for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# On a mounted folder, Hadoop without its native library spawns a process for every file it creates. Scratch
# tables therefore skip the success marker and checksum files, and rely on Parquet's own checksums.
_DATA_FILES_ONLY_SETTINGS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("rentloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the one named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rentloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    Unlike a checkpoint, the result has accurate size statistics rather than an inherited estimate, so it suits
    loops, where estimation errors compound across iterations. The upstream shuffle files are no longer needed,
    so Spark is asked to clean them up immediately rather than at a later garbage collection.
    """
    spark = frame.sparkSession
    folder = new_scratch_folder(spark, "table")
    with ExitStack() as cleanup:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            cleanup.callback(spark.conf.unset, _SHUFFLE_CLEANUP_SETTING)
        frame.write.options(**_DATA_FILES_ONLY_SETTINGS).parquet(folder)
    return (
        spark.read.schema(frame.schema)
        .option("parquet.page.verify-checksum.enabled", "true")
        .parquet(folder)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns their results in order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
