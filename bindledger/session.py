"""Spark session setup, default job configuration and concurrent execution of actions."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOB_DEFAULTS = {
    # Duplicate keys are valid in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split a skewed join even where the next operator could have reused its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Only codes and licence numbers need case conversion, and loading ICU takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Payloads are highly compressible, so a small shuffle block can still be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Spark 4.1 can plan a join that relies on a union's output partitioning, which AQE then changes.
    "spark.sql.unionOutputPartitioning": "false",
    # Store state on executor disks and checkpoint only the keys changed by each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # How often an idle query without a trigger polls its source directory.
    "spark.sql.streaming.pollingDelay": "40ms",
}

# Without its native library, Hadoop spawns a chmod process for every local file that it creates.
_VFORK_JAVA_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``JOB_DEFAULTS`` for any keys not already set by the cluster or the caller."""
    defaults = dict(JOB_DEFAULTS)
    if is_local(spark):
        # Run partition discovery with one task per core rather than one per directory.
        cores = spark.sparkContext.defaultParallelism
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            cores
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the copy, leaving concurrent jobs unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_conf.get(key) != value and (
            spark.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    return session


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("bindledger")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def local_settings(cores: int | None = None, java_options: str = "") -> dict[str, str]:
    """Return settings for local mode, where per-file and per-task overhead outweighs per-row cost."""
    cores = cores or os.cpu_count()
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Avoid writing a checksum file for every data file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xmn400m {_VFORK_JAVA_OPTION} {java_options}",
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. Any exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
