"""Temporary staging on the cluster's shared storage, and Hadoop file system utilities."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from bindledger.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="bindledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{_shared_root(spark).rstrip('/')}/bindledger/{label}-{uuid.uuid4().hex}"


def scoped_temp_path(spark: SparkSession, label: str) -> str:
    """Return a :func:`new_temp_path` that is deleted when the enclosing :func:`staging_scope` exits."""
    path = new_temp_path(spark, label)
    _staged_in_scope.get([]).append(path)
    return path


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared temporary storage and read them back.

    This truncates the lineage in a way that survives executor loss, and later scans still prune columns.
    """
    path = scoped_temp_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` to executor disks, and unpersist them on exit.

    Unlike :func:`stage`, this avoids Parquet encoding and keeps the lineage to recompute lost partitions.
    """
    spark = rows.sparkSession
    # Spark looks up cached data by query plan, which for JSON depends on the active session's config.
    # A new thread has no active session, so its lookups would always miss the cache.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`stage` created within the block."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        _delete_staged_paths(spark, staged_paths)


def run_staged_transforms(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply (label, transform) steps in order, staging each result as the input to the next.

    Once a step's result is written, its staged input and intermediate data are deleted.
    """
    spark, previous_paths = rows.sparkSession, []
    for label, transform in steps:
        path = scoped_temp_path(spark, label)
        with staging_scope(spark):
            result = transform(rows)
            result.write.parquet(path)
        _delete_staged_paths(spark, previous_paths)
        rows = spark.read.schema(result.schema).parquet(path)
        previous_paths = [path]
    return rows


def _delete_staged_paths(spark: SparkSession, staged: Iterable[str]) -> None:
    for path in staged:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_url_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or authority, URL-encoded like a scan's ``file_path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/")


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(
            java_io.InputStreamReader(file_system.open(hadoop_path), "UTF-8")
        )
    ) as reader:
        return reader.readLine() or ""


def write_file(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = True
) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, overwrite)) as stream:
        stream.write(content)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a directory and delete it on exit. Raise ``FileExistsError`` if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    try:
        yield
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def passing_files(spark: SparkSession, folder: str) -> Iterator[None]:
    """On exit, delete the data files that the block wrote to ``folder``, which must have no concurrent writers.

    A stream may be listing the directory at the same time, and deleting a subdirectory could fail that listing.
    """
    existing_files = set(glob_paths(spark, f"{folder}/part-*"))
    try:
        yield
    finally:
        _delete_staged_paths(
            spark, set(glob_paths(spark, f"{folder}/part-*")) - existing_files
        )


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_committed_partitions(spark: SparkSession, prefix: str) -> list[int]:
    """List, in ascending order, each N whose partition ``<prefix>=N`` has a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{prefix}=*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(
        int(m.getPath().getParent().getName().rpartition("=")[2]) for m in markers
    )
