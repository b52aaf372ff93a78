"""Distribute this package to the executors for the few jobs that run Python code on them."""

from __future__ import annotations

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from bindledger.sources.workspace import new_temp_path, write_file

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_library(spark: SparkSession) -> None:
    """Ship this package once per application, so executors can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files("bindledger"), "bindledger")
        path = new_temp_path(spark, "library") + ".zip"
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
