"""Utilities for operators that run Python inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bindledger.sources.library import ship_library

# Document sizes vary by orders of magnitude, so batches are limited by bytes rather than row count.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Token ids are packed as little-endian 32-bit integers.
ID_TYPE = np.dtype("<i4")


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    ship_library(spark)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return Path(directory) / name


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def unpack_token_ids(packed_ids: Sequence[bytes]) -> pa.ListArray:
    """Unpack each byte string into a list of token ids."""
    _, byte_offsets, content = pa.array(packed_ids, pa.binary()).buffers()
    id_offsets = (
        np.frombuffer(byte_offsets, np.int32, len(packed_ids) + 1) // ID_TYPE.itemsize
    )
    return pa.ListArray.from_arrays(
        id_offsets, np.frombuffer(content, ID_TYPE, id_offsets[-1])
    )


def to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert an Arrow list column to views of a single NumPy array. Null lists become empty arrays."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    end_offsets = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy()).tolist()
    return [values[start:end] for start, end in zip([0, *end_offsets], end_offsets)]


class BoundedCache(dict):
    """A cache that computes values on a miss, first evicting all entries if it is at ``capacity``."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.capacity:
            self.clear()
        value = self[key] = self.compute(key)
        return value
