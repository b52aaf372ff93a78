"""Keyed streaming state backed by Spark's state store.

A streaming aggregation emits only a key's new value, but a total that can decrease must also retract the
old one. A stateful Python function would see both, but it costs a millisecond per key and sends all
rows of a hot key to one task. Instead, the aggregation runs as an auxiliary query, and each
micro-batch passes through it twice: first with keys only, to look up their current values, and then with
the updated values. All processing stays in the JVM and is pre-aggregated by key. With RocksDB and changelog
checkpointing, which ``JOB_DEFAULTS`` enables, the cost is independent of the number of other keys in state.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bindledger.sources.state import KeyedState
from bindledger.sources.workspace import make_directory, passing_files, scoped_temp_path


@dataclass
class StreamState(KeyedState):
    """Keyed state for a micro-batch handler. ``merge`` must return a bounded number of rows per key."""

    _query: StreamingQuery | None = field(default=None, init=False)
    _answers: str | None = field(default=None, init=False)

    def _path(self, subdir: str) -> str:
        return self.store.path(f"state/{self.name}/{subdir}")

    def _versions(self, step: int, before: DataFrame, after: DataFrame) -> DataFrame:
        """Build one ``version`` struct per key, retaining the previous rows in case the step is replayed."""
        values = F.struct(*(name for name in after.columns if name not in self.keys))
        snapshots = {"before": before, "after": after}
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (
                snapshot.select(*self.keys, values.alias(name))
                for name, snapshot in snapshots.items()
            ),
        )
        version = F.struct(
            F.lit(step).cast("long").alias("step"),
            F.lit(time.time_ns()).alias("attempt"),
            *(F.collect_list(name).alias(name) for name in snapshots),
        )
        return combined.groupBy(*self.keys).agg(version.alias("version"))

    def _emit(self, versions: DataFrame, batch_id: int) -> None:
        if self._answers:
            versions.where("version IS NOT NULL").write.parquet(
                self._answers, mode="append"
            )
        else:
            versions.write.save(format="noop", mode="append")

    def _start(self, schema: StructType) -> None:
        if self._query:
            return
        spark = self.store.spark
        make_directory(spark, self._path("inbox"))
        # Ignore missing files: a failed step deletes its input files and rewrites them on replay.
        reader = spark.readStream.schema(schema).option("ignoreMissingFiles", True)
        latest_versions = (
            reader.parquet(self._path("inbox"))
            .groupBy(*self.keys)
            .agg(F.max("version").alias("version"))
        )
        writer = latest_versions.writeStream.outputMode("update").foreachBatch(
            self._emit
        )
        self._query = writer.start(checkpointLocation=self._path("checkpoint"))
        # Drain any input left by a killed run so that it is not mistaken for a lookup result.
        self._query.processAllAvailable()

    def _send(self, versions: DataFrame, results_path: str | None = None) -> None:
        self._start(versions.schema)
        self._answers = results_path
        with passing_files(self.store.spark, self._path("inbox")):
            self.store.append(f"state/{self.name}/inbox", versions)
            self._query.processAllAvailable()
        if not self._query.isActive:
            raise InterruptedError(
                f"The query that keeps the state {self.name} was stopped."
            )

    def _recall(self, step: int, rows: DataFrame) -> DataFrame:
        spark, merged = self.store.spark, self.merge(rows)
        schema = self._versions(step, merged, merged).schema
        null_version = F.lit(None).cast(schema["version"].dataType).alias("version")
        results_path = scoped_temp_path(spark, self.name)
        make_directory(spark, results_path)
        self._send(
            rows.select(*self.keys).distinct().select("*", null_version), results_path
        )
        values_expr = (
            f"inline(if(version.step < {step}, version.after, version.before))"
        )
        versions = spark.read.schema(schema).parquet(results_path)
        return versions.selectExpr(*self.keys, values_expr).select(merged.columns)

    def _save(self, step: int, before: DataFrame, after: DataFrame) -> None:
        self._send(self._versions(step, before, after))

    def close(self) -> None:
        """Permanently stop the state query after the main stream has terminated."""
        if self._query:
            self._query.stop()
