"""Named Parquet tables in a job's output directory, written so that reruns are idempotent."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bindledger.sources.workspace import (
    list_committed_partitions,
    read_first_line,
    glob_exists,
    new_temp_path,
    path_exists,
    qualify_path,
    temporary_folder,
    write_file,
)

MAX_ROWS_PER_FILE = 5_000_000


def in_partitions(
    columns: Sequence[Column | str], partitions: Iterable[Sequence[object]]
) -> Column:
    """Return a predicate on the partition ``columns`` that prunes a scan to the given value tuples."""
    return F.concat_ws("/", *columns).isin(
        ["/".join(map(str, values)) for values in partitions]
    )


def isin_numbers(column: str, numbers: Iterable[int]) -> Column:
    """Build an IN predicate as a SQL string, so a long list of ``numbers`` needs only one JVM call."""
    return F.expr(f"{column} IN ({', '.join(map(str, numbers)) or 'NULL'})")


def folder_name(number: int | None) -> str:
    """Format a partition value as it appears in a Hive-style directory name."""
    return "__HIVE_DEFAULT_PARTITION__" if number is None else str(number)


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write, so small partitions get one file and large ones get several."""
    return rows.hint("rebalance", *partition_by)


def partitioned_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a partitioned writer that caps the rows per file and writes a ``_SUCCESS`` marker."""
    return (
        rows.write.partitionBy(*partition_by)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def dynamic_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that overwrites the partitions present in ``rows`` once all are written."""
    writer = partitioned_writer(rows, partition_by)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class TableInUseError(RuntimeError):
    """Raised when a job claims a table that another job owns."""


class TableStore:
    """Named tables under one root, which defaults to a new directory in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else new_temp_path(spark, "output")

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{self.root}/{table}"

    def qualified_path(self, table: str) -> str:
        """Return the table's fully qualified path."""
        return qualify_path(self.spark, self.path(table))

    def has(self, table: str) -> bool:
        """Return whether the table's path exists."""
        return path_exists(self.spark, self.path(table))

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the columns in ``schema``, returning an empty DataFrame if the table does not exist yet."""
        schema = as_schema(schema)
        paths = [self.path(table)] if self.has(table) else []
        return self.spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)

    def read_folders(
        self,
        table: str,
        schema: StructType | str,
        column: str,
        values: Collection[int | None],
        parent_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the partitions where ``column`` is in ``values``, across all ``parent_columns`` partitions.

        Only matching directories are listed, so the cost does not grow with the table.
        """
        schema = as_schema(schema)
        glob_parts = [
            *(f"{name}=*" for name in parent_columns),
            f"{column}={{{','.join(map(folder_name, values))}}}",
        ]
        pattern = self.path("/".join([table, *glob_parts]))
        reader = self.spark.read.schema(schema)
        if not values or not glob_exists(self.spark, pattern):
            return reader.parquet()
        return (
            reader.option("basePath", self.path(table))
            .parquet(pattern)
            .selectExpr(*schema.names)
        )

    def _note(self, name: str) -> str:
        return read_first_line(self.spark, self.path(name)) if self.has(name) else ""

    def settle(self, name: str, default: object) -> str:
        """Return the value in a metadata file, initializing it to ``default`` if it is missing or empty."""
        if not (stored_value := self._note(name)):
            stored_value = str(default)
            write_file(
                self.spark,
                self.path(name),
                stored_value.encode(),
                overwrite=self.has(name),
            )
        return stored_value

    def claim(self, job: str, *tables: str) -> None:
        """Register ``job`` as the owner of ``tables``, or raise :class:`TableInUseError` before any write.

        An incremental table is tied to its job's state and progress, so a second job would overwrite it.
        """
        for table in tables:
            owner = self._note(f"state/owners/{table}") or (
                "another job" if self.has(table) else job
            )
            if owner != job:
                raise TableInUseError(
                    f"{self.path(table)} is kept by {owner}; give {job} another output folder."
                )
        for table in tables:
            self.settle(f"state/owners/{table}", job)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> DataFrame:
        """Overwrite the entire table with ``rows`` and read it back."""
        writer = partitioned_writer(rows, partition_by).options(
            partitionOverwriteMode="static", **options
        )
        writer.parquet(self.path(table), mode="overwrite")
        return self.read(table, rows.schema)

    def replace_partitions(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
        dynamic_overwrite_writer(rows, partition_by).parquet(self.path(table))

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table. Multiple jobs may append different rows concurrently.

        Each append uses its own staging directory. With a shared one, it would commit files left by
        a killed job and delete the uncommitted files of a running job.
        """
        attempt_id = secrets.randbits(31)
        options = {
            "mapreduce.job.application.attempt.id": attempt_id,
            "mapreduce.fileoutputcommitter.cleanup.skipped": True,
        }
        with temporary_folder(
            self.spark, self.path(f"{table}/_temporary/{attempt_id}")
        ):
            partitioned_writer(rows, partition_by).options(**options).parquet(
                self.path(table), mode="append"
            )


class StepLog:
    """A write-ahead log that applies a batch job's table updates as numbered steps, each exactly once.

    A step's rows are fully persisted, then applied, and then the step is committed. ``apply`` receives the
    rows and the step number, and must be idempotent, like a ``foreachBatch`` handler.
    """

    def __init__(
        self, store: TableStore, name: str, apply: Callable[[DataFrame, int], None]
    ) -> None:
        self._store = store
        self._pending = f"state/{name}/pending"
        self._done = store.path(f"state/{name}/step")
        self._apply = apply

    def _next(self) -> int:
        return len(list_committed_partitions(self._store.spark, self._done))

    def _finish(self, rows: DataFrame, step: int) -> None:
        self._apply(rows.drop("step"), step)
        write_file(self._store.spark, f"{self._done}={step}/_SUCCESS", b"")

    def resume(self) -> None:
        """Replay the interrupted step, if any. Call this before reading the job's tables."""
        if self._store.has(f"{self._pending}/_SUCCESS"):
            step = self._next()
            rows = self._store.spark.read.parquet(
                self._store.path(self._pending)
            ).where(F.col("step") == step)
            if not rows.isEmpty():
                self._finish(rows, step)

    def take(self, rows: DataFrame) -> None:
        """Apply ``rows`` as the next step. Empty input is skipped, except on the first step."""
        step = self._next()
        rows = self._store.replace(self._pending, rows.withColumn("step", F.lit(step)))
        if step == 0 or not rows.isEmpty():
            self._finish(rows, step)
