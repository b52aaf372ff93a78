"""Batch and streaming readers for input tables.

A table ``name`` is stored in the data directory as ``name.parquet`` or, for raw feeds such as API calls
and change batches, as JSON Lines in ``name.json``. Either may be a single file or a partitioned directory.
The output directory of one job can be the data directory of the next: a landed log is read as
``order_log``, and published events as ``producer_events``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.session import apply_defaults, clone_session
from bindledger.sources.folders import OTHER_FOLDER, OTHER_TYPE, decode_log_type
from bindledger.sources.json_lines import (
    is_complete_json,
    parse_lines,
    quarantine_corrupt_lines,
)
from bindledger.sources.schemas import (
    EVENT_OFFSET,
    EVENT_TABLE,
    MESSAGE_COLUMNS,
    TABLES,
    to_ddl,
)
from bindledger.sources.store import TableStore, isin_numbers
from bindledger.sources.workspace import is_directory, path_exists

FORMATS = ("parquet", "json")
# Tables of JSON text, where parsing costs far more than the compressed size suggests.
PARSE_BOUND_TABLES = frozenset({"api_requests", "change_feed", "producer_events"})
# Maximum number of backlog files that a stream skips. Files beyond this limit are still read.
MAX_UNOPENED_FILES = 100_000

_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
# Only the DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# Years 1973 to 5138 in epoch microseconds. Present-day millisecond or nanosecond values fall outside it.
_EPOCH_MICROS_RANGE = range(10**14, 10**17)

StreamOptions = Mapping[str, int | str]

logger = logging.getLogger(__name__)


class TableSource(NamedTuple):
    """A table's location, its stored schema, and the expressions that produce its declared columns."""

    folder: str
    entry: str
    file_format: str
    stored: dict[str, str]
    declared: list[str]
    unopened: tuple[int, ...] = ()

    @property
    def path(self) -> str:
        """Path to the table's file or directory."""
        return f"{self.folder}/{self.entry}"

    def _load(
        self,
        spark: SparkSession,
        file_format: str,
        schema: str,
        stream: StreamOptions | None,
    ) -> DataFrame:
        apply_defaults(spark)
        if stream is None:
            return spark.read.load(self.path, file_format, schema)
        # The file stream source rejects a single-file path, but accepts a glob that matches one file.
        path = (
            self.path
            if is_directory(spark, self.path)
            else f"{self.folder}/{{{self.entry}}}"
        )
        df = spark.readStream.options(**stream).load(path, file_format, schema)
        return df.where(~isin_numbers(_FILE_ID, self.unopened)) if self.unopened else df

    def past_backlog(self, spark: SparkSession) -> TableSource:
        """Return a source whose stream skips the Parquet files that already exist.

        Spark does not push down filters on ``timestamp_ntz``, but it does prune files by their metadata.
        """
        if self.file_format != "parquet":
            return self
        files_by_size = spark.read.load(self.path, "binaryFile").orderBy(
            F.desc("length")
        )
        file_ids = files_by_size.selectExpr(_FILE_ID).take(MAX_UNOPENED_FILES)
        return self._replace(unopened=tuple(row[0] for row in file_ids))

    def lines(
        self, spark: SparkSession, stream: StreamOptions | None = None
    ) -> DataFrame:
        """Read and parse all lines of a JSON table, as a stream if ``stream`` options are given."""
        text_df = self._load(
            spark, "text", spark.read.text(self.path).schema.toDDL(), stream
        )
        return parse_lines(text_df, self.folder, self.stored)

    def rows(
        self, spark: SparkSession, stream: StreamOptions | None = None
    ) -> DataFrame:
        """Read the table without corrupt lines, as a stream if ``stream`` options are given."""
        if self.file_format == "json":
            return (
                self.lines(spark, stream)
                .where(is_complete_json())
                .selectExpr(*self.declared)
            )
        return self._load(
            spark, self.file_format, to_ddl(self.stored), stream
        ).selectExpr(*self.declared)


def resolve_source(spark: SparkSession, data_dir: str, name: str) -> TableSource:
    """Locate an input table. ``producer_events`` also gets the remaining ``EVENT_OFFSET`` columns."""
    for file_format in FORMATS:
        if path_exists(spark, f"{data_dir}/{name}.{file_format}"):
            schema = (OTHER_TYPE if name == "order_log" else {}) | TABLES[name]
            offset_exprs = (
                ["0 AS record_index", "'' AS request_id"]
                if name == "producer_events"
                else []
            )
            return TableSource(
                data_dir,
                f"{name}.{file_format}",
                file_format,
                schema,
                [*schema, *offset_exprs],
            )
    if name == "producer_events" and path_exists(spark, f"{data_dir}/{EVENT_TABLE}"):
        # These events have not been consumed yet, so each consumer sets its own read_at.
        select_exprs = [
            *EVENT_OFFSET,
            "nvl(key, '') AS partition_key",
            "value AS event_json",
        ]
        select_exprs += ["arrived_at", "CAST(NULL AS timestamp_ntz) AS read_at"]
        return TableSource(
            data_dir, EVENT_TABLE, "parquet", MESSAGE_COLUMNS, select_exprs
        )
    raise FileNotFoundError(
        f"{data_dir} has no table {name} in any of the formats {FORMATS}"
    )


def ensure_parallelism(rows: DataFrame, in_ranges_of: str | None = None) -> DataFrame:
    """Repartition a scan or micro-batch that has fewer partitions than the default parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return (
        rows.repartitionByRange(parallelism, in_ranges_of)
        if in_ranges_of
        else rows.repartition(parallelism)
    )


def _read(
    spark: SparkSession, source: TableSource, name: str, in_ranges_of: str | None
) -> DataFrame:
    df = source.rows(spark)
    if name in PARSE_BOUND_TABLES:
        return ensure_parallelism(df, in_ranges_of)
    if name == "order_log" and path_exists(
        spark, f"{source.path}/log_type={OTHER_FOLDER}"
    ):
        # Read this partition separately so that a filter on a known log type still prunes the rest.
        is_other = F.col("log_type").eqNullSafe(OTHER_FOLDER)
        return (
            df.where(~is_other)
            .drop(*OTHER_TYPE)
            .union(decode_log_type(df.where(is_other)))
        )
    return df.drop(*OTHER_TYPE)


def _warn_of_corrupt_lines(spark: SparkSession, source: TableSource) -> None:
    counts_by_file = (
        source.lines(spark).where(~is_complete_json()).groupBy("file_name").count()
    )
    line_count, *file_stats = counts_by_file.agg(
        F.sum("count"), F.count("*"), F.min("file_name")
    ).first()
    if line_count:
        logger.warning(
            "%s: left out %d corrupt lines in %d files, first %s.",
            source.path,
            line_count,
            *file_stats,
        )


def read_table(
    spark: SparkSession, data_dir: str, name: str, in_ranges_of: str | None = None
) -> DataFrame:
    """Read a whole input table with its declared schema.

    Corrupt JSON lines are dropped, and a separate pass counts them for a warning. If a small table of
    JSON text needs repartitioning, it is range-partitioned by ``in_ranges_of`` when given.
    """
    source = resolve_source(spark, data_dir, name)
    if source.file_format == "json":
        _warn_of_corrupt_lines(spark, source)
    return _read(spark, source, name, in_ranges_of)


def ingest_table(
    store: TableStore, data_dir: str, name: str, in_ranges_of: str | None = None
) -> DataFrame:
    """Read a table like :func:`read_table`, but quarantine corrupt lines. For jobs that store their input."""
    source = resolve_source(store.spark, data_dir, name)
    if source.file_format == "json":
        quarantine_corrupt_lines(store, name, source.lines(store.spark))
    return _read(store.spark, source, name, in_ranges_of)


def _max_arrival_from_footers(spark: SparkSession, path: str) -> int | None:
    """Return the maximum ``arrived_at`` in microseconds, or None if footer statistics are inconclusive.

    Spark pushes down min/max for integers but not for timestamps, and it resolves footer columns by
    position instead of by name.
    """
    session = clone_session(spark, _AGGREGATE_PUSHDOWN_CONF)
    dtypes = dict(session.read.parquet(path).dtypes)
    int64_cols = [
        name
        for name, dtype in dtypes.items()
        if dtype == "bigint" or dtype.startswith("timestamp")
    ]
    df = session.read.schema(
        to_ddl(dtypes | dict.fromkeys(int64_cols, "bigint"))
    ).parquet(path)
    stats = df.agg(
        F.min("arrived_at"), *(F.max(name).alias(name) for name in int64_cols)
    ).first()
    timestamps = [value for value in stats if value and value in _EPOCH_MICROS_RANGE]
    if stats[0] not in timestamps or stats.arrived_at not in timestamps:
        return None
    if len(timestamps) == 2:
        return stats.arrived_at
    # A file may have another timestamp column at that position. Verify with the row groups that reach this value.
    return (
        df.where(F.col("arrived_at") >= stats.arrived_at)
        .agg(F.max("arrived_at"))
        .first()[0]
    )


def get_latest_arrival(
    spark: SparkSession, data_dir: str, name: str
) -> datetime | None:
    """Return the maximum ``arrived_at`` in an input table, or None if it is empty.

    Uses Parquet footer statistics when they are in microseconds, and otherwise falls back to a full scan.
    """
    source = resolve_source(spark, data_dir, name)
    try:
        if source.file_format == "parquet" and (
            microseconds := _max_arrival_from_footers(spark, source.path)
        ):
            return datetime(1970, 1, 1) + timedelta(microseconds=microseconds)
    except (PySparkException, Py4JJavaError):
        logger.warning(
            "The footers in %s do not tell the latest arrival, so all rows are scanned.",
            source.path,
        )
    latest = source.rows(spark).selectExpr("string(max(arrived_at))").first()[0]
    return datetime.fromisoformat(latest) if latest else None
