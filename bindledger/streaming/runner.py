"""Run streaming queries, each with its own checkpoint and subscription."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bindledger.functions.dates import utc_time
from bindledger.sources.folders import decode_log_type
from bindledger.sources.json_lines import CORRUPT_LINES, quarantine_corrupt_lines
from bindledger.sources.state import Transform
from bindledger.sources.store import TableStore
from bindledger.sources.tables import (
    TableSource,
    StreamOptions,
    get_latest_arrival,
    resolve_source,
    ensure_parallelism,
)
from bindledger.sources.workspace import staging_scope
from bindledger.streaming.state import StreamState

# Named starting positions for a subscription. A timestamp is also accepted.
FIRST = "first"
LATEST = "latest"
# By default, a file source ignores new files more than a week older than the newest file it has seen.
UNBOUNDED_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and file source settings for a streaming query.

    ``max_bytes`` limits the input size of each micro-batch. ``every`` is the trigger interval, such as
    '1 minute'. If it is set, the job keeps running; otherwise it stops after processing all available data.

    A stream keeps the name of every processed file in memory. Setting ``max_file_age``, such as '90d',
    evicts entries that much older than the newest file. New files of that age are also ignored.
    """

    max_bytes: int = 64 << 30
    every: str | None = None
    max_file_age: str | None = None

    def until_caught_up(self) -> TriggerConfig:
        """Return a copy of this config that stops the stream after processing all available data."""
        return replace(self, every=None)

    @property
    def options(self) -> StreamOptions:
        """The file source options for this config."""
        return {
            "maxBytesPerTrigger": self.max_bytes,
            "maxFileAge": self.max_file_age or UNBOUNDED_MAX_FILE_AGE,
        }


class Consumer(NamedTuple):
    """A running query and the cleanup callbacks (``helpers``) for its auxiliary queries."""

    query: StreamingQuery
    helpers: ExitStack


class StreamJob:
    """Manage the sources, sinks and checkpoints of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ) -> None:
        self.store = TableStore(spark, output_dir)
        self._data_dir = data_dir
        self._pace = pace
        self._followed: list[TableSource] = []
        self._helpers = ExitStack()

    def follow_source(self, source: TableSource) -> DataFrame:
        """Read a source as a stream, taking up to ``max_bytes`` of new files per micro-batch."""
        self._followed.append(source)
        return source.rows(self.store.spark, self._pace.options)

    def follow(self, table: str) -> DataFrame:
        """Read an input table as a stream. An auxiliary query quarantines corrupt JSON lines."""
        source = resolve_source(self.store.spark, self._data_dir, table)
        if source.file_format == "json" and source not in self._followed:
            writer = source.lines(
                self.store.spark, self._pace.options
            ).writeStream.foreachBatch(
                lambda lines, _: quarantine_corrupt_lines(self.store, table, lines)
            )
            query = self._start(f"{CORRUPT_LINES}_{table}", writer)
            self._helpers.callback(
                query.stop if self._pace.every else query.awaitTermination
            )
        df = self.follow_source(source)
        return decode_log_type(df) if table == "order_log" else df

    def keep_state(
        self, name: str, keys: Sequence[str], merge: Transform
    ) -> StreamState:
        """Create keyed state for the next consumer to be started."""
        state = StreamState(self.store, name, keys, merge)
        self._helpers.callback(state.close)
        return state

    def _has_started(self, consumer: str) -> bool:
        return self.store.has(f"checkpoints/{consumer}")

    def _moment(self, table: str, start: str) -> DataFrame:
        spark = self.store.spark
        if start == LATEST:
            latest_arrival = get_latest_arrival(spark, self._data_dir, table)
            start = latest_arrival and str(latest_arrival + timedelta(microseconds=1))
        start_time = utc_time(start) if start else F.lit(None).cast("timestamp_ntz")
        return spark.range(0, 1, 1, 1).select(start_time.alias("since"))

    def subscribe(self, consumer: str, table: str, start: str = FIRST) -> DataFrame:
        """Stream a table from its ``FIRST`` record, after its ``LATEST`` record, or from an ISO timestamp in UTC.

        Records are filtered on ``arrived_at``, regardless of processing time. The starting position is
        fixed on a consumer's first run and reused on restart. The run that first subscribes with
        ``LATEST`` does not open the backlog files.
        """
        source = resolve_source(self.store.spark, self._data_dir, table)
        subscription_path = f"state/subscriptions/{consumer}"
        success_marker = f"{subscription_path}/_SUCCESS"
        if (
            start != FIRST
            and not self._has_started(consumer)
            and not self.store.has(success_marker)
        ):
            if start == LATEST:
                # List the backlog before looking up the latest record, so no skipped file has a later one.
                source = source.past_backlog(self.store.spark)
            self.store.replace(subscription_path, self._moment(table, start))
        records = self.follow_source(source) if source.unopened else self.follow(table)
        if not self.store.has(success_marker):
            return records
        start_time = (
            self.store.read(subscription_path, "since timestamp_ntz")
            .selectExpr("string(since)")
            .first()[0]
        )
        return (
            records.where(F.col("arrived_at") >= utc_time(start_time))
            if start_time
            else records
        )

    def _start(self, consumer: str, writer: DataStreamWriter) -> StreamingQuery:
        interval = self._pace.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.store.path(f"checkpoints/{consumer}")
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )

    def _consume(self, consumer: str, writer: DataStreamWriter) -> Consumer:
        with self._helpers:
            return Consumer(self._start(consumer, writer), self._helpers.pop_all())

    def to_table(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> Consumer:
        """Append ``df`` to a Parquet table. The sink's commit log hides uncommitted batches from readers."""
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        return self._consume(table, writer.option("path", self.store.path(table)))

    def for_each_batch(
        self,
        consumer: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        parse: Transform | None = None,
    ) -> Consumer:
        """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent.

        Use ``parse`` for expensive parsing: it runs first, on all cores even if the batch is one small file.
        A new stream with no input processes an empty batch so that its output tables are created.
        """
        spark = self.store.spark

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with staging_scope(spark):
                handler(parse(ensure_parallelism(batch)) if parse else batch, batch_id)

        if not self._has_started(consumer) and all(
            source.rows(spark).isEmpty() for source in self._followed
        ):
            run_batch(spark.read.schema(df.schema).parquet(), 0)
        return self._consume(
            consumer, df.writeStream.outputMode("update").foreachBatch(run_batch)
        )


def await_consumers(*consumers: Consumer) -> None:
    """Wait for all consumers to terminate. A failure in one does not stop the others."""
    if consumers:
        try:
            with consumers[0].helpers:
                consumers[0].query.awaitTermination()
        finally:
            await_consumers(*consumers[1:])
