"""Maintenance jobs for the order log and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bindledger.operators import order_log
from bindledger.operators.archives import parse_typed_records
from bindledger.operators.cycles import CYCLE_KEY, filter_cycle_rows
from bindledger.operators.items import merge_action
from bindledger.sources.folders import (
    encode_log_type,
    log_type_partition,
    decode_log_type,
)
from bindledger.sources.schemas import LOG_COLUMNS, LOG_PARTITIONS
from bindledger.sources.store import (
    StepLog,
    TableStore,
    in_partitions,
    repartition_for_write,
)
from bindledger.sources.tables import read_table
from bindledger.sources.workspace import list_committed_partitions, stage, write_file

QUOTE_TABLE = "quotes"
MERGE_WATERMARK_PATH = "merged_days/through"
_VALUES_DDL = (
    "currenttimestamp timestamp_ntz, producercode string, policynumber string,"
    " costperreport double, drivers int"
)
_QUOTE_TABLE_DDL = (
    f"log_type string, order_month int, quoteid string, {_VALUES_DDL}, totalordereddrivers int,"
    f" first_load struct<{_VALUES_DDL}>, other_type string"
)


def _list_partitions(rows: DataFrame) -> list[Row]:
    """Collect the distinct cycle partitions; there are at most three per calendar month."""
    return rows.select(log_type_partition(), "order_month").distinct().collect()


class QuoteTable:
    """The per-quote billing table, partitioned by cycle and updated incrementally from the log.

    An interrupted merge is completed before the next one starts.
    """

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._merges = StepLog(store, "quote_merges", self._swap_in)

    def _swap_in(self, merged_df: DataFrame, step: int) -> None:
        self._store.replace_partitions(
            QUOTE_TABLE, repartition_for_write(merged_df, CYCLE_KEY), CYCLE_KEY
        )

    def read(self) -> DataFrame:
        """Read all quotes. ``first_load`` holds each quote's values from the initial load, if any."""
        return decode_log_type(self._store.read(QUOTE_TABLE, _QUOTE_TABLE_DDL))

    def last_merged_day(self) -> int:
        """Return the watermark (last merged ingestion day) as yyyymmdd, or 0 before the first merge."""
        return max(
            list_committed_partitions(
                self._store.spark, self._store.path(MERGE_WATERMARK_PATH)
            ),
            default=0,
        )

    def merge(
        self, log: DataFrame, through: int | None = None, first_load: bool = False
    ) -> None:
        """Upsert log rows from the watermark day up to ``through``, by default the end of the log.

        The watermark day is reprocessed, as it may have been incomplete. Only changed cycles are rewritten.
        """
        self._merges.resume()
        ingestion_day = F.col("ingestion_yyyymmdd")
        batch_df = log.where(ingestion_day >= self.last_merged_day())
        batch_df = (
            batch_df if through is None else batch_df.where(ingestion_day <= through)
        )
        new_watermark = batch_df.agg(F.max(ingestion_day)).first()[0]
        if new_watermark is None:
            return
        updates_df = filter_cycle_rows(batch_df)
        existing_df = self._store.read(QUOTE_TABLE, _QUOTE_TABLE_DDL).where(
            in_partitions(CYCLE_KEY, _list_partitions(updates_df))
        )
        merged_df = order_log.merge_quotes(decode_log_type(existing_df), updates_df)
        if first_load:
            merged_df = merged_df.withColumn(
                "first_load", F.struct(*order_log.QUOTE_VALUE_COLUMNS)
            )
        merged_df = stage(encode_log_type(merged_df), "quotes")
        if changed_partitions := _list_partitions(merged_df.where("changed")):
            self._merges.take(
                merged_df.where(in_partitions(CYCLE_KEY, changed_partitions)).drop(
                    "changed"
                )
            )
        write_file(
            self._store.spark,
            self._store.path(f"{MERGE_WATERMARK_PATH}={new_watermark}/_SUCCESS"),
            b"",
        )


def incremental_quote_merge(
    spark: SparkSession,
    data_dir: str,
    first_load_through: int = 20231130,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the per-quote billing table up to ``first_load_through``, merge all later days, and return it.

    The result matches a full rebuild from the log.
    """
    table = QuoteTable(TableStore(spark, output_dir))
    log = read_table(spark, data_dir, "order_log")
    table.merge(log, first_load_through, first_load=True)
    table.merge(log)
    value_columns = order_log.QUOTE_VALUE_COLUMNS
    first_load = F.col("first_load")
    action = merge_action(
        first_load.isNotNull(), first_load != F.struct(*value_columns)
    )
    return table.read().select(
        *CYCLE_KEY, "quoteid", *value_columns, action.alias("merge_action")
    )


def read_extracts_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived CSV extracts as typed log rows and flag malformed records.

    The raw lines of malformed records are copied to ``quarantined_lines``.
    """
    lines_df = read_table(spark, data_dir, "extract_lines")
    records_df = parse_typed_records(lines_df)
    malformed_df = records_df.where("bad_fields > 0 OR short_line")
    TableStore(spark, output_dir).replace(
        "quarantined_lines",
        malformed_df.select(*lines_df.columns, "bad_fields", "short_line"),
    )
    return records_df.select(
        "file_id", "line_no", *LOG_COLUMNS, "bad_fields", "short_line"
    )


def latest_per_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-state table: the latest full log row for each quote and report type."""
    return order_log.get_latest_rows(read_table(spark, data_dir, "order_log"))


def quote_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each quote's saves in chronological order, as supporting evidence for bills."""
    history_df = order_log.build_quote_history(read_table(spark, data_dir, "order_log"))
    return TableStore(spark, output_dir).replace("quote_histories", history_df)


def quote_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's producer and policy history with validity periods (SCD Type 2)."""
    return order_log.build_state_periods(read_table(spark, data_dir, "order_log"))


def cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per cycle: included and excluded rows, quotes and producers."""
    return order_log.compute_control_totals(read_table(spark, data_dir, "order_log"))


def compact_order_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered rows and write ``compacted_log``, partitioned by type and ingestion day."""
    deduplicated_df = encode_log_type(
        order_log.deduplicate_log(read_table(spark, data_dir, "order_log"))
    )
    return decode_log_type(
        TableStore(spark, output_dir).replace(
            "compacted_log",
            repartition_for_write(deduplicated_df, LOG_PARTITIONS),
            LOG_PARTITIONS,
        )
    )


def log_quality_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count log rows that violate billing's data quality rules, by type and ingestion month.

    Invalid rows are copied to ``quarantined_rows`` with the names of the violated rules.
    """
    log = read_table(spark, data_dir, "order_log")
    TableStore(spark, output_dir).replace(
        "quarantined_rows", order_log.find_rule_violations(log)
    )
    return order_log.count_rule_violations(log)
