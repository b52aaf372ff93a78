"""Storage for billing outputs, laid out as ``<table>/log_type=<type>/ingestion_yyyymm=<close month>``."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.text import or_empty, split_fields
from bindledger.sources.folders import (
    OTHER_FOLDER,
    OTHER_TYPE,
    encode_log_type,
    log_type_partition,
    decode_log_type,
)
from bindledger.sources.schemas import EXTRACT_COLUMNS, to_ddl
from bindledger.sources.store import (
    TableStore,
    in_partitions,
    repartition_for_write,
    dynamic_overwrite_writer,
)
from bindledger.sources.workspace import stage

EXTRACTS = "extracts"
TRANSACTION_REPORTS = "transaction_reports"
PRODUCER_REPORTS = "producer_reports"
EXPENSE_REPORTS = "expense_reports"

CYCLE_PARTITION_COLUMNS = {"log_type": "string", "ingestion_yyyymm": "int"}
CYCLE_PARTITION_KEYS = tuple(CYCLE_PARTITION_COLUMNS)
TRANSACTION_COLUMNS = {
    "basestate": "string",
    "producercode": "string",
    "reporttype": "string",
    "quoteid": "string",
    "costperreport": "double",
    "quotedate": "string",
    "policynumber": "string",
    "policyissuedate": "string",
    "waived": "string",
    "ordereddriversforcurrreq": "int",
}
PRODUCER_COLUMNS = {
    "producercode": "string",
    "quotes": "bigint",
    "binds": "bigint",
    "ratio": "int",
    "bindratio": "string",
    "totalamount": "double",
    "run_id": "bigint",
}

# RFC 4180 quoting, with every option that would alter a value turned off.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Cap the file size: values may contain line breaks, so the CSV files are not splittable. The cap also
# keeps them small enough to open in a spreadsheet.
MAX_ROWS_PER_CSV = 500_000

# Matches the first record of a CSV file, allowing line breaks only inside quoted fields.
_FIRST_RECORD_PATTERN = r'\A\uFEFF?[\r\n]*+((?:"[^"]*+"|[^\r\n])*+)'


class CyclePartition(NamedTuple):
    """The partition for one billing cycle's reports. Unknown report types share one partition per month."""

    log_type: str
    ingestion_yyyymm: int

    @property
    def folder(self) -> str:
        """The partition path, relative to the table root."""
        return f"log_type={self.log_type}/ingestion_yyyymm={self.ingestion_yyyymm}"


def collect_cycle_partitions(df: DataFrame) -> list[CyclePartition]:
    """Collect the distinct cycle partitions in ``df``. There are at most three per calendar month."""
    partitions_df = df.select(log_type_partition(), "ingestion_yyyymm").distinct()
    return sorted(CyclePartition(*row) for row in partitions_df.collect())


def in_cycle_partitions(partitions: Collection[CyclePartition]) -> Column:
    """Return a predicate matching rows that belong to any of the given cycle partitions."""
    return in_partitions([log_type_partition(), "ingestion_yyyymm"], partitions)


class ReportStore(TableStore):
    """Table store for billing outputs. Writes overwrite only the cycle partitions present in the input."""

    def has_cycle(self, table: str, partition: CyclePartition) -> bool:
        """Return whether the cycle partition exists in the table."""
        return self.has(f"{table}/{partition.folder}")

    def _read_cycles(
        self,
        table: str,
        columns: Mapping[str, str],
        partitions: Collection[CyclePartition] | None,
    ) -> DataFrame:
        columns = {**CYCLE_PARTITION_COLUMNS, **columns, **OTHER_TYPE}
        if partitions is None:
            return decode_log_type(self.read(table, to_ddl(columns)))
        paths = [
            self.path(f"{table}/{partition.folder}")
            for partition in partitions
            if self.has_cycle(table, partition)
        ]
        reader = self.spark.read.schema(to_ddl(columns)).options(
            **{"basePath": self.path(table)} if paths else {}
        )
        return decode_log_type(reader.parquet(*paths).selectExpr(*columns))

    def _write_csv(self, table: str, df: DataFrame) -> None:
        writer = dynamic_overwrite_writer(df, CYCLE_PARTITION_KEYS).options(
            **CSV_DIALECT
        )
        writer.option("maxRecordsPerFile", MAX_ROWS_PER_CSV).csv(
            self.path(table), quoteAll=True
        )

    def write_extract(self, df: DataFrame) -> None:
        """Write log rows of known types as CSV, partitioned by cycle. Empty strings and NaN become null."""
        columns = [
            F.nanvl(name, F.lit(None)).alias(name) if data_type == "double" else name
            for name, data_type in EXTRACT_COLUMNS.items()
        ]
        self._write_csv(EXTRACTS, df.select(*columns, *CYCLE_PARTITION_KEYS))

    def read_extract(self, partition: CyclePartition) -> DataFrame:
        """Read one cycle's extract using the log's column types."""
        reader = self.spark.read.options(
            **CSV_DIALECT, multiLine=True, enforceSchema=False
        )
        return reader.csv(
            self.path(f"{EXTRACTS}/{partition.folder}"), to_ddl(EXTRACT_COLUMNS)
        )

    def _headers(self, path: str, whole_files: bool = False) -> tuple[DataFrame, int]:
        """Return each CSV file's ``file_path`` and lowercased ``header``, plus the maximum column count."""
        text_df = self.spark.read.text(path, wholetext=whole_files).selectExpr(
            "value", "_metadata.*"
        )
        lines_df = text_df.where("file_block_start = 0 AND trim(value) != ''").select(
            "file_path",
            F.monotonically_increasing_id().alias("place"),
            (
                F.regexp_extract("value", _FIRST_RECORD_PATTERN, 1)
                if whole_files
                else F.col("value")
            ).alias("line"),
        )
        first_lines_df = lines_df.groupBy("file_path").agg(
            F.lower(F.min_by("line", "place")).alias("line")
        )
        headers_df = stage(
            first_lines_df.withColumn("header", split_fields(F.col("line"))), "headers"
        )
        max_columns, has_unclosed_quote = headers_df.selectExpr(
            "max(size(header))", "any(regexp_count(line, '\"') % 2 = 1)"
        ).first()
        # Fall back to reading whole files only when a quoted column name contains a line break.
        return (
            self._headers(path, True)
            if has_unclosed_quote and not whole_files
            else (headers_df, max_columns or 1)
        )

    def read_extract_text(
        self, partition: CyclePartition, column_names: Iterable[str]
    ) -> DataFrame:
        """Read the named columns of a possibly edited extract as strings, adding the cycle partition columns.

        Columns are resolved against each file's own header, which is parsed on the executors and joined
        to the records on ``file_path``. Empty fields and missing columns are returned as ''.
        """
        path, column_names = self.path(f"{EXTRACTS}/{partition.folder}"), list(
            column_names
        )
        headers_df, max_columns = self._headers(path)
        positions_df = headers_df.select(
            "file_path",
            # An LF inside a header makes Spark infer LF as the line separator, leaving any trailing CR in the data.
            F.when(F.col("line").contains("\n"), "\r").otherwise("").alias("stray"),
            *(
                (F.array_position("header", name) - 1).cast("int").alias(name)
                for name in column_names
            ),
        )
        options_without_line_sep = {
            key: value for key, value in CSV_DIALECT.items() if key != "lineSep"
        }
        positional_schema = to_ddl(
            {f"field_{index}": "string" for index in range(max_columns)}
        )
        records_df = self.spark.read.options(
            **options_without_line_sep, multiLine=True
        ).csv(path, positional_schema)
        partition_columns = (
            F.lit(value).alias(name) for name, value in partition._asdict().items()
        )
        value_columns = (
            or_empty(F.rtrim(F.get("fields", name), "stray")).alias(name)
            for name in column_names
        )
        fields_df = records_df.selectExpr("array(*) AS fields", "_metadata.file_path")
        return fields_df.join(positions_df, "file_path").select(
            *partition_columns, *value_columns
        )

    def write_transactions(self, df: DataFrame, many_cycles: bool = False) -> None:
        """Write transaction reports by cycle. With ``many_cycles``, repartition first to avoid small files."""
        df = encode_log_type(df.select(*TRANSACTION_COLUMNS, *CYCLE_PARTITION_KEYS))
        self.replace_partitions(
            TRANSACTION_REPORTS,
            repartition_for_write(df, CYCLE_PARTITION_KEYS) if many_cycles else df,
            CYCLE_PARTITION_KEYS,
        )

    def read_transactions(
        self, partitions: Collection[CyclePartition] | None = None
    ) -> DataFrame:
        """Read all transaction report files for the given cycles, or for every cycle by default."""
        return self._read_cycles(TRANSACTION_REPORTS, TRANSACTION_COLUMNS, partitions)

    def write_producers(self, df: DataFrame) -> None:
        """Write producer reports, partitioned by cycle and sorted by producer code.

        ``run_id`` is null unless the report came from the queue of requested runs.
        """
        if "run_id" not in df.columns:
            df = df.withColumn("run_id", F.lit(None).cast("bigint"))
        # A global sort reads its input twice. This small shuffle avoids recomputing the aggregation.
        reports_df = encode_log_type(
            df.select(*PRODUCER_COLUMNS, *CYCLE_PARTITION_KEYS).hint("rebalance")
        )
        self.replace_partitions(
            PRODUCER_REPORTS,
            reports_df.orderBy(*CYCLE_PARTITION_KEYS, *OTHER_TYPE, "producercode"),
            CYCLE_PARTITION_KEYS,
        )

    def read_producers(
        self, partitions: Collection[CyclePartition] | None = None
    ) -> DataFrame:
        """Read the producer reports for the given cycles, or for every cycle by default."""
        return self._read_cycles(PRODUCER_REPORTS, PRODUCER_COLUMNS, partitions)

    def write_expenses(
        self, df: DataFrame, partitions: Collection[CyclePartition]
    ) -> None:
        """Write the expense reports for the given cycles as CSV, each with its total row last."""
        df = encode_log_type(df)
        is_other = F.col("log_type") == OTHER_FOLDER
        known_types_df = df.where(~is_other).drop(*OTHER_TYPE)
        self._write_csv(
            EXPENSE_REPORTS,
            known_types_df.orderBy(*CYCLE_PARTITION_KEYS, "line", "producercode"),
        )
        if any(partition.log_type == OTHER_FOLDER for partition in partitions):
            self._write_csv(
                EXPENSE_REPORTS,
                df.where(is_other).orderBy(
                    *CYCLE_PARTITION_KEYS, *OTHER_TYPE, "line", "producercode"
                ),
            )
