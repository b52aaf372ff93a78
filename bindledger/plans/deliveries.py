"""Ingestion of API requests and change batches delivered as JSON Lines files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from bindledger.session import apply_defaults, run_concurrently
from bindledger.sources import json_lines
from bindledger.sources.json_lines import LINE_ID_COLUMNS
from bindledger.sources.schemas import TABLES, to_ddl
from bindledger.sources.store import TableStore
from bindledger.sources.trail import MonthlyTable
from bindledger.sources.workspace import computed_once, glob_paths

# SQL expressions for a record's id, time, resource and content in each source.
_RECORD_EXPRS_BY_SOURCE = {
    "api_requests": ("request_id", "received_at", "resource", "body"),
    "change_feed": ("string(batch_id)", "arrived_at", "string(NULL)", "batch_json"),
}
_RECORD_COLUMNS = ("record_id", "record_time", "resource", "content")


def _load(store: TableStore, data_dir: str, source: str) -> DataFrame:
    """Append a source's new lines to its table, quarantine corrupt ones, and return all its loaded records."""
    spark = store.spark
    record_exprs = _RECORD_EXPRS_BY_SOURCE[source]
    columns = TABLES[source] | LINE_ID_COLUMNS
    table = MonthlyTable(
        f"{source}.parquet", tuple(LINE_ID_COLUMNS), time=record_exprs[1], in_place=True
    )
    paths = glob_paths(spark, f"{data_dir}/{{{source},source={source}}}*")
    if json_paths := [path for path in paths if not path.endswith(".parquet")]:
        raw_lines = spark.read.text(json_paths, recursiveFileLookup=True)
        # Write sequentially so the second write reuses the lines parsed by the first.
        with computed_once(
            json_lines.parse_lines(raw_lines, data_dir, TABLES[source])
        ) as parsed_lines:
            table.append_new(
                store,
                parsed_lines.where(json_lines.is_complete_json()).select(*columns),
            )
            json_lines.quarantine_corrupt_lines(store, source, parsed_lines)
    select_exprs = (
        f"{expr} AS {name}" for name, expr in zip(_RECORD_COLUMNS, record_exprs)
    )
    return store.read(table.name, to_ddl(columns)).selectExpr(
        f"'{source}' AS source", "file_name", *select_exprs
    )


def load_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered requests and change batches into typed tables, and return each line's load status.

    Reads the files under ``data_dir``, recursively, whose relative path starts with ``api_requests`` or
    ``change_feed``. A line that is one complete JSON object is 'loaded', and the output directory can then be
    used as any job's ``data_dir``. Any other line is 'corrupt' and is quarantined in ``corrupt_lines`` with its
    file name and raw text. A rerun ingests only new files and lines added to existing files.
    """
    apply_defaults(spark)
    store = TableStore(spark, output_dir)
    loaded = run_concurrently(
        spark,
        *(
            partial(_load, store, data_dir, source)
            for source in _RECORD_EXPRS_BY_SOURCE
        ),
    )
    lines = reduce(
        lambda acc, df: acc.unionByName(df, True),
        loaded,
        json_lines.read_corrupt_lines(store),
    )
    return lines.withColumn("file_month", json_lines.file_month()).selectExpr(
        "source",
        "file_month",
        "nvl2(raw_line, 'corrupt', 'loaded') AS status",
        *_RECORD_COLUMNS,
        "raw_line",
    )
