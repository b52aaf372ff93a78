"""JSON Lines sources. Each line is parsed independently, and corrupt lines keep their raw text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.documents import ENVELOPE_ROOT, Fields
from bindledger.operators.relational import with_parsed_json
from bindledger.sources.schemas import to_ddl
from bindledger.sources.store import TableStore, repartition_for_write
from bindledger.sources.workspace import to_url_path

CORRUPT_LINES = "corrupt_lines"
# Lines are identified by relative file path and content hash, so the data directory can be moved.
LINE_ID_COLUMNS = {"file_name": "string", "line_digest": "binary"}
CORRUPT_COLUMNS = {
    **LINE_ID_COLUMNS,
    "file_path": "string",
    "raw_line": "string",
    "source": "string",
}

_LINE_FIELDS = Fields("document", ENVELOPE_ROOT)


def parse_lines(
    text: DataFrame, data_dir: str, columns: Mapping[str, str]
) -> DataFrame:
    """Parse batch or streaming text into typed ``columns``, ``file_path`` and ``LINE_ID_COLUMNS``.

    A line that is not exactly one JSON object is kept in ``raw_line``, and no fields are extracted from it.
    In valid lines, missing or unparseable values are null. Partition columns come from the directory names.
    """
    dir_prefix = to_url_path(text.sparkSession, data_dir) + "/"
    path = F.col("file_path")
    typed_columns = (
        (
            F.col(name).cast(data_type)
            if name in text.columns
            else _LINE_FIELDS.get(name, data_type)
        ).alias(name)
        for name, data_type in columns.items()
    )
    return with_parsed_json(
        text.select("*", "_metadata.file_path"), "value", verbatim_numbers=False
    ).select(
        *typed_columns,
        path,
        F.substr(path, F.instr(path, dir_prefix) + len(dir_prefix)).alias("file_name"),
        F.unhex(F.sha2("value", 256)).alias("line_digest"),
        F.when(F.isnull("document"), F.col("value")).alias("raw_line"),
    )


def is_complete_json() -> Column:
    """Return a predicate matching lines that parsed as one complete JSON object."""
    return F.isnull("raw_line")


def file_month() -> Column:
    """Extract the month from ``file_name``: the ``file_month=`` value, or else the first standalone yyyymm."""
    patterns = (
        r"file_month=(\d+)",
        r"(?<!\p{Alnum})(\d{4}(?:0[1-9]|1[0-2]))(?!\p{Alnum})",
    )
    return F.coalesce(
        *(
            F.regexp_extract("file_name", pattern, 1).try_cast("int")
            for pattern in patterns
        )
    )


def read_corrupt_lines(store: TableStore) -> DataFrame:
    """Read the quarantined lines."""
    return store.read(CORRUPT_LINES, to_ddl(CORRUPT_COLUMNS))


def quarantine_corrupt_lines(
    store: TableStore, source: str, parsed_df: DataFrame
) -> None:
    """Append a source's corrupt lines to ``corrupt_lines``, skipping those already quarantined."""
    existing_df = read_corrupt_lines(store).where(F.col("source") == source)
    new_df = (
        parsed_df.where(~is_complete_json())
        .join(existing_df, list(LINE_ID_COLUMNS), "left_anti")
        .withColumn("source", F.lit(source))
    )
    store.append(
        CORRUPT_LINES,
        repartition_for_write(new_df.select(*CORRUPT_COLUMNS), ()),
        ["source"],
    )
