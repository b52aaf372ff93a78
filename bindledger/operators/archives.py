"""Parse archived CSV extracts, which are stored as a table with one row per line.

Each file has its own header, so columns are resolved by name per file rather than by a fixed schema.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.functions.dates import parse_iso_date, parse_iso_time
from bindledger.functions.text import (
    parse_boolean,
    parse_decimal,
    parse_whole,
    split_fields,
)
from bindledger.operators.relational import with_columns_evaluated_once
from bindledger.sources.schemas import LOG_COLUMNS
from bindledger.sources.workspace import stage

_PARSERS = {
    "double": parse_decimal,
    "int": parse_whole,
    "date": parse_iso_date,
    "timestamp_ntz": parse_iso_time,
    "boolean": parse_boolean,
}


def parse_text_records(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse each non-empty data line into a row with a string column for each of ``columns``.

    Missing fields and columns default to ''. ``short_line`` flags lines with fewer fields than the
    header. Files without a header are skipped.
    """
    columns = list(columns)
    fields = split_fields(F.col("line_text"))
    headers = with_columns_evaluated_once(
        lines.where("line_no = 0"), header=fields
    ).select(
        "file_id",
        F.size("header").alias("width"),
        F.transform(
            F.lit(columns), lambda name: F.array_position("header", name) - 1
        ).alias("places"),
    )
    # Staging gives the headers a known size, so Spark can broadcast them and avoid shuffling the lines.
    records = lines.where("line_no != 0 AND line_text != ''").join(
        stage(headers, "headers"), "file_id"
    )
    return with_columns_evaluated_once(records, fields=fields).selectExpr(
        *lines.columns,
        "size(fields) < width AS short_line",
        *(
            f"coalesce(get(fields, int(places[{i}])), '') AS {name}"
            for i, name in enumerate(columns)
        ),
    )


def parse_typed_records(lines: DataFrame) -> DataFrame:
    """Parse records with the log schema. Invalid fields become null and are counted in ``bad_fields``."""
    typed_columns, error_flags = {}, []
    for name, data_type in LOG_COLUMNS.items():
        text = F.col(name)
        if data_type == "string":
            typed_columns[name] = F.when(text != "", text)
        else:
            typed_columns[name] = _PARSERS[data_type](text)
            error_flags.append(
                ((text != "") & typed_columns[name].isNull()).cast("int")
            )
    records = parse_text_records(lines, LOG_COLUMNS)
    return records.withColumns(
        {"bad_fields": reduce(add, error_flags), **typed_columns}
    )
