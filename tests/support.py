"""Builders for small synthetic test tables and helpers for comparing results."""

from __future__ import annotations

import importlib
import json
import pkgutil
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

import bindledger
from bindledger.session import JOB_DEFAULTS, build_session, local_settings
from bindledger.sources.schemas import TABLES

NOON = datetime(2023, 1, 10, 12)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}

# Reference SQL for the jobs that define it, keyed by job name.
SQL = {
    name.removesuffix("_SQL").lower(): query
    for module in pkgutil.walk_packages(bindledger.__path__, "bindledger.")
    if module.name.endswith("_sql")
    for name, query in vars(importlib.import_module(module.name)).items()
    if name.endswith("_SQL")
}


def start_test_session() -> SparkSession:
    """Start a local session in a time zone with its own DST rules, which must not affect results."""
    # Thousands of tiny jobs gain nothing from the optimising JIT compiler.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    timezone_conf = {"spark.sql.session.timeZone": "Europe/Berlin"}
    spark = build_session(
        JOB_DEFAULTS | local_settings(8, java_options) | timezone_conf
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def add_file(folder: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table. Missing columns are filled with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{part_number}.parquet")


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for table in TABLES:
        add_file(folder, table, tables.get(table, ()))
    return str(folder)


def drop_absent(values: Mapping) -> dict:
    """Return ``values`` without the entries set to ``ABSENT``."""
    return {key: value for key, value in values.items() if value is not ABSENT}


def log_row(quoteid: str | None, **values: object) -> dict:
    """Build an order log row: by default, an unbound January 2023 MVR save for one driver costing 5."""
    return {
        "quoteid": quoteid,
        "producercode": "A",
        "basestate": "OH",
        "totalordereddrivers": 1,
        "costperreport": 5.0,
        "firstorderdate": date(2023, 1, 10),
        "currenttimestamp": NOON,
        "reporttype": "MVR",
        "log_type": "mvr",
        "ingestion_yyyymmdd": 20230110,
        **values,
    }


def billing(**values: object) -> dict:
    """Build a billing payload that by default orders one MVR report in Ohio."""
    return drop_absent(
        {
            "quoteID": "001",
            "reportType": "MVR",
            "producerCode": "A",
            "baseState": "OH",
            "firstOrderDate": "01/10/2023",
            "totalOrderedDrivers": 1,
            "orderedDriversForCurrReq": 1,
            **values,
        }
    )


def call(request_id: str, body: str | None, **values: object) -> dict:
    """Build an API request row, defaulting to the ``/saveBilling`` endpoint."""
    defaults = {"resource": "/saveBilling", "headers": {}, "received_at": NOON}
    return {"request_id": request_id, "body": body, **defaults, **values}


def save(request_id: str, at: datetime = NOON, **fields: object) -> dict:
    """Build a save request with a billing payload."""
    return call(request_id, json.dumps({"billing": billing(**fields)}), received_at=at)


def event(sequence_number: int, at: datetime = NOON, **fields: object) -> dict:
    """Build a published save event with no consumer lag."""
    return {
        "sequence_number": sequence_number,
        "partition_key": fields.get("producerCode", "A"),
        "event_json": json.dumps({"billing": billing(**fields)}),
        "arrived_at": at,
        "read_at": at,
    }


def to_tagged_value(value: object) -> dict:
    """Serialize a Python value with the change feed's DynamoDB type tags."""
    match value:
        case None:
            return {"NULL": True}
        case bool():
            return {"BOOL": value}
        case str():
            return {"S": value}
        case dict():
            return {"M": {key: to_tagged_value(item) for key, item in value.items()}}
        case list():
            return {"L": [to_tagged_value(item) for item in value]}
    return {"N": str(value)}


def untagged(value: Mapping) -> object:
    """Deserialize a type-tagged DynamoDB value to a Python value."""
    ((tag, raw_value),) = value.items()
    match tag:
        case "M":
            return {key: untagged(item) for key, item in raw_value.items()}
        case "L":
            return [untagged(item) for item in raw_value]
        case "N":
            return Decimal(raw_value)
    return None if tag == "NULL" else raw_value


def image(fields: Mapping | None = None, **attributes: object) -> dict:
    """Build the type-tagged DynamoDB image of a valid quote item."""
    item = {
        "PK": "001",
        "SK": "MVR",
        "ReportType": "MVR",
        "CorrelationID": "c1",
        "chargeUpdatedFlag": True,
        "payload": {"billing": billing(**fields or {})},
        **attributes,
    }
    return to_tagged_value(drop_absent(item))["M"]


def record(
    event_name: str, new: object = ABSENT, old: object = ABSENT, pk: str = "001"
) -> dict:
    """Build a change feed record."""
    keys = {"PK": {"S": pk}, "SK": {"S": "MVR"}}
    change = drop_absent({"Keys": keys, "NewImage": new, "OldImage": old})
    return {"eventName": event_name, "dynamodb": change}


def batch(batch_id: int, *records: Mapping, at: datetime = NOON) -> dict:
    """Build a change feed batch from the given records."""
    return {
        "batch_id": batch_id,
        "batch_json": json.dumps({"Records": records}),
        "arrived_at": at,
    }


def _normalize_value(value: object) -> object:
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple((key, _normalize_value(item)) for key, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return f"{value + 0.0:.13g}" if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, treating NaNs as equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(_normalize_value(tuple(row)) for row in rows)


def run_sql(data_dir: Path | str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables in a data directory."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection.sql(query)


def assert_matches_sql(result_df: DataFrame, data_dir: Path | str, query: str) -> int:
    """Assert that the result has exactly the query's columns and rows, and return the row count."""
    relation = run_sql(data_dir, query)
    assert result_df.columns == relation.columns
    actual = to_multiset(result_df)
    expected = to_multiset(relation.fetchall())
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"\nonly in the job: {sorted(unexpected, key=repr)[:3]}"
        f"\nonly in the SQL: {sorted(missing, key=repr)[:3]}"
    )
    return actual.total()


def run_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test that uses the calling fixture.

    Jobs on tiny tables spend most of their time waiting, so running them concurrently is much
    faster. Yields a dict of futures keyed by test name.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {item.name: pool.submit(check, **item.callspec.params) for item in tests}
        pool.shutdown(cancel_futures=True)


def list_data_files(folder: Path | str) -> set[Path]:
    """Recursively list the data files in a directory. Each write produces new file names."""
    return set(Path(folder).rglob("part-*"))


def delete_last_commit(output_dir):
    """Delete each query's last checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(
            (int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()),
            default=0,
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]
