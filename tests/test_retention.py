"""Test the purge of driver details from old orders against a Python reference. All names are fictional."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from bindledger.plans.retention import purge_driver_details
from tests.support import to_multiset, write_tables

PEOPLE_JSON = '[{"lastName": "Invented"}, {"lastName": "Invented"}, null]'
NUMBERS_JSON = f'[1.50, 2.0, -0, 1e400, {"9" * 45}.5, "7", "a\\"1, \\\\", {{"driver": true, "": {{}}}}, []]'
PAYLOADS = [
    None,
    "[]",
    f'{{"billing": {{"firstOrderDate": "12/31/2023", "driver": {PEOPLE_JSON}}}',
    *(
        f'{{"n": {NUMBERS_JSON}, "billing": {{"driver": {drivers}, "Driver": 1,'
        f' "é": null, "firstOrderDate": {order_date}}}}}'
        for order_date in (
            '"12/31/2023"',
            '"1/2/2023"',
            '"01/01/2024"',
            '"02/30/2023"',
            '" 1/2/2023"',
            "null",
        )
        for drivers in (PEOPLE_JSON, "null", '{"lastName": "Invented"}')
    ),
    '{"billing": {"firstOrderDate": "1/2/2023", "note": "%s"}}' % ('a\\"1' * 100_000),
]


def loads(text):
    return json.loads(text, parse_float=lambda number: ("fraction", Decimal(number)))


def purged_by_hand(row):
    row = row | {
        "action": "no_payload" if row["payload"] is None else "undated",
        "drivers_removed": 0,
    }
    try:
        payload = loads(row["payload"])
        order_date = payload["billing"]["firstOrderDate"]
        if datetime.strptime(order_date.replace(" ", "x"), "%m/%d/%Y").year >= 2024:
            return row | {"action": "kept"}
    except (ValueError, TypeError, KeyError, AttributeError):
        return row
    drivers = payload["billing"].pop("driver", None)
    row |= {
        "action": "purged",
        "payload": payload,
        "drivers_removed": len(drivers) if type(drivers) is list else 0,
    }
    return row | ({"raw_input": None} if "raw_input" in row else {})


def read_sorted_rows(base_dir, table):
    return sorted(
        pq.read_table(f"{base_dir}/{table}.parquet").to_pylist(),
        key=lambda row: (row["pk"], row["sk"]),
    )


@pytest.fixture(params=["made", "sample"])
def data_dir(request, tmp_path, sample_data):
    rows = [
        {"pk": str(n), "sk": "MVR", "payload": text, "raw_input": PEOPLE_JSON}
        for n, text in enumerate(PAYLOADS)
    ]
    edge_case_dir = write_tables(
        tmp_path / "in", quote_store=rows, audit_log=[*rows, {"pk": "bare", "sk": ""}]
    )
    return edge_case_dir if request.param == "made" else str(sample_data / "sf0.01")


def test_purge_removes_only_expired_driver_details_and_is_idempotent(
    spark, data_dir, out
):
    purge_driver_details(spark, data_dir, "2030-01-01", out)
    result_df = purge_driver_details(spark, data_dir, output_dir=out)
    expected_review_rows = []
    for table in ("quote_store", "audit_log"):
        expected = list(map(purged_by_hand, read_sorted_rows(data_dir, table)))
        actual = read_sorted_rows(f"{out}/purged", table)
        assert expected == [
            (
                row | {"payload": loads(row["payload"])}
                if row["action"] == "purged"
                else row
            )
            for row in actual
        ]
        assert any(row["drivers_removed"] for row in expected)
        expected_review_rows += [
            (table, row["pk"], row["sk"], row["action"])
            for row in expected
            if row["action"] == "undated"
            or (row["payload"] is None and row.get("raw_input") is not None)
        ]
    assert to_multiset(spark.read.parquet(f"{out}/purge_review")) == to_multiset(
        expected_review_rows
    )

    rerun_df = purge_driver_details(spark, f"{out}/purged")
    assert to_multiset(rerun_df.drop("drivers_removed")) == to_multiset(
        result_df.drop("drivers_removed")
    )
    assert rerun_df.where("drivers_removed > 0").isEmpty()
    with pytest.raises(ValueError, match="own input"):
        purge_driver_details(spark, f"{out}/purged/", output_dir=out)
