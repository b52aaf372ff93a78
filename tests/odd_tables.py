"""Small synthetic test tables with ties, nulls, boundary timestamps and malformed text.

Values are sampled from low-cardinality sets so that every column has duplicates. The data is
skewed: one quote accounts for about a third of the rows in each table.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

from bindledger.sources.schemas import LOG_COLUMNS
from tests.support import ABSENT, batch, drop_absent, record, to_tagged_value

# Just before a month end, and just before DST transitions in New York and Berlin.
_ANCHOR_TIMES = (
    datetime(2023, 10, 29, 1, 50),
    datetime(2023, 11, 5, 5, 50),
    datetime(2023, 12, 31, 23, 45),
    datetime(2024, 3, 10, 6, 50),
    datetime(2024, 3, 31, 1, 50),
)
# Offsets at, and one microsecond past, the time thresholds used by the jobs.
_OFFSET_SECONDS = (
    0,
    0,
    0.25,
    300,
    300.000001,
    600,
    900,
    900.000001,
    1800,
    3600.000001,
    720 * 3600,
)
_ORDER_DAYS = (
    date(2023, 1, 1),
    date(2023, 1, 31),
    date(2023, 9, 30),
    date(2023, 10, 2),
    date(2023, 11, 30),
    date(2023, 12, 1),
    date(2023, 12, 31),
    date(2024, 1, 29),
)
_INGESTION_DAYS = (
    20221231,
    20230101,
    20230331,
    20230401,
    20231130,
    20231215,
    20240229,
    20240230,
)
_TEXTS = (
    "PrivateCar",
    "",
    None,
    " a ",
    'a, "b"',
    "a\r\nb\n",
    "back\\slash\\",
    "NA",
    "自家用車😀",
)


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *values: object):
        return self.random.choice(values)

    def mostly(self, default: object, *alternatives: object):
        return default if self.random.random() < 0.85 else self.pick(*alternatives)

    def time(self) -> datetime:
        return self.pick(*_ANCHOR_TIMES) + timedelta(
            seconds=self.pick(*_OFFSET_SECONDS)
        )

    def quote(self, cardinality: int = 12) -> str | None:
        quote_id = self.pick(
            "000", *(f"{self.random.randrange(cardinality):03}" for _ in range(2))
        )
        return self.mostly(quote_id, "", None, "001 ", "1")

    def correlation(self) -> str | None:
        return self.mostly(self.pick("c0", f"c{self.random.randrange(60)}"), "", None)

    def money(self) -> Decimal | None:
        return self.pick(
            Decimal("0"), Decimal("4.755"), Decimal("20.00"), Decimal("-1.5"), None
        )

    def amount(self) -> float | None:
        return self.mostly(
            self.pick(5.0, 2.125, 0.575), 0.0, -1.005, float("nan"), float("inf"), None
        )

    def log_row(self) -> dict:
        order_date = self.pick(*_ORDER_DAYS)
        ingestion_date = order_date + timedelta(days=self.pick(0, 0, 1, 59, 62))
        return {
            "producercode": self.mostly(
                self.pick("007", "007", "B", "é"), "", None, "b", "7"
            ),
            "lob": self.pick(*_TEXTS),
            "basestate": self.pick("OH", "OH", "TX", "oh", "*", "", None),
            "quoteid": self.quote(40),
            "billingamount": self.amount(),
            "totaldrivers": self.pick(1, 3, None),
            "totalordereddrivers": self.pick(1, 2, 3, 0, -1, None),
            "ordereddriversforcurrreq": self.pick(0, 9, None),
            "costperreport": self.amount(),
            "firstorderdate": self.mostly(order_date, None, order_date),
            "closedate": self.pick(date(2023, 3, 31), date(2024, 2, 29), None),
            "currenttimestamp": self.mostly(
                self.pick(self.time(), _ANCHOR_TIMES[-1]), None
            ),
            "startdate": self.pick(*_ORDER_DAYS, None),
            "reporttype": self.pick("MVR", "CLUE", "mvr", "", None),
            "orderdate": self.mostly(self.time(), None),
            "quotedate": self.mostly(self.time(), None),
            "policyissued": self.pick(True, False, None),
            "policyissuedate": self.mostly(self.time(), None),
            "policynumber": self.pick("", "", None, None, None, " ", "P1", "p2"),
            "correlationid": self.correlation(),
            "shallorderflag": self.pick(True, False, None),
            "totalcharge": self.amount(),
            "log_type": self.pick("mvr", "clue"),
            "ingestion_yyyymmdd": self.mostly(
                int(f"{ingestion_date:%Y%m%d}"), *_INGESTION_DAYS
            ),
        }

    def order_log(self) -> list[dict]:
        rows = [self.log_row() for _ in range(900)]
        return (
            rows
            + rows[:40]
            + [row | {"ingestion_yyyymmdd": 20240229} for row in rows[20:60]]
        )

    def extract_lines(self) -> list[dict]:
        dirty_values = (
            "2.0",
            "2.5",
            "two",
            "$4",
            "1e3",
            "2023-02-30",
            "2023-01-01 24:00:00",
            "TRUE",
            " ",
        )
        lines = []
        for file_id in range(6):
            header = self.random.sample([*LOG_COLUMNS, "waived", "note"], 22)
            records = [header]
            for _ in range(50):
                row = self.log_row() | {
                    "waived": self.pick("", "Y", "N", "n"),
                    "lob": 'a, "b"',
                }
                values = [
                    self.mostly(row.get(name), row.get(name), *dirty_values)
                    for name in header
                ]
                records.append(self.mostly(values, values[:7], [*values, "more"], []))
            for line_no, values in enumerate(records):
                buffer = io.StringIO()
                csv.writer(buffer, lineterminator="").writerow(values)
                partition = {
                    "log_type": "mvr",
                    "ingestion_yyyymm": 202212 + 89 * (file_id % 2),
                }
                position = {"file_id": file_id, "line_no": line_no + (file_id == 5)}
                lines.append({**partition, **position, "line_text": buffer.getvalue()})
        return lines

    def person(self) -> dict:
        violation = {
            "occurrenceDate": "1/2/2021",
            "convictionDate": "",
            "incidentCategory": "Glass",
        }
        license_number = f"zq{self.random.randrange(600)}"
        return drop_absent(
            {
                "firstName": self.pick("ËTH", ABSENT),
                "DOB": self.pick("02/29/2000", "02/29/2001", "", ABSENT),
                "licenseNumber": self.mostly(
                    self.mostly(license_number, " ZQ1 ", "zq1"), "", " ", None
                ),
                "violation": self.pick([], [violation], [violation, {}], ABSENT),
            }
        )

    def billing(self) -> dict:
        def random_count() -> object:
            return self.mostly(
                self.pick(0, 1, 3), "2", "02", -1, "-1", 2.5, 2**31, "", None, ABSENT
            )

        def random_date() -> object:
            valid_date = self.pick("10/02/2023", "11/5/2023", "1/2/2024")
            return self.mostly(
                valid_date, "02/30/2023", "2023-10-02", "1/2/2024\n", "", None, ABSENT
            )

        def random_time() -> object:
            return self.pick("02:30:00", "23:59:59", "24:00:00", "2:30:00", "", ABSENT)

        def random_flag() -> object:
            return self.pick(
                True, False, "True", "FALSE", "yes", " true", 1, None, ABSENT
            )

        return drop_absent(
            {
                "quoteID": self.mostly(self.quote(), self.quote(), 17, ABSENT),
                "reportType": self.mostly(
                    self.pick("MVR", "MVR", "CLUE"), "mvr", "", None, ABSENT
                ),
                "producerCode": self.mostly(self.pick("007", "B"), 7, "", None, ABSENT),
                "lob": self.pick(*_TEXTS, 1.25, True),
                "baseState": self.pick("OH", "OH", "TX", "WY", "oh", None, ABSENT),
                "policyNumber": self.pick("", "", "P1", " ", 12, None, ABSENT),
                **{
                    key: random_count()
                    for key in ("totalDrivers", "totalDriver", "tracker")
                },
                **{
                    key: random_count()
                    for key in ("totalOrderedDrivers", "orderedDriversForCurrReq")
                },
                **{
                    key: random_date()
                    for key in ("firstOrderDate", "startDate", "policyIssueDate")
                },
                **{
                    key: self.pick("3/31/2024", random_date())
                    for key in ("orderDate", "quoteDate")
                },
                **{
                    key: random_time()
                    for key in ("orderTime", "quoteTime", "policyIssueTime")
                },
                **{
                    key: random_flag()
                    for key in ("policyIssued", "shallOrderFlag", "shallOrderflag")
                },
                "driver": self.mostly(
                    [self.person() for _ in range(self.pick(0, 1, 2))], ABSENT
                ),
                "quoteid": self.mostly(ABSENT, "999"),
                "M": self.mostly(
                    ABSENT, {"S": '{"N":"1"}', "L": [[], {}, [{"M": {"N": 2}}]]}
                ),
            }
        )

    def damaged(self, text: str) -> str:
        malformed = (
            text[:-1],
            text + "}",
            text + " x",
            f"{text},{text}",
            f"[{text}]",
            "null",
            "",
        )
        return self.mostly(
            text, text, f" \n{text}\n", text.replace('"', "'"), self.pick(*malformed)
        )

    def body(self) -> str:
        return self.damaged(json.dumps({"billing": self.billing()}))

    def call(self, index: int) -> dict:
        resource = self.mostly(
            self.pick("/saveBilling", "/saveBilling", "/getBilling"), "/health"
        )
        body = (
            self.damaged(json.dumps(self.billing()))
            if "get" in resource
            else self.body()
        )
        headers = {"x-correlation-id": self.correlation()}
        return {
            "request_id": f"r{index}",
            "resource": resource,
            "headers": self.mostly(headers, {}, {"X-Correlation-Id": "c1"}, None),
            "body": self.mostly(
                body, body, None, '{"billing": 1}', json.dumps(self.billing())
            ),
            "received_at": self.time(),
        }

    def api_requests(self) -> list[dict]:
        requests = [self.call(index) for index in range(400)]
        retries = [
            self.pick(*requests[:12])
            | {"request_id": f"again{index}", "received_at": self.time()}
            for index in range(150)
        ]
        return requests + retries

    def quote_store(self) -> list[dict]:
        amount_columns = (
            "costperreport",
            "currentrequestcharge",
            "totalcharge",
            "charge",
        )
        return [
            {
                "pk": pk,
                "sk": sk,
                "correlationid": self.correlation(),
                "payload": self.mostly(self.body(), None),
                "chargeupdatedflag": self.pick(True, False, None),
                **{name: self.money() for name in amount_columns},
            }
            for pk in ("", "000", "002", "003", "004", "900", "901", "902")
            for sk in ("MVR", "CLUE")
        ]

    def image(self, pk: str) -> dict:
        payload = {
            "billing": self.billing() | self.mostly({"quoteID": pk}, {}),
            "SK": "mine",
        }
        amount_attributes = (
            "Charge",
            "currentRequestCharge",
            "totalCharge",
            "costPerReport",
        )
        attributes = {
            "PK": pk,
            "SK": "MVR",
            "ReportType": self.mostly("MVR", "Clue", "CLUE", "", ABSENT),
            "CorrelationID": self.correlation(),
            "chargeUpdatedFlag": self.mostly(True, False, False, "true"),
            "payload": self.mostly(payload, json.dumps(payload), {}, ABSENT),
            **{
                name: self.mostly(self.money(), "4", ABSENT)
                for name in amount_attributes
            },
        }
        return to_tagged_value(drop_absent(attributes))["M"]

    def change(self) -> dict:
        pk = self.mostly(self.quote() or "800", "v0ProducerCode#MVR")
        event_name = self.pick("INSERT", "INSERT", "MODIFY", "MODIFY", "REMOVE")
        new = ABSENT if event_name == "REMOVE" else self.image(pk)
        return record(
            event_name,
            new,
            ABSENT if event_name == "INSERT" else self.mostly(self.image(pk), new),
            pk,
        )

    def change_feed(self) -> list[dict]:
        batches = [
            batch(
                batch_id,
                *(self.change() for _ in range(self.pick(0, 1, 3, 6))),
                at=self.time(),
            )
            for batch_id in range(70)
        ]
        batches = [
            row | {"batch_json": self.damaged(row["batch_json"])} for row in batches
        ]
        return batches + batches[:15]

    def event(self, sequence_number: int) -> dict:
        enrichment = {
            "correlationID": self.correlation(),
            "currentRequestCharge": self.pick("4.755", "-2", 0, 1.5, "n/a", "", None),
        }
        body = self.mostly(
            {"billing": self.billing() | enrichment}, {"billing": None}, {"billing": {}}
        )
        arrived_at = self.time()
        return {
            "sequence_number": sequence_number,
            "partition_key": self.pick("007", "007", "B", ""),
            "event_json": self.damaged(json.dumps(body)),
            "arrived_at": arrived_at,
            "read_at": arrived_at
            + timedelta(seconds=self.pick(-1, 0.5, 86400, 86400.000001)),
        }

    def producer_counters(self) -> list[dict]:
        return [
            {
                "pk": f"v0ProducerCode#{report_type}",
                "sk": f"OrderMonth#{month}#OrderYear#2023#ProducerCode#{producer}",
                "ordercounter": self.pick(1, 2, 7, 0, -1, -3, None),
                "bindcounter": self.pick(0, 1, 9, None),
                "bindratio": self.pick(0, 49, 50, None),
            }
            for report_type in ("MVR", "CLUE", "")
            for month in ("1", "01", "10", "11", "")
            for producer in ("007", "B", "")
        ]

    def lookup(self, lookup_id: int) -> dict:
        params = {
            "reporttype": self.pick("MVR", "CLUE", "mvr", None),
            "ordermonth": self.pick("1", "01", "3", ABSENT),
            "orderyear": "2023",
            self.mostly("producercode", "ProducerCode"): self.pick("007", "7", "%s"),
        }
        params = self.mostly(drop_absent(params), None)
        return {"lookup_id": lookup_id, "params": params, "received_at": self.time()}

    def audit_log(self) -> list[dict]:
        rows_by_key = {}
        for _ in range(400):
            eastern_time = (
                self.time().replace(tzinfo=UTC).astimezone(ZoneInfo("America/New_York"))
            )
            invalid_keys = (
                "2024-03-10 02:05:00.000000",
                "2023-02-30 01:00:00.000000",
                "2023-10-01",
                "",
            )
            sk = self.mostly(f"{eastern_time:%Y-%m-%d %H:%M:%S.%f}", *invalid_keys)
            pk = self.pick(self.quote() or "x", "MVR#Failure", "CLUE#Failure#Failure")
            rows_by_key[pk, sk] = {
                "pk": pk,
                "sk": sk,
                "status": self.mostly(self.pick("Success", "Failure"), "failure", None),
                "event": self.mostly("SaveBilling/Kinesis", "", None),
                "correlationid": self.pick(
                    self.correlation(), f"lost{self.random.randrange(9)}"
                ),
                "quoteid": self.quote(),
                "payload": self.mostly(self.body(), None),
            }
        return list(rows_by_key.values())

    def run(self, run_id: int) -> dict:
        start_date = self.pick(
            "20230101", "20230115", "20231002", "20231215", "20200101"
        )
        params = {
            "report_type": self.mostly(self.pick("MVR", "clue"), "MVR ", "", ABSENT),
            "start_date": self.mostly(
                start_date, "20230229", "2023-01-01", "２０２３０１０１", None
            ),
            "end_date": self.mostly(
                self.pick("20230331", "20231215", "20240229"), start_date, ABSENT
            ),
        }
        params = self.mostly(drop_absent(params), None)
        return {
            "run_id": run_id,
            "params": params,
            "received_at": self.pick(*_ANCHOR_TIMES[:2]),
        }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    prices = (
        ("OH", "MVR", Decimal("14.155")),
        ("OH", "CLUE", Decimal("4")),
        ("TX", "MVR", None),
    )
    return {
        "order_log": generator.order_log(),
        "extract_lines": generator.extract_lines(),
        "api_requests": generator.api_requests(),
        "quote_store": generator.quote_store(),
        "change_feed": generator.change_feed(),
        "producer_events": [
            generator.event(sequence_number) for sequence_number in range(400)
        ],
        "producer_counters": generator.producer_counters(),
        "ratio_lookups": [generator.lookup(lookup_id) for lookup_id in range(80)],
        "audit_log": generator.audit_log(),
        "report_costs": [
            dict(zip(("basestate", "reporttype", "costperreport"), p)) for p in prices
        ],
        "report_runs": [generator.run(run_id) for run_id in range(50)],
    }
