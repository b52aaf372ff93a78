"""Small synthetic inputs for each job, with hand-calculated expected results that cover an edge case."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import ABSENT, NOON, batch, call, event, image, log_row, record, save

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
JANUARY, COUNTERS = ("mvr", 202301), "v0ProducerCode#MVR"
PRICE = Decimal("2.505")
PRICES = [
    {"basestate": "OH", "reporttype": "MVR", "costperreport": PRICE},
    {"basestate": "TX", "reporttype": "MVR", "costperreport": None},
]

# Maps each job name to its input tables, expected rows and columns to compare ("*" for all).
CASES: dict[str, tuple[dict[str, list[dict]], list[tuple], list[str]]] = {}


def add_case(
    job_name: str, *expected_rows: tuple, columns: str = "*", **input_tables: list[dict]
) -> None:
    """Register the test case for a job."""
    CASES[job_name] = (input_tables, list(expected_rows), columns.split())


def log_row_for_month(yyyymm: int, quoteid: str, **overrides: object) -> dict:
    """Build a log row whose first order date and ingestion date are the first day of the given month."""
    dates = {
        "firstorderdate": date(*divmod(yyyymm, 100), 1),
        "ingestion_yyyymmdd": yyyymm * 100 + 1,
    }
    return log_row(quoteid, **dates | overrides)


def get(request_id: str, quote_id: str | None, received_at: datetime = NOON) -> dict:
    """Build a /getBilling API request for an MVR quote."""
    body = json.dumps({"quoteID": quote_id, "reportType": "MVR"})
    return call(request_id, body, resource="/getBilling", received_at=received_at)


def make_extract_lines(file_id: int, *lines: str | None) -> list[dict]:
    """Build one row per line of an archived extract file; None marks a missing line."""
    metadata = {"file_id": file_id, "log_type": "mvr", "ingestion_yyyymm": 202211}
    return [
        metadata | {"line_no": n, "line_text": text}
        for n, text in enumerate(lines)
        if text is not None
    ]


def counter_sort_key(producer_code: str, month: object = 1) -> str:
    """Return the sort key of a producer's counter for a month in 2023."""
    return f"OrderMonth#{month}#OrderYear#2023#ProducerCode#{producer_code}"


def make_drivers(*license_numbers: str | None) -> list[dict]:
    """Build one driver record per license number."""
    return [{"licenseNumber": license_number} for license_number in license_numbers]


add_case(
    "transaction_report_from_csv",
    ("1", 9.5, "N", 3),
    ("2", None, "Y", 0),
    ("", 0.0, "N", 0),
    columns="quoteid costperreport waived ordereddriversforcurrreq",
    extract_lines=[
        *make_extract_lines(
            1,
            "quoteid,costperreport,totalordereddrivers",
            "1,9.5,2.0",
            "1,14.0,1",
            "",
            ",,4",
        ),
        *make_extract_lines(
            2,
            "policynumber,totalordereddrivers,quoteid,currenttimestamp,costperreport",
            "P,3,1,2022-09-01 10:00:00,7",
            "P,x,2,,$5",
        ),
        *make_extract_lines(3, None, "9,9,9"),
    ],
)
WAIVER_EXTRACT_LINES = make_extract_lines(
    1,
    "quoteid,producercode,totalordereddrivers,costperreport,waived,policynumber",
    *(
        "1,A,1,1,Y,",
        "2,A,1,2,N,",
        "3,A,1,4,,",
        "4,A,1,8,later,",
        "5,A,1,16,N,P",
        "6,A,1,n/a,N,",
    ),
    *("7,B,1,5,Y,", "8,B,1,5,,P", "9,,1,0.125,N,"),
)
add_case(
    "producer_report",
    ("mvr", 202211, "A", "17%", 6.0),
    ("mvr", 202211, "B", "50%", 0.0),
    ("mvr", 202211, "", "0%", 0.12),
    extract_lines=WAIVER_EXTRACT_LINES,
)
add_case(
    "waiver_impact",
    ("mvr", 202211, "A", 17, 2, 1, 6.0, 9.0),
    ("mvr", 202211, "B", 50, 1, 0, 0.0, 0.0),
    extract_lines=WAIVER_EXTRACT_LINES,
)

add_case(
    "price_saves",
    ("r1", "001", "MVR", "OH", 3, True, PRICE, 3 * PRICE, True),
    ("r2", "001", "MVR", "OH", 0, True, PRICE, 0, False),
    ("r3", "001", "MVR", "oh", 1, False, 0, 0, False),
    ("r4", "001", "MVR", "TX", 1, False, 0, 0, False),
    api_requests=[
        save("r1", orderedDriversForCurrReq="3"),
        save("r2", orderedDriversForCurrReq=2.5),
        save("r3", baseState="oh"),
        save("r4", baseState="TX"),
    ],
    report_costs=PRICES,
)
STORED_ITEMS = [
    {
        "pk": "002",
        "sk": "MVR",
        "correlationid": "c0",
        "totalcharge": 10,
        "payload": save("", policyNumber="S")["body"],
    }
]
LEDGER_TABLES = {
    "api_requests": [
        save("r2"),
        save("r1"),
        save("r0", NOON + HOUR, quoteID="002"),
        save("r3", NOON + DAY, firstOrderDate="2/30/2023", producerCode=None),
        save("r4", quoteID=None),
    ],
    "quote_store": [*STORED_ITEMS, {"pk": "003", "sk": "MVR", "correlationid": "c9"}],
    "report_costs": PRICES,
}
add_case(
    "running_charges",
    ("r1", "001", "MVR", "A", 202301, "INSERT", PRICE, PRICE, PRICE),
    ("r2", "001", "MVR", "A", 202301, "MODIFY", PRICE, 2 * PRICE, 2 * PRICE),
    ("r0", "002", "MVR", "A", 202301, "MODIFY", PRICE, 10 + PRICE, 3 * PRICE),
    ("r3", "001", "MVR", "", None, "MODIFY", PRICE, 3 * PRICE, None),
    **LEDGER_TABLES,
)
add_case(
    "stream_save_quotes",
    ("001", "MVR", 3, "r3", NOON + DAY, 3 * PRICE),
    ("002", "MVR", 1, "r0", NOON + HOUR, 10 + PRICE),
    ("003", "MVR", 0, "c9", None, None),
    **LEDGER_TABLES,
)
SAVE_REQUESTS = [
    save("s1", policyNumber="P1"),
    save("s2", policyNumber=""),
    save("s0", NOON + TICK, policyNumber="P0"),
]
GET_REQUESTS = [
    get("g1", "001"),
    get("g2", "001", NOON - TICK),
    get("g3", "002"),
    get("g4", "2"),
    get("g5", None),
]
add_case(
    "get_quotes",
    ("g1", "001", "MVR", "g1", "save", SAVE_REQUESTS[2]["body"], "s0"),
    ("g2", "001", "MVR", "g2", "save", SAVE_REQUESTS[2]["body"], "s0"),
    ("g3", "002", "MVR", "g3", "store", STORED_ITEMS[0]["payload"], "c0"),
    ("g4", "2", "MVR", "g4", "none", None, None),
    ("g5", None, "MVR", "g5", "none", None, None),
    api_requests=[*SAVE_REQUESTS, save("s9", quoteID=None), *GET_REQUESTS],
    quote_store=STORED_ITEMS,
)
add_case(
    "get_quotes_as_of",
    ("g1", "save", "s2", NOON, "", 1),
    ("g2", "none", None, None, None, 3),
    ("g3", "store", None, None, "S", 0),
    ("g4", "none", None, None, None, 0),
    ("g5", "none", None, None, None, 0),
    api_requests=[*SAVE_REQUESTS, save("s9", quoteID=None), *GET_REQUESTS],
    quote_store=STORED_ITEMS,
)
add_case(
    "stream_request_intake",
    ("s1", "saves", "accepted", "s1", "001", None, None),
    ("g1", "gets", "accepted", "", "001", None, None),
    (
        "r1",
        "audit",
        "missing_key",
        "r1",
        "001",
        "UNKNOWN#Failure",
        "2023-01-10 07:00:00.000000",
    ),
    ("r2", "rejects", "no_headers", "r2", None, None, None),
    api_requests=[
        SAVE_REQUESTS[0],
        GET_REQUESTS[0] | {"headers": {"x-correlation-id": ""}},
        save("r1", reportType=ABSENT),
        get("r2", "001") | {"headers": None},
    ],
)
QUARTER_HOUR = timedelta(minutes=15)
add_case(
    "stream_failure_rates",
    *((NOON - offset * QUARTER_HOUR, "save", 15, 3, 0.2, True) for offset in (1, 2, 3)),
    (NOON, "save", 16, 3, 0.1875, False),
    *((NOON + offset * QUARTER_HOUR, "save", 1, 0, 0.0, False) for offset in (1, 2, 3)),
    api_requests=[
        *(save(f"s{n}") for n in range(12)),
        *(call(f"b{n}", "{") for n in range(3)),
        save("last", NOON + HOUR - TICK),
    ],
)
add_case(
    "payload_field_drift",
    ("quoteID", "string", True, 1, 0.5, NOON, NOON),
    ("quoteID", "number", True, 1, 0.5, NOON + DAY, NOON + DAY),
    ("reportType", "null", True, 2, 1.0, NOON, NOON + DAY),
    ("totalDriver", "object", False, 1, 0.5, NOON + DAY, NOON + DAY),
    api_requests=[
        call("r1", '{"billing": {"quoteID": "1", "reportType": null}}'),
        call(
            "r2",
            '{"billing": {"quoteID": 1, "reportType": null, "totalDriver": {"a": 1}}}',
            received_at=NOON + DAY,
        ),
        call("r3", '{"billing": {"lob": "x"}}'),
    ],
)

# The second batch is deliberately truncated and arrives exactly as US daylight saving time starts.
FEED_BATCHES = [
    batch(
        1,
        record("INSERT", image({"firstOrderDate": ""})),
        record("MODIFY", image()),
        record("INSERT", image(PK="other")),
        record("REMOVE"),
        record("INSERT", image(payload=ABSENT)),
        record("INSERT", image(PK=COUNTERS)),
        record("INSERT", image({"producerCode": ABSENT})),
        record("INSERT", image({"firstOrderDate": None}, SK=1)),
        record("INSERT", image({"firstOrderDate": "2/29/2023"})),
    ),
    {
        "batch_id": 2,
        "batch_json": '{"Records": [',
        "arrived_at": datetime(2023, 3, 12, 7),
    },
]
add_case(
    "change_triage",
    *((1, index, "publish") for index in range(3)),
    *(
        (1, index, outcome)
        for index, outcome in enumerate(
            [
                "remove",
                "no_payload",
                "counter",
                "bad_payload",
                "missing_attribute",
                "bad_date",
            ],
            3,
        )
    ),
    (2, -1, "bad_batch"),
    columns="batch_id record_index outcome",
    change_feed=FEED_BATCHES * 2,
)
SEVEN_AM = "2023-01-10 07:00:00.000000"
add_case(
    "publish_audit",
    (0, "001", SEVEN_AM, "Success", "c1", None, None),
    (6, "MVR#Failure", SEVEN_AM, "Failure", "c1", "001", "bad_payload"),
    (7, "MVR#Failure", SEVEN_AM, "Failure", "c1", "001", "missing_attribute"),
    (8, "MVR#Failure", SEVEN_AM, "Failure", "c1", "001", "bad_date"),
    (
        -1,
        "UNKNOWN#Failure",
        "2023-03-12 03:00:00.000000",
        "Failure",
        None,
        None,
        "bad_batch",
    ),
    columns="record_index pk sk status correlationid quoteid reason",
    change_feed=FEED_BATCHES * 2,
)
LOOKUP_PARAMS = {
    "reporttype": "MVR",
    "ordermonth": "1",
    "orderyear": "2023",
    "producercode": "00000007",
}
add_case(
    "lookup_misses",
    (1, "misspelt", COUNTERS, counter_sort_key("00000007")),
    (2, "no_counter", None, None),
    (3, "incomplete", None, None),
    columns="lookup_id cause meant_pk meant_sk",
    ratio_lookups=[
        {"lookup_id": 0, "params": LOOKUP_PARAMS},
        {
            "lookup_id": 1,
            "params": LOOKUP_PARAMS
            | {"reporttype": "mvr", "ordermonth": "01", "producercode": " 7"},
        },
        {"lookup_id": 2, "params": LOOKUP_PARAMS | {"ordermonth": "10"}},
        {"lookup_id": 3, "params": None},
    ],
    producer_counters=[{"pk": COUNTERS, "sk": counter_sort_key("00000007")}],
)

HISTORY_LOG_ROWS = [
    log_row("1", totalordereddrivers=2, ingestion_yyyymmdd=20231231),
    log_row("1", producercode="B"),
    log_row("1", producercode="B", currenttimestamp=NOON + timedelta(seconds=1.5)),
    log_row("1", policynumber="P", currenttimestamp=NOON + HOUR, totalordereddrivers=3),
    log_row("1", producercode="B", policynumber="", currenttimestamp=NOON + 2 * HOUR),
    log_row("1", producercode=None, currenttimestamp=None, totalordereddrivers=None),
    log_row(None, producercode="Z"),
    log_row("", policynumber=""),
]
add_case(
    "latest_per_quote",
    ("1", None, None, None),
    ("", "A", "", 1),
    columns="quoteid producercode policynumber totalordereddrivers",
    order_log=HISTORY_LOG_ROWS,
)
add_case(
    "quote_history",
    *[(1, None, 2, False)] * 2,
    (2, 1.5, 2, False),
    (3, 3598.5, 3, False),
    (4, 3600.0, 3, False),
    (5, None, 3, True),
    columns="step gap_seconds peak_drivers is_last",
    order_log=HISTORY_LOG_ROWS,
)
add_case(
    "quote_state_periods",
    ("mvr", "1", 1, "B", "", NOON, NOON + HOUR, 2),
    ("mvr", "1", 2, "A", "P", NOON + HOUR, NOON + 2 * HOUR, 1),
    ("mvr", "1", 3, "B", "", NOON + 2 * HOUR, None, 1),
    order_log=HISTORY_LOG_ROWS,
)
# Rows ingested on either side of the January cycle's start, a month end, and the cycle's close.
CYCLE_BOUNDARY_ROWS = [
    log_row("early", producercode="E", ingestion_yyyymmdd=20221231),
    *[log_row("1", ingestion_yyyymmdd=20230201)] * 2,
    log_row("2", totalordereddrivers=2, ingestion_yyyymmdd=20230331),
    log_row("3", producercode="C", policynumber="P", ingestion_yyyymmdd=20230228),
    log_row(
        "1", policynumber="P", currenttimestamp=NOON + DAY, ingestion_yyyymmdd=20230401
    ),
    log_row("4", producercode="B", ingestion_yyyymmdd=20240101),
    log_row("undated", firstorderdate=None),
]
add_case(
    "cycle_counts",
    (*JANUARY, 7, 1, 2, 4, 3, 2, "ok"),
    ("mvr", 0, 1, 0, 0, 0, 0, 0, "no_data"),
    order_log=CYCLE_BOUNDARY_ROWS,
)
add_case(
    "late_row_adjustments",
    (*JANUARY, "A", 0, 50, 15.0, 0.0, -15.0),
    (*JANUARY, "B", None, 0, 0.0, 5.0, 5.0),
    order_log=CYCLE_BOUNDARY_ROWS,
)
add_case(
    "month_end_accruals",
    (*JANUARY, 0, date(2023, 1, 31), 0, 0, 0, 0.0),
    (*JANUARY, 1, date(2023, 2, 28), 2, 1, 1, 5.0),
    (*JANUARY, 2, date(2023, 3, 31), 3, 1, 1, 15.0),
    order_log=CYCLE_BOUNDARY_ROWS,
)
TWO_STATE_ROWS = [
    log_row("1", totalordereddrivers=3),
    log_row("2", basestate="TX", costperreport=0.125),
    log_row("3", producercode="B", policynumber="P"),
    log_row("4", producercode="B", costperreport=2.0),
]
add_case(
    "expense_rollup",
    (3, *JANUARY, "OH", 3, 5, 22.0, 5.0, 15.0, 2.0),
    (3, *JANUARY, "TX", 1, 1, 0.125, 0.0, 0.125, 0.0),
    *(
        (*level, "*", 4, 6, 22.125, 5.0, 15.125, 2.0)
        for level in [(2, *JANUARY), (1, "mvr", 0), (0, "*", 0)]
    ),
    order_log=TWO_STATE_ROWS,
)
add_case(
    "reprice_bills",
    (*JANUARY, "A", 1, 1, 15.12, 7.64, -7.48),
    order_log=TWO_STATE_ROWS,
    report_costs=PRICES,
)
YEAR_BOUNDARY_ROWS = [
    log_row_for_month(202310, "1"),
    log_row_for_month(202312, "2"),
    log_row_for_month(202312, "3"),
    log_row_for_month(202312, "4", policynumber="P"),
    log_row_for_month(202312, "4", policynumber="P", log_type="clue"),
    log_row_for_month(202401, "5"),
]
add_case(
    "producer_statements",
    ("A", 202310, date(2023, 12, 31), 0, None, 5.0, 0.0, 5.0, 5.0),
    ("A", 202312, date(2024, 2, 29), 33, 100, 10.0, 0.0, 10.0, 15.0),
    ("A", 202401, date(2024, 3, 31), 0, None, 5.0, 0.0, 5.0, 5.0),
    order_log=YEAR_BOUNDARY_ROWS,
)
add_case(
    "trailing_bind_ratio",
    ("mvr", 202310, "A", 0, 1, 0, 0, None),
    ("mvr", 202312, "A", 33, 4, 1, 25, None),
    ("mvr", 202401, "A", 0, 4, 1, 25, -33),
    ("clue", 202312, "A", 100, 1, 1, 100, None),
    order_log=YEAR_BOUNDARY_ROWS,
)
add_case(
    "top_billed_producers",
    (*JANUARY, 1, "Z", 0, 50.0, 0.5),
    *(
        (*JANUARY, rank, producer, 0, 5.0, 0.05)
        for rank, producer in enumerate("ABCDEFGHI", 2)
    ),
    order_log=[
        *(log_row(producer, producercode=producer) for producer in "JIHGFEDCBA"),
        log_row("Z", producercode="Z", totalordereddrivers=10),
        log_row("Y", producercode="", policynumber="P"),
    ],
)


def make_quotes_for_day(producer_code: str, day_offset: int, count: int) -> list[dict]:
    """Build a producer's log rows for ``count`` quotes first ordered ``day_offset`` days after 2023-01-01."""
    return [
        log_row(
            f"{day_offset}-{n}",
            producercode=producer_code,
            firstorderdate=date(2023, 1, 1) + day_offset * DAY,
        )
        for n in range(count)
    ]


add_case(
    "order_volume_spikes",
    ("spike", date(2023, 1, 29), 5, 27 / 28),
    order_log=[
        *make_quotes_for_day("spike", 0, 27) + make_quotes_for_day("spike", 28, 5) * 2,
        *make_quotes_for_day("fivefold", 0, 28)
        + make_quotes_for_day("fivefold", 28, 5),
        *make_quotes_for_day("too new", 0, 1) + make_quotes_for_day("too new", 27, 9),
        *make_quotes_for_day("too few", 0, 1) + make_quotes_for_day("too few", 40, 4),
    ],
)
add_case(
    "bind_cohorts",
    (*JANUARY, 8, 2, 3, 4, 5, 6, 1),
    order_log=[
        log_row("never"),
        log_row("0", currenttimestamp=NOON + DAY),
        *(
            log_row(str(days), policynumber="P", currenttimestamp=NOON + days * DAY)
            for days in (-1, 0, 7, 8, 60, 80, 81)
        ),
    ],
)
add_case(
    "counter_drift",
    *(
        (counter_sort_key(verdict), verdict)
        for verdict in ("no_counter", "no_bill", "misleading", "equal", "drifted")
    ),
    columns="sk verdict",
    order_log=[
        log_row(name, producercode=name)
        for name in ("no_counter", "misleading", "equal", "drifted")
    ],
    producer_counters=[
        {
            "pk": COUNTERS,
            "sk": counter_sort_key(name),
            "ordercounter": 1,
            "bindcounter": 0,
            "bindratio": ratio,
        }
        for name, ratio in {
            "no_bill": 0,
            "misleading": 50,
            "equal": 0,
            "drifted": 49,
        }.items()
    ],
)
add_case(
    "charge_reconciliation",
    ("mvr", "1", 2, 5.0, 5.0001, 0.0001),
    order_log=[
        *[log_row("1", billingamount=5.0, totalcharge=5.0)] * 2,
        log_row("1", billingamount=float("nan"), totalcharge=5.0001),
        log_row("2", billingamount=0.1),
        log_row("2", billingamount=0.2, totalcharge=0.3),
    ],
)
add_case(
    "double_billed_quotes",
    ("mvr", "1", 2, 202301, 202303, 2, 5.125, 0.125),
    order_log=[
        log_row_for_month(202301, "1"),
        log_row_for_month(202302, "1", costperreport=0.0),
        log_row_for_month(202303, "1", producercode="B", costperreport=0.125),
        log_row_for_month(202301, "2"),
        log_row_for_month(202302, "2", log_type="clue"),
    ],
)
add_case(
    "cross_type_bind_gaps",
    (*JANUARY, "1", "A", " P", 5.0),
    order_log=[
        *map(log_row, "123"),
        log_row(
            "1",
            log_type="clue",
            policynumber=" P",
            firstorderdate=None,
            ingestion_yyyymmdd=20230331,
        ),
        log_row("2", log_type="clue", policynumber="P", ingestion_yyyymmdd=20230401),
        log_row("3", log_type="clue", policynumber="P"),
        log_row("3", log_type="clue", currenttimestamp=None),
    ],
)
add_case(
    "quote_transfers",
    ("mvr", "A", "B", 2, 1, 5.0),
    order_log=[
        *map(log_row, "123"),
        log_row("4", producercode=None),
        log_row("1", producercode="C", currenttimestamp=NOON + HOUR),
        log_row("3", producercode="B", currenttimestamp=NOON + HOUR),
        log_row("1", producercode="B", currenttimestamp=None),
        log_row("2", producercode="B", policynumber="P"),
        log_row("3", currenttimestamp=NOON + DAY),
        log_row("4", producercode="B", currenttimestamp=NOON + DAY),
    ],
)
add_case(
    "price_history",
    ("mvr", "OH", NOON + HOUR, NOON + 15 * HOUR, 5.0, 14, 4, 2.505),
    ("mvr", "OH", NOON + 15 * HOUR, None, 6.0, 6, 1, 2.505),
    order_log=[
        log_row(
            "1",
            currenttimestamp=NOON + hour * HOUR,
            costperreport=int(price) + 1e-6 * hour,
        )
        for hour, price in enumerate("9" + "55555" + "7777" + "55555" + "66666" + "5")
        for _ in range(2)
    ],
    report_costs=PRICES,
)
add_case(
    "unlanded_publishes",
    ("2023-01-10", 3, 1, 1, 1, 1),
    audit_log=[
        *(
            {
                "pk": n,
                "sk": "2023-01-10 23:59:59.999999",
                "status": "Success",
                "correlationid": f"c{n}",
            }
            for n in "123"
        ),
        {
            "pk": "1",
            "sk": "2023-01-11 00:00:00.000000",
            "status": "Success",
            "correlationid": "c1",
        },
        {"pk": "4", "sk": SEVEN_AM, "status": "Success", "correlationid": ""},
        {"pk": "5", "sk": SEVEN_AM, "status": "Failure", "correlationid": "c5"},
    ],
    order_log=[
        log_row("1", correlationid="c1"),
        log_row("x", correlationid="c1"),
        log_row(None, correlationid="c2"),
    ],
)

VIOLATIONS = [
    {
        "occurrenceDate": "2/29/2020",
        "convictionDate": "2/29/2021",
        "incidentCategory": "SPD",
    },
    {},
]
add_case(
    "driver_violations",
    ("001", "MVR", 1, 1, " a1", None, date(1980, 1, 2), date(2020, 2, 29), None, "SPD"),
    ("001", "MVR", 1, 2, " a1", None, date(1980, 1, 2), None, None, None),
    ("001", "MVR", 2, 0, "B2", None, None, None, None, None),
    api_requests=[
        save("r1", driver=make_drivers("earlier")),
        save(
            "r2",
            driver=[
                {"licenseNumber": " a1", "DOB": "1/2/1980", "violation": VIOLATIONS},
                *make_drivers("B2"),
            ],
        ),
        save("r3", quoteID="002", driver=[]),
    ],
)
add_case(
    "repeat_driver_orders",
    ("A1", "MVR", "2", NOON + 720 * HOUR, "1", NOON, PRICE),
    api_requests=[
        save("r1", quoteID="1", driver=make_drivers("A1", "")),
        save(
            "r2", NOON + 720 * HOUR, quoteID="2", driver=make_drivers(" a1", "A1", "")
        ),
        save("r3", NOON + 800 * HOUR, quoteID="2", driver=make_drivers("A1")),
        save("r4", NOON + 1440 * HOUR + TICK, quoteID="3", driver=make_drivers("A1")),
        save("r5", quoteID="4", reportType="CLUE", driver=make_drivers("A1")),
    ],
    report_costs=PRICES,
)
HOUSEHOLD_SAVES = [
    save("r1", quoteID="9", driver=make_drivers("a", "")),
    save(
        "r2",
        quoteID="10",
        driver=make_drivers("A ", "b"),
        reportType="CLUE",
        producerCode="B",
    ),
    save("r3", quoteID="8", driver=make_drivers("B"), policynumber="misspelt key"),
    save("r4", NOON + HOUR, quoteID="8", policyNumber="P"),
    save("r5", quoteID="7", driver=make_drivers("", None)),
]
add_case(
    "quote_households",
    *((quote_id, "10", 3, 2) for quote_id in ("8", "9", "10")),
    ("7", "7", 1, 0),
    api_requests=HOUSEHOLD_SAVES,
)
add_case(
    "household_bind_ratio",
    ("A", 3, 1, 2, 1, 33, 50),
    ("B", 1, 0, 1, 0, 0, 0),
    api_requests=HOUSEHOLD_SAVES,
)

MIDNIGHT = datetime(2023, 1, 11)
add_case(
    "stream_daily_spend",
    (date(2023, 1, 10), "A", "MVR", 1, PRICE),
    (date(2023, 1, 11), "A", "MVR", 2, 4),
    producer_events=[
        event(1, MIDNIGHT, correlationID="c1", currentRequestCharge="9"),
        event(2, MIDNIGHT - TICK, correlationID="c1", currentRequestCharge="2.505"),
        event(3, MIDNIGHT, correlationID="", currentRequestCharge=4),
        event(4, MIDNIGHT, correlationID="", currentRequestCharge="four"),
    ],
)
add_case(
    "stream_threshold_alerts",
    ("MVR", 202301, "A", date(2023, 1, 10), "at_risk", 1, 0, 0),
    ("MVR", 202301, "A", date(2023, 1, 11), "cleared", 2, 1, 50),
    ("MVR", 202301, "B", date(2023, 1, 10), "at_risk", 1, 0, 0),
    ("MVR", 202301, "B", date(2023, 1, 12), "cleared", 0, 0, None),
    ("MVR", 202301, "A", date(2023, 1, 12), "at_risk", 3, 1, 33),
    producer_events=[
        event(1, MIDNIGHT - TICK),
        event(2, MIDNIGHT, quoteID="002", policyNumber="P"),
        event(4, quoteID="003", producerCode="B"),
        event(3, MIDNIGHT + DAY, quoteID="003"),
    ],
)
