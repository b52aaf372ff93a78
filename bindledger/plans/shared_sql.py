"""DuckDB SQL fragments that several of the ``*_sql`` modules build on.

The SQL is written for plainness, with windows and joins that the jobs avoid, and shares no code
with them.
"""

from __future__ import annotations

LATEST_FIRST = "currenttimestamp DESC NULLS FIRST"
MONEY = "DECIMAL(18,4)"


def ratio(binds: str, quotes: str) -> str:
    """The bind ratio."""
    return f"round_even(({binds})::DOUBLE / nullif({quotes}, 0) * 100, 0)::INT"


def cents(amount: str) -> str:
    """An exact amount rounded to cents, half to even."""
    halfway_above_even = f"abs(({amount}) * 10000) % 200 = 50"
    return f"if({halfway_above_even}, trunc({amount}, 2), round({amount}, 2))::DECIMAL(30,2)"


def yyyymm(day: str) -> str:
    """A date's month as an integer."""
    return f"strftime({day}, '%Y%m')::INT"


def yyyymmdd(day: str) -> str:
    """A date as an integer."""
    return f"strftime({day}, '%Y%m%d')::INT"


def month_end(day: str, months_after: int | str = 2) -> str:
    """The last day of a later month; by default the close of the date's cycle."""
    return f"last_day({day} + to_months(({months_after})::INT))"


def us_date(text: str) -> str:
    """A real M/d/yyyy day."""
    shaped = rf"regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') AND NOT ends_with({text}, '0000')"
    return f"CASE WHEN {shaped} THEN try_strptime({text}, '%m/%d/%Y')::DATE END"


def us_timestamp(day: str, clock: str) -> str:
    """An M/d/yyyy day joined with HH:mm:ss."""
    shaped = rf"regexp_full_match({clock}, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
    return f"CASE WHEN {shaped} THEN {us_date(day)} + try_cast({clock} AS TIME) END"


def boolean(text: str) -> str:
    """True or false in any case."""
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def json_object(text: str) -> str:
    """Text as JSON if it is a valid object."""
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}::JSON, NULL) END"


def field(key: str) -> str:
    """A member of the JSON column ``billing`` as text."""
    return f"(billing ->> '{key}')"


def integer(key: str) -> str:
    """A member of the JSON column ``billing`` that is an integer or digits-only text."""
    shaped = rf"""regexp_full_match((billing -> '{key}')::VARCHAR, '-?\d+|"\d+"')"""
    return f"CASE WHEN {shaped} THEN try_cast({field(key)} AS INT) END"


def audit_sort_key(time: str) -> str:
    """A UTC time as an audit sort key."""
    eastern = f"timezone('America/New_York', timezone('UTC', {time}))"
    return f"strftime({eastern}, '%Y-%m-%d %H:%M:%S.%f')"


def counter_key(report_type: str) -> str:
    """``pk`` and ``sk`` for the columns ``order_month`` and ``producercode``."""
    return f"""'v0ProducerCode#' || {report_type} AS pk,
        'OrderMonth#' || order_month % 100 || '#OrderYear#' || order_month // 100
            || '#ProducerCode#' || producercode AS sk"""


def normalize_producer_code(code: str) -> str:
    """A producer code without outer spaces, padded to eight digits if it is a shorter number."""
    bare = f"trim({code}, ' ')"
    return (
        f"if(regexp_full_match({bare}, '[0-9]{{1,7}}'), lpad({bare}, 8, '0'), {bare})"
    )


def log_with_defaults(log: str = "order_log") -> str:
    """The dated log rows with billing's defaults, their order month and their close."""
    return f"""
    SELECT * REPLACE (
            coalesce(quoteid, '') AS quoteid,
            coalesce(producercode, '') AS producercode,
            coalesce(policynumber, '') AS policynumber,
            coalesce(basestate, '') AS basestate,
            if(isfinite(costperreport), costperreport, 0) AS costperreport),
        {yyyymm("firstorderdate")} AS order_month,
        {month_end("firstorderdate")} AS close_date
    FROM {log} WHERE firstorderdate IS NOT NULL"""


def build_quotes_query(rows: str, keys: str = "log_type, order_month") -> str:
    """The latest of ``rows`` per quote, with its drivers and spend."""
    return f"""
    SELECT *, policynumber != '' AS bound, drivers * costperreport::DECIMAL(24,4) AS spend
    FROM (
        SELECT *, if(quoteid = '', 0, coalesce(max(totalordereddrivers) OVER quote, 0)) AS drivers
        FROM ({rows})
        WINDOW quote AS (PARTITION BY {keys}, quoteid)
        QUALIFY row_number() OVER (quote ORDER BY {LATEST_FIRST}, policynumber DESC,
            producercode DESC, costperreport DESC, basestate DESC) = 1)"""


def build_bills_query(rows: str, keys: str = "log_type, order_month") -> str:
    """The bills of ``rows`` at threshold 50, with the exact ``amount``."""
    return f"""
    SELECT *, if(ratio < 50, exposure, 0) AS amount, amount::DOUBLE AS totalamount
    FROM (
        SELECT {keys}, producercode, max(close_date) AS close_date,
            count(*) AS quotes, count(*) FILTER (bound) AS binds,
            {ratio("binds", "quotes")} AS ratio,
            {cents("coalesce(sum(spend) FILTER (NOT bound), 0)")} AS exposure
        FROM ({build_quotes_query(rows, keys)})
        GROUP BY {keys}, producercode)"""


WITHIN_CYCLE = (
    f"ingestion_yyyymmdd BETWEEN order_month * 100 + 1 AND {yyyymmdd('close_date')}"
)
CYCLE_ROWS = f"FROM ({log_with_defaults()}) WHERE {WITHIN_CYCLE}"
QUOTES = build_quotes_query(CYCLE_ROWS)
BILLS = build_bills_query(CYCLE_ROWS)
CHARGES = f"""
    SELECT q.*, b.ratio, if(NOT bound AND ratio < 50, spend, 0) AS amount
    FROM ({QUOTES}) q JOIN ({BILLS}) b USING (log_type, order_month, producercode)"""

REQUESTS = f"""
    SELECT *,
        CASE resource WHEN '/saveBilling' THEN 'save' WHEN '/getBilling' THEN 'get' END AS route,
        if(route = 'save', billing, document) AS keyed,
        CASE WHEN headers IS NULL THEN 'no_headers'
            WHEN route IS NULL THEN 'unknown_route'
            WHEN document IS NULL THEN 'bad_json'
            WHEN list_has_all(json_keys(keyed), ['quoteID', 'reportType']) THEN 'accepted'
            ELSE 'missing_key' END AS outcome,
        if(map_contains(headers, 'x-correlation-id'), headers['x-correlation-id'], request_id)
            AS correlation_id,
        if(outcome = 'accepted', keyed ->> 'quoteID', NULL) AS quoteid,
        if(outcome = 'accepted', keyed ->> 'reportType', NULL) AS reporttype
    FROM (SELECT *, {json_object("body")} AS document, document -> 'billing' AS billing
        FROM api_requests)"""
SAVES = f"FROM ({REQUESTS}) WHERE route = 'save' AND outcome = 'accepted'"
PRICED_SAVES = f"""
    SELECT s.*, c.costperreport IS NOT NULL AS priced, coalesce(c.costperreport, 0) AS costperreport,
        (ordered_drivers * coalesce(c.costperreport, 0))::{MONEY} AS currentrequestcharge
    FROM (
        SELECT *, {field("baseState")} AS basestate,
            coalesce({integer("orderedDriversForCurrReq")}, 0) AS ordered_drivers,
            coalesce({field("producerCode")}, '') AS producercode,
            {yyyymm(us_date(field("firstOrderDate")))} AS order_month
        FROM ({SAVES})) s
    LEFT JOIN report_costs c USING (basestate, reporttype)"""
LEDGER = f"""
    SELECT s.*,
        if(row_number() OVER item = 1 AND i.pk IS NULL, 'INSERT', 'MODIFY') AS event_name,
        (coalesce(i.totalcharge, 0) + sum(s.currentrequestcharge) OVER item)::{MONEY} AS totalcharge,
        if(order_month IS NULL, NULL, sum(s.currentrequestcharge) OVER agency)::{MONEY} AS charge
    FROM ({PRICED_SAVES}) s LEFT JOIN quote_store i ON i.pk = s.quoteid AND i.sk = s.reporttype
    WHERE s.quoteid IS NOT NULL AND s.reporttype IS NOT NULL
    WINDOW item AS (PARTITION BY quoteid, reporttype ORDER BY received_at, request_id),
        agency AS (PARTITION BY producercode, reporttype, order_month
            ORDER BY received_at, request_id)"""
IS_LATEST_SAVE = """row_number() OVER (
    PARTITION BY quoteid, reporttype ORDER BY received_at DESC, request_id DESC) = 1"""

EVENTS = f"""
    SELECT *, {field("quoteID")} AS quoteid, {field("reportType")} AS reporttype,
        {field("correlationID")} AS correlationid, partition_key AS producercode,
        {yyyymm(us_date(field("firstOrderDate")))} AS order_month,
        coalesce({field("policyNumber")}, '') != '' AS bound
    FROM (SELECT *, ({json_object("event_json")}) -> 'billing' AS billing FROM producer_events)"""
EVENT_COUNTERS = f"""
    SELECT reporttype, order_month, producercode,
        count(*) AS ordercounter, count(*) FILTER (bound) AS bindcounter,
        {ratio("bindcounter", "ordercounter")} AS bindratio
    FROM (FROM ({EVENTS}) WHERE quoteid != '' AND reporttype != ''
        QUALIFY row_number() OVER (PARTITION BY quoteid, reporttype
            ORDER BY arrived_at DESC, sequence_number DESC) = 1)
    WHERE order_month IS NOT NULL
    GROUP BY reporttype, order_month, producercode"""

AUDIT_WITH_TIMESTAMPS = r"""
    SELECT *, timezone('UTC', timezone('America/New_York', wall)) AS later,
        later - INTERVAL 1 HOUR AS earlier,
        if(timezone('America/New_York', timezone('UTC', earlier)) = wall, earlier, later) AS utc
    FROM (SELECT *, try_cast(sk AS TIMESTAMP) AS wall FROM audit_log)
    WHERE wall IS NOT NULL
        AND regexp_full_match(sk, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}')"""
